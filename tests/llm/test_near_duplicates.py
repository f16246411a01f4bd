import itertools
import random

import numpy as np
import pytest

from airlens.llm import near_duplicates, queries
from airlens.llm.arrays import sizes_to_bounds, mix64
from airlens.llm.set_sketch import SetSketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
    words_of,
)


def brute_force_duplicate_groups(texts_by_id):
    """Compute the expected near-duplicate groups from the exact Jaccard similarity of every document pair."""
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = words_of(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in itertools.combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in component.items()
    )


def _assert_matches_reference(spark, texts, **options):
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    actual = near_duplicates.near_duplicate_groups(
        documents(spark, texts, ids), **options
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(
        dict(zip(ids, texts))
    )


def _make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}-{number}" for number in range(start, end))


def _build_sketches(*sets):
    return SetSketch().registers(
        mix64(np.concatenate(sets)), sizes_to_bounds(list(map(len, sets)))
    )


def test_union_sketch_equals_elementwise_max_of_sketches():
    small, large, union, empty = _build_sketches(
        np.arange(3), np.arange(2, 900), np.arange(900), np.arange(0)
    )
    assert np.array_equal(np.maximum(small, large), union) and not empty.any()


@pytest.mark.parametrize(
    "size, other_size, shared",
    [(7, 7, 6), (300, 400, 300), (700, 700, 600), (500, 500, 200)],
)
def test_band_collision_rate_and_estimate_track_jaccard_similarity(
    size, other_size, shared
):
    starts = np.arange(300) * 10_000
    left = _build_sketches(*(start + np.arange(size) for start in starts))
    right = _build_sketches(
        *(start + size - shared + np.arange(other_size) for start in starts)
    )
    similarity = shared / (size + other_size - shared)
    comparison = SetSketch().compare(
        left, right, np.full(300, size), np.full(300, other_size)
    )
    assert (left == right).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        similarity**5, abs=0.015
    )
    assert comparison.estimate().mean() == pytest.approx(similarity, abs=0.01)
    assert comparison.may_reach(0.75).tolist() == [similarity >= 0.75] * 300


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    at_threshold = [
        _make_numbered_words("on", 0, 104),
        _make_numbered_words("on", 0, 79),
    ]
    below_threshold = [
        _make_numbered_words("under", 0, 104),
        _make_numbered_words("under", 0, 78),
    ]
    chain = [
        _make_numbered_words("chain", start, start + 100) for start in range(0, 150, 10)
    ]
    long_text = generate_prose(1, 60_000)
    same_prefix = long_text[: len(long_text) // 2] + generate_prose(2, 30_000)
    short_texts = [
        "ONE",
        "two WORDS",
        "école école",
        "ÉCOLE école",
        "a b c d",
        "a b c d e",
        "A b c d e",
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        long_text,
        f"{long_text} more",
        same_prefix,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    _assert_matches_reference(spark, texts)


def test_finds_all_duplicates_in_skewed_buckets(spark):
    rng = random.Random(1)
    core = _make_numbered_words("core", 0, 100)
    # The shared core alone is below the similarity threshold. Texts that also share a suffix just reach it.
    overlapping = [
        f"{_make_numbered_words(f'own{n}', 0, rng.randint(17, 22))} {core} {_make_numbered_words(n % 40, 0, 20)}"
        for n in range(120)
    ]
    edited = []
    for copy_index in range(100):
        words = _make_numbered_words("page", 0, 150).split()
        for position in rng.sample(range(150), rng.randint(2, 6)):
            words[position] = f"edit-{copy_index}"
        edited.append(" ".join(words))
    _assert_matches_reference(
        spark, overlapping + edited + [edited[0]] * 100, block_shingles=40_000
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    text = generate_prose(1, 100)
    docs = documents(
        spark,
        [text, text, text + " end", text, None, None, "other"],
        ids=[5, 5, 9, None, 1, 2, 3],
    )
    docs = with_clashing_columns(docs, "kept", "component", "content", "registers")
    deduplicated = (
        near_duplicates.drop_near_duplicates(docs).orderBy("doc_id").collect()
    )
    assert deduplicated == [
        row for row in docs.distinct().orderBy("doc_id").collect() if row.doc_id != 9
    ]


def test_handles_empty_input(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(small_dir, "documents")
    }
    assert sorted(
        map(tuple, queries.near_duplicate_groups(spark, small_dir).collect())
    ) == brute_force_duplicate_groups(texts)
