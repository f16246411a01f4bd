import hashlib
import random

import pyarrow as pa
import pytest

from airlens.llm import queries, repeats
from airlens.llm.packs import ShuffleRouter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
    words_of,
)


def brute_force_retained_words(texts_by_id, k=20):
    """Return each document's words after removing every k-word window already seen, scanning in doc_id order."""
    seen, retained_words = set(), {}
    for doc_id, text in sorted(texts_by_id.items()):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - k + 1):
            window = tuple(words[start : start + k])
            if window in seen:
                removed_positions.update(range(start, start + k))
            seen.add(window)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def _assert_matches_reference(spark, texts_by_id, **options):
    docs = documents(spark, list(texts_by_id.values()), ids=texts_by_id)
    actual = collect_by_doc_id(repeats.remove_repeats(docs, **options))
    expected = brute_force_retained_words(texts_by_id, options.get("k", 20))
    assert {doc_id: words_of(row["text"]) for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        assert (
            row["n_words"]
            == len(words_of(texts_by_id[doc_id]))
            == row["n_removed"] + len(expected[doc_id])
        )
        assert row["n_removed"] or row["text"] == texts_by_id[doc_id]


def test_matches_reference_across_passage_lengths_offsets_and_edge_cases(spark):
    source = generate_words(0, 30_000)
    spans = [
        (0, 19),
        (100, 20),
        (200, 21),
        (320, 83),
        (511, 84),
        (640, 147),
        (1000, 5000),
        (29_950, 50),
    ]
    overlapping = [
        f"{generate_prose(start + 1, 30)} {' '.join(source[start : start + length])}"
        for start, length in spans
    ]
    self_repeating = " ".join(source[:25] * 9)
    uppercased = " ".join(source[:60]).upper()
    texts = [
        " ".join(source),
        *overlapping,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        self_repeating,
        uppercased,
    ]
    _assert_matches_reference(
        spark, dict(zip([-(2**63), *range(len(texts) - 2), 2**63 - 1], texts))
    )


@pytest.mark.parametrize(
    "options",
    [
        {"batch_bytes": 400, "fanout": 4},
        {"fingerprint_bits": 5},
        {"batch_bytes": 900, "fingerprint_bits": 9},
    ],
    ids=["many shards", "colliding fingerprints", "collisions within batches"],
)
def test_matches_reference_on_highly_branched_graph_with_frequent_passage(
    spark, options
):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randint(0, 90))) for _ in range(60)]
    texts[::3] = [f"{text} h o t s p o t" for text in texts[::3]]
    _assert_matches_reference(
        spark, dict(zip(rng.sample(range(1000), 60), texts)), k=4, **options
    )


def test_compact_paths_splits_unitigs_at_walk_boundaries(spark):
    words = [f"w{i}" for i in range(300)]
    docs = documents(
        spark, [" ".join(words), " ".join(words[10:202]), " ".join(words[128:252])]
    )
    edges = repeats.find_repeated_edges(docs, 3, ShuffleRouter(1), 64, 1 << 20)
    unitigs = repeats.compact_paths(repeats.group_walks_by_tile(edges)).collect()
    assert sorted(map(tuple, unitigs)) == [(0, 10, 128), (0, 128, 200), (0, 200, 250)]


def test_preserves_whitespace_and_extra_columns_and_handles_duplicate_or_null_ids(
    spark,
):
    texts = ["a b c", "a b c", "a", "x  y a b\nc z", "a b c", "a b c", "v a b c\tw"]
    docs = documents(
        spark, texts, ids=[1, 1, 1, 2, None, 3, 4], n_chars=([99] * 7, pa.int64())
    )
    docs = with_clashing_columns(docs, "n_words", "shortened", "paths", "_cut")
    result_df = repeats.remove_repeats(docs, counts=False, k=3)
    assert result_df.dtypes == docs.dtypes
    rows = result_df.orderBy("doc_id").collect()
    expected = [
        (None, "a b c", 99),
        (1, "a b c", 99),
        (2, "x  y\nz", 6),
        (3, "", 0),
        (4, "v w", 3),
    ]
    assert [row[:3] for row in rows] == expected and {
        value for row in rows for value in row[3:]
    } == {"theirs"}


def test_handles_empty_input(spark):
    assert repeats.remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(medium_dir, "documents")
    }
    expected = []
    for doc_id, retained_words in brute_force_retained_words(texts).items():
        n_words = len(words_of(texts[doc_id]))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(retained_words),
                hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, queries.repeated_passages(spark, medium_dir).collect())
    ) == sorted(expected)
