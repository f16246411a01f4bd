import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airlens.llm import frames, sharded
from airlens.llm.arrays import sizes_to_bounds, stable_argsort, window_hashes
from airlens.llm.chain_crf import ChainCrf, Features
from airlens.llm.packs import ShuffleRouter, pack, unpack
from airlens.llm.texts import TextBatch
from tests.llm.corpus import documents, generate_prose, table, words_of

INT64 = st.integers(-(1 << 63), (1 << 63) - 1)


@settings(deadline=None)
@given(st.lists(st.text("ab\x00 \n\t é", max_size=40), max_size=6))
def test_text_batch_splits_words_and_hashes_windows_without_collisions(texts):
    batch = TextBatch([text.encode() for text in texts])
    words = [
        batch.raw[start:end].decode() for start, end in zip(batch.starts, batch.ends)
    ]
    assert [
        words[low:high] for low, high in itertools.pairwise(batch.word_bounds)
    ] == list(map(words_of, texts))
    for width in (1, 3):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        hashes = window_hashes(batch.word_hashes(), width).tolist()
        assert (
            len(set(windows))
            == len(set(hashes))
            == len(set(zip(windows, hashes, strict=True)))
        )


@settings(deadline=None)
@given(st.lists(INT64 | st.integers(0, 3), max_size=40))
def test_stable_argsort_matches_numpy(values):
    keys = np.array(values, np.int64)
    assert np.array_equal(
        stable_argsort(keys), np.argsort(keys.view(np.uint64), kind="stable")
    )


@settings(deadline=None)
@given(st.lists(INT64, max_size=40))
def test_packs_round_trip(values):
    records = np.array([values, sorted(values), [7] * len(values)], np.int64)
    assert np.array_equal(unpack(pa.array([pack(records)])), records)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 3), st.integers(0, 300) | INT64), max_size=30
        ),
        min_size=1,
    )
)
def test_unpack_preserves_order_across_heterogeneous_packs(blocks):
    packs, expected = [], []
    for block_index, block in enumerate(blocks):
        records = np.array(
            sorted(block) if block_index % 3 else block, np.int64
        ).reshape(-1, 2)
        packs += [
            *ShuffleRouter(4).deal(records.T)["pack"].to_pylist(),
            pack(records.T),
        ]
        expected += (
            sorted(records.tolist(), key=lambda record: record[0]) + records.tolist()
        )
    assert unpack(pa.array(packs)).T.tolist() == expected


@pytest.mark.parametrize(
    "parts, lowest, highest",
    [(1, -(1 << 63), 1 << 63), (3, 0, 9), (3, 0, 1 << 40), (2, 0, 1)],
)
def test_distinct_keys_and_partial_counts_across_key_widths(parts, lowest, highest):
    rng = np.random.default_rng(0)
    router = ShuffleRouter(5)
    keys = rng.choice(rng.integers(lowest, highest, 6), (parts, 400))
    assert np.array_equal(
        sharded.keys_by_shard(keys, router), sharded.distinct_by_shard(keys, router)[0]
    )
    key_counts = unpack(sharded.partial_counts(keys, router)["pack"])
    assert dict(
        zip(map(tuple, key_counts[1:-1].T), key_counts[-1].view(float))
    ) == Counter(map(tuple, keys.T))


def test_multi_hop_shuffle_delivers_all_records_within_fanout_limit(spark):
    records = np.array([np.arange(500) % 50 * (1 << 33), np.arange(500)])
    router = ShuffleRouter(targets=50, fanout=4)
    map_outputs = [router.deal(chunk) for chunk in np.array_split(records, 5, axis=1)]
    assert max(map(len, map_outputs)) <= 4
    shuffled = router.deliver(
        spark.createDataFrame(pa.concat_tables(map_outputs))
    ).toArrow()
    for node, payload in zip(shuffled["node"].to_pylist(), shuffled["pack"]):
        assert set(unpack([payload])[0]) == {node}
    assert sorted(unpack(shuffled["pack"])[1]) == list(range(500))


def test_bounded_batches_limit_size_and_preserve_rows():
    texts = ["x" * size for size in (3, 3, 3, 50, 0, 3)] + [None]
    batches = [
        batch["text"].to_pylist()
        for batch in frames.bounded_batches([pa.record_batch({"text": texts})], 8)
    ]
    assert sum(batches, []) == texts
    assert all(sum(len(text or "") for text in batch[:-1]) < 8 for batch in batches)


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [generate_prose(seed, 50) for seed in range(40)])
    # Document 0 has conflicting labels, document 1 has a null label, and document 99 does not exist.
    labels = table(
        spark,
        doc_id=([0, 99, *range(40)], pa.int64()),
        quality=([0, 1, 1, None] + [1] * 38, pa.int32()),
    )
    assert sorted(
        frames.sample_labelled_documents(docs, labels, 100, 1 << 20)[
            "doc_id"
        ].to_pylist()
    ) == list(range(2, 40))
    row_limited = frames.sample_labelled_documents(docs, labels, 10, 1 << 20)[
        "text"
    ].to_pylist()
    size_limited = frames.sample_labelled_documents(
        docs.union(docs).repartition(3), labels, 10, 3000
    )["text"].to_pylist()
    assert (
        len(row_limited) == 10
        and 0 < len("".join(size_limited)) <= 3000
        and size_limited == row_limited[: len(size_limited)]
    )


def _enumerate_label_sequences(crf, emissions):
    for labels in itertools.product(range(3), repeat=len(emissions)):
        transition_score = sum(
            crf.transitions[transition] for transition in itertools.pairwise(labels)
        )
        yield labels, emissions[
            np.arange(len(labels)), list(labels)
        ].sum() + transition_score


@pytest.fixture
def chains():
    rng = np.random.default_rng(1)
    bounds = sizes_to_bounds([3, 0, 1, 5, 2, 5])
    features = Features(16, np.repeat(np.arange(16), 2), rng.integers(4, size=32))
    return ChainCrf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3))), features, bounds


def test_viterbi_and_forward_backward_match_brute_force(chains):
    crf, features, bounds = chains
    emissions = crf.emissions(features)
    best_path = crf.viterbi(emissions, bounds)
    marginals = crf.forward_backward(emissions, bounds)[1]
    for low, high in itertools.pairwise(bounds):
        scores = dict(_enumerate_label_sequences(crf, emissions[low:high]))
        assert scores[tuple(best_path[low:high])] == pytest.approx(max(scores.values()))
        for position, label in itertools.product(range(high - low), range(3)):
            weight = sum(
                np.exp(score)
                for labels, score in scores.items()
                if labels[position] == label
            )
            assert marginals[low + position, label] == pytest.approx(
                weight / np.exp(list(scores.values())).sum()
            )


def test_gradients_match_finite_differences(chains):
    crf, features, bounds = chains
    labels = np.arange(16) // 2 % 3

    def loss():
        total, emissions = 0.0, crf.emissions(features)
        for low, high in itertools.pairwise(bounds):
            scores = dict(_enumerate_label_sequences(crf, emissions[low:high]))
            total += (
                np.logaddexp.reduce(list(scores.values()))
                - scores[tuple(labels[low:high])]
            )
        return total

    for parameters, gradients in zip(
        (crf.weights, crf.transitions), crf.gradients(features, labels, bounds)
    ):
        for index in np.ndindex(parameters.shape):
            baseline_loss = loss()
            parameters[index] += 1e-6
            assert (loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-3
            )
