import numpy as np
import pyarrow as pa
import pytest

from airlens.llm import hnsw, neighbours, queries
from tests.llm.corpus import read_parquet_rows, table, with_clashing_columns


def _make_embeddings(spark, ids, vectors):
    return table(
        spark,
        vec_id=(ids, pa.int64()),
        embedding=(list(vectors), pa.list_(pa.float32())),
    )


def _brute_force_neighbours(vectors, query_ids, k=20):
    """Yield each query's exact top-k neighbours by inner product, using row positions as vector IDs."""
    vectors = np.array(vectors, np.float32).astype(float)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        )


def _recall(actual, expected):
    expected = {(query_id, vec_id, score) for query_id, _, vec_id, score in expected}
    return len(
        {(query_id, vec_id, score) for query_id, _, vec_id, score in actual} & expected
    ) / len(expected)


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "tight clusters"])
def test_single_hnsw_graph_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 48))
    if shape == "tight clusters":
        vectors = vectors[rng.zipf(1.5, 3000) % 100] + 0.1 * vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (3000, 1))
    vectors = vectors.astype(np.float32)
    layers = hnsw.build_layers(vectors, links=16, width=64)
    assert [layer.shape for layer in layers] == [(3000, 33), (187, 16), (11, 16)]
    assert all(
        len(set(row[row >= 0])) == (row >= 0).sum() for layer in layers for row in layer
    )
    actual = hnsw.search_layers(vectors, layers, vectors[-200:], 160)[:, :20]
    expected = np.argsort(-vectors[-200:] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                len(set(actual_ids) & set(expected_ids))
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        >= 0.95 * 20
    )


def test_merges_shard_results_and_breaks_duplicate_vector_ties_by_id(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    vectors[::3] = 2 * vectors[0]
    embeddings = _make_embeddings(spark, range(900), vectors)
    index = neighbours.build_index(embeddings, shard_rows=150)
    assert index.count() == 6 and sorted(
        sum((shard.ids for shard in index.collect()), [])
    ) == list(range(900))
    actual = neighbours.nearest_neighbours(
        index, embeddings.filter("vec_id % 20 = 0"), block_rows=10
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        _brute_force_neighbours(vectors, range(0, 900, 20))
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [[1, 2], [-1, -2], [3e38, 3e38], [1, 2], [1e-40, 0]]
    invalid = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [float("nan"), 1],
        [1, float("-inf")],
        [1, 2, 3],
        [5, 5],
        [1, 2],
        [0, 1],
    ]
    ids = [0, 1, 2, 3, 4, 10, 11, 12, 13, 14, 15, 16, None, 0, 0]
    embeddings = with_clashing_columns(
        _make_embeddings(spark, ids, valid + invalid),
        "score",
        "rank",
        "shard",
        "dimension",
    )
    actual = neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), embeddings
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        _brute_force_neighbours(valid, range(5))
    )


def test_handles_empty_index_or_queries(spark):
    empty_df = _make_embeddings(spark, [], [])
    single_row_df = _make_embeddings(spark, [1], [[1.0]])
    assert (
        neighbours.nearest_neighbours(
            neighbours.build_index(empty_df), single_row_df
        ).collect()
        == []
    )
    assert (
        neighbours.nearest_neighbours(
            neighbours.build_index(single_row_df), empty_df
        ).collect()
        == []
    )


def test_query_recall_against_brute_force(spark, medium_dir):
    vectors = [
        row["embedding"]
        for row in sorted(
            read_parquet_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
        )
    ]
    result_df = queries.nearest_vectors(spark, medium_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        _recall(
            result_df.collect(),
            _brute_force_neighbours(vectors, range(0, len(vectors), 20)),
        )
        >= 0.99
    )
