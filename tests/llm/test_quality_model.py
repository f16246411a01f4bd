import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from airlens.llm import quality_model, queries
from airlens.llm.quality_model import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    read_parquet_rows,
    table,
    with_clashing_columns,
)


def _to_sparse_rows(dense):
    row_indices, feature_ids = np.nonzero(dense)
    return SparseRows(
        len(dense), row_indices, feature_ids, dense[row_indices, feature_ids]
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=(4, 7)))
    dense = rng.normal(size=(5, 7)) * (rng.random((5, 7)) < 0.6)
    weights = model.parameters[0]
    factors = model.parameters[1:].T
    for values, probability in zip(dense, model.predict(_to_sparse_rows(dense))[0]):
        interaction_term = sum(
            factors[i] @ factors[j] * values[i] * values[j]
            for i, j in itertools.combinations(range(7), 2)
        )
        assert probability == pytest.approx(
            1 / (1 + np.exp(-0.3 - weights @ values - interaction_term))
        )


def test_factorisation_machine_learns_xor():
    xor_features = _to_sparse_rows(
        np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )
    labels = np.array([0, 1, 1, 0])
    model = fit_factorisation_machine(
        [(xor_features, labels)], n_features=4, rank=4, steps=500
    )
    assert model.predict(xor_features)[0] == pytest.approx(labels, abs=0.05)


def test_learns_interactions_between_words_and_metadata(spark):
    texts = ["alpha", "beta", "alpha", "beta"] * 10
    kinds = ["forum", "forum", None, None] * 10
    docs = documents(spark, texts, kind=(kinds, pa.string()))
    labels = table(
        spark, doc_id=(range(36), pa.int64()), quality=([1, 0, 0, 1] * 9, pa.int32())
    )
    model = quality_model.fit_quality_model(docs, labels, metadata=["kind"])
    held_out = quality_model.score_quality(docs.filter("doc_id >= 36"), model).collect()
    assert [row.score for row in held_out] == pytest.approx([1, 0, 0, 1], abs=0.1)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 200_000)] * 2
    char_counts = [None, -1, 0, 2**63 - 1, -(2**63), 5] * 4
    docs = documents(
        spark, texts, ids=[None, *range(11)] * 2, n_chars=(char_counts, pa.int64())
    )
    docs = with_clashing_columns(docs, "score", "metadata", "quality")
    labels = table(
        spark,
        doc_id=([None, 0, 1, 2, 3, 3, 4], pa.int64()),
        quality=([1, 0, 1, None, 0, 1, 1], pa.int32()),
    )
    model = quality_model.fit_quality_model(
        docs, labels, metadata=["n_chars"], steps=20
    )
    scores = [row.score for row in quality_model.score_quality(docs, model).collect()]
    assert scores[:12] == scores[12:] and all(0 <= score <= 1 for score in scores)


def test_scores_default_to_half_without_labels(spark):
    empty_labels = table(spark, doc_id=([], pa.int64()), quality=([], pa.int32()))
    model = quality_model.fit_quality_model(documents(spark, []), empty_labels)
    scored_df = quality_model.score_quality(documents(spark, ["a b", None]), model)
    assert [row.score for row in scored_df.collect()] == [0.5] * 2
    assert quality_model.score_quality(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    predictions = collect_by_doc_id(queries.quality_scores(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.7) for row in predictions.values()
    )
    for quality in (0, 1):
        rows = [
            predictions[label["doc_id"]]
            for label in read_parquet_rows(medium_dir, "labels")
            if label["quality"] == quality
        ]
        assert (
            np.mean([row["predicted"] == quality for row in rows if row["held_out"]])
            >= 0.9
        )
