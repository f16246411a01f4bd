import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airlens.llm import queries, tokens
from tests.crashes import losing_shuffle_output
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_gapless


def _write_tables(work_dir, docs, labels):
    docs.write.parquet((work_dir / "documents.parquet").path)
    labels_df = table(
        work_dir.spark,
        doc_id=(list(labels), pa.int64()),
        quality=(list(labels.values()), pa.int32()),
    )
    labels_df.write.parquet((work_dir / "labels.parquet").path)


def test_applies_all_stages_and_resumes_on_rerun(spark, work, monkeypatch):
    passage = " ".join(generate_words(99, 60))
    clean = {doc_id: generate_prose(doc_id, 150) for doc_id in range(20)} | {
        20: generate_prose(20, 30_000),
        None: generate_prose(21, 150),
    }
    menus = {doc_id: " | ".join(generate_words(doc_id, 80)) for doc_id in range(30, 40)}
    duplicates = {40: clean[0], 41: clean[1] + " One more."}
    overlapping = {
        50: f"{generate_prose(50, 150)}\n{passage}",
        51: f"{passage}\n{generate_prose(51, 150)}",
    }
    # The password is made up for the test.
    with_secret = {60: f"{generate_prose(60, 150)} password=not-a-real-password"}
    rows = [
        *(
            clean
            | menus
            | duplicates
            | overlapping
            | with_secret
            | dict(enumerate(EDGE_CASE_TEXTS, 70))
        ).items(),
        (2, clean[2]),
    ]
    doc_ids, texts = zip(*rows)
    docs = documents(spark, texts, doc_ids, lang=([None] * len(rows), pa.string()))
    docs = with_clashing_columns(docs, "kept", "n_words", "findings", "ids", "quality")
    _write_tables(
        work, docs, dict.fromkeys(range(10), 1) | dict.fromkeys(range(30, 35), 0)
    )

    pieces = (
        corpus_pipeline.run(spark, work.path, (work / "out").path)
        .orderBy("start")
        .collect()
    )
    assert_gapless(pieces, 2048)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet((work / "out" / name).path).dtypes == docs.dtypes
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path(queries.PACKING_VOCABULARY))
    tokens_by_doc = {}
    for piece in pieces:
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = clean | {
        50: overlapping[50],
        51: generate_prose(51, 150),
        60: f"{generate_prose(60, 150)} [REDACTED]",
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, work.path, (work / "out").path).count() == len(
        pieces
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (corpus_pipeline.run, ["doc_id", "start", "length", "ids"]),
        (
            queries.language_model_scores,
            ["doc_id", "n_known", "train_tokens", "round(score, 6)"],
        ),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_dir, job, columns
):
    with losing_shuffle_output(spark):
        recovered_rows = job(spark, small_dir).selectExpr(*columns).collect()
    assert sorted(recovered_rows) == sorted(
        job(spark, small_dir).selectExpr(*columns).collect()
    )


def test_handles_empty_tables(spark, work):
    _write_tables(work, documents(spark, []), {})
    assert corpus_pipeline.run(spark, work.path).collect() == []
