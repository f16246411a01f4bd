import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, inline
from sentencepiece import SentencePieceProcessor

from airlens.llm import queries, segmentation, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.load_vocabulary(
        tokens.vocabulary_path(queries.PIECE_VOCABULARY)
    )


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=tokens.vocabulary_path(queries.PIECE_VOCABULARY)
    )


def _best_scores(processor, vocabulary, text, count):
    """Return the top `count` segmentation scores, using dynamic programming over prefixes of the full text."""
    normalized = text and "▁" + text.replace(" ", "▁")
    prefix_scores = [[0.0]]
    for end in range(1, len(normalized) + 1):
        scores = []
        for start in range(max(end - 16, 0), end):
            piece_ids = [processor.piece_to_id(normalized[start:end])]
            if processor.is_unknown(piece_ids[0]) and end - start == 1:
                piece_ids = [
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in normalized[start].encode()
                ]
            if not processor.is_unknown(piece_ids[0]):
                scores += [
                    score + vocabulary.scores[piece_ids].sum()
                    for score in prefix_scores[start]
                ]
        prefix_scores.append(sorted(scores, reverse=True)[:count])
    return prefix_scores[-1]


@pytest.mark.parametrize("count", [1, 4, 25])
def test_nbest_segmentations_are_globally_optimal(spark, vocabulary, processor, count):
    rng = random.Random(count)
    fragments = [
        "the",
        "inter",
        "nation",
        "al",
        " ",
        " ",
        "  ",
        "\n",
        "é",
        "語",
        "😀",
        "\U0010fffd",
        "7",
        "aa",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(150)
    ] + [generate_prose(1, 300), "tie " * 30]
    for row in segmentation.encode_nbest(
        documents(spark, texts), vocabulary, count
    ).collect():
        candidates = row.segmentations
        assert [candidate.score for candidate in candidates] == _best_scores(
            processor, vocabulary, row.text, count
        )
        assert [candidate.rank for candidate in candidates] == list(
            range(1, len({tuple(candidate.ids) for candidate in candidates}) + 1)
        )
        for candidate in candidates:
            assert (
                candidate.score == vocabulary.scores[candidate.ids].sum()
                and processor.decode(candidate.ids) == row.text
            )


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000), "<s> <0x41> <unk>"] * 2
    docs = with_clashing_columns(
        documents(spark, texts, ids=[None] * len(texts)), "segmentations", "ids"
    )
    encoded = segmentation.encode_nbest(docs, vocabulary)
    encoded = encoded.select(col("text").alias("original"), inline("segmentations"))
    rows = segmentation.decode(encoded, vocabulary).toArrow().to_pylist()
    assert all(
        row["round_trips"] and row["text"] == (row["original"] or "") for row in rows
    )
    assert rows[: len(rows) // 2] == rows[len(rows) // 2 :]
    assert [(row["rank"], row["score"], row["ids"]) for row in rows[:2]] == [
        (1, 0.0, [])
    ] * 2


def test_decode_handles_externally_encoded_and_invalid_ids(
    spark, vocabulary, processor
):
    hello_ids = processor.encode("Hello,\n wörld 😀")
    ids = [
        [1, *hello_ids, 2],
        [None, -1, 10**6, *hello_ids],
        [processor.piece_to_id("<0xC3>")],
        [],
        None,
    ]
    decoded = segmentation.decode(
        table(spark, ids=(ids, pa.list_(pa.int32()))), vocabulary
    ).collect()
    assert [row.text for row in decoded] == ["Hello,\n wörld 😀"] * 2 + ["�", "", ""]


def test_empty_input(spark, vocabulary):
    assert segmentation.encode_nbest(documents(spark, []), vocabulary).collect() == []


def test_best_segmentation_scores_at_least_as_high_as_greedy_bpe(
    spark, small_dir, vocabulary, processor
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(small_dir, "documents")
    }
    rows = queries.best_segmentations(spark, small_dir).toArrow().to_pylist()
    assert all(processor.decode(row["ids"]) == texts[row["doc_id"]] for row in rows)
    best_scores = {row["doc_id"]: row["score"] for row in rows if row["rank"] == 1}
    assert all(
        best_scores[doc_id] >= vocabulary.scores[processor.encode(text)].sum()
        for doc_id, text in texts.items()
    )
