import zlib

import pyarrow as pa
import pytest

from airlens.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
)

# Three synthetic languages that share the syllable "a".
SYLLABLES = {
    "aa": ("ta", "ren", "mil", "a", "ku"),
    "bb": ("schö", "ung", "pf", "a", "keit"),
    "cc": ("жи", "да", "a", "ло"),
}


def _generate_text(lang, seed, n_words):
    return generate_prose(seed, n_words, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 60 + ["bb"] * 20 + ["cc"] * 8
    texts = [_generate_text(lang, seed, 100) for seed, lang in enumerate(langs)] + [
        None,
        "123",
        _generate_text("bb", 0, 500),
    ]
    docs = documents(spark, texts, lang=([*langs, "dd", "dd", None], pa.string()))
    return language.fit_language_model(with_clashing_columns(docs, "limit", "place"))


def test_fit_ignores_null_labels_and_texts_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")
    assert (model.crf.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_detects_language_switches_and_resolves_ambiguous_words_from_context(
    spark, model
):
    text = "tamil ren a kuta renku 42 schöung a pfkeit ungschö keitpf pfung schö ungkeit жида лода a дажи"
    (row,) = language.identify_languages(documents(spark, [text]), model).collect()
    assert [tuple(segment) for segment in row.segments] == [
        (0, 5, "aa"),
        (6, 14, "bb"),
        (14, 18, "cc"),
    ]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(8 / 17, abs=0.03))


def test_prediction_uses_full_text(spark, model):
    text = _generate_text("aa", 1, 10_000) + "\n" + _generate_text("cc", 2, 30_000)
    (row,) = language.identify_languages(documents(spark, [text]), model).collect()
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.75, abs=0.02))


def test_handles_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None] * 22), "score", "lang_pred"
    )
    rows = language.identify_languages(docs, model).collect()
    for row, duplicate in zip(rows, rows[11:]):
        assert (row.lang_pred, row.score) == (
            duplicate.lang_pred,
            pytest.approx(duplicate.score),
        )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0.0, [])


def test_handles_empty_input_and_rejects_too_many_languages(spark):
    empty_model = language.fit_language_model(
        documents(spark, [], lang=([], pa.string()))
    )
    rows = language.identify_languages(
        documents(spark, ["some words", None]), empty_model
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * 2
    assert (
        language.identify_languages(documents(spark, []), empty_model).collect() == []
    )
    with pytest.raises(ValueError, match="max_languages"):
        language.fit_language_model(
            documents(spark, "abc", lang=(list("abc"), pa.string())), max_languages=2
        )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_doc_id(queries.document_languages(spark, medium_dir))
    docs = read_parquet_rows(medium_dir, "documents")
    held_out = [doc for doc in docs if predictions[doc["doc_id"]]["held_out"]]
    assert held_out == [
        doc for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0
    ]
    assert sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    ) >= 0.98 * len(held_out)
