from collections import Counter

import pyarrow as pa
import pytest

from airlens.llm import line_quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    generate_prose,
    read_parquet_rows,
    table,
    with_clashing_columns,
    words_of,
)

COPYRIGHT_NOTICE = "All rights reserved."


def _generate_menu_line(seed, n_words):
    return " | ".join(generate_words(seed, n_words))


def _base_counts(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


@pytest.fixture(scope="module")
def model(spark):
    good_texts = [
        generate_prose(seed, 120)
        + f"\n{COPYRIGHT_NOTICE}" * (seed % 3 == 0)
        + "\n"
        + generate_prose(-seed, 3)
        for seed in range(150)
    ]
    bad_texts = [
        "\n".join(_generate_menu_line(seed + line, 12) for line in range(4))
        for seed in range(1000, 1200, 5)
    ]
    labels = table(
        spark,
        doc_id=(range(190), pa.int64()),
        quality=([1] * 150 + [0] * 40, pa.int32()),
    )
    return line_quality.fit_line_model(
        with_clashing_columns(documents(spark, good_texts + bad_texts), "quality"),
        labels,
    )


def test_counts_match_reference_on_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(2, 200_000),
    ]
    docs = with_clashing_columns(
        documents(spark, texts, ids=[None, 5] * 12 + [7]), "kept", "N_WORDS"
    )
    rows = line_quality.evaluate_document_quality(docs, model).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        expected = _base_counts(row.text)
        assert {name: row[name] for name in expected} == expected
        assert (
            row.kept == (not expected["base_failed"])
            and row["a.b"] == row["_result"] == "theirs"
        )


def test_classifies_lines_and_keeps_documents_by_content_ratio(spark, model):
    body = generate_prose(7000, 60)
    mostly_content = "\n".join(
        [_generate_menu_line(1, 8), body, COPYRIGHT_NOTICE, _generate_menu_line(2, 8)]
    )
    mostly_menus = "\n".join(
        [_generate_menu_line(3, 60), body, _generate_menu_line(4, 60)]
    )
    evaluated_df = line_quality.evaluate_document_quality(
        documents(spark, [mostly_content, mostly_menus]), model
    )
    content_row, menu_row = evaluated_df.withColumn(
        "content", line_quality.content_text()
    ).collect()
    assert content_row.line_is_content == [False, True, True, False, False]
    assert content_row.content == menu_row.content == body
    assert content_row.kept and not menu_row.kept and not menu_row.base_failed


def test_filter_returns_passing_rows_unchanged(spark, model):
    docs = with_clashing_columns(
        documents(spark, [generate_prose(1, 80), _generate_menu_line(1, 80), None]),
        "kept",
        "n_words",
    )
    assert line_quality.filter_by_quality(docs, model).collect() == docs.collect()[:1]


def test_only_base_rules_apply_without_labels(spark):
    empty_labels = table(spark, doc_id=([], pa.int64()), quality=([], pa.int32()))
    empty_model = line_quality.fit_line_model(documents(spark, []), empty_labels)
    evaluated_df = line_quality.evaluate_document_quality(
        documents(spark, [_generate_menu_line(1, 80), "short"]), empty_model
    )
    assert [row.kept for row in evaluated_df.collect()] == [True, False]
    assert (
        line_quality.evaluate_document_quality(
            documents(spark, []), empty_model
        ).collect()
        == []
    )


def test_query_keeps_only_high_quality_documents(spark, small_dir):
    results = collect_by_doc_id(queries.line_quality_verdicts(spark, small_dir))
    for doc in read_parquet_rows(small_dir, "documents"):
        assert _base_counts(doc["text"]).items() <= results[doc["doc_id"]].items()
    for label in read_parquet_rows(small_dir, "labels"):
        result = results[label["doc_id"]]
        assert result["kept"] == (label["quality"] == 1 and not result["base_failed"])
