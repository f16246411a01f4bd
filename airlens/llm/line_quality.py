"""Filter documents by content share, using a conditional random field to label each line as content or boilerplate.

The model is small and fixed in size, and each document is evaluated independently, in a single pass with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, split, struct, when, zip_with

from airlens.llm.arrays import list_sums, to_list_array, window_hashes
from airlens.llm.chain_crf import ChainCrf, Features, fit_chain_crf
from airlens.llm.frames import (
    with_arrow_columns,
    sample_labelled_documents,
    text_column,
)
from airlens.llm.structure import (
    NUM_INDICATORS,
    LineStats,
    compute_indicators,
    measure_lines,
)
from airlens.llm.texts import TextBatch, to_utf8_bytes

CONTENT, BOILERPLATE = 0, 1

# Lines of up to this many words also use their hash as a feature, so the model can memorise headers and notices.
_TEMPLATE_WORDS = 20
_TEMPLATE_BUCKETS = 1 << 17
_TEMPLATE_DOCUMENTS = 4
_PAGES_PER_BATCH = 32

Page = tuple[bytes, np.ndarray]


def _measure_texts(texts: Sequence[bytes]) -> LineStats:
    batch = TextBatch(texts)
    return measure_lines(batch, batch.word_hashes())


def _extract_features(line_stats: LineStats) -> Features:
    num_lines = len(line_stats.hashes)
    bias = np.ones(num_lines, bool)
    is_first = np.zeros(num_lines, bool)
    is_last = np.zeros(num_lines, bool)
    is_first[line_stats.bounds[:-1]] = is_last[line_stats.bounds[1:] - 1] = True
    item_indices, feature_ids = np.nonzero(
        np.column_stack(
            [bias, is_first, is_last, compute_indicators(line_stats.counts)]
        )
    )
    short_lines = np.flatnonzero(line_stats.counts["words"] <= _TEMPLATE_WORDS)
    buckets = (line_stats.hashes[short_lines] % _TEMPLATE_BUCKETS).astype(np.int64)
    return Features(
        num_lines,
        np.concatenate([short_lines, item_indices]),
        np.concatenate([buckets, _TEMPLATE_BUCKETS + feature_ids]),
    )


def fit_on_pages(pages: Sequence[Page], steps: int = 500) -> ChainCrf:
    """Fit the line model on texts with line-level labels."""
    batches = []
    for start in range(0, len(pages), _PAGES_PER_BATCH):
        texts, labels = zip(*pages[start : start + _PAGES_PER_BATCH])
        line_stats = _measure_texts(texts)
        batches.append(
            (_extract_features(line_stats), np.concatenate(labels), line_stats.bounds)
        )
    return fit_chain_crf(batches, _TEMPLATE_BUCKETS + 3 + NUM_INDICATORS, 2, steps)


def _find_template_lines(texts: Sequence[bytes]) -> set[bytes]:
    """Find short lines that recur in unrelated texts. Near-duplicates usually share a trigram MinHash and count once."""
    occurrences = []
    for text in texts:
        min_hash = int(
            window_hashes(TextBatch([text]).word_hashes(), 3).min(initial=1 << 63)
        )
        occurrences += [
            (line, min_hash)
            for line in set(text.split(b"\n"))
            if 0 < len(line.split()) <= _TEMPLATE_WORDS
        ]
    counts = (
        pd.DataFrame(occurrences, columns=["line", "family"])
        .groupby("line")["family"]
        .agg(["nunique", "size"])
    )
    return set(
        counts.index[
            (counts["nunique"] >= _TEMPLATE_DOCUMENTS)
            & (2 * counts["nunique"] > counts["size"])
        ]
    )


def _generate_weak_labels(
    texts: Sequence[bytes], is_good: Sequence[bool]
) -> list[Page]:
    """Derive line labels from document labels: bad documents and template lines are boilerplate, the rest is content.

    Augments the data by inserting a few lines from bad documents into good ones, so the model sees label transitions.
    """
    templates = _find_template_lines(texts)
    pages = [
        [
            (line, CONTENT if good and line not in templates else BOILERPLATE)
            for line in text.split(b"\n")
        ]
        for text, good in zip(texts, is_good)
    ]
    good_pages = [page for page, good in zip(pages, is_good) if good]
    bad_pages = [page for page, good in zip(pages, is_good) if not good]
    rng = np.random.default_rng(0)
    for good_page, bad_page in zip(good_pages, bad_pages):
        insert_at = rng.integers(len(good_page) + 1)
        start = rng.integers(len(bad_page))
        pages.append(
            good_page[:insert_at] + bad_page[start : start + 3] + good_page[insert_at:]
        )
    shuffled = (zip(*pages[index]) for index in rng.permutation(len(pages)))
    return [(b"\n".join(lines), np.array(labels)) for lines, labels in shuffled]


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 16 << 20,
) -> ChainCrf:
    """Fit the line model from document-level ``labels`` (``doc_id``, ``quality``).

    The training sample is limited by ``max_documents`` and ``max_bytes``. If it has no good documents, the model labels
    every line as content.
    """
    sample = sample_labelled_documents(
        docs.select("doc_id", text_column()), labels, max_documents, max_bytes
    )
    is_good = sample["quality"].to_numpy() == 1
    return fit_on_pages(
        _generate_weak_labels(to_utf8_bytes(sample["text"]), is_good)
        if is_good.any()
        else []
    )


def evaluate_document_quality(
    docs: DataFrame,
    model: ChainCrf,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics, line labels and the ``kept`` flag.

    ``base_failed`` flags texts with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of their
    words in repeated trigrams. ``line_is_content`` holds the Viterbi line labels, and ``content_share`` is the fraction
    of word characters in content lines. A document is kept if it passes the base rules and reaches
    ``min_content_share``.

    A null or blank text has zero counts and content share, and fails. Results depend only on each row's full text, so
    duplicate rows get identical results and other columns may be null. Label ties resolve to content.
    """

    def label_lines(batch: pa.RecordBatch) -> dict:
        line_stats = _measure_texts(to_utf8_bytes(batch["text"]))
        is_content = (
            model.viterbi(
                model.emissions(_extract_features(line_stats)), line_stats.bounds
            )
            == CONTENT
        )
        totals = line_stats.text_counts()
        content_chars = list_sums(
            line_stats.counts["characters"] * is_content, line_stats.bounds
        )
        return {
            "n_words": totals["words"],
            "word_chars": totals["characters"],
            "n_symbols": totals["symbols"],
            "n_dup_lines": totals["duplicate_lines"],
            "n_repeat_words": totals["repeat_words"],
            "line_is_content": to_list_array(is_content, line_stats.bounds),
            "content_share": content_chars / np.maximum(totals["characters"], 1),
        }

    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "line_is_content array<boolean>, content_share double"
    )
    word_count = col("n_words")
    return (
        with_arrow_columns(
            docs, [text_column()], label_lines, schema, batch_bytes=1 << 20
        )
        .withColumn(
            "base_failed",
            (word_count < min_words)
            | (100 * col("n_repeat_words") > max_repeat_percent * word_count),
        )
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )


def content_text() -> Column:
    """Return the text column with boilerplate lines removed. Requires the output of ``evaluate_document_quality``."""
    lines = split("text", "\n")
    return array_join(
        zip_with(
            lines, "line_is_content", lambda line, is_content: when(is_content, line)
        ),
        "\n",
    )


def filter_by_quality(docs: DataFrame, model: ChainCrf, **thresholds) -> DataFrame:
    """Return the input rows, unchanged, that pass ``evaluate_document_quality`` with the given thresholds."""
    evaluated_df = evaluate_document_quality(
        docs.select(struct("*").alias("row"), "text"), model, **thresholds
    )
    return evaluated_df.where("kept").select("row.*")
