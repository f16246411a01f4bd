"""Word-level language identification for code-switched text, using a conditional random field (CRF).

Word features are hashed prefixes, suffixes and character n-grams, plus lexicon membership. Learned transitions resolve
ambiguous words from their neighbours. Labelling runs in a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
)

from airlens.llm.arrays import (
    sizes_to_bounds,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    to_list_array,
    window_hashes,
)
from airlens.llm.chain_crf import ChainCrf, Features, fit_chain_crf
from airlens.llm.frames import with_arrow_columns, deterministic_rand, text_column
from airlens.llm.texts import WORD_PATTERN, TextBatch, to_utf8_bytes
from airlens.operators.ordering import top_per_key

UNDETERMINED = "und"

_BUCKETS = 1 << 17
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
_MIN_DOCUMENTS = 50
_PASSAGE_WORDS = 16
_PASSAGE_CHARS = 256
_WORDS_PER_BATCH = 1024


@dataclass(frozen=True)
class _Spellings:
    """The lowercase letters of distinct words, stored as code points."""

    letters: np.ndarray
    bounds: np.ndarray

    def select(self, word_ids: np.ndarray) -> "_Spellings":
        sizes = np.diff(self.bounds)[word_ids]
        return _Spellings(
            self.letters[concat_ranges(self.bounds[word_ids], sizes)],
            sizes_to_bounds(sizes),
        )

    def hashes(self) -> np.ndarray:
        return list_sums(
            mix64((concat_ranges(0, np.diff(self.bounds)) << 21) + self.letters),
            self.bounds,
        )


def _extract_spellings(texts: TextBatch) -> tuple[_Spellings, np.ndarray, np.ndarray]:
    """Return the spellings of distinct words, plus the position and spelling index of each word containing a letter."""
    word_ids, unique_hashes = pd.factorize(texts.word_hashes())
    example_indices = np.empty(len(unique_hashes), np.int64)
    example_indices[word_ids] = np.arange(len(word_ids))
    starts = texts.starts[example_indices]
    sizes = texts.ends[example_indices] - texts.starts[example_indices] + 1
    delimited_bytes = texts.data[concat_ranges(starts, sizes)]
    delimited_bytes[np.cumsum(sizes) - 1] = ord(" ")
    code_points = np.frombuffer(
        delimited_bytes.tobytes().decode(errors="replace").lower().encode("utf-32-le"),
        "<u4",
    )
    is_letter = np.bincount(code_points) > 0
    is_letter[is_letter] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(is_letter)
    ]
    letter_mask = is_letter[code_points]
    bounds = np.concatenate([[0], np.cumsum(letter_mask)[code_points == ord(" ")]])
    positions = np.flatnonzero(np.diff(bounds)[word_ids] > 0)
    return _Spellings(code_points[letter_mask], bounds), positions, word_ids[positions]


def _extract_features(
    spellings: _Spellings, lexicons: Sequence[np.ndarray]
) -> Features:
    starts = spellings.bounds[:-1]
    sizes = np.diff(spellings.bounds)
    letter_hashes, item_indices, feature_ids = mix64(spellings.letters), [], []
    for length in _AFFIX_LENGTHS:
        ngram_hashes = window_hashes(letter_hashes, length)
        word_ids = np.flatnonzero(sizes >= length)
        counts = sizes[word_ids] - length + 1
        # Prefixes, suffixes and inner n-grams take their buckets from different bits of the hash.
        item_indices += [word_ids, word_ids]
        feature_ids += [
            ngram_hashes[starts[word_ids]] >> 20,
            ngram_hashes[starts[word_ids] + counts - 1] >> 40,
        ]
        if length in _NGRAM_LENGTHS:
            item_indices.append(np.repeat(word_ids, counts))
            feature_ids.append(ngram_hashes[concat_ranges(starts[word_ids], counts)])
    feature_ids = [(hashes & (_BUCKETS - 1)).view(np.int64) for hashes in feature_ids]
    word_hashes = pd.Index(spellings.hashes())
    for language_index, lexicon in enumerate(lexicons):
        item_indices.append(np.flatnonzero(word_hashes.isin(lexicon)))
        feature_ids.append(np.full(len(item_indices[-1]), _BUCKETS + language_index))
    return Features(
        len(sizes), np.concatenate(item_indices), np.concatenate(feature_ids)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with a name, a lexicon of the most frequent word hashes and a CRF label per language."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    crf: ChainCrf


def _sample_passages(
    docs: DataFrame, passages_per_language: int, max_languages: int
) -> pa.Table:
    """Sample up to ``passages_per_language`` short passages per language from anywhere in randomly chosen documents."""
    labelled_df = docs.select(col("lang").cast("string"), text_column())
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    # Sample over distinct texts so that duplicates do not dominate.
    fraction = max(passages_per_language // 4, _MIN_DOCUMENTS) / approx_count_distinct(
        deterministic_rand("text")
    )
    fractions = (
        labelled_df.groupBy("lang")
        .agg(fraction.alias("limit"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(fractions) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values; raise max_languages if they are all languages"
        )
    joined_df = labelled_df.join(
        broadcast(docs.sparkSession.createDataFrame(fractions)), "lang"
    )
    passage_pattern = rf"(?:{WORD_PATTERN}\s*){{1,{_PASSAGE_WORDS}}}"
    passages_df = (
        joined_df.where(deterministic_rand("text") <= col("limit"))
        .select(
            "lang",
            explode(regexp_extract_all("text", lit(passage_pattern), 0)).alias("text"),
        )
        .select(
            "lang",
            explode(
                regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
            ).alias("text"),
        )
        .where(col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("lot", deterministic_rand("text", "lang"))
    )
    sample_df = top_per_key(
        passages_df, ["lang"], ["lot", "text"], passages_per_language, "place"
    )
    return sample_df.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def fit_language_model(
    docs: DataFrame,
    passages_per_language: int = 3000,
    max_languages: int = 256,
    lexicon_size: int = 500,
    steps: int = 500,
) -> LanguageModel:
    """Fit on ``text`` and non-null ``lang``, using at most ``passages_per_language`` passages of up to 16 words each.

    Passages in different languages are shuffled and concatenated to produce code-switched sequences with word-level
    labels. Raises ``ValueError`` if there are more than ``max_languages`` labels. With no training data, the model
    predicts ``und`` for every text.
    """
    sample = _sample_passages(docs, passages_per_language, max_languages)
    sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
    names, passage_labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    languages = tuple(names) or (UNDETERMINED,)
    texts = TextBatch(to_utf8_bytes(sample["text"]))
    spellings, positions, word_ids = _extract_spellings(texts)
    labels = passage_labels[parent_indices(texts.word_bounds)[positions]]

    hashes = spellings.hashes()[word_ids]
    lexicons = []
    for label in range(len(languages)):
        unique_hashes, counts = np.unique(hashes[labels == label], return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:lexicon_size]
        lexicons.append(unique_hashes[top_indices[counts[top_indices] > 1]])

    batches = []
    for start in range(0, len(word_ids), _WORDS_PER_BATCH):
        batch_slice = slice(start, start + _WORDS_PER_BATCH)
        features = _extract_features(spellings.select(word_ids[batch_slice]), lexicons)
        bounds = np.append(
            np.arange(0, features.size, 4 * _PASSAGE_WORDS), features.size
        )
        batches.append((features, labels[batch_slice], bounds))
    crf = fit_chain_crf(batches, _BUCKETS + len(languages), len(languages), steps)
    return LanguageModel(languages, tuple(lexicons), crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score``, and the text's single-language ``segments``.

    Forward-backward computes language probabilities for each word that contains a letter. ``lang_pred`` is the language
    with the highest expected fraction of those words, and ``score`` is that fraction. A segment spans words ``start``
    (inclusive) to ``end`` (exclusive), indexed from 0 over all words. Ties go to the language that sorts first.

    A null text, or one without letters, gets ``und``, score 0 and no segments. Results depend only on the full text, so
    duplicate rows get identical results and other columns may be null.
    """

    def label_words(batch: pa.RecordBatch) -> dict:
        texts = TextBatch(to_utf8_bytes(batch["text"]))
        spellings, positions, word_ids = _extract_spellings(texts)
        bounds = np.searchsorted(positions, texts.word_bounds)
        emissions = model.crf.emissions(_extract_features(spellings, model.lexicons))[
            word_ids
        ]
        marginals = model.crf.forward_backward(emissions, bounds)[1]
        expected_counts = np.column_stack(
            [list_sums(column, bounds) for column in marginals.T]
        )
        word_counts = np.diff(bounds)
        names = np.array(model.languages, object)
        predictions = np.where(
            word_counts > 0, names[expected_counts.argmax(axis=1)], UNDETERMINED
        )
        scores = np.minimum(
            expected_counts.max(axis=1) / np.maximum(word_counts, 1), 1.0
        )

        labels = marginals.argmax(axis=1)
        doc_indices = parent_indices(bounds)
        is_segment_start = run_start_mask(labels) | run_start_mask(doc_indices)
        first_indices = np.flatnonzero(is_segment_start)
        last_indices = np.flatnonzero(np.roll(is_segment_start, -1))
        doc_offsets = texts.word_bounds[doc_indices[first_indices]]
        segments = {
            "start": positions[first_indices] - doc_offsets,
            "end": positions[last_indices] + 1 - doc_offsets,
            "lang": pa.array(names[labels[first_indices]], pa.string()),
        }
        return {
            "lang_pred": predictions,
            "score": np.where(predictions == UNDETERMINED, 0.0, scores),
            "segments": to_list_array(segments, np.searchsorted(first_indices, bounds)),
        }

    schema = "lang_pred string, score double, segments array<struct<start: int, end: int, lang: string>>"
    # Forward-backward stores several values per word and language, so more languages need smaller batches.
    batch_bytes = (8 << 20) // max(len(model.languages), 4)
    return with_arrow_columns(docs, [text_column()], label_words, schema, batch_bytes)
