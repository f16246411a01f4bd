"""Structural statistics of lines and texts, and the indicator features that the quality models derive from them."""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd

from airlens.llm.arrays import (
    span_coverage_mask,
    list_sums,
    mix64,
    parent_indices,
    window_hashes,
)
from airlens.llm.texts import TextBatch

REPEAT_WINDOW = 3

# The bytes in each character class. Any other character in a word is "other", and is counted by its first byte.
_KINDS = {
    "other": b"",
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "exclamations": b"!?",
    "punctuation": b".,;:",
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}
_KIND_OF_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(_KINDS.values()):
    _KIND_OF_BYTE[list(_members)] = _number

_SHARE_THRESHOLDS = (0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8)
# Each feature indicates whether a ratio of two counts exceeds one of these thresholds.
_RATIO_THRESHOLDS = {
    ("words", "lines"): (0, 1, 2, 4, 8, 16, 32, 64),
    ("characters", "words"): (2, 3, 4, 7, 9, 12, 20),
    ("upper", "characters"): _SHARE_THRESHOLDS,
    ("digits", "characters"): _SHARE_THRESHOLDS,
    ("symbols", "characters"): _SHARE_THRESHOLDS,
    ("symbols", "words"): _SHARE_THRESHOLDS,
    ("exclamations", "words"): _SHARE_THRESHOLDS,
    ("punctuation", "words"): _SHARE_THRESHOLDS,
    ("repeat_words", "words"): _SHARE_THRESHOLDS,
    ("echo_words", "words"): _SHARE_THRESHOLDS,
    ("sentence_lines", "lines"): (0.25, 0.75),
    ("duplicate_lines", "lines"): (0.25, 0.75),
}
NUM_INDICATORS = sum(map(len, _RATIO_THRESHOLDS.values()))


@dataclass(frozen=True)
class LineStats:
    """Per-line statistics for a batch of texts. Text ``t`` starts at line ``bounds[t]`` and has at least one line."""

    bounds: np.ndarray
    hashes: np.ndarray
    counts: dict[str, np.ndarray]

    def text_counts(self) -> dict[str, np.ndarray]:
        return {
            name: list_sums(values, self.bounds) for name, values in self.counts.items()
        }


def _in_repeated_window(texts: TextBatch, word_hashes: np.ndarray) -> np.ndarray:
    starts, text_ids = texts.windows(REPEAT_WINDOW)
    starts = starts[
        pd.Index(
            window_hashes(word_hashes, REPEAT_WINDOW)[starts] + mix64(text_ids)
        ).duplicated(keep=False)
    ]
    return span_coverage_mask(starts, starts + REPEAT_WINDOW, len(word_hashes))


def _equals_previous_word(texts: TextBatch, word_hashes: np.ndarray) -> np.ndarray:
    starts, _ = texts.windows(2)
    is_repeat = np.zeros(len(word_hashes), bool)
    is_repeat[starts + 1] = word_hashes[starts] == word_hashes[starts + 1]
    return is_repeat


def measure_lines(texts: TextBatch, word_hashes: np.ndarray) -> LineStats:
    """Split texts on line feeds and count the words, character classes and repetitions in each line.

    ``repeat_words`` counts words in a trigram that occurs more than once in the text. A duplicate line contains at
    least one word and equals an earlier line of the same text.
    """
    byte_bounds = np.concatenate([[0], np.flatnonzero(texts.data == 0x0A) + 1])
    word_bounds = np.searchsorted(texts.starts, byte_bounds)
    bounds = np.searchsorted(byte_bounds, texts.bounds)
    hashes = texts.span_hashes(byte_bounds[:-1], byte_bounds[1:] - 1)

    char_classes = _KIND_OF_BYTE[texts.data]
    counts = {
        name: list_sums(char_classes == code, byte_bounds, np.int64)
        for code, name in enumerate(_KINDS)
        if code
    }
    counts["characters"] = np.diff(byte_bounds) - counts.pop("uncounted")
    counts["lines"] = np.ones(len(hashes), np.int64)
    counts["words"] = np.diff(word_bounds)
    counts["repeat_words"] = list_sums(
        _in_repeated_window(texts, word_hashes), word_bounds, np.int64
    )
    counts["echo_words"] = list_sums(
        _equals_previous_word(texts, word_hashes), word_bounds, np.int64
    )

    has_words = counts["words"] > 0
    counts["duplicate_lines"] = (
        pd.Index(hashes + mix64(parent_indices(bounds))).duplicated() & has_words
    ).astype(np.int64)
    counts["sentence_lines"] = np.zeros(len(hashes), np.int64)
    counts["sentence_lines"][has_words] = texts.data[
        texts.ends[word_bounds[1:][has_words] - 1] - 1
    ] == ord(".")
    return LineStats(bounds, hashes, counts)


def compute_indicators(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of ``NUM_INDICATORS`` boolean features for each line or text in ``counts``."""
    return np.hstack(
        [
            (counts[numerator] / np.maximum(counts[denominator], 1))[:, None]
            > thresholds
            for (numerator, denominator), thresholds in _RATIO_THRESHOLDS.items()
        ]
    )
