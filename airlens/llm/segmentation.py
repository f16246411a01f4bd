"""SentencePiece n-best encoding and decoding of whole texts.

Pieces never extend from a word into the following space, so a text's lattice is the concatenation of its word lattices,
which are built once per distinct word in a batch. Forward Viterbi finds each word's best path and its score margin over
the second best. A text's n best segmentations differ from the best only in the n - 1 words with the smallest margins,
so backward A* searches just those words. Encoding and decoding each take a single pass with no shuffle.
"""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from airlens.llm.arrays import (
    sizes_to_bounds,
    from_list_array,
    join_binaries,
    parent_indices,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from airlens.llm.frames import with_arrow_columns, text_column
from airlens.llm.lattice import Lattice, Vocabulary, viterbi
from airlens.llm.texts import distinct_chunks, to_utf8_bytes

_SPACE_MARK = "▁"
# Scores are rounded to multiples of this step so that sums are exact and floating-point error cannot break ties.
_SCORE_STEP = 2.0**-16


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return rounded log probabilities. Unigram models store these; BPE's negated ranks are converted using Zipf's law."""
    if np.array_equal(scores, np.round(scores)):
        weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(weights / weights.sum())
    return np.round(scores / _SCORE_STEP) * _SCORE_STEP


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a SentencePiece model, which must use byte fallback and split on spaces."""
    model = SentencePieceProcessor(model_file=model_path)
    all_ids = range(model.get_piece_size())
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    piece_texts = {
        piece_id: model.id_to_piece(piece_id)
        for piece_id in all_ids
        if not any(check(piece_id) for check in special_checks)
    }
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    spans_words = any(
        _SPACE_MARK in text.lstrip(_SPACE_MARK) for text in piece_texts.values()
    )
    if spans_words or not all(model.is_byte(byte_ids.tolist())):
        raise ValueError(
            f"{model_path} lacks byte fallback or has pieces that span words"
        )

    surfaces = {
        piece_id: text.replace(_SPACE_MARK, " ").encode()
        for piece_id, text in piece_texts.items()
    }
    transitions, final_states = {}, []
    for surface in surfaces.values():
        state = 0
        for byte in surface:
            state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
        final_states.append(state)
    piece_by_state = np.full(len(transitions) + 1, -1, np.int32)
    piece_by_state[final_states] = list(piece_texts)

    log_probs = _log_probabilities(
        np.array([model.get_score(piece_id) for piece_id in piece_texts])
    )
    scores = np.full(len(all_ids), log_probs.min())
    scores[list(piece_texts)] = log_probs
    surfaces |= {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
    }
    return Vocabulary(
        pa.array(
            [surfaces.get(piece_id, b"") for piece_id in all_ids], pa.large_binary()
        ),
        scores,
        np.array([len(piece_texts.get(piece_id, "")) == 1 for piece_id in all_ids]),
        byte_ids,
        pd.Index(list(transitions)),
        piece_by_state,
    )


def _segment_texts(
    vocabulary: Vocabulary, texts: list[bytes], n_best: int
) -> tuple[np.ndarray, list[float], pa.ListArray]:
    """Return per-text offsets into the n-best segmentations, and each segmentation's score and token ids."""
    chunks, codes, bounds = distinct_chunks(
        texts, lambda data: (data == ord(" ")) & run_start_mask(data)
    )
    ids, sizes, chunk_scores, margins = viterbi(vocabulary, chunks)
    best_ids = ids[concat_ranges(sizes_to_bounds(sizes)[codes], sizes[codes])]
    id_bounds = sizes_to_bounds(sizes[codes])
    margins, chunk_scores = margins[codes], chunk_scores[codes]
    spans = list(itertools.pairwise(bounds.tolist()))
    candidate_positions = [
        low + np.sort(np.argsort(margins[low:high], kind="stable")[: n_best - 1])
        for low, high in spans
    ]
    candidate_codes = np.unique(codes[np.concatenate(candidate_positions)])
    searcher = Lattice(vocabulary, chunks.take(candidate_codes)).searcher()

    counts, scores, segmentations = [], [], []
    for (low, high), positions in zip(spans, candidate_positions):
        split_points = id_bounds[
            [
                low,
                *(
                    position + step
                    for position in positions.tolist()
                    for step in (0, 1)
                ),
                high,
            ]
        ].tolist()
        fixed_parts = [
            best_ids[start:end]
            for start, end in zip(split_points[0::2], split_points[1::2])
        ]
        best_score = chunk_scores[low:high].sum()
        hypotheses = list(
            searcher.best_paths(
                candidate_codes.searchsorted(codes[positions]).tolist(), n_best
            )
        )
        for loss, paths in hypotheses:
            parts = [
                part
                for path, suffix in zip(paths, fixed_parts[1:])
                for part in (np.array(path, np.int32), suffix)
            ]
            segmentations.append(np.concatenate([fixed_parts[0], *parts]))
            scores.append(best_score - loss)
        counts.append(len(hypotheses))
    return (
        sizes_to_bounds(counts),
        scores,
        to_list_array(
            np.concatenate(segmentations),
            sizes_to_bounds(list(map(len, segmentations))),
        ),
    )


def _decode_segmentations(
    vocabulary: Vocabulary, segmentations: pa.ListArray
) -> pa.LargeBinaryArray:
    ids, bounds = from_list_array(segmentations)
    return join_binaries(vocabulary.surfaces, ids, bounds)


def encode_nbest(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Add ``segmentations``: up to ``n_best`` structs of 1-based ``rank``, ``score``, ``ids`` and ``round_trips``, best first.

    The score is the sum of the pieces' natural log probabilities, and ``round_trips`` is true if the ids decode to the
    input. As in SentencePiece, a space is prepended; nothing else is normalised, and out-of-vocabulary characters fall
    back to bytes. Tie-breaking depends only on the text. Null or empty text yields one segmentation with no ids. Texts
    are never truncated, duplicate rows are encoded identically, and other columns may be null.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        texts = [text and b" " + text for text in to_utf8_bytes(batch["text"])]
        bounds, scores, ids = _segment_texts(vocabulary, texts, n_best)
        round_trips = pc.equal(
            _decode_segmentations(vocabulary, ids),
            pa.array(texts, pa.large_binary()).take(parent_indices(bounds)),
        )
        ranks = concat_ranges(1, np.diff(bounds)).astype(np.int32)
        fields = {
            "rank": ranks,
            "score": pa.array(scores),
            "ids": ids,
            "round_trips": round_trips,
        }
        return {"segmentations": to_list_array(fields, bounds)}

    schema = "segmentations array<struct<rank: int, score: double, ids: array<int>, round_trips: boolean>>"
    return with_arrow_columns(
        docs,
        [text_column()],
        encode_batch,
        schema,
        batch_bytes=(8 << 20) // max(n_best, 4),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column.

    A null array decodes to an empty string. Control pieces, null elements and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        texts = to_utf8_bytes(_decode_segmentations(vocabulary, batch["ids"]))
        return {
            "text": [text.removeprefix(b" ").decode(errors="replace") for text in texts]
        }

    valid_ids = F.filter(
        "ids", lambda piece_id: piece_id.between(0, len(vocabulary.scores) - 1)
    )
    return with_arrow_columns(
        df, [valid_ids.alias("ids")], decode_batch, "text string", batch_bytes=1 << 20
    )
