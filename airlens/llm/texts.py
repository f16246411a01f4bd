"""Vectorised text batches: words are stored as offsets into one byte array, so no Python code runs per word."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from airlens.llm.arrays import (
    sizes_to_bounds,
    list_sums,
    mix64,
    concat_ranges,
    to_binary_array,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Return each text as bytes, with nulls converted to empty bytes."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class TextBatch:
    """Texts concatenated into one buffer, each followed by a newline.

    Word ``i`` is ``raw[starts[i]:ends[i]]``. Text ``t`` begins at byte ``bounds[t]`` and at word ``word_bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        # Pad with trailing spaces so that an 8-byte read is safe at any offset.
        self.raw = b"\n".join([*texts, b" " * 8])
        self.bounds = sizes_to_bounds([len(text) + 1 for text in texts])
        self.data = np.frombuffer(self.raw, np.uint8)[: self.bounds[-1]]
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        transitions = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = transitions[0::2]
        self.ends = transitions[1::2]
        self.word_bounds = np.searchsorted(self.starts, self.bounds)
        self.word_counts = np.diff(self.word_bounds)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) >> 3
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = uint64_view[np.repeat(starts[long_spans], tail_counts) + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths[long_spans], tail_counts) - offsets, 8)
        ]
        hashes[long_spans] += list_sums(
            mix64(tail_blocks ^ mix64(offsets)), sizes_to_bounds(tail_counts)
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every sliding window of ``width`` words within a text."""
        counts = np.maximum(self.word_counts - width + 1, 0)
        return concat_ranges(self.word_bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def distinct_chunks(
    texts: Sequence[bytes], boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """Split texts before each byte that ``boundary_fn`` marks, and dictionary-encode the chunks.

    Returns the distinct chunks, the chunk codes and each text's bounds in the codes. ``join_binaries`` reverses this.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_bounds = sizes_to_bounds([len(text) for text in texts])
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[text_bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(chunk_bounds, text_bounds),
    )
