"""Document tokenisation with a byte-level BPE vocabulary from the ``tokenizers`` library.

Such a tokenizer never merges a word with the whitespace after it. Texts are therefore split at those boundaries, and
each worker tokenises a distinct chunk once and caches the result, which gives the same ids several times faster.
"""

import itertools
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from airlens.llm.arrays import sizes_to_bounds, join_binaries, to_binary_array
from airlens.llm.frames import with_arrow_columns, text_column
from airlens.llm.texts import distinct_chunks, to_utf8_bytes

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 24
_CHUNKS_PER_CALL = 256

# Marks the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[
    [
        chr(codepoint).encode()[-2]
        for codepoint in range(0x80, 0x3001)
        if chr(codepoint).isspace()
    ]
] = True


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """Load and validate a tokenizer, and return it with the byte length of each token, indexed by id."""
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_words = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    spans_words = any(
        " " in token.content or token.lstrip or token.rstrip for token in added_tokens
    )
    if (
        not splits_words
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
        or spans_words
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_sizes = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_sizes[token_id] = len(token.content.encode())
    return tokenizer, token_sizes


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    last_byte = data[1:-1]
    second_last_byte = data[:-2]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[2:] = ((data[2:] == 0x20) | (data[2:] == 0x0A)) & (last_byte > 0x20)
    multibyte_indices = np.flatnonzero(is_boundary[2:] & (last_byte >= 0x80))
    is_boundary[multibyte_indices + 2] = ~_MAY_BE_SPACE[
        second_last_byte[multibyte_indices]
    ]
    return is_boundary


def _encode_chunks(
    tokenizer: Tokenizer, token_sizes: np.ndarray, chunks: Sequence[bytes]
) -> list[bytes]:
    """Concatenate chunks at valid boundaries, tokenise them, and split the ids per chunk using token byte lengths."""
    chunks = [
        chunk if chunk.isascii() else chunk.decode(errors="replace").encode()
        for chunk in chunks
    ]
    joined = b"".join(chunks)
    bounds = sizes_to_bounds(list(map(len, chunks)))
    joins_previous = np.append(
        _find_chunk_boundaries(np.frombuffer(joined, np.uint8))[bounds[:-1]], False
    )
    joins_previous[::_CHUNKS_PER_CALL] = False
    strings = (
        joined[start:end].decode()
        for start, end in itertools.pairwise(bounds[~joins_previous].tolist())
    )
    encodings = (
        tokenizer.encode_batch_fast([string], add_special_tokens=False)[0]
        for string in strings
    )
    ids = np.fromiter(
        itertools.chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )
    return to_utf8_bytes(
        to_binary_array(
            ids.tobytes(),
            ID_TYPE.itemsize
            * np.searchsorted(sizes_to_bounds(token_sizes[ids]), bounds),
        )
    )


def encode_texts(
    tokenizer: Tokenizer,
    token_sizes: np.ndarray,
    cache: dict,
    texts: Sequence[bytes],
    eos_id: int,
) -> pa.LargeBinaryArray:
    """Return each text's token ids plus ``eos_id`` as bytes. ``cache`` keeps a bounded set of chunks across calls."""
    dictionary, codes, bounds = distinct_chunks(texts, _find_chunk_boundaries)
    chunks = to_utf8_bytes(dictionary)
    encoded = list(map(cache.get, chunks))
    cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
    for index, ids in zip(
        cache_misses,
        _encode_chunks(
            tokenizer, token_sizes, [chunks[index] for index in cache_misses]
        ),
    ):
        encoded[index] = ids
        chunk = chunks[index]
        if len(cache) < _MAX_CACHED_CHUNKS and len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            cache[chunk] = ids
    parts = pa.array([*encoded, np.array(eos_id, ID_TYPE).tobytes()], pa.large_binary())
    return join_binaries(
        parts,
        np.insert(codes, bounds[1:], len(encoded)),
        bounds + np.arange(len(bounds)),
    )


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Add ``ids`` (the token ids followed by ``eos_id``, as little-endian uint32) and their count, ``doc_tokens``.

    The tokenizer file is read on the driver. A null or empty text yields only ``eos_id``.
    """
    # Workers keep broadcast values between tasks, so the chunk cache is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (*load_tokenizer(tokenizer_path), {})
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = encode_texts(*broadcast_state.value, to_utf8_bytes(batch["text"]), eos_id)
        return {
            "ids": ids,
            "doc_tokens": pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize,
        }

    return with_arrow_columns(
        docs, [text_column()], encode_batch, "ids binary, doc_tokens bigint"
    )
