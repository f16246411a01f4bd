import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airlens.llm import packing, queries, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1f",
    "a",
    "é",
    "ß",
    "語",
    "'s",
    "'",
    "1",
    ".",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.vocabulary_path(queries.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def loaded(vocabulary):
    return tokens.load_tokenizer(vocabulary)


def _ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def assert_gapless(pieces, capacity):
    """Assert that pieces are packed contiguously within capacity, and return the token count of each sequence."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
            "".join
        ),
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, loaded, texts):
    cache = {}
    for _ in range(2):
        encoded = tokens.encode_texts(
            *loaded, cache, [text.encode() for text in texts], 1
        )
        assert encoded.to_pylist() == [
            _ids(tokenizer, text).tobytes() for text in texts
        ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokens.tokenize(
            documents(spark, ["a"]), tokens.vocabulary_path("word_bpe_49k.json"), 1
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_shortest_pack_first_matches_worst_fit_decreasing(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if bin_loads and min(bin_loads) + length <= 16:
            bin_loads[bin_loads.index(min(bin_loads))] += length
        else:
            bin_loads.append(length)
    patterns = packing.shortest_pack_first(Counter(lengths), 16)
    packs = [
        list(pattern.lengths.elements())
        for pattern in patterns
        for _ in range(pattern.count)
    ]
    assert sorted(map(sum, packs)) == sorted(bin_loads) and sorted(
        sum(packs, [])
    ) == sorted(lengths)
    assert len(patterns) <= 2 * len(set(lengths))


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, vocabulary, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 20_000),
        " a" * 63,
        " a" * 127,
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    docs = with_clashing_columns(
        documents(spark, texts, doc_ids), "ids", "length", "offset", "doc_tokens"
    )
    packed_df = packing.pack_documents(docs, vocabulary, 1, capacity=64)
    pieces = packed_df.collect()
    sequence_lengths = assert_gapless(pieces, 64)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 50256, 64).collect()
    }
    for sequence_id, row in sequences.items():
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert row.n_tokens == sequence_lengths[sequence_id]
        assert (
            np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [50256] * padding
        )
    recovered = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        recovered[piece.doc_id] += sequences[piece.sequence_id].ids[4 * piece.offset :][
            : 4 * piece.length
        ]
    assert recovered == {
        doc_id: _ids(tokenizer, text).tobytes() * doc_ids.count(doc_id)
        for doc_id, text in zip(doc_ids, texts)
    }


def test_splits_and_distributes_skewed_length_that_packs_poorly(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "_SECTION_BITS", 2)
    plan = packing.plan_packing(
        tokens.tokenize(documents(spark, [" a" * 1099] * 200), vocabulary, 1)
    )
    pieces = plan.place(plan.pieces().drop("ids"), pieces_per_group=5).collect()
    assert len(assert_gapless(pieces, 2048)) <= 1.02 * 200 * 1100 / 2048
    assert Counter((piece.start, piece.length) for piece in pieces) == {
        (0, 1024): 200,
        (1024, 76): 200,
    }


def test_handles_empty_input(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary, 1).collect() == []


def test_query_packs_every_token_once_with_low_padding_overhead(
    spark, medium_dir, tokenizer
):
    tokens_by_doc = {
        doc["doc_id"]: _ids(tokenizer, doc["text"])
        for doc in read_parquet_rows(medium_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert 2048 * len(assert_gapless(pieces, 2048)) <= 1.01 * packed_counts.total()
