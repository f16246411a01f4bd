"""Pack documents into sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The plan is built from the length histogram alone, whose size depends on the sequence length rather than the corpus
size. It consists of patterns, each a list of piece lengths and the number of sequences that use it. Pieces are then
ranked within each length, and a piece's rank determines its pattern, sequence and offset.
"""

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from airlens.llm.frames import arrow_schema, create_workspace
from airlens.llm.tokens import ID_TYPE, tokenize
from airlens.operators.ordering import preceding_row_count

_SLOTS = "length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"
_SECTION_BITS = 14


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``count`` sequences, each with ``lengths[length]`` pieces of every length, longest first."""

    lengths: Counter
    count: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths, longest first, to the patterns with the most free space, creating new patterns if none fit.

    Each length adds at most two patterns, so there are at most ``2 * capacity`` in total.
    """
    heap, insertion_order = [], itertools.count()

    def push_pattern(lengths: Counter, free_space: int, count: int) -> None:
        if count:
            heapq.heappush(
                heap,
                (-free_space, next(insertion_order), PackingPattern(lengths, count)),
            )

    for length in sorted(histogram, reverse=True):
        unassigned = histogram[length]
        while unassigned and heap and -heap[0][0] >= length:
            neg_free_space, _, pattern = heapq.heappop(heap)
            assigned = min(unassigned, pattern.count)
            push_pattern(pattern.lengths, -neg_free_space, pattern.count - assigned)
            push_pattern(
                pattern.lengths + Counter([length]), -neg_free_space - length, assigned
            )
            unassigned -= assigned
        pieces_per_sequence = capacity // length
        full_sequences, remainder = divmod(unassigned, pieces_per_sequence)
        push_pattern(
            Counter({length: pieces_per_sequence}),
            capacity - pieces_per_sequence * length,
            full_sequences,
        )
        push_pattern(
            Counter({length: remainder}),
            capacity - remainder * length,
            min(remainder, 1),
        )
    return [pattern for *_, pattern in sorted(heap, reverse=True)]


def _split_tail(tail: int, capacity: int, halvings: int) -> list[int]:
    """Split off pieces of half the capacity while the tail is longer, then a quarter, for ``halvings`` levels."""
    lengths = []
    for level in range(1, halvings + 1):
        while tail > capacity >> level:
            lengths.append(capacity >> level)
            tail -= lengths[-1]
    return [*lengths, tail] if tail else []


def _create_broadcast_table(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """Create a plan lookup table in ``df``'s session. Its size is bounded by the capacity, so it is broadcast."""
    table_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(table_schema.names, row)) for row in rows], table_schema
    )
    return broadcast(df.sparkSession.createDataFrame(table))


def _count_preceding_pieces(sizes: DataFrame) -> DataFrame:
    """Count same-length pieces in ``earlier`` groups, using a two-level prefix sum to avoid one large window."""
    sizes = sizes.withColumn("section", shiftright("group", _SECTION_BITS))
    sections = sizes.groupBy("length", "section").agg(F.sum("count").alias("count"))
    section_offsets = sections.select(
        "length",
        "section",
        preceding_row_count("count", ["length"], "section").alias("first"),
    )
    group_offset = col("first") + preceding_row_count(
        "count", ["length", "section"], "group"
    )
    return sizes.join(section_offsets, ["length", "section"]).select(
        "length", "group", group_offset.alias("earlier")
    )


@dataclass(frozen=True)
class PackingPlan:
    """Tokenised documents, the granularity at which their tails are split, and the resulting packing patterns."""

    tokens: DataFrame
    capacity: int
    halvings: int
    patterns: list[PackingPattern]

    @property
    def sequences(self) -> int:
        return sum(pattern.count for pattern in self.patterns)

    def pieces(self) -> DataFrame:
        """Return each piece's ``start``, ``length``, ``ids`` and its document's ``row``, ``doc_id``, ``doc_tokens``."""
        splits = [
            (tail, _split_tail(tail, self.capacity, self.halvings))
            for tail in range(self.capacity)
        ]
        splits = [
            (tail, lengths, [0, *itertools.accumulate(lengths)])
            for tail, lengths in splits
        ]
        tail_lookup = _create_broadcast_table(
            self.tokens,
            splits,
            "tail bigint, lengths array<bigint>, starts array<bigint>",
        )
        n_full_pieces = expr(f"doc_tokens div {self.capacity}")
        piece_index = col("number")
        tail_index = (piece_index - n_full_pieces).cast("int")
        start = least(piece_index, n_full_pieces) * self.capacity + coalesce(
            get("starts", tail_index), lit(0)
        )
        length = coalesce(get("lengths", tail_index), lit(self.capacity))
        return (
            self.tokens.withColumn("tail", col("doc_tokens") % self.capacity)
            .join(tail_lookup, "tail")
            .withColumn(
                "number", explode(sequence(lit(0), n_full_pieces + size("lengths") - 1))
            )
            .select(
                "row",
                "doc_id",
                "doc_tokens",
                start.alias("start"),
                length.alias("length"),
                "ids",
            )
            .withColumn(
                "ids",
                substring(
                    "ids",
                    col("start") * ID_TYPE.itemsize + 1,
                    col("length") * ID_TYPE.itemsize,
                ),
            )
        )

    def place(self, pieces: DataFrame, pieces_per_group: int = 256) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` to all rows of ``pieces()``. Columns dropped beforehand are not shuffled.

        Pieces of the same length are ranked in salted groups, which spreads a common length over many tasks.
        """
        slots = []
        next_rank = Counter()
        first_sequence = 0
        for pattern in self.patterns:
            offset = 0
            for length, pieces_per_sequence in pattern.lengths.items():
                end_rank = next_rank[length] + pieces_per_sequence * pattern.count
                slots.append(
                    (
                        length,
                        next_rank[length],
                        end_rank,
                        pieces_per_sequence,
                        first_sequence,
                        offset,
                    )
                )
                next_rank[length], offset = (
                    end_rank,
                    offset + pieces_per_sequence * length,
                )
            first_sequence += pattern.count
        group_counts = [
            (length, count // pieces_per_group + 1)
            for length, count in next_rank.items()
        ]

        salted = pieces.join(
            _create_broadcast_table(
                pieces, group_counts, "length bigint, groups bigint"
            ),
            "length",
        )
        salted = salted.withColumn(
            "group", pmod(xxhash64("row", "start"), col("groups"))
        )
        group_offsets = _count_preceding_pieces(
            salted.groupBy("length", "group").count()
        )
        rank_in_group = row_number().over(
            Window.partitionBy("length", "group").orderBy("row", "start")
        )
        rank = col("rank")
        rank_in_slot = col("rank") - col("first_rank")
        return (
            salted.join(group_offsets.hint("shuffle_hash"), ["length", "group"])
            .withColumn("rank", col("earlier") + rank_in_group - 1)
            .join(_create_broadcast_table(pieces, slots, _SLOTS), "length")
            .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
            .select(
                *(name for name in pieces.columns if name != "row"),
                (col("first_sequence") + expr("(rank - first_rank) div copies")).alias(
                    "sequence_id"
                ),
                (
                    col("first_offset") + rank_in_slot % col("copies") * col("length")
                ).alias("offset"),
            )
        )


def plan_packing(
    tokens: DataFrame, capacity: int = 2048, max_padding: float = 0.01
) -> PackingPlan:
    """Store the output of ``tokenize`` in the shared folder and plan its packing into sequences of ``capacity`` tokens.

    Each document is split into full sequences and a remainder, its tail. Tails are kept intact unless the ratio of
    padding to tokens would exceed ``max_padding``. In that case, progressively smaller pieces (half a sequence, a
    quarter and so on) are split off them until the padding is within the limit.
    """
    with create_workspace(tokens, "packing") as workspace:
        tokens = workspace.keep(
            tokens.select(
                monotonically_increasing_id().alias("row"),
                "doc_id",
                "doc_tokens",
                "ids",
            )
        )
    tail_stats = (
        tokens.groupBy(col("doc_tokens") % capacity)
        .agg(F.count("*"), F.sum("doc_tokens"))
        .collect()
    )
    total_tokens = sum(n_tokens for _, _, n_tokens in tail_stats)
    n_full_pieces = (
        total_tokens - sum(tail * count for tail, count, _ in tail_stats)
    ) // capacity
    for halvings in range(capacity.bit_length()):
        histogram = Counter({capacity: n_full_pieces})
        for tail, count, _ in tail_stats:
            for length in _split_tail(tail, capacity, halvings):
                histogram[length] += count
        plan = PackingPlan(
            tokens, capacity, halvings, shortest_pack_first(histogram, capacity)
        )
        if plan.sequences <= math.ceil(total_tokens * (1 + max_padding) / capacity):
            break
    return plan


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, **plan_kwargs
) -> DataFrame:
    """Tokenise and pack documents, returning their ``pieces``, each with its ``sequence_id`` and ``offset``.

    Every token belongs to exactly one piece, and sequences are filled contiguously from offset 0. A null or empty text
    yields only ``end_id``, and a long text spans several sequences. Duplicate rows and rows with a null id are packed
    like any other; pieces of equal length are interchangeable. Other columns are ignored. Empty input gives no pieces.
    """
    plan = plan_packing(
        tokenize(docs.select("doc_id", "text"), tokenizer_path, end_id), **plan_kwargs
    )
    return plan.place(plan.pieces())


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each sequence's ``ids``, ``n_tokens`` before padding, and ``doc_ids`` with their start ``offsets``.

    A sequence is padded to ``capacity`` with ``pad_id`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()), pad_length)
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concat(concatenated_ids, padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
