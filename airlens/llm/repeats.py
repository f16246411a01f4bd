"""Passage-level deduplication by compacting the De Bruijn graph of the corpus.

A window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk along edges.

1. Group edges by fingerprint. A repeated edge is identified by its source coordinate: the document and position of an
   earlier occurrence. Its start node has the same coordinate.
2. Find the branching nodes, where a later walk enters or leaves the source path, using joins over tiles of 64 edges.
   The repeated edges between two such nodes are compacted into one nonbranching path, a unitig. Coordinates already
   order the edges of a path, so the number of joins is independent of path length.
3. Hash each unitig's words once, at its source coordinate, and verify each later walk through it against that digest.
   Windows affected by a fingerprint collision are matched again by content.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    lead,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from airlens.llm.arrays import (
    sizes_to_bounds,
    span_coverage_mask,
    from_list_array,
    mix64,
    parent_indices,
    run_start_mask,
    to_list_array,
    window_hashes,
)
from airlens.llm.frames import (
    BATCH_BYTES,
    with_arrow_columns,
    estimate_batch_count,
    hint_shuffle_hash,
    bounded_batches,
    text_column,
    deduplicate_by_doc_id,
    unique_column_name,
    with_text,
    create_workspace,
)
from airlens.llm.packs import PACKS_SCHEMA, ShuffleRouter, unpack
from airlens.llm.texts import WORD_PATTERN, TextBatch, to_utf8_bytes
from airlens.operators.skew import splittable_join
from airlens.sources.scratch import Workspace

_TILE_BITS = 6
_TILE = 1 << _TILE_BITS
_WALK_TILE_KEYS = ["doc_id", "source_id", "shift", "tile"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _assign_sources(records: np.ndarray, reachable: int | None = None) -> np.ndarray:
    """Assign a source, in place, to every occurrence of an edge after its first in ``records``.

    The source is the previous occurrence in the same document, which unrolls a cycle into one path, or otherwise the
    first occurrence. A resolved record stores the source document id in place of the fingerprint, and the source
    position plus 1 in the last row. It no longer needs to be co-located with other records, so it is reassigned to a
    pseudorandom shard: one of the first ``reachable`` if given, otherwise one these records already target.
    """
    shards, doc_ids, positions, edges, resolved = records
    repeated = np.flatnonzero(pd.Index(edges).duplicated(keep=False) & (resolved == 0))
    repeated = repeated[
        np.lexsort((positions[repeated], doc_ids[repeated], edges[repeated]))
    ]
    is_first = run_start_mask(edges[repeated])
    sources = np.where(
        run_start_mask(doc_ids[repeated]),
        repeated[is_first][np.cumsum(is_first) - 1],
        np.roll(repeated, 1),
    )
    duplicates = repeated[~is_first]
    sources = sources[~is_first]
    edges[duplicates], resolved[duplicates] = doc_ids[sources], positions[sources] + 1
    salts = mix64(doc_ids[duplicates] + (positions[duplicates] >> 10 << 40))
    shards[duplicates] = (
        salts % reachable
        if reachable
        else (targets := np.sort(pd.unique(shards)))[salts % len(targets)]
    )
    return records


def find_repeated_edges(
    docs: DataFrame,
    k: int,
    router: ShuffleRouter,
    fingerprint_bits: int,
    batch_bytes: int,
) -> DataFrame:
    """Return each edge's occurrences after the first: ``doc_id``, ``position``, ``source_id``, ``source_position``.

    Duplicates are resolved as soon as they are co-located, starting within each batch, so frequent passages cause no
    shard skew. Shards are chosen by a second hash, so the false match probability does not grow with the corpus.
    """

    def partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, batch_bytes):
            texts = TextBatch(to_utf8_bytes(batch["text"]))
            word_hashes, (starts, doc_indices) = texts.word_hashes(), texts.windows(k)
            records = np.zeros((5, len(starts)), np.int64)
            shards, doc_ids, positions, edges, _ = records
            shards[:] = window_hashes(mix64(word_hashes), k)[starts] % router.targets
            doc_ids[:] = batch["doc_id"].to_numpy()[doc_indices]
            positions[:] = starts - texts.word_bounds[doc_indices]
            edges[:] = window_hashes(word_hashes, k)[starts].view(np.int64) >> (
                64 - fingerprint_bits
            )
            yield from router.deal(
                _assign_sources(records, router.targets)
            ).to_batches()

    def match_edges(packs: pa.Table) -> pa.Table:
        _, doc_ids, positions, edges, resolved = _assign_sources(unpack(packs["pack"]))
        repeats = np.flatnonzero(resolved)
        columns = [
            doc_ids[repeats],
            positions[repeats],
            edges[repeats],
            resolved[repeats] - 1,
        ]
        return pa.table(columns, ["doc_id", "position", "source_id", "source_position"])

    # Sort so that batches, and therefore packs, are deterministic across task retries.
    packs = (
        docs.select("text", "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(partition_edges, PACKS_SCHEMA)
    )
    schema = "doc_id bigint, position bigint, source_id bigint, source_position bigint"
    return (
        router.deliver(packs, _assign_sources)
        .groupBy("node")
        .applyInArrow(match_edges, schema)
    )


def group_walks_by_tile(repeats: DataFrame) -> DataFrame:
    """Group walks by source tile. ``edges`` is a bitmask of traversed edges; ``shift`` is the word offset from the source."""
    return repeats.groupBy(
        "doc_id",
        "source_id",
        (col("position") - col("source_position")).cast("int").alias("shift"),
        shiftright("source_position", _TILE_BITS).cast("int").alias("tile"),
    ).agg(bit_or(expr(f"shiftleft(1L, int(source_position % {_TILE}))")).alias("edges"))


def compact_paths(walks: DataFrame) -> DataFrame:
    """Return unitigs: runs of repeated edges in ``source_id`` between adjacent branching nodes ``start`` and ``end``."""
    # The sign bit represents a tile's last edge, which ends at the first node of the next tile.
    incoming = walks.where(col("edges") < 0).withColumn("tile", col("tile") + 1)
    joined = walks.join(
        incoming.select(*_WALK_TILE_KEYS, lit(1).alias("arrives")),
        _WALK_TILE_KEYS,
        "full",
    ).fillna(0)
    incoming_mask = shiftleft("edges", 1).bitwiseOR(col("arrives"))
    tiles = joined.groupBy("source_id", "tile").agg(
        bit_or("edges").alias("edges"),
        bit_or(incoming_mask.bitwiseXOR(col("edges"))).alias("branches"),
    )
    branch_bits = F.filter(
        sequence(lit(0), lit(_TILE - 1)), lambda bit: bit_get("branches", bit) == 1
    )
    return (
        tiles.withColumn("bit", explode(branch_bits))
        .select(
            "source_id",
            (col("tile") * _TILE + col("bit")).alias("start"),
            (bit_get("edges", col("bit")) == 1).alias("leads_on"),
        )
        .withColumn(
            "end", lead("start").over(Window.partitionBy("source_id").orderBy("start"))
        )
        .where("leads_on")
        .select("source_id", "start", "end")
    )


def _hash_paths(
    batch: pa.RecordBatch, k: int
) -> tuple[TextBatch, np.ndarray, np.ndarray, list[bytes]]:
    """Return the normalised texts and, for each of ``paths``, its batch-level start and end edge and content digest."""
    texts = TextBatch(
        [b" ".join(text.split()) for text in to_utf8_bytes(batch["text"])]
    )
    paths, bounds = from_list_array(batch["paths"])
    doc_offsets = texts.word_bounds[parent_indices(bounds)]
    starts, ends = (
        doc_offsets + paths.field(name).to_numpy() for name in ("start", "end")
    )
    spans = zip(texts.starts[starts].tolist(), texts.ends[ends + k - 2].tolist())
    return (
        texts,
        starts,
        ends,
        [
            hashlib.blake2b(texts.raw[start:end], digest_size=16).digest()
            for start, end in spans
        ],
    )


def _hash_unitigs_by_tile(docs: DataFrame, unitigs: DataFrame, k: int) -> DataFrame:
    """Hash the unitigs and group them by source and starting tile. A source has at most one unitig per word."""

    def compute_digests(batch: pa.RecordBatch) -> dict:
        return {
            "digest": to_list_array(
                pa.array(_hash_paths(batch, k)[3], pa.binary()),
                from_list_array(batch["paths"])[1],
            )
        }

    paths_by_source = unitigs.groupBy("source_id").agg(
        collect_list(struct("start", "end")).alias("paths")
    )
    sources = docs.join(paths_by_source, col("doc_id") == col("source_id"))
    return (
        with_arrow_columns(
            sources, ["text", "paths"], compute_digests, "digest array<binary>"
        )
        .select("source_id", inline(arrays_zip("paths", "digest")))
        .groupBy("source_id", shiftright("paths.start", _TILE_BITS).alias("tile"))
        .agg(
            collect_list(struct("paths.start", "paths.end", "digest")).alias("unitigs")
        )
    )


def _verify_walks(
    docs: DataFrame, walks: DataFrame, hashed_unitigs: DataFrame, k: int
) -> DataFrame:
    """Return each document's verified word ``spans`` and, as ``doubts``, the window positions that failed verification."""

    def compare_digests(batch: pa.RecordBatch) -> dict:
        texts, starts, ends, digests = _hash_paths(batch, k)
        source_digests = to_utf8_bytes(batch["paths"].flatten().field("digest"))
        is_match = np.array(
            [actual == expected for actual, expected in zip(digests, source_digests)],
            bool,
        )
        # Pad each text by one position so that spans of adjacent texts do not merge.
        bounds = sizes_to_bounds(texts.word_counts + 1)
        padding = parent_indices(from_list_array(batch["paths"])[1])
        starts, ends = starts + padding, ends + padding
        transitions = np.flatnonzero(
            np.diff(
                span_coverage_mask(
                    starts[is_match], ends[is_match] + k - 1, bounds[-1]
                ),
                prepend=False,
            )
        )
        unverified = np.flatnonzero(
            span_coverage_mask(starts[~is_match], ends[~is_match], bounds[-1])
        )
        span_bounds = np.searchsorted(transitions[0::2], bounds)
        unverified_bounds = np.searchsorted(unverified, bounds)
        doc_offsets = bounds[parent_indices(span_bounds)]
        return {
            "spans": to_list_array(
                {
                    "start": transitions[0::2] - doc_offsets,
                    "end": transitions[1::2] - doc_offsets,
                },
                span_bounds,
            ),
            "doubts": to_list_array(
                unverified - bounds[parent_indices(unverified_bounds)],
                unverified_bounds,
            ),
        }

    def shift_unitig(unitig):
        endpoints = [
            (unitig[name] + col("shift")).alias(name) for name in ("start", "end")
        ]
        return struct(*endpoints, unitig["digest"].alias("digest"))

    paths_by_doc = (
        splittable_join(walks, hashed_unitigs, ["source_id", "tile"])
        .withColumn(
            "unitigs",
            F.filter(
                "unitigs", lambda unitig: bit_get("edges", unitig["start"] % _TILE) == 1
            ),
        )
        .groupBy("doc_id")
        .agg(flatten(collect_list(transform("unitigs", shift_unitig))).alias("paths"))
    )
    verification = with_arrow_columns(
        docs.join(paths_by_doc, "doc_id"),
        ["text", "paths"],
        compare_digests,
        f"spans {_SPANS_TYPE}, doubts array<int>",
    )
    return verification.select("doc_id", "spans", "doubts")


def _resolve_hash_collisions(
    docs: DataFrame, verification: DataFrame, k: int, workspace: Workspace
) -> DataFrame:
    """Match unverified windows by content in a full scan and add spans for every occurrence after the first.

    A falsely matched window was never compared with its true duplicates, so those must be resolved as well.
    """

    def hash_windows(df: DataFrame, positions) -> DataFrame:
        def hash_window(position):
            digest = unhex(
                sha2(array_join(F.slice("words", position + 1, k), " "), 256)
            )
            return struct(position.alias("position"), digest.alias("digest"))

        tokenized = df.withColumn(
            "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
        )
        return tokenized.where(size("words") >= k).select(
            "doc_id", inline(transform(positions, hash_window))
        )

    unverified_docs = docs.join(verification.where(size("doubts") > 0), "doc_id")
    unverified_digests = workspace.table(
        hash_windows(unverified_docs, "doubts").select("digest").distinct()
    )
    all_windows = hash_windows(docs, sequence(lit(0), size("words") - k))
    coordinate = struct("doc_id", "position")
    matches = workspace.table(
        splittable_join(all_windows, unverified_digests, ["digest"], "left_semi")
    )
    first_occurrences = matches.groupBy("digest").agg(F.min(coordinate).alias("first"))
    span = struct(col("position").alias("start"), (col("position") + k).alias("end"))
    duplicates = splittable_join(matches, first_occurrences, ["digest"]).where(
        coordinate > col("first")
    )
    spans = verification.select("doc_id", "spans").union(
        duplicates.select("doc_id", array(span))
    )
    return spans.groupBy("doc_id").agg(
        sort_array(flatten(collect_list("spans"))).alias("spans")
    )


def find_repeated_spans(
    docs: DataFrame,
    k: int = 20,
    fingerprint_bits: int = 64,
    batch_bytes: int = BATCH_BYTES,
    fanout: int = ShuffleRouter.fanout,
) -> DataFrame:
    """Return, per affected document, the sorted word ``spans`` covered by ``k``-word windows that also occur earlier.

    Occurrences are ordered by ``doc_id``, then by position in the document. Ids must be unique. The remaining
    parameters affect only performance, not the result.
    """
    docs = docs.select(col("doc_id").cast("bigint"), text_column()).where(
        col("doc_id").isNotNull()
    )
    router = ShuffleRouter(estimate_batch_count(docs, batch_bytes), fanout)
    with create_workspace(docs, "repeats") as workspace:
        walks = workspace.table(
            group_walks_by_tile(
                find_repeated_edges(docs, k, router, fingerprint_bits, batch_bytes)
            )
        )
        verification = workspace.keep(
            _verify_walks(
                docs, walks, _hash_unitigs_by_tile(docs, compact_paths(walks), k), k
            )
        )
        if verification.where(size("doubts") > 0).isEmpty():
            return verification.select("doc_id", "spans")
        return workspace.keep(
            _resolve_hash_collisions(docs, verification, k, workspace)
        )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Return each row's word count, removed word count, and text with its spans removed (null if unchanged)."""
    texts = TextBatch(to_utf8_bytes(batch["text"]))
    spans, bounds = from_list_array(batch["spans"])
    doc_offsets = texts.word_bounds[parent_indices(bounds)]
    is_removed = span_coverage_mask(
        *(doc_offsets + spans.field(name).to_numpy() for name in ("start", "end")),
        len(texts.starts),
    )
    cleaned_texts = [None] * len(batch)
    for row in np.flatnonzero(np.diff(bounds)):
        word_start, word_end = texts.word_bounds[row : row + 2]
        transitions = word_start + np.flatnonzero(
            np.diff(is_removed[word_start:word_end], prepend=True, append=True)
        )
        parts, previous_end = [], None
        for start, end in zip(
            texts.starts[transitions[0::2]], texts.ends[transitions[1::2] - 1]
        ):
            if parts:
                parts.append(b"\n" if b"\n" in texts.raw[previous_end:start] else b" ")
            parts.append(texts.raw[start:end])
            previous_end = end
        cleaned_texts[row] = b"".join(parts).decode(errors="replace")
    removed_counts = np.diff(sizes_to_bounds(is_removed)[texts.word_bounds])
    return {
        "n_words": texts.word_counts,
        "n_removed": removed_counts,
        "shortened": cleaned_texts,
    }


def remove_repeats(docs: DataFrame, counts: bool = True, **options) -> DataFrame:
    """Remove ``find_repeated_spans`` matches from ``text``. With ``counts``, add the input's ``n_words`` and ``n_removed``.

    Windows are matched on the original text by exact word comparison. A span between retained words becomes a newline
    if the removed text contained one, otherwise a space. Text without repeats is unchanged, and fully removed text
    becomes an empty string. Null text has no words. Rows are deduplicated by ``doc_id``, keeping the greatest text.
    Rows with a null id cannot be ordered, so they are left unchanged and do not affect other rows.
    """
    docs = deduplicate_by_doc_id(docs)
    spans = find_repeated_spans(docs, **options)
    keyed_docs = docs.select("doc_id", struct("*").alias("row"))
    joined = splittable_join(keyed_docs, hint_shuffle_hash(spans), ["doc_id"], "left")
    input_cols = [col("row.text").cast("string").alias("text"), "spans"]
    cleaned = with_arrow_columns(
        joined,
        input_cols,
        _remove_spans,
        "n_words bigint, n_removed bigint, shortened string",
    )
    result_col = unique_column_name(docs, "_cut")
    result = cleaned.select(
        "row.*", struct("n_words", "n_removed", "shortened").alias(result_col)
    )
    result = with_text(result, coalesce(col(result_col)["shortened"], "text"))
    count_cols = {
        name: col(result_col)[name] for name in ("n_words", "n_removed") if counts
    }
    return result.withColumns(count_cols).drop(result_col)
