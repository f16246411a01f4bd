"""Aggregations and lookups by integer key, for tables with about as many entries as the corpus has tokens.

Keys are the columns of an int64 matrix and values the columns of a float64 matrix. A table is hash-partitioned on the
full key into shards of one pack each. Each block of rows emits a distinct key only once, so hot keys do not cause skew.
When there are enough blocks to cause skew anyway, sums are combined in stages and lookup requests are salted.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

from airlens.llm.arrays import mix64, run_start_mask, stable_argsort
from airlens.llm.frames import create_workspace
from airlens.llm.packs import PACKS_SCHEMA, ShuffleRouter, pack, unpack
from airlens.operators.skew import splittable_join
from airlens.sources.scratch import Workspace


@dataclass(frozen=True)
class ShardedTable:
    """A key-value table with one ``PACKS_SCHEMA`` row per shard, holding sorted keys stacked above their values."""

    rows: DataFrame
    router: ShuffleRouter


def _sort_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each key as a single order-preserving integer. Composite keys must be non-negative."""
    sort_keys = keys[0]
    for part in keys[1:]:
        radix = int(part.max(initial=0)) + 1
        if int(sort_keys.max(initial=0)) >= (1 << 63) // radix:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1]
        sort_keys = sort_keys * radix + part
    return sort_keys


def _get_shard_ids(keys: np.ndarray, router: ShuffleRouter) -> np.ndarray:
    hashes = np.uint64(0)
    for part in keys:
        hashes = mix64(hashes ^ part.view(np.uint64))
    return (hashes % router.targets).view(np.int64)


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the indices that sort all keys, and each group's start offset in that order."""
    sort_keys = _sort_keys(keys)
    order = stable_argsort(sort_keys)
    starts = np.flatnonzero(run_start_mask(sort_keys[order]))
    return keys.take(order[starts], axis=1), order, starts


def _count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Keys that fit one int64 are bit-packed and sorted directly."""
    bit_widths = [int(part.max(initial=0)).bit_length() for part in keys]
    if sum(bit_widths) > 63:
        distinct_keys, _, starts = _group_keys(keys)
    else:
        packed_keys = keys[0].astype(np.int64)
        for part, width in zip(keys[1:], bit_widths[1:]):
            packed_keys <<= width
            packed_keys |= part
        packed_keys.sort()
        starts = np.flatnonzero(run_start_mask(packed_keys))
        parts = [packed_keys[starts]]
        for width in reversed(bit_widths[1:]):
            parts[:1] = parts[0] >> width, parts[0] & ((1 << width) - 1)
        distinct_keys = np.array(parts)
    return distinct_keys, np.diff(starts, append=keys.shape[1])


def keys_by_shard(keys: np.ndarray, router: ShuffleRouter) -> np.ndarray:
    """Return the same keys as ``distinct_by_shard``, without the cost of computing the inverse indices."""
    distinct_keys = _count_by_key(keys)[0]
    return distinct_keys.take(
        stable_argsort(_get_shard_ids(distinct_keys, router)), axis=1
    )


def distinct_by_shard(
    keys: np.ndarray, router: ShuffleRouter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys sorted by shard and key, which packs best, and each input key's index among them."""
    distinct_keys, order, starts = _group_keys(keys)
    shard_order = stable_argsort(_get_shard_ids(distinct_keys, router))
    ranks = np.empty(len(starts), np.int32)
    inverse_indices = np.empty(len(order), np.int32)
    ranks[shard_order] = np.arange(len(starts), dtype=np.int32)
    inverse_indices[order] = np.repeat(ranks, np.diff(starts, append=len(order)))
    return distinct_keys.take(shard_order, axis=1), inverse_indices


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, order, starts = _group_keys(keys)
    return distinct_keys, np.array(
        [np.add.reduceat(row[order], starts) for row in values]
    )


def map_blocks(
    blocks: DataFrame, map_fn: Callable[[int, np.ndarray], pa.Table]
) -> DataFrame:
    """Apply ``map_fn`` to each block's node id and records, and return the resulting packs."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, payload in zip(batch["node"].to_pylist(), batch["pack"]):
                yield from map_fn(node, unpack([payload])).to_batches()

    return blocks.select("node", "pack").mapInArrow(map_batches, PACKS_SCHEMA)


def _build_sum_records(
    keys: np.ndarray, values: np.ndarray, router: ShuffleRouter
) -> np.ndarray:
    keys, sums = _sum_by_key(keys, values)
    return np.vstack([_get_shard_ids(keys, router), keys, sums.view(np.int64)])


def partial_sums(
    keys: np.ndarray, values: np.ndarray, router: ShuffleRouter
) -> pa.Table:
    """Sum one block's values by key and return packs for ``merge_partial_sums``."""
    return router.deal(_build_sum_records(keys, values, router))


def partial_counts(keys: np.ndarray, router: ShuffleRouter) -> pa.Table:
    """Count the occurrences of each key in one block and return packs for ``merge_partial_sums``."""
    distinct, counts = _count_by_key(keys)
    return router.deal(
        np.vstack(
            [
                _get_shard_ids(distinct, router),
                distinct,
                counts.astype(float).view(np.int64),
            ]
        )
    )


def merge_partial_sums(
    partials: DataFrame,
    router: ShuffleRouter,
    key_width: int,
    finalize_fn: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Merge partial sums by key into ``ShardedTable`` rows, applying ``finalize_fn(shard_id, sums)`` if given."""

    def combine(records: np.ndarray) -> np.ndarray:
        return _build_sum_records(
            records[1 : 1 + key_width], records[1 + key_width :].view(float), router
        )

    def reduce_shard(packs: pa.Table) -> pa.Table:
        records = unpack(packs["pack"])
        shard_id = packs["node"][0].as_py()
        keys, sums = _sum_by_key(
            records[1 : 1 + key_width], records[1 + key_width :].view(float)
        )
        values = np.array(finalize_fn(shard_id, sums), float) if finalize_fn else sums
        return pa.table(
            {
                "node": [shard_id],
                "pack": [pack(np.vstack([keys, values.view(np.int64)]))],
            }
        )

    return (
        router.deliver(partials, combine)
        .groupBy("node")
        .applyInArrow(reduce_shard, PACKS_SCHEMA)
    )


def _split_skewed_shards(
    requests: DataFrame, shards: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Salt the requests of any shard with over twice the average load, and replicate the shard for each salt value."""
    loads = requests.groupBy("node").agg(F.sum(octet_length("pack")).alias("load"))
    salt_counts = loads.select(
        "node",
        ceil(col("load") / loads.agg(2 * avg("load")).scalar()).alias("portions"),
    )
    salted = splittable_join(requests, salt_counts, ["node"]).withColumn(
        "portion", pmod(F.hash("pack"), "portions")
    )
    replicas = shards.join(salt_counts, "node").withColumn(
        "portion", explode(sequence(lit(0), col("portions") - 1))
    )
    return salted.drop("portions").groupBy("node", "portion"), replicas.drop(
        "portions"
    ).groupBy("node", "portion")


def lookup_keys(
    blocks: DataFrame,
    block_router: ShuffleRouter,
    table: ShardedTable,
    key_fn: Callable[[np.ndarray], np.ndarray],
    workspace: Workspace,
) -> DataFrame:
    """Look up the keys that ``key_fn`` extracts from each block's records, and store the results in ``workspace``.

    ``block_router`` routes the results back, so their ``node`` is that of the requesting block.
    """
    shard_router = table.router

    def build_requests(node: int, records: np.ndarray) -> pa.Table:
        keys = key_fn(records)
        indices = np.arange(keys.shape[1])
        return shard_router.deal(
            np.vstack(
                [
                    _get_shard_ids(keys, shard_router),
                    np.full_like(indices, node),
                    indices,
                    keys,
                ]
            )
        )

    def probe_shard(request_packs: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(request_packs) or not len(shard):
            return block_router.deal(np.zeros((1, 0), np.int64))
        requested = unpack(request_packs["pack"])
        stored = unpack(shard["pack"])
        key_width = len(requested) - 3
        num_stored = stored.shape[1]
        keys = _sort_keys(np.hstack([stored[:key_width], requested[3:]])).view(
            np.uint64
        )
        positions = np.searchsorted(keys[: num_stored - 1], keys[num_stored:])
        hits = np.flatnonzero(keys[positions] == keys[num_stored:])
        return block_router.deal(
            np.vstack(
                [
                    requested[1:3].take(hits, axis=1),
                    stored[key_width:].take(positions[hits], axis=1),
                ]
            )
        )

    def run_lookup(request_groups: GroupedData, shard_groups: GroupedData) -> DataFrame:
        return workspace.table(
            block_router.deliver(
                request_groups.cogroup(shard_groups).applyInArrow(
                    probe_shard, PACKS_SCHEMA
                )
            )
        )

    requests = shard_router.deliver(map_blocks(blocks, build_requests))
    if not block_router.regroups:
        return run_lookup(requests.groupBy("node"), table.rows.groupBy("node"))
    with create_workspace(blocks, "requests") as staging:
        return run_lookup(*_split_skewed_shards(staging.table(requests), table.rows))


def unpack_lookup_results(
    key_indices: np.ndarray, packs: pa.ChunkedArray, value_width: int
) -> np.ndarray:
    """Return the values at ``key_indices`` from one block's lookup results, with 0 for keys missing from the table."""
    values = np.zeros((value_width, key_indices.max(initial=0) + 1))
    if len(packs):
        records = unpack(packs)
        values[:, records[1]] = records[2:].view(float)
    return values.take(key_indices, axis=1)
