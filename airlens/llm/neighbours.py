"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Rows are hash-partitioned into shards by id, so shards are balanced for any vector distribution and duplicates of a
common vector are spread out. Within a shard, duplicates share one node. Each block of queries is searched against every
shard of the same dimension.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from airlens.llm.arrays import sizes_to_bounds, mix64, concat_ranges
from airlens.llm.frames import arrow_schema, create_workspace
from airlens.llm.hnsw import build_layers, search_layers
from airlens.operators.ordering import last_per_key, top_per_key

# Node i has the i-th vector in ``vectors``, and its row ids start at ``id_bounds[i]`` in ``ids``. Layers are flattened.
_INDEX_SCHEMA = (
    "dimension int, shard bigint, ids array<bigint>, id_bounds array<bigint>, vectors array<double>, "
    "layer_sizes array<int>, layers array<array<int>>"
)
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep non-null, non-zero vectors with only finite components, deduplicated to one row per id."""
    df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return last_per_key(df, ["vec_id"], ["embedding"]).withColumn(
        "dimension", F.size("embedding")
    )


def _assign_groups(
    vectors: DataFrame, rows_per_group: int, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Hash each dimension's rows into groups of about ``rows_per_group``; also return its ``last`` group id."""
    max_group_ids = vectors.groupBy("dimension").agg(
        (ceil(count("*") / rows_per_group) - 1).alias("last")
    )
    # Safe to broadcast: the row count is bounded by the largest vector dimension.
    max_group_ids = broadcast(max_group_ids)
    group_id = pmod(xxhash64("vec_id"), col("last") + 1)
    return (
        vectors.join(max_group_ids, "dimension")
        .withColumn(group_col, group_id)
        .drop("last"),
        max_group_ids,
    )


def _replicate_across_groups(
    df: DataFrame, max_group_ids: DataFrame, group_col: str
) -> DataFrame:
    return (
        df.join(max_group_ids, "dimension")
        .withColumn(group_col, explode(sequence(lit(0), "last")))
        .drop("last")
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to avoid float32 overflow in products. Scaling preserves ranking, and the graph only finds candidates."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, links: int = 16, build_width: int = 64
) -> DataFrame:
    """Index all valid ``vec_id`` and ``embedding`` rows, storing one row per shard in the shared folder.

    Each task holds one shard of about ``shard_rows`` vectors. Larger shards mean fewer graphs to search.
    """
    schema = arrow_schema(_INDEX_SCHEMA)

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids = table["vec_id"].to_numpy()
        unique_vectors, first_indices, inverse = np.unique(
            _to_embedding_matrix(table), axis=0, return_index=True, return_inverse=True
        )
        order = np.argsort(mix64(ids[first_indices]))
        nodes = np.argsort(order)[inverse]
        layers = build_layers(
            _to_scaled_float32(unique_vectors[order]), links, build_width
        )
        shard = {
            "dimension": table["dimension"][0].as_py(),
            "shard": table["shard"][0].as_py(),
            "ids": ids[np.argsort(nodes, kind="stable")],
            "id_bounds": sizes_to_bounds(np.bincount(nodes)),
            "vectors": unique_vectors[order].ravel(),
            "layer_sizes": [len(layer) for layer in layers],
            "layers": [layer.ravel() for layer in layers],
        }
        return pa.Table.from_pylist([shard], schema)

    with create_workspace(vectors, "index") as workspace:
        sharded, _ = _assign_groups(
            workspace.table(_filter_valid_vectors(vectors)), shard_rows, "shard"
        )
        return workspace.keep(
            sharded.groupBy("dimension", "shard").applyInArrow(
                build_shard, _INDEX_SCHEMA
            )
        )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    search_width: int = 160,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id. The row
    with the query's own id is excluded. If there are fewer than ``k`` candidates, all are returned; shards of up to
    ``search_width`` vectors are searched exactly. Rows with a null id are skipped, as are vectors that are null, zero
    or have a null or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Only vectors of
    the same dimension are compared, and other columns are ignored.
    """
    beam_width = max(search_width, k + 1)
    empty_hits = arrow_schema(_HITS_SCHEMA).empty_table()

    def search_shard(query_block: pa.Table, shards: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shards):
            return empty_hits
        ids, id_bounds, vectors, layer_sizes = (
            shards[name][0].values.to_numpy()
            for name in ("ids", "id_bounds", "vectors", "layer_sizes")
        )
        layers = [
            layer.values.to_numpy().reshape(size, -1)
            for layer, size in zip(shards["layers"][0], layer_sizes)
        ]
        vectors = vectors.reshape(layer_sizes[0], -1)
        query_vectors = _to_embedding_matrix(query_block)
        candidates = search_layers(
            _to_scaled_float32(vectors),
            layers,
            _to_scaled_float32(query_vectors, 1),
            beam_width,
        )

        # Sum in component order so that identical vectors get identical scores in every shard.
        scores = np.where(candidates >= 0, 0.0, -np.inf)
        for query_values, index_values in zip(
            query_vectors.T, np.ascontiguousarray(vectors.T)
        ):
            scores += query_values[:, None] * index_values[candidates]
        rows, cols = np.nonzero(
            (candidates >= 0) & (scores >= np.sort(scores, axis=1)[:, -k - 1, None])
        )
        nodes = candidates[rows, cols]
        hits_per_node = np.minimum(np.diff(id_bounds)[nodes], k + 1)
        hits = {
            "query_id": np.repeat(
                query_block["vec_id"].to_numpy()[rows], hits_per_node
            ),
            "vec_id": ids[concat_ranges(id_bounds[nodes], hits_per_node)],
            "score": np.repeat(scores[rows, cols], hits_per_node),
        }
        return pa.table(hits)

    query_blocks, max_block_ids = _assign_groups(
        _filter_valid_vectors(queries), block_rows, "block"
    )
    max_shard_ids = broadcast(
        index.groupBy("dimension").agg(F.max("shard").alias("last"))
    )
    group_keys = ["dimension", "shard", "block"]
    hits = (
        _replicate_across_groups(query_blocks, max_shard_ids, "shard")
        .groupBy(*group_keys)
        .cogroup(
            _replicate_across_groups(index, max_block_ids, "block").groupBy(*group_keys)
        )
        .applyInArrow(search_shard, _HITS_SCHEMA)
        .filter(col("query_id") != col("vec_id"))
    )
    top_k = top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")
