"""Identify station ids that are duplicate registrations of the same site, using connected components."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    translate,
    trim,
    when,
)

from airlens.operators.replies import is_successful
from airlens.operators.skew import splittable_join
from airlens.sources.scratch import Workspace


def _build_edges(match_keys: DataFrame) -> DataFrame:
    """Connect each station to the minimum id sharing its match key (``mark``), giving k - 1 edges for k stations."""
    match_keys = match_keys.distinct()
    min_ids = match_keys.groupBy("mark").agg(F.min("location_id").alias("low"))
    edges = splittable_join(match_keys, min_ids, ["mark"]).select(
        col("location_id").alias("high"), "low"
    )
    return edges.filter(col("high") != col("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return splittable_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        splittable_join(edges, min_neighbours, ["high"])
        .select(source_node.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour appears in exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        (bool_or(col("end") == "high") & (count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (``high`` > ``low``) to one edge from each non-root node to its component's minimum node.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A
    path of n nodes converges in about log(n) iterations, the edge count never grows, and a node's neighbours are
    aggregated with ``min`` instead of being collected into a list.
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        edges = workspace.table(edges.distinct())
        while not _is_star_forest(edges):
            edges, previous_edges = (
                workspace.table(_small_star(_large_star(edges))),
                edges,
            )
            workspace.release(previous_edges)
        return workspace.keep(edges)


def station_identity_groups(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each station's ``group_id`` and ``group_size``, grouping transitively by shared name or sensor.

    Names are trimmed and ASCII-lowercased before matching. ``group_id`` is the minimum station id in the group.
    """
    entries = catalog.withColumnRenamed("id", "location_id")
    stations = entries.select("location_id").distinct()
    normalized_name = translate(
        trim("name"), string.ascii_uppercase, string.ascii_lowercase
    )
    name_keys = entries.select("location_id", normalized_name.alias("mark")).filter(
        col("mark") != ""
    )
    sensor_keys = (
        listings.filter(is_successful() & col("sensor_id").isNotNull())
        .select("location_id", col("sensor_id").alias("mark"))
        .transform(splittable_join, stations, ["location_id"], "left_semi")
    )
    edges = _build_edges(name_keys).unionByName(_build_edges(sensor_keys))
    members = connected_components(edges).toDF("location_id", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    return (
        stations.join(members, "location_id", "left")
        .withColumn("group_id", coalesce("group_id", "location_id"))
        .transform(splittable_join, group_sizes, ["group_id"], "left")
        .select(
            "location_id",
            "group_id",
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
