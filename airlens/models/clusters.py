"""K-means clustering of cities by pollutant profile."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    ln,
    sqrt,
)

from airlens.functions.decimals import unrounded_mean
from airlens.operators.daily import pivot_parameters
from airlens.schemas import CITY_SERIES_KEYS
from airlens.session import run_concurrently
from airlens.sources.folders import Folder
from airlens.sources.scratch import materialize
from airlens.sources.versioned import save_report
from airlens.standards import CORE_PARAMETERS

log = logging.getLogger(__name__)

# A fit ends when the centroids stop moving. This limit only guards against non-convergence.
_MAX_ITERATIONS = 1000


def build_city_profiles(
    daily: DataFrame, parameters: Sequence[str] = CORE_PARAMETERS
) -> DataFrame:
    """Pivot the log of each pollutant's mean into one row per city, dropping cities that lack any positive mean."""
    means = daily.groupBy(*CITY_SERIES_KEYS).agg(
        unrounded_mean("avg_value").alias("mean")
    )
    log_means = means.filter(col("mean") > 0).withColumn("log_mean", ln("mean"))
    return pivot_parameters(log_means, ["city"], "log_mean", parameters).dropna()


def _assign_clusters(
    profiles: DataFrame, parameters: Sequence[str], k: int, num_runs: int
) -> DataFrame:
    """Add a ``cluster`` column, numbered consecutively from 0, using the best of ``num_runs`` k-means fits."""
    k = min(k, profiles.select(*parameters).distinct().count())
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*parameters)))
    kmeans = partial(KMeans, k=k, initSteps=max(k - 1, 2), maxIter=_MAX_ITERATIONS)
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(kmeans(seed=seed).fit, points) for seed in range(num_runs)),
    )
    if num_unconverged := sum(
        model.summary.numIter == _MAX_ITERATIONS for model in models
    ):
        log.warning(
            "%d k-means fits have not converged after %d iterations",
            num_unconverged,
            _MAX_ITERATIONS,
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    nonempty_clusters = [
        cluster for cluster, size in enumerate(best_model.summary.clusterSizes) if size
    ]
    cluster_id = array_position(lit(nonempty_clusters), col("prediction")) - 1
    return best_model.transform(points).select(
        *profiles.columns, cluster_id.cast("int").alias("cluster")
    )


def cluster_city_profiles(
    daily: DataFrame,
    output: Folder,
    k: int = 4,
    num_runs: int = 16,
    parameters: Sequence[str] = CORE_PARAMETERS,
) -> DataFrame:
    """Return each city's ``cluster`` and its ``distance`` from that cluster's centroid.

    A single k-means fit can converge to a poor local optimum, so the best of ``num_runs`` fits is kept. The size and
    centroid of each cluster (at most ``k`` rows) are saved to ``output``.
    """
    cities = _assign_clusters(
        materialize(build_city_profiles(daily, parameters)), parameters, k, num_runs
    )
    centroids = cities.groupBy("cluster").agg(
        count("*").alias("cities"),
        *(avg(name).alias(f"mean_{name}") for name in parameters),
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in parameters))
    saved_centroids = broadcast(save_report(centroids, output))
    return cities.join(saved_centroids, "cluster").select(
        "city", "cluster", distance.alias("distance")
    )
