"""Clustering by weekday demand profile, to find series that can share a replenishment schedule."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from shelfcast.errors import JobError
from shelfcast.functions.columns import expr_map, double, aliased_exprs
from shelfcast.schema import PRODUCT
from shelfcast.settings import MIN_SERIES_DAYS
from shelfcast.sources.scratch import materialize

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
_MAX_ATTEMPTS = 5
_MAX_ITERATIONS = 200


def compute_weekday_profiles(
    series: DataFrame,
    keys: Sequence[str] = PRODUCT,
    min_series_days: int = MIN_SERIES_DAYS,
) -> DataFrame:
    """Compute each weekday's share of units for series with at least ``min_series_days`` days."""
    share_exprs = {
        name: f"sum(if(weekday(ds) = {index}, y, 0)) / sum(y)"
        for index, name in enumerate(WEEKDAYS)
    }
    profiles = series.groupBy(*keys).agg(
        *aliased_exprs(series_days="count(*)", **share_exprs)
    )
    return profiles.filter(f"series_days >= {min_series_days:d}").drop("series_days")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 3, seed: int = 0
) -> DataFrame:
    """Add a 1-based k-means ``cluster_id`` and the ``distance`` to the cluster's centroid.

    Cluster IDs follow the sort order of the centroids. Fewer than ``num_clusters`` clusters are
    used only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    centroids = profiles.select(*WEEKDAYS).distinct().take(num_clusters + 1)
    if not centroids:
        return profiles.selectExpr("*", "1 AS cluster_id", "0D AS distance")
    if len(centroids) > num_clusters:
        centroids = _fit_kmeans(profiles, num_clusters, seed)
    distance_structs = ", ".join(
        f"struct({_distance_to(centroid)} AS distance, {cluster_id} AS cluster_id)"
        for cluster_id, centroid in enumerate(sorted(centroids), start=1)
    )
    return (
        profiles.withColumns(expr_map(nearest=f"array_min(array({distance_structs}))"))
        .selectExpr("*", "nearest.cluster_id", "nearest.distance")
        .drop("nearest")
    )


def _fit_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> list[list[float]]:
    """Return k-means centroids, retrying with a new seed on non-convergence or an empty cluster."""
    features = profiles.select(array_to_vector(array(*WEEKDAYS)).alias("features"))
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed + attempt, initSteps=4, maxIter=_MAX_ITERATIONS
        )
        model = kmeans.fit(features)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_nonempty == num_clusters and model.summary.numIter < _MAX_ITERATIONS:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise JobError(
        f"k-means has not converged on {num_clusters} clusters in {_MAX_ATTEMPTS} attempts"
    )


def _distance_to(centroid: Sequence[float]) -> str:
    squared_diffs = (
        f"pow({day} - {double(share)}, 2)" for day, share in zip(WEEKDAYS, centroid)
    )
    return f"sqrt({' + '.join(squared_diffs)})"
