"""Cluster organizations by the hours of day at which they report.

Uses k-means, initialized by grouping organizations by their peak time block. An iteration of Lloyd's algorithm
never worsens the fit, so the result is at least as good as that baseline, and it is deterministic.
MLlib's DataFrame k-means is not used because it does not accept initial centers.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    desc,
    expr,
    from_json,
    get,
    lit,
    sqrt,
    transform,
    zip_with,
)

from carbontally.sources.files import SharedPath
from carbontally.sources.scratch import stored
from carbontally.sources.versions import VersionedDirectory

HOURS = range(24)
_MAX_ITERATIONS = 300
Centers = dict[int, list[float]]


def build_hourly_profiles(
    emissions: DataFrame, min_readings: int = 20, clusters: int = 4
) -> DataFrame:
    """Compute each organization's hourly ``shares`` of readings and its peak time ``block`` of the day."""
    hourly_df = emissions.groupBy(
        "organization_id", F.hour("recorded_at").alias("hour")
    ).count()
    counts_df = hourly_df.groupBy("organization_id").agg(
        F.sum("count").alias("readings"),
        expr(
            f"array({', '.join(f'sum(if(hour = {hour}, count, 0))' for hour in HOURS)})"
        ).alias("counts"),
    )
    block_hours = [
        [hour for hour in HOURS if hour * clusters // len(HOURS) == block]
        for block in range(clusters)
    ]
    block_counts = expr(
        f"array({', '.join(' + '.join(f'counts[{hour}]' for hour in hours) for hours in block_hours)})"
    )
    return counts_df.filter(col("readings") >= min_readings).select(
        "organization_id",
        "readings",
        transform("counts", lambda count: count / col("readings")).alias("shares"),
        (array_position(block_counts, array_max(block_counts)) - 1)
        .cast("int")
        .alias("block"),
    )


def _squared_distances(centers: Centers, clusters: int) -> Column:
    """Return a profile's squared distance to each cluster center, with null for clusters that have no center."""
    centers_json = json.dumps([centers.get(cluster) for cluster in range(clusters)])
    centers_col = from_json(lit(centers_json), "array<array<double>>")

    def squared_distance(center: Column) -> Column:
        return aggregate(
            zip_with("shares", center, lambda a, b: (a - b) * (a - b)),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return transform(centers_col, squared_distance)


def _assign_clusters(
    profiles_df: DataFrame, centers: Centers | None, clusters: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the nearest cluster, or with the peak time block if there are no centers yet."""
    if centers is None:
        return profiles_df.withColumn(output_col, col("block"))
    nearest = array_position("distances", array_min("distances")).cast("int") - 1
    return profiles_df.withColumn(
        "distances", _squared_distances(centers, clusters)
    ).withColumn(output_col, nearest)


def _run_kmeans_step(
    profiles_df: DataFrame,
    previous_centers: Centers | None,
    centers: Centers | None,
    clusters: int,
) -> tuple[Centers, float]:
    """Assign profiles to ``centers`` and return the new cluster means and the fraction of profiles reassigned."""
    assigned_df = _assign_clusters(
        _assign_clusters(profiles_df, previous_centers, clusters, "was"),
        centers,
        clusters,
        "cluster",
    )
    mean = expr(f"array({', '.join(f'avg(shares[{hour}])' for hour in HOURS)})").alias(
        "mean"
    )
    n_reassigned = count_if(col("was") != col("cluster")).alias("moved")
    cluster_stats = (
        assigned_df.groupBy("cluster")
        .agg(mean, n_reassigned, F.count("*").alias("members"))
        .collect()
    )
    n_profiles = max(sum(row.members for row in cluster_stats), 1)
    return {row.cluster: row.mean for row in cluster_stats}, sum(
        row.moved for row in cluster_stats
    ) / n_profiles


def _reseed_empty_cluster(
    profiles_df: DataFrame, centers: Centers, clusters: int
) -> Centers:
    """Reseed one empty cluster with the profile farthest from its nearest center."""
    empty_clusters = [cluster for cluster in range(clusters) if cluster not in centers]
    if not centers or not empty_clusters:
        return centers
    min_distance = array_min(_squared_distances(centers, clusters)).alias("gap")
    farthest = (
        profiles_df.select(min_distance, "organization_id", "shares")
        .orderBy(desc("gap"), "organization_id")
        .first()
    )
    return (
        centers | {empty_clusters[0]: farthest.shares}
        if farthest.gap > 1e-12
        else centers
    )


def cluster_hourly_profiles(
    emissions: DataFrame,
    target: str | SharedPath,
    clusters: int = 4,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each organization's ``cluster_no`` and its ``distance`` from that cluster's mean profile.

    Converges when the fraction of organizations closer to another cluster's mean is at most ``tolerance``.
    ``centers.json`` is published as a new version of ``target``.
    """
    profiles_df = stored(build_hourly_profiles(emissions, clusters=clusters))
    previous_centers: Centers | None = None
    means, _ = _run_kmeans_step(profiles_df, None, None, clusters)
    for _ in range(_MAX_ITERATIONS):
        centers = _reseed_empty_cluster(profiles_df, means, clusters)
        next_means, reassigned_fraction = _run_kmeans_step(
            profiles_df, previous_centers, centers, clusters
        )
        if reassigned_fraction <= tolerance and next_means.keys() <= means.keys():
            break
        previous_centers, means = centers, next_means
    else:
        raise RuntimeError(
            f"the clusters did not settle in {_MAX_ITERATIONS} steps; raise the tolerance"
        )

    VersionedDirectory(emissions.sparkSession, target).publish(
        lambda staging_dir: (staging_dir / "centers.json").write_text(
            json.dumps(means, sort_keys=True)
        )
    )
    distance = sqrt(get(_squared_distances(means, clusters), col("cluster_no")))
    return _assign_clusters(
        profiles_df, previous_centers, clusters, "cluster_no"
    ).select("organization_id", "readings", "cluster_no", distance.alias("distance"))
