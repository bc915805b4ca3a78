"""Cluster zones by hourly pickup profile, using k-means weighted by trip count.

Spark ML's k-means ignores weights during initialization, so it wastes clusters on the noisy profiles of low-volume
zones. This implementation weights the initialization too, and batches several attempts (random restarts) into each
Spark job. Only the centroids, a few hundred numbers, are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    log,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    size,
    sqrt,
    struct,
    xxhash64,
)

from cabstand.functions.columns import typed_literal
from cabstand.workspace import materialize

HOURS = 24

# One list of centroids per attempt; each centroid holds the share of pickups for each hour.
CentroidSets = list[list[list[float]]]

_SQUARED_DISTANCES = """
    transform(centres, centre -> aggregate(zip_with(profile, centre, (p, c) -> (p - c) * (p - c)), 0D, (a, b) -> a + b))
"""


def cluster_by_hourly_profile(
    facts: DataFrame, num_clusters: int = 4, num_attempts: int = 12, seed: int = 0
) -> DataFrame:
    """Return each pickup zone with its hourly trip shares, its cluster and its distance to the centroid.

    Clusters are numbered from 0 in order of their lowest zone id. There are fewer than ``num_clusters`` only if
    there are fewer distinct profiles.
    """
    zones = materialize(_build_hourly_profiles(facts))
    centroid_sets: CentroidSets = [[] for _ in range(num_attempts)]
    history = []
    while centroid_sets not in history:
        history.append(centroid_sets)
        centroid_sets, costs = _update_centroids(
            zones, _add_missing_centroids(zones, centroid_sets, num_clusters, seed)
        )
    best_centroids = centroid_sets[costs.index(min(costs))]

    assignments = _assign_clusters(zones, [best_centroids])
    min_zone_ids = assignments.groupBy("nearest").agg(F.min("zone_id")).collect()
    cluster_order = [
        nearest for nearest, _ in sorted(min_zone_ids, key=lambda row: row[1])
    ]
    cluster_id = (
        array_position(
            typed_literal(cluster_order, "array<bigint>"), col("nearest")
        ).cast("int")
        - 1
    )
    return assignments.select(
        "zone_id",
        "trip_count",
        "profile",
        cluster_id.alias("cluster_id"),
        sqrt("squared").alias("distance"),
    )


def _build_hourly_profiles(facts: DataFrame) -> DataFrame:
    hourly_counts = facts.groupBy(
        "pickup_location_id", F.hour("pickup_datetime").alias("hour")
    ).count()
    zone_counts = hourly_counts.groupBy(col("pickup_location_id").alias("zone_id")).agg(
        F.sum("count").alias("trip_count"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("hours"),
    )
    pickups = expr(
        f"transform(sequence(0, {HOURS - 1}), hour -> zeroifnull(hours[hour]))"
    )
    zones = zone_counts.select("zone_id", "trip_count", pickups.alias("pickups"))
    return zones.withColumn(
        "profile", expr("transform(pickups, count -> count / trip_count)")
    )


def _assign_clusters(zones: DataFrame, centroid_sets: CentroidSets) -> DataFrame:
    """Return one row per zone and attempt, with the ``nearest`` centroid and the ``squared`` distance to it."""
    return (
        zones.select(
            "*",
            posexplode(
                typed_literal(centroid_sets, "array<array<array<double>>>")
            ).alias("attempt", "centres"),
        )
        .selectExpr("*", f"{_SQUARED_DISTANCES} AS squares")
        .selectExpr(
            "*",
            "array_min(squares) AS squared",
            "array_position(squares, array_min(squares)) AS nearest",
        )
    )


def _add_missing_centroids(
    zones: DataFrame, centroid_sets: CentroidSets, num_clusters: int, seed: int
) -> CentroidSets:
    """Sample each attempt's missing centroids with k-means++, favouring high-volume zones far from all centroids."""
    uniform = (
        pmod(xxhash64(lit(seed), "attempt", size("centres"), "zone_id"), lit(2**32)) + 1
    ) / 2**32
    sampling_key = -log(uniform) / (col("trip_count") * coalesce("squared", lit(1.0)))
    while any(len(centroids) < num_clusters for centroids in centroid_sets):
        candidates = _assign_clusters(zones, centroid_sets).filter(
            f"size(centres) < {num_clusters} AND NOT squared <=> 0"
        )
        sampled = dict(
            candidates.groupBy("attempt").agg(min_by("profile", sampling_key)).collect()
        )
        if not sampled:
            break
        centroid_sets = [
            [*centroids, sampled[i]] if i in sampled else centroids
            for i, centroids in enumerate(centroid_sets)
        ]
    return centroid_sets


def _update_centroids(
    zones: DataFrame, centroid_sets: CentroidSets
) -> tuple[CentroidSets, list[float]]:
    """Run one iteration of Lloyd's algorithm and return the new centroids and each attempt's cost before the update.

    Empty clusters are dropped. Centroids are ratios of integer sums, so a converged attempt reproduces them exactly.
    """
    shares_sql = ", ".join(
        f"sum(pickups[{hour}]) / sum(trip_count)" for hour in range(HOURS)
    )
    groups = _assign_clusters(zones, centroid_sets).groupBy("attempt", "nearest")
    updated: CentroidSets = [[] for _ in centroid_sets]
    costs = [0.0] * len(centroid_sets)
    for attempt, _, centroid, cost in sorted(
        groups.agg(
            expr(f"array({shares_sql})"), expr("sum(trip_count * squared)")
        ).collect()
    ):
        updated[attempt].append(centroid)
        costs[attempt] += cost
    return updated, costs
