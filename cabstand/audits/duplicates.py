"""Trips that the fact table holds more than once, under one id or under several."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from cabstand.functions.clock import MICROS_PER_SECOND, floor_to_multiple
from cabstand.functions.columns import matching_condition_names
from cabstand.operators.components import connected_components
from cabstand.operators.skew import with_group_minimum
from cabstand.schemas import ROUTE, TRIP
from cabstand.workspace import prepare_lookup_df, materialize

_CELL_KEY = ["signature", "cell_x", "cell_y"]
# Four of a grid cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
_TOLERANCES_PER_BUCKET = 6


def find_conflicting_duplicates(facts: DataFrame) -> DataFrame:
    """Report each duplicated trip id and its conflicting columns, showing what deduplication would discard."""
    value_cols = [
        name for name in TRIP.names if name not in ("trip_id", "ingestion_timestamp")
    ]
    candidates = _drop_singleton_keys(facts, "trip_id")
    versions = candidates.groupBy("trip_id", *value_cols).agg(
        count("*").alias("copies"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
    conflict_flags = {
        name: expr(
            f"min({name}) != max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        )
        for name in value_cols
    }
    trips = versions.groupBy("trip_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        matching_condition_names(conflict_flags).alias("differing_columns"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
        F.min("total_amount").alias("min_total"),
        F.max("total_amount").alias("max_total"),
    )
    return trips.filter("copies > 1")


def find_near_duplicate_groups(
    facts: DataFrame, tolerance_seconds: int = 5
) -> DataFrame:
    """Group resent trips that received new ids because of clock drift.

    Two ids share an edge if they have rows with the same vendor, zones and fare, and with pickup and dropoff times
    both within the tolerance. Each group is a connected component, identified by its minimum trip id.

    To avoid enumerating pairs, pickup and dropoff times are bucketed into a grid of cells one tolerance wide. All
    trips in a cell are connected and one edge is enough to connect adjacent cells, so edges grow linearly with rows.
    """
    if tolerance_seconds <= 0:
        raise ValueError(f"the tolerance must be positive, but is {tolerance_seconds}")
    tolerance = tolerance_seconds * MICROS_PER_SECOND
    points = facts.filter("dropoff_datetime IS NOT NULL").select(
        "trip_id",
        struct("vendor_id", *ROUTE, "fare_amount").alias("signature"),
        unix_micros("pickup_datetime").alias("x"),
        unix_micros("dropoff_datetime").alias("y"),
    )
    bucketed = materialize(_drop_isolated_points(points, tolerance)).withColumns(
        {
            "cell_x": floor_to_multiple(col("x"), tolerance),
            "cell_y": floor_to_multiple(col("y"), tolerance),
        }
    )
    cell_edges = with_group_minimum(
        bucketed.select(*_CELL_KEY, "trip_id").distinct(),
        _CELL_KEY,
        "trip_id",
        "partner",
    )
    edges = cell_edges.select("trip_id", "partner").union(
        _link_adjacent_cells(bucketed, tolerance)
    )

    components = connected_components(edges).toDF("trip_id", "group_id")
    group_sizes = prepare_lookup_df(
        components.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    return components.join(group_sizes, "group_id").select(
        "trip_id", "group_id", "group_size"
    )


def _drop_isolated_points(points: DataFrame, tolerance: int) -> DataFrame:
    """Drop points that share no time bucket with another point of the same signature, typically nearly all of them.

    On each axis, a point is assigned to its own bucket, and also to the next if it is within the tolerance of the
    boundary. Two matching points therefore always share a pair of buckets.
    """
    bucket_width = tolerance * _TOLERANCES_PER_BUCKET
    exploded = points
    for axis in ("x", "y"):
        buckets = sequence(
            floor_to_multiple(col(axis), bucket_width),
            col(axis) + tolerance,
            lit(bucket_width),
        )
        exploded = exploded.withColumn(f"slot_{axis}", explode(buckets))
    return _drop_singleton_keys(exploded, "signature", "slot_x", "slot_y").select(
        *points.columns
    )


def _drop_singleton_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Drop rows whose key hash occurs only once. Hash collisions can keep extra rows but never drop duplicates."""
    key_hash = xxhash64(*key_cols)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("shared"))
        .count()
        .filter("count > 1")
        .select("shared")
    )
    return df.join(
        prepare_lookup_df(duplicate_hashes), key_hash == col("shared"), "left_semi"
    )


def _link_adjacent_cells(points: DataFrame, tolerance: int) -> DataFrame:
    """Return an edge between the minimum ids of adjacent cells that have a pair of points within the tolerance.

    Each pair of cells consists of a base cell (``near``) and its neighbour (``far``). Across a vertical border, a base
    point is within the tolerance in x if its x offset in its cell (``depth``) is at least that of the neighbour's
    point. A running maximum over descending offsets then gives the base point closest in y. With one row per cell and
    microsecond of offset, window partition size is bounded by the tolerance regardless of skew.
    """
    slices = points.groupBy(*_CELL_KEY, (col("x") - col("cell_x")).alias("depth")).agg(
        F.min("y").alias("low"),
        F.max("y").alias("high"),
        F.min("trip_id").alias("trip_id"),
    )
    stack_args = ", ".join(
        f"{dx}L, {dy}L, {far}" for dx, dy in _NEIGHBOUR_OFFSETS for far in (0, 1)
    )
    borders = slices.selectExpr(
        "*", f"stack({2 * len(_NEIGHBOUR_OFFSETS)}, {stack_args}) AS (dx, dy, far)"
    ).selectExpr(
        f"struct(signature, cell_x - far * dx * {tolerance}, cell_y - far * dy * {tolerance}, dx, dy) AS border",
        "dx * depth AS depth",
        "if(far = 0, trip_id, NULL) AS near_id",
        "if(far = 1, trip_id, NULL) AS far_id",
        # Both reach and position are measured along y, in the direction of the neighbouring cell.
        f"if(far = 0, greatest(dy * low, dy * high) + {tolerance}, NULL) AS reach",
        "if(far = 1, least(dy * low, dy * high), NULL) AS position",
    )
    sweep_window = Window.partitionBy("border").orderBy(desc("depth"))
    return (
        borders.withColumn(
            "reached", col("position") <= F.max("reach").over(sweep_window)
        )
        .groupBy("border")
        .agg(
            F.min("near_id").alias("trip_id"),
            F.min("far_id").alias("partner"),
            bool_or("reached").alias("linked"),
        )
        .filter("linked")
        .select("trip_id", "partner")
    )
