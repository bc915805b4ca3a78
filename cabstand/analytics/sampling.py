"""Deterministic sampling of raw trips, stratified by pickup zone so that low-volume zones are represented."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from cabstand.workspace import prepare_lookup_df, materialize_with_metrics

_HASH_RANGE = 2**53


def sample_by_zone(raw: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows per pickup zone (all rows of smaller zones), with weights that sum to the input row count.

    Each row gets a pseudorandom value from a hash of ``seed`` and ``source_seq``, and the lowest values per zone are
    selected. Only candidates below a threshold are shuffled, a small multiple of ``size`` per zone. If any zone has
    too few, the pass is retried with a higher threshold, so the result always matches ranking every row.
    """
    if size <= 0:
        raise ValueError(f"the sample size must be positive, but is {size}")
    random_value = (
        pmod(xxhash64(lit(seed), "source_seq"), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    rows = raw.select(
        "source_seq", col("pulocationid").alias("zone_id"), random_value.alias("draw")
    )
    zone_counts = prepare_lookup_df(
        rows.groupBy(col("zone_id").alias("zone")).agg(count("*").alias("zone_rows"))
    )
    zone_sample_size = least(col("zone_rows"), lit(size))
    expected_count = zone_counts.agg(zeroifnull(F.sum(zone_sample_size))).first()[0]

    with_counts = rows.join(zone_counts, col("zone_id").eqNullSafe(col("zone")))
    rank = row_number().over(
        Window.partitionBy("zone_id").orderBy("draw", "source_seq")
    )
    candidates_per_zone = 2 * size
    while True:
        ranked = with_counts.filter(
            col("draw") * col("zone_rows") < candidates_per_zone
        ).withColumn("place", rank)
        selected = ranked.filter(col("place") <= size).select(
            "source_seq",
            "zone_id",
            "zone_rows",
            (col("zone_rows") / zone_sample_size).alias("weight"),
        )
        sample, metrics = materialize_with_metrics(selected, count=count("*"))
        if metrics["count"] >= expected_count:
            return sample
        candidates_per_zone *= 8
