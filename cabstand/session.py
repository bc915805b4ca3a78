"""SparkSession configuration and helpers for caching and running independent jobs concurrently."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These only take effect at application startup, so ``configure`` cannot apply them to a running session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One ingest batch overflows the default codegen cache of 100 classes, forcing a full recompile on every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Defaults, applied only to keys that are not already set on the session.
PREFERRED_SETTINGS = {
    # Unlike legacy INT96, this encoding has column statistics, which enables data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Marts hold a few kilobytes per day, so file-open overhead dominates; one coalesced task would open files serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile methods larger than this, and the wide ingest projections can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a month or two of date partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults to a session and enforce UTC, since all dates, hours and windows are in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(PREFERRED_SETTINGS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in get_unset_settings(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_session(app_name: str = "cabstand") -> SparkSession:
    """Get or create a configured session. Master and resources are left to ``spark-submit``."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not already set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so a lost executor only costs recomputation.

    Set ``fill`` to materialize the cache eagerly, so that concurrent jobs do not each compute the DataFrame.
    """
    rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for all jobs to finish before returning or raising, so a failure leaves no writer running.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
