"""Build the marts from the fact table for a single day, a date range, or all stale days.

Every job upserts by key, so reruns are idempotent, including after an interruption.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cabstand.functions.clock import Day, build_date_range, resolve_as_of
from cabstand.operators.marts import hourly_patterns, zone_stats
from cabstand.plans.warehouse import Warehouse
from cabstand.schemas import FACTS, HOURLY_MART, ZONE_MART
from cabstand.session import cached, run_concurrently
from cabstand.sources.tables import DayTable


@dataclass(frozen=True)
class Mart:
    """A mart table and the aggregation that populates it."""

    name: str
    table: DayTable
    aggregate: Callable[..., DataFrame]

    @classmethod
    def zone(cls, spark: SparkSession, path: str) -> "Mart":
        return cls("zone", DayTable(spark, path, ZONE_MART), zone_stats)

    @classmethod
    def hourly(cls, spark: SparkSession, path: str) -> "Mart":
        return cls("hourly", DayTable(spark, path, HOURLY_MART), hourly_patterns)

    def rebuild(self, trips_df: DataFrame, as_of: datetime | None = None) -> None:
        """Aggregate ``trips_df``, which must contain complete days, and ``upsert`` the result."""
        self.upsert(self.aggregate(trips_df), as_of)

    def rebuild_from(
        self, read_trips: Callable[[], DataFrame], as_of: datetime | None = None
    ) -> None:
        """Read trips and ``rebuild`` while holding the write lock, so that the last writer sees the latest facts."""
        with self.table.writing():
            self.rebuild(read_trips(), as_of)

    def upsert(self, updates_df: DataFrame, as_of: datetime | None = None) -> None:
        """Replace matching rows and insert new ones, setting ``updated_at`` to ``as_of``. Other rows are unchanged."""
        self.table.merge(updates_df.withColumn("updated_at", lit(resolve_as_of(as_of))))


def get_marts(spark: SparkSession, warehouse: Warehouse) -> list[Mart]:
    return [
        Mart.zone(spark, warehouse.zone_mart),
        Mart.hourly(spark, warehouse.hourly_mart),
    ]


def readiness(spark: SparkSession, fact_table: str, start: Day, end: Day) -> DataFrame:
    """Report whether facts exist for each date from ``start`` to ``end``, without waiting for them to arrive."""
    ingestion_stats_df = (
        DayTable(spark, fact_table, FACTS)
        .read(start, end)
        .groupBy(col("pickup_date").alias("run_date"))
        .agg(
            count("*").alias("fact_rows"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
    )
    all_dates_df = (
        build_date_range(spark, start, end, "run_date")
        .join(ingestion_stats_df, "run_date", "left")
        .fillna({"fact_rows": 0})
    )
    return all_dates_df.select(
        "run_date",
        (col("fact_rows") > 0).alias("is_ready"),
        "fact_rows",
        "last_ingested",
    )


def build_day(
    spark: SparkSession,
    run_date: Day,
    warehouse: Warehouse,
    *,
    as_of: datetime | None = None
) -> bool:
    """Build both marts for ``run_date``. Returns False without writing anything if the date has no facts yet."""
    if DayTable(spark, warehouse.facts, FACTS).read(run_date, run_date).isEmpty():
        return False
    backfill(spark, run_date, run_date, warehouse, as_of=as_of)
    return True


def backfill(
    spark: SparkSession,
    start: Day,
    end: Day,
    warehouse: Warehouse,
    *,
    as_of: datetime | None = None
) -> None:
    """Rebuild both marts from ``start`` to ``end``, with one scan and one merge per mart for the entire range."""
    _rebuild_marts(
        spark,
        warehouse,
        partial(DayTable(spark, warehouse.facts, FACTS).read, start, end),
        as_of,
    )


def rebuild_days(
    spark: SparkSession,
    warehouse: Warehouse,
    days: Collection[str],
    *,
    as_of: datetime | None = None
) -> None:
    """Rebuild both marts for the given days, formatted as ``YYYY-MM-DD``."""
    if days:
        _rebuild_marts(
            spark,
            warehouse,
            partial(DayTable(spark, warehouse.facts, FACTS).read_days, days),
            as_of,
        )


def refresh_stale(
    spark: SparkSession, warehouse: Warehouse, *, as_of: datetime | None = None
) -> dict[str, set[str]]:
    """Rebuild days that are missing from a mart or have new facts since their last build, and return them per mart."""
    facts = DayTable(spark, warehouse.facts, FACTS)
    now = resolve_as_of(as_of)
    last_ingested_df = (
        facts.read_all()
        .groupBy(col("pickup_date").alias("stat_date"))
        .agg(F.max("ingestion_timestamp").alias("last_ingested"))
    )

    def refresh_mart(mart: Mart) -> set[str]:
        last_built_df = (
            mart.table.read_all()
            .groupBy("stat_date")
            .agg(F.max("updated_at").alias("last_built"))
        )
        stale_df = last_ingested_df.join(last_built_df, "stat_date", "left").filter(
            "last_built IS NULL OR last_ingested > last_built"
        )
        days = mart.table.days_of(stale_df)
        mart.rebuild_from(partial(facts.read_days, days), now)
        return days

    marts = get_marts(spark, warehouse)
    with cached(last_ingested_df):
        refreshed_days = run_concurrently(
            spark, *(partial(refresh_mart, mart) for mart in marts)
        )
    return {mart.name: days for mart, days in zip(marts, refreshed_days, strict=True)}


def _rebuild_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    read_trips: Callable[[], DataFrame],
    as_of: datetime | None,
) -> None:
    now = resolve_as_of(as_of)
    run_concurrently(
        spark,
        *(
            partial(mart.rebuild_from, read_trips, now)
            for mart in get_marts(spark, warehouse)
        )
    )
