"""Queries that load, partition, cluster, archive and read the fact table."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cabstand.audits.layout import build_layout_report
from cabstand.operators import dedupe
from cabstand.plans.chain import run_chain
from cabstand.plans.ingest import RawLoad, ingest_backlog, load_raw_trips
from cabstand.plans.recovery import recover_late
from cabstand.queries.dataset import (
    LOAD_TIME,
    STORED_TABLES,
    Dataset,
    create_temp_table,
)
from cabstand.schemas import FACTS
from cabstand.session import run_concurrently
from cabstand.sources.folders import TripArchive, subfolder_for_sources
from cabstand.workspace import create_temp_folder

log = logging.getLogger(__name__)

SECOND_WEEK = (date(2024, 1, 8), date(2024, 1, 14))


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips into an empty fact table and return its rows."""
    source_path = Dataset(spark, data_dir).path("raw_trips")
    fact_table = create_temp_table(spark, FACTS)
    dead_letter_folder = create_temp_folder(spark, "dead-letters")
    log.info(
        "%s",
        load_raw_trips(
            spark,
            source_path,
            fact_table.path,
            dead_letter_folder.path,
            as_of=LOAD_TIME,
        ),
    )
    return fact_table.read_all()


def batch_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages into an empty fact table in one bounded run and return its rows."""
    source_path = Dataset(spark, data_dir).path("trip_messages")
    fact_table = create_temp_table(spark, FACTS)
    dead_letter_folder = create_temp_folder(spark, "dead-letters")
    ingest_backlog(
        spark, source_path, fact_table.path, dead_letter_folder.path, as_of=LOAD_TIME
    )
    return fact_table.read_all()


def append_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw trips to a copy of the fact table, and count each date's rows before and after."""
    dataset = Dataset(spark, data_dir)
    fact_table = dataset.working_copy("trip_facts")
    RawLoad(dataset.raw_trips(), LOAD_TIME).append_to(fact_table)

    before_df = (
        dataset.facts().groupBy("pickup_date").agg(count("*").alias("rows_before"))
    )
    after_df = (
        fact_table.read_all()
        .groupBy("pickup_date")
        .agg(
            count("*").alias("rows_after"), F.sum("total_amount").alias("total_revenue")
        )
    )
    joined_df = after_df.join(before_df, "pickup_date", "left").fillna(
        {"rows_before": 0}
    )
    return joined_df.selectExpr(
        "pickup_date",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
        "total_revenue",
    )


def recover_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the valid trips that the stream drops because all their valid deliveries arrive late."""
    return recover_late(
        spark,
        Dataset(spark, data_dir).path("trip_messages"),
        create_temp_table(spark, FACTS).path,
    )


def raw_to_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize messages, facts and the zone mart from raw trips, and return each date's ten busiest pickup zones."""
    source_path = Dataset(spark, data_dir).path("raw_trips")
    return run_chain(
        spark, source_path, create_temp_folder(spark, "chain").path, as_of=LOAD_TIME
    )


def assign_trip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fact row to a daily window by pickup time."""
    return dedupe.assign_windows(Dataset(spark, data_dir).facts())


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips within each daily window, keeping the earliest ingested row and the number of copies."""
    return dedupe.first_ingested(Dataset(spark, data_dir).facts())


def archive_trips_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact rows to a JSON Lines archive and read them back."""
    dataset = Dataset(spark, data_dir)
    archive = TripArchive(spark, create_temp_folder(spark, "archive").path)
    archive.write_batch(
        dataset.facts(), subfolder_for_sources(dataset.path("trip_facts"))
    )
    return archive.read()


def write_clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts and both marts as date-partitioned, clustered tables, and report each partition's file layout."""
    dataset = Dataset(spark, data_dir)

    def write_and_report(name: str) -> DataFrame:
        return build_layout_report(dataset.working_copy(name)).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(write_and_report, name) for name in STORED_TABLES)
        ),
    )


def scan_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one week from a date-partitioned copy of the fact table, pruning all other partitions."""
    return Dataset(spark, data_dir).working_copy("trip_facts").read(*SECOND_WEEK)
