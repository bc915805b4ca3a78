"""Convert raw trip files into messages for the ingest stream."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from cabstand.operators import canonical, conform, messages
from cabstand.sources.folders import MessageFolder, subfolder_for_sources
from cabstand.sources.raw_files import read_raw_trips
from cabstand.storage import repartition_if_small


@dataclass(frozen=True)
class PublishCounts:
    """Row counts for a publish run.

    Each ``loaded`` row is either ``transformed`` or ``skipped``. In a dry run, ``published`` is the number of rows
    that would be published.
    """

    loaded: int
    transformed: int
    skipped: int
    published: int


def publish_trips(
    spark: SparkSession,
    sources: str | Sequence[str],
    destination: str,
    *,
    limit: int | None = None,
    dry_run: bool = False,
    as_of: datetime | None = None,
) -> PublishCounts:
    """Write one message for each raw row that matches the canonical schema. A dry run only returns the counts.

    Business rules and deduplication are left to the ingest job. The first run is a single pass; reruns over the
    same sources write only the missing messages, even if new files have arrived since.
    """
    message_sink = MessageFolder(spark, destination)
    subfolder = subfolder_for_sources(sources)
    raw_df = read_raw_trips(
        spark, sources, None if dry_run else message_sink.file_register(subfolder)
    )
    trips_df = canonical.to_trips(
        repartition_if_small(conform.limit_in_read_order(raw_df, limit)), as_of
    )
    if dry_run:
        return PublishCounts(**trips_df.agg(*_count_metrics()).first().asDict())
    observation = Observation()
    messages_df = messages.to_messages(
        trips_df.observe(observation, *_count_metrics()).filter("fits_schema")
    )
    message_sink.append_new(messages_df, subfolder, ["message_id", "attr_trip_id"])
    return PublishCounts(**observation.get)


def counts_per_file(raw_df: DataFrame) -> DataFrame:
    """Return the dry-run counts for each source file."""
    return (
        raw_df.withColumn("fits_schema", canonical.fits_schema())
        .groupBy("source_file")
        .agg(*_count_metrics())
    )


def _count_metrics() -> list[Column]:
    fits_schema = col("fits_schema")
    return [
        count("*").alias("loaded"),
        count_if(fits_schema).alias("transformed"),
        count_if(~fits_schema).alias("skipped"),
        count_if(fits_schema).alias("published"),
    ]
