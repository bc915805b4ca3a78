"""Batch loads into the fact table, from raw files or a message backlog. No records are treated as late."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from cabstand.functions.clock import collect_distinct_days, resolve_as_of
from cabstand.functions.trips import trip_id
from cabstand.operators import canonical, dead_letters, dedupe, messages, rules
from cabstand.schemas import FACTS, PUBLISH_ORDER
from cabstand.session import run_concurrently
from cabstand.settings import DedupeWindow, Thresholds
from cabstand.sources.folders import (
    DeadLetterFolder,
    MessageFolder,
    TripArchive,
    subfolder_for_sources,
)
from cabstand.sources.raw_files import read_raw_trips
from cabstand.sources.tables import AfterAppend, DayTable
from cabstand.storage import repartition_if_small
from cabstand.workspace import ScratchTable


@dataclass(frozen=True)
class LoadCounts:
    """Counts of raw rows read (``loaded``), schema violations (``skipped``) and rule violations (``invalid``)."""

    loaded: int
    skipped: int
    invalid: int


class RawLoad:
    """Loads conformed raw rows. Validation precedes deduplication, so an invalid row never replaces a valid one."""

    def __init__(
        self,
        raw: DataFrame,
        as_of: datetime | None = None,
        limits: Thresholds = Thresholds(),
    ):
        self._raw = raw
        self._now = resolve_as_of(as_of)
        self._limits = limits

    def valid_copies(self) -> DataFrame:
        """Return all valid trips, including duplicates."""
        return rules.valid(
            self._judged(repartition_if_small(self._raw)).filter("fits_schema")
        )

    def trips(self) -> DataFrame:
        """Return the first valid record for each trip, with its lineage columns."""
        return dedupe.deduplicate_by_read_order(self.valid_copies())

    def append_to(self, facts: DayTable, days: Collection[str] | None = None) -> None:
        """Append the ``trips`` that are not already in ``facts``. Passing their ``days`` avoids an extra scan."""
        days = facts.days_of(self.valid_copies()) if days is None else days
        facts.append_new(canonical.select_fact_columns(self.trips()), days=days)

    def dead_letters(self) -> DataFrame:
        return dead_letters.from_invalid_trips(
            self._judged(self._raw).filter("fits_schema")
        )

    def screen(
        self, scratch_table: ScratchTable
    ) -> tuple[DataFrame, LoadCounts, set[str]]:
        """Return the dead letters (staged in ``scratch_table``), row counts and valid trips' days from one scan."""
        observation = Observation()
        days = collect_distinct_days(
            when(expr("fits_schema AND is_valid"), col("pickup_date"))
        )
        # Only the few invalid rows need a trip id, so derive it after observing the counts.
        observed_df = (
            self._judged(repartition_if_small(self._raw))
            .drop("trip_id")
            .observe(observation, *_count_metrics(), days.alias("days"))
        )
        with_id_df = observed_df.filter("fits_schema").withColumn("trip_id", trip_id())
        dead_letters_df = scratch_table.store(
            dead_letters.from_invalid_trips(with_id_df)
        )
        *counts, days = observation.get.values()
        return dead_letters_df, LoadCounts(*counts), set(days)

    def counts_per_file(self) -> DataFrame:
        """Return the ``LoadCounts`` metrics for each ``source_file``."""
        return self._judged(self._raw).groupBy("source_file").agg(*_count_metrics())

    def _judged(self, raw: DataFrame) -> DataFrame:
        return rules.with_errors(
            canonical.to_trips(raw, self._now), "ingestion_timestamp", self._limits
        )


def load_raw_trips(
    spark: SparkSession,
    sources: str | Sequence[str],
    fact_table: str,
    dead_letter_folder: str,
    *,
    as_of: datetime | None = None,
    limits: Thresholds = Thresholds(),
    after_append: AfterAppend | None = None,
) -> LoadCounts:
    """Load historical raw files directly into an existing fact table, without publishing messages.

    The source is scanned twice, which is cheaper than caching it: once for dead letters and counts, once for trips.
    """
    facts = DayTable(spark, fact_table, FACTS)
    dead_letter_sink = DeadLetterFolder(spark, dead_letter_folder)
    subfolder = subfolder_for_sources(sources)
    load = RawLoad(
        read_raw_trips(spark, sources, dead_letter_sink.file_register(subfolder)),
        as_of,
        limits,
    )
    with ScratchTable() as scratch_table:
        dead_letters_df, counts, days = load.screen(scratch_table)
        run_concurrently(
            spark,
            partial(load.append_to, facts, days),
            partial(
                dead_letter_sink.append_new,
                dead_letters_df,
                subfolder,
                ["source_file", "message_id"],
            ),
        )
    if after_append is not None:
        after_append(days)
    return counts


def ingest_backlog(
    spark: SparkSession,
    source: str,
    fact_table: str,
    dead_letter_folder: str,
    archive_folder: str | None = None,
    *,
    window: DedupeWindow = DedupeWindow(),
    limits: Thresholds = Thresholds(),
    as_of: datetime | None = None,
) -> set[str]:
    """Ingest all messages in ``source`` into an existing fact table. This is the batch mode of the ingest stream.

    Returns the pickup days of the backlog's trips.
    """
    facts = DayTable(spark, fact_table, FACTS)
    validated_df = messages.screen(
        MessageFolder(spark, source).read(), resolve_as_of(as_of), limits
    )
    dead_letter_sink = DeadLetterFolder(spark, dead_letter_folder)
    subfolder = subfolder_for_sources(source)

    # Parsing is the expensive step, so materialize its result once, without the payloads of valid messages.
    with ScratchTable() as parsed_table, ScratchTable() as deduplicated_table:
        trip_days = collect_distinct_days(when(isnull("error"), col("pickup_date")))
        parsed_df, metrics = parsed_table.store_measured(
            dead_letters.to_trips_and_dead_letters(validated_df), days=trip_days
        )
        days = set(metrics["days"])
        trips_df = canonical.select_fact_columns(
            dedupe.deduplicate_by_publish_time(
                messages.filter_accepted(parsed_df), window
            )
        )
        writes = [
            partial(
                dead_letter_sink.append_new,
                messages.rejected(parsed_df),
                subfolder,
                PUBLISH_ORDER,
            )
        ]
        if archive_folder is not None:
            trips_df, archive = deduplicated_table.store(trips_df), TripArchive(
                spark, archive_folder
            )
            writes.append(
                partial(
                    archive.append_new,
                    trips_df,
                    subfolder,
                    ["trip_id", "pickup_datetime"],
                )
            )
        run_concurrently(
            spark,
            partial(facts.append_new, trips_df, dedupe.window_dedupe_key(window), days),
            *writes,
        )
    return days


def _count_metrics() -> list[Column]:
    fits_schema = col("fits_schema")
    return [
        count("*").alias("loaded"),
        count_if(~fits_schema).alias("skipped"),
        count_if(fits_schema & ~col("is_valid")).alias("invalid"),
    ]
