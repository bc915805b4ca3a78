"""Recover trips that the ingest stream dropped as late or dead-lettered, and append them to the fact table.

These trips keep their original ingestion timestamps, so a stale mart refresh cannot detect them. Rebuild their days
through ``after_append``, as the CLI does.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand.operators import canonical, dead_letters, dedupe, messages
from cabstand.schemas import FACTS, PUBLISH_ORDER
from cabstand.session import cached
from cabstand.settings import DedupeWindow, Thresholds
from cabstand.sources.folders import (
    DeadLetterFolder,
    MessageFolder,
    subfolder_for_sources,
    read_backlog,
)
from cabstand.sources.tables import AfterAppend, DayTable
from cabstand.workspace import materialize


def recover_late(
    spark: SparkSession,
    source: str,
    fact_table: str,
    *,
    window: DedupeWindow = DedupeWindow(),
    limits: Thresholds = Thresholds(),
    after_append: AfterAppend | None = None,
) -> DataFrame:
    """Append the trips whose valid messages all came after their window had closed, and return them.

    All copies of a trip share one closing time, so they were all late exactly if the first one was.
    """
    facts = DayTable(spark, fact_table, FACTS)
    valid_df = messages.filter_accepted(
        messages.screen(MessageFolder(spark, source).read(), limits=limits)
    )
    late_df = materialize(
        dedupe.deduplicate_by_publish_time(valid_df, window).filter(
            dedupe.is_late(window)
        )
    )
    days = facts.days_of(late_df)
    facts.append_new(
        canonical.select_fact_columns(late_df), dedupe.window_dedupe_key(window), days
    )
    if after_append is not None:
        after_append(days)
    return late_df


def replay_letters(
    spark: SparkSession,
    backlog: str,
    fact_table: str,
    quarantine_folder: str,
    *,
    as_of: datetime | None = None,
    limits: Thresholds = Thresholds(),
    after_append: AfterAppend | None = None,
) -> DataFrame:
    """Replay a dead-letter backlog: append the trips that now pass validation, and quarantine records that still fail.

    Returns the outcome of each dead letter. A rerun appends nothing and reports recovered records as duplicates.
    """
    facts = DayTable(spark, fact_table, FACTS)
    outcome = col("outcome")
    with cached(
        dead_letters.retry(read_backlog(spark, backlog), as_of, limits)
    ) as retried_df:
        days = facts.days_of(retried_df.filter(outcome.isNull()))
        with facts.writing():
            # Materialize before the append; recomputing afterwards would mark every recovered record as a duplicate.
            outcomes_df = materialize(
                dead_letters.resolve_retry_outcomes(retried_df, facts.read_days(days))
            )
            facts.append(
                canonical.select_fact_columns(
                    outcomes_df.filter(outcome == dead_letters.RECOVERED)
                )
            )

    failed_df = outcomes_df.filter(
        outcome.isin(dead_letters.UNPARSABLE, dead_letters.INVALID)
    )
    DeadLetterFolder(spark, quarantine_folder).append_new(
        failed_df, subfolder_for_sources(backlog), PUBLISH_ORDER
    )
    if after_append is not None:
        after_append(days)
    return outcomes_df.select("message_id", "outcome", "trip_id", "pickup_date")
