"""Queries for message parsing and dead-letter handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand.operators import dead_letters, messages
from cabstand.plans.recovery import replay_letters
from cabstand.queries.dataset import LOAD_TIME, Dataset
from cabstand.schemas import PUBLISH_ORDER, TRIP
from cabstand.sources.folders import (
    DeadLetterFolder,
    subfolder_for_sources,
    read_backlog,
)
from cabstand.workspace import create_temp_folder


def parse_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip record from each successfully parsed message."""
    parsed_df = messages.parse(Dataset(spark, data_dir).messages())
    return messages.filter_accepted(parsed_df).select(
        "message_id", "publish_time", *TRIP.names
    )


def parse_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that fail parsing, with the failure reason and a truncated payload."""
    return dead_letters.parse_failures(
        messages.parse(Dataset(spark, data_dir).messages())
    )


def validation_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead letters for messages that parse but fail validation, with the errors and the full trip record."""
    return union_dead_letters(spark, data_dir).filter(
        col("error") == messages.VALIDATION_FAILED
    )


def union_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead letters for both parse and validation failures."""
    return serialize_dead_letters(
        dead_letters.from_rejected_messages(
            messages.screen(Dataset(spark, data_dir).messages())
        )
    )


def write_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dead letters for all rejected messages, then read them back and summarize them."""
    dataset = Dataset(spark, data_dir)
    folder = DeadLetterFolder(spark, create_temp_folder(spark, "dead-letters").path)
    dead_letters_df = dead_letters.from_rejected_messages(
        messages.screen(dataset.messages())
    )
    folder.append_new(
        dead_letters_df,
        subfolder_for_sources(dataset.path("trip_messages")),
        PUBLISH_ORDER,
    )
    return dead_letters.summarize(folder.read())


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dead-letter backlog by date, error type and violated rule."""
    return dead_letters.summarize(
        read_backlog(spark, Dataset(spark, data_dir).path("dead_letter_backlog"))
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog into a copy of the fact table and return each dead letter's outcome."""
    dataset = Dataset(spark, data_dir)
    fact_table = dataset.working_copy("trip_facts")
    quarantine_folder = create_temp_folder(spark, "quarantine")
    return replay_letters(
        spark,
        dataset.path("dead_letter_backlog"),
        fact_table.path,
        quarantine_folder.path,
        as_of=LOAD_TIME,
    )


def serialize_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Select each dead letter's message ID, error type and JSON payload (aliased as ``value``)."""
    return dead_letters_df.select("message_id", "error", col("payload").alias("value"))
