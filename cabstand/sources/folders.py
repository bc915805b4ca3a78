"""Append-only output folders: messages, dead letters, the JSON archive and the load log.

Each write goes to a subfolder named after its input, such as a micro-batch or a set of source files. Writes are
idempotent: a retry appends only the rows missing from that subfolder, so it never duplicates or deletes data.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cabstand.functions.formatting import format_iso_timestamp
from cabstand.leases import Lease
from cabstand.operators.messages import json_fields
from cabstand.schemas import DEAD_LETTER, LOAD_LOG, MESSAGE, TRIP
from cabstand.session import configure
from cabstand.storage import (
    Location,
    append_writer,
    empty_dataframe,
    repartition_if_small,
)


class Folder:
    """A folder of records with a fixed schema. Subclasses set the schema and may override the Parquet format."""

    schema: StructType
    format = "parquet"
    options: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.location = Location(spark, path)

    @property
    def path(self) -> str:
        return self.location.path

    def read(self) -> DataFrame:
        """Read all records. Raises ``FileNotFoundError`` if the folder is missing."""
        return self._read(self.location.require("source"))

    def write_batch(self, df: DataFrame, subfolder: str) -> None:
        """Write a micro-batch idempotently, preserving duplicates within ``df``. A replay must pass the same rows."""
        target = self.location / subfolder
        if target.is_complete():
            return
        df = df.select(*self.schema.names)
        self._append(df.exceptAll(self._read(target)) if target.names() else df, target)

    def append_new(
        self, df: DataFrame, subfolder: str, key_columns: Sequence[str]
    ) -> None:
        """Append rows whose key is not yet in the subfolder. Matches by key, as a rerun may have later timestamps."""
        target = self.location / subfolder
        df = df.select(*self.schema.names)
        with Lease(target).held():
            if target.names():
                df = df.join(
                    self._read(target).select(*key_columns).distinct(),
                    list(key_columns),
                    "left_anti",
                )
            self._append(df, target)

    def file_register(self, subfolder: str) -> Location:
        """Return the location of the registry that keeps a subfolder's source file numbers stable across runs."""
        return self.location / subfolder / "_files"

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _append(self, df: DataFrame, target: Location) -> None:
        append_writer(self._as_stored(df)).options(**self.options).format(
            self.format
        ).save(target.path)

    def _read(self, source: Location) -> DataFrame:
        if not source.names():
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup="true", **self.options
        )
        return reader.format(self.format).load(source.path)


class MessageFolder(Folder):
    """Raw messages from the message bus: payload bytes, id, publish time and two routing attributes."""

    schema = MESSAGE

    def read(self) -> DataFrame:
        return repartition_if_small(super().read())


class JsonLinesFolder(Folder):
    """UTF-8 JSON Lines with explicit nulls. A malformed line fails the read instead of being parsed as nulls."""

    format = "json"
    options = {"ignoreNullFields": "false", "mode": "FAILFAST"}


class TripArchive(JsonLinesFolder):
    """Trips archived in the JSON message format. Fact rows round-trip without loss."""

    schema = TRIP

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*json_fields())


class DeadLetterFolder(JsonLinesFolder):
    """Dead letters, in the backlog format that the summary and replay jobs read."""

    schema = DEAD_LETTER

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return (
            super()
            ._as_stored(df)
            .withColumn("publish_time", format_iso_timestamp(col("publish_time")))
        )


class LoadLog(Folder):
    """Row counts by outcome for each raw file loaded by the file stream."""

    schema = LOAD_LOG

    def per_file(self) -> DataFrame:
        """Return one row per source file, with its counts summed across batches."""
        counts = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name != "source_file"
        )
        return self.read().groupBy("source_file").agg(*counts)


def read_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Read a dead-letter backlog from a ``DeadLetterFolder`` or a Parquet export of a dead-letter topic."""
    json_df = DeadLetterFolder(spark, path).read()
    if all(file.endswith(".json") for file in json_df.inputFiles()):
        return json_df
    return (
        spark.read.schema(DEAD_LETTER)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def subfolder_for_sources(sources: str | Sequence[str]) -> str:
    """Return a deterministic output subfolder name for a batch job that reads ``sources``."""
    paths = [sources] if isinstance(sources, str) else sorted(sources)
    return (
        "load-"
        + sha256("\n".join(path.rstrip("/") for path in paths).encode()).hexdigest()[
            :16
        ]
    )
