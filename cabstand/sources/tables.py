"""Parquet tables partitioned by day: the fact table, the marts, and the tables updated by streaming jobs."""

from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from cabstand.functions.clock import Day, to_date
from cabstand.functions.columns import alias_columns
from cabstand.leases import Lease
from cabstand.schemas import TableLayout
from cabstand.session import cached, configure
from cabstand.storage import (
    SUCCESS_MARKER_OPTION,
    Location,
    OwnFolder,
    append_writer,
    empty_dataframe,
)

# Post-write callback that receives the days of all loaded rows, new or not, e.g. to rebuild those mart partitions.
AfterAppend = Callable[[set[str]], None]

_APPENDS = "_appends"
_STAGING = "_merges"
_APPLIED = "_APPLIED"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame or stored files do not match the table's declared schema."""


class DayTable:
    """A day-partitioned table at ``path``. Reads may run concurrently, and writes are serialized by a lease.

    Unpartitioned Parquet files can also be read through this class, but not written.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        """Open an existing table. Raises if it is missing, so a mistyped path cannot create a second table."""
        self.spark = configure(spark)
        self.layout = layout
        self.location = Location(spark, path).require("table")
        self._lease = Lease(self.location)
        self._files_checked = False

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: TableLayout) -> "DayTable":
        """Open the table, creating an empty one if it does not exist."""
        Location(spark, path).make_folder()
        return cls(spark, path, layout)

    @property
    def path(self) -> str:
        return self.location.path

    def read(self, start: Day, end: Day) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, pruning all other partitions. Both bounds are required."""
        start_date = to_date(start)
        end_date = to_date(end)
        df = self._scan(
            lambda day: start_date.isoformat() <= day <= end_date.isoformat()
        )
        return df.filter(col(self.layout.day).between(start_date, end_date))

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the partitions for ``days``, given as ``YYYY-MM-DD`` strings."""
        return self._scan(lambda day: day in days).filter(
            col(self.layout.day).isin(*sorted(days))
        )

    def read_all(self) -> DataFrame:
        """Read every row. This is a separate method so that a full table scan is always explicit."""
        return self._scan(lambda day: True)

    def stored_days(self) -> list[str]:
        """List the days that have a partition, in ascending order."""
        prefix = f"{self.layout.day}="
        return [
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        ]

    def days_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct days in ``df``. The result size is bounded by the date range, not the row count."""
        days = df.select(self.layout.day).dropna().distinct()
        return {
            day for (day,) in days.select(col(self.layout.day).cast("string")).collect()
        }

    def writing(self) -> AbstractContextManager[None]:
        """Hold the lease for a read-then-write block, excluding all other writers, including other threads."""
        return self._lease.held()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating. A null in a required column fails the write and nothing is stored."""
        with self.writing():
            self._prepare_for(df)
            self._append(self._guarded(df))

    def append_new(
        self,
        df: DataFrame,
        key_columns: Sequence[Column] | None = None,
        days: Collection[str] | None = None,
    ) -> None:
        """Append the rows returned by ``unseen``. A retry after a partial write adds only the missing rows."""
        with self.writing():
            self._prepare_for(df)
            self._append(self._guarded(self.unseen(df, key_columns, days)))

    def unseen(
        self,
        df: DataFrame,
        key_columns: Sequence[Column] | None = None,
        days: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. ``key_columns`` defaults to the table's key.

        Only the relevant partitions are read. Finding them takes an extra pass over ``df`` unless ``days`` is given.
        """
        if not self.stored_days():
            return df
        existing = self.read_days(self.days_of(df) if days is None else days)
        join_keys = {
            f"_key{i}": column
            for i, column in enumerate(key_columns or map(col, self.layout.key))
        }
        # Deduplicate the keys so that a hot key is collapsed before the shuffle.
        existing_keys = existing.select(*alias_columns(join_keys)).distinct()
        return (
            df.withColumns(join_keys)
            .join(existing_keys, list(join_keys), "left_anti")
            .select(*df.columns)
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df`` by key: replace matching rows and insert the rest. Keys are never deleted.

        Only the partitions in ``df`` are rewritten. Overwriting a partition is not atomic, so the merged data is
        staged first. If the job fails midway, reads use the staged copy and the next write finishes applying it.
        """
        with self.writing():
            self._prepare_for(df)
            with cached(self._guarded(df)) as updates:
                days_to_rewrite = self.days_of(updates).intersection(self.stored_days())
                if not days_to_rewrite:
                    self._append(updates)
                    return
                unchanged = self._read_folders(days_to_rewrite).join(
                    updates, list(self.layout.key), "left_anti"
                )
                staging = OwnFolder.make(self.location / _STAGING, "merge")
                append_writer(updates.unionByName(unchanged)).option(
                    SUCCESS_MARKER_OPTION, False
                ).parquet(staging.path)
            # Confirm the lease before committing, so data staged under an expired lease is never applied.
            self._lease.confirm()
            staging.mark_complete()
            self._replace_days_from(staging)
            staging.remove()

    def _scan(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        days = set(filter(partition_filter, self.stored_days()))
        staging = self._unfinished_merge()
        if staging is None:
            return self._read_folders(days)
        merged = self._read_files(staging)
        return self._read_folders(days - self.days_of(merged)).unionByName(merged)

    def _read_folders(self, days: Collection[str]) -> DataFrame:
        if days:
            return self._read_files(
                *map(self._day_folder, sorted(days)), basePath=self.path
            )
        if self._has_foreign_entries():
            return self._read_files(self.location)
        return empty_dataframe(self.spark, self.layout.schema)

    def _read_files(self, *sources: Location, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.layout.schema).options(**options)
        return reader.parquet(*(source.path for source in sources)).select(
            *self.layout.schema.names
        )

    def _unfinished_merge(self) -> Location | None:
        """Find a fully staged but unapplied merge. Every write applies it first, so there is at most one."""
        folders = (
            self.location / _STAGING / name
            for name in (self.location / _STAGING).names()
        )
        return next(
            (
                folder
                for folder in folders
                if folder.is_complete() and not (folder / _APPLIED).exists()
            ),
            None,
        )

    def _append(self, df: DataFrame) -> None:
        """Append via a unique staging path, as Spark's commit clears a temp folder shared by all writes to a path."""
        with OwnFolder.make(self.location / _APPENDS, "append") as staging:
            self._laid_out(df).write.mode("append").partitionBy(
                self.layout.day
            ).parquet(staging.path)
            self._lease.confirm()
            staging.hand_over(self.location)

    def _replace_days_from(self, staging: Location) -> None:
        writer = self._laid_out(self._read_files(staging)).write.partitionBy(
            self.layout.day
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        (staging / _APPLIED).touch()

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df``. With range partitioning, a large day's files overlap only at boundary keys."""
        sort_keys = (self.layout.day, *self.layout.cluster_by)
        spread_by = self.layout.spread_by
        repartitioned = (
            df.repartitionByRange(*sort_keys, spread_by)
            if spread_by
            else df.hint("rebalance", self.layout.day)
        )
        return repartitioned.sortWithinPartitions(*sort_keys)

    def _guarded(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order, enforcing NOT NULL on required columns."""

        def build_column_expr(field: StructField) -> str:
            error_expr = f"raise_error('required column {field.name} is null')"
            return (
                field.name
                if field.nullable
                else f"coalesce({field.name}, {error_expr}) AS {field.name}"
            )

        return df.selectExpr(*map(build_column_expr, self.layout.schema))

    def _prepare_for(self, df: DataFrame) -> None:
        validate_schema(df.schema, self.layout.schema, f"rows for {self.path}")
        if staging := self._unfinished_merge():
            self._replace_days_from(staging)
        self._check_stored_files()

    def _check_stored_files(self) -> None:
        if self._files_checked:
            return
        if self._has_foreign_entries():
            raise SchemaMismatch(f"{self.path} is not partitioned by {self.layout.day}")
        folders = (self._day_folder(day) for day in reversed(self.stored_days()))
        latest = next((folder for folder in folders if folder.names()), None)
        if latest is not None:
            file_schema = StructType(
                [field for field in self.layout.schema if field.name != self.layout.day]
            )
            validate_schema(
                self.spark.read.parquet(latest.path).schema,
                file_schema,
                f"files in {latest.path}",
            )
        self._files_checked = True

    def _has_foreign_entries(self) -> bool:
        return any(
            not name.startswith(f"{self.layout.day}=") for name in self.location.names()
        )

    def _day_folder(self, day: str) -> Location:
        return self.location / f"{self.layout.day}={day}"


def validate_schema(
    actual_schema: StructType, expected_schema: StructType, label: str
) -> None:
    """Raise ``SchemaMismatch`` unless both schemas have the same column names and types, in any order."""
    actual, expected = (
        {f"{field.name} {field.dataType.simpleString()}" for field in schema}
        for schema in (actual_schema, expected_schema)
    )
    if actual != expected:
        raise SchemaMismatch(
            f"{label} lack {sorted(expected - actual)} and have undeclared {sorted(actual - expected)}"
        )
