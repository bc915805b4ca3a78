"""Replay historical data through a streaming job in ordered, bounded micro-batches."""

from collections.abc import Sequence
from functools import partial
from math import ceil
from time import sleep, time

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cabstand.session import configure, run_concurrently
from cabstand.storage import Location, OwnFolder
from cabstand.streaming.runner import StreamOptions
from cabstand.workspace import create_temp_folder

_FILE_BYTES = 256 * 2**20
# Object store modification times have one-second resolution.
_MTIME_STEP_SECONDS = 1.1


def replay(
    spark: SparkSession,
    table: str,
    schema: StructType,
    order_by: Sequence[str],
    min_batches: int = 2,
) -> tuple[str, StreamOptions]:
    """Copy a Parquet table into files that a stream reads in the order given by ``order_by``.

    Returns the source directory for the job and options that process all its files and then stop. Each batch has
    one file per core, so the number of batches grows with the table size.
    """
    table_location = Location(configure(spark), table).require("table")
    temp_folder = create_temp_folder(spark, "replay")
    source = OwnFolder.make(temp_folder, "source")
    files_per_batch = spark.sparkContext.defaultParallelism
    file_count = max(
        min_batches * files_per_batch,
        ceil(table_location.size_in_bytes() / _FILE_BYTES),
    )

    # Use the row index as a tiebreaker so that a skewed sort key can span several files.
    df = spark.read.schema(schema).parquet(table).select("*", "_metadata.row_index")
    df.repartitionByRange(file_count, *order_by, "row_index").drop(
        "row_index"
    ).write.mode("append").parquet(source.path)

    files = [
        source / name
        for name in sorted(source.names(), key=lambda name: int(name.split("-")[1]))
    ]
    if not _set_ascending_mtimes(files):
        with source:
            source = _copy_in_order(
                files, files_per_batch, OwnFolder.make(temp_folder, "source")
            )
    return source.path, StreamOptions(
        (temp_folder / "checkpoint").path,
        max_files_per_batch=files_per_batch,
        drain=True,
    )


def batch_count(spark: SparkSession, source: str, options: StreamOptions) -> int:
    """Return the number of micro-batches needed to consume a ``replay`` source."""
    return ceil(len(Location(spark, source).names()) / options.max_files_per_batch)


def _set_ascending_mtimes(files: list[Location]) -> bool:
    """Set ascending modification times, which determine file stream order. Return False if the store ignores them."""
    first_millis = (int(time()) - len(files) - 1) * 1000
    for index, file in enumerate(files):
        file.set_modified_millis(first_millis + index * 1000)
    return not files or files[0].modified_millis() == first_millis


def _copy_in_order(
    files: list[Location], files_per_batch: int, target: OwnFolder
) -> OwnFolder:
    """Copy files in batches, sleeping between batches so that the store assigns ascending modification times."""

    def copy_file(index: int) -> None:
        target.spark.read.parquet(files[index].path).coalesce(1).write.parquet(
            (target / f"{index:08d}").path
        )

    for start in range(0, len(files), files_per_batch):
        sleep(_MTIME_STEP_SECONDS if start else 0)
        batch_indices = range(start, min(start + files_per_batch, len(files)))
        run_concurrently(
            target.spark, *(partial(copy_file, index) for index in batch_indices)
        )
    return target
