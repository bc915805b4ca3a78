"""Read raw trip files, whose schema has evolved over the years and may differ between files."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import count
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    shiftleft,
    struct,
    when,
)

from cabstand.leases import Lease
from cabstand.operators.conform import conform
from cabstand.schemas import PROVENANCE
from cabstand.session import configure
from cabstand.storage import Location, append_writer

# A derived source_seq holds the row index in this many low bits and the file number in the bits above them.
_ROW_BITS = 36
_MAX_BROADCAST_FILES = 500_000
_FILE_NUMBERS_SCHEMA = "_file_path string, _file_number bigint"
_LACKS_PROVENANCE = "source_seq IS NULL OR source_file IS NULL"


def read_raw_trips(
    spark: SparkSession, sources: str | Sequence[str], registry: Location | None = None
) -> DataFrame:
    """Read Parquet files or folders into the raw trip schema, with provenance and the ``conforms`` flag.

    Files may have missing columns, extra columns or conflicting types, even within one folder. Files without
    ``source_seq`` are ordered by path. With a ``registry``, each file keeps the number assigned when it was first
    read, and new files are numbered after it. Raises ``FileNotFoundError`` if a source is missing or empty.
    """
    configure(spark)
    paths = [sources] if isinstance(sources, str) else list(sources)
    for path in paths:
        if not Location(spark, path).require("source").names():
            raise FileNotFoundError(f"source has no trip files: {path}")

    scans = [_with_file_position(scan) for scan in _scan_by_schema(spark, paths)]
    # Parquet stores null counts per column, so the second check only reads footers.
    if not all(
        _has_provenance(scan) and scan.filter(_LACKS_PROVENANCE).isEmpty()
        for scan in scans
    ):
        file_numbers = _assign_file_numbers(
            spark, [file for scan in scans for file in scan.inputFiles()], registry
        )
        scans = [_with_provenance(scan, file_numbers) for scan in scans]
    return reduce(DataFrame.unionByName, map(conform, scans))


def _has_provenance(df: DataFrame) -> bool:
    return set(PROVENANCE.names) <= set(df.columns)


def _with_file_position(scan: DataFrame) -> DataFrame:
    """Add the file path, file name and row index to each row that lacks provenance."""
    position = struct(
        "_metadata.file_path", "_metadata.file_name", "_metadata.row_index"
    )
    if _has_provenance(scan):
        position = when(expr(_LACKS_PROVENANCE), position)
    return scan.select("*", position.alias("_at"))


def _assign_file_numbers(
    spark: SparkSession, files: Sequence[str], registry: Location | None
) -> DataFrame:
    """Number ``files`` in path order, reusing any numbers already recorded in ``registry``."""
    # Normalize local URIs: file listings use file:///x, while row metadata uses file:/x.
    paths = sorted({re.sub(r"^(\w+):///", r"\1:/", file) for file in files})
    numbered_paths = (
        list(zip(paths, count()))
        if registry is None
        else _register_files(paths, registry)
    )
    file_numbers = spark.createDataFrame(numbered_paths, _FILE_NUMBERS_SCHEMA)
    return (
        broadcast(file_numbers)
        if len(numbered_paths) <= _MAX_BROADCAST_FILES
        else file_numbers
    )


def _register_files(paths: list[str], registry: Location) -> list[tuple[str, int]]:
    spark = registry.spark
    with Lease(registry).held():
        existing = (
            dict(
                spark.read.schema(_FILE_NUMBERS_SCHEMA).parquet(registry.path).collect()
            )
            if registry.names()
            else {}
        )
        if added := list(
            zip((path for path in paths if path not in existing), count(len(existing)))
        ):
            append_writer(
                spark.createDataFrame(added, _FILE_NUMBERS_SCHEMA).repartition(1)
            ).parquet(registry.path)
    return [*existing.items(), *added]


def _with_provenance(df: DataFrame, file_numbers: DataFrame) -> DataFrame:
    """Fill in missing ``source_seq`` and ``source_file`` values in the output of ``_with_file_position``."""
    derived = {
        "source_seq": shiftleft("_file_number", _ROW_BITS) + col("_at.row_index"),
        # Spark returns a URI-encoded name. Escape literal plus signs so url_decode does not turn them into spaces.
        "source_file": expr("url_decode(replace(_at.file_name, '+', '%2B'))"),
    }
    provenance = {
        name: coalesce(name, value) if name in df.columns else value
        for name, value in derived.items()
    }
    joined = df.join(file_numbers, col("_at.file_path") == col("_file_path"), "left")
    return joined.withColumns(provenance).drop(*file_numbers.columns)


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true")


def _escape_globs(paths: list[str]) -> list[str]:
    """Escape glob characters, since Spark treats paths as patterns and source file names may contain them."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _scan_by_schema(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Return one DataFrame per group of files with compatible schemas.

    Schema changes are rare, so bisecting the sorted file list finds each one in a few steps.
    """
    if (full_scan := _merged_scan(spark, paths)) is not None:
        return [full_scan]
    files_by_schema = defaultdict(list)
    pending = [
        sorted(
            map(
                unquote,
                _reader(spark)
                .schema(PROVENANCE)
                .parquet(*_escape_globs(paths))
                .inputFiles(),
            )
        )
    ]
    while pending:
        files = pending.pop()
        middle = len(files) // 2
        for half in (files[:middle], files[middle:]):
            if (scan := _merged_scan(spark, half)) is None:
                pending.append(half)
            else:
                files_by_schema[scan.schema].extend(half)
    return [
        _reader(spark).schema(schema).parquet(*_escape_globs(files))
        for schema, files in files_by_schema.items()
    ]


def _merged_scan(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """Read ``paths`` with schema merging, or return None on a type conflict. Footers are compared on the executors."""
    try:
        return (
            _reader(spark).option("mergeSchema", "true").parquet(*_escape_globs(paths))
        )
    except (Py4JJavaError, PySparkException) as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        return None
