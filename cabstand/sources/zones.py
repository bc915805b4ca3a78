"""The zone dimension, loaded from the published CSV list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from cabstand.schemas import ZONE, ZONE_LIST
from cabstand.sources.tables import validate_schema
from cabstand.storage import Location

# RFC 4180: embedded quotes are escaped by doubling, values may span lines, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_zone_dimension(zone_list: DataFrame) -> DataFrame:
    """Rename the zone list's columns to match the dimension schema."""
    return zone_list.select(*ZONE_LIST.names).toDF(*ZONE.names)


def read_zone_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV, mapping columns by position. Empty strings become null and other text is unchanged."""
    Location(spark, path).require("zone list")
    zone_list = (
        spark.read.schema(ZONE_LIST).options(mode="FAILFAST", **CSV_DIALECT).csv(path)
    )
    return to_zone_dimension(zone_list).replace("", None)


def read_zones(spark: SparkSession, table_path: str) -> DataFrame:
    Location(spark, table_path).require("zone table")
    return spark.read.schema(ZONE).parquet(table_path)


def load_zones(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Overwrite the dimension at ``table_path`` with the CSV list at ``source``, and return it.

    The list is validated before the table is modified. Null zone ids are rejected, as are duplicate ids, which would
    double-count trips in every report that joins to zones. A folder with a different schema is never overwritten.
    """
    zones = read_zone_list(spark, source)
    invalid = (
        zones.groupBy("zone_id")
        .count()
        .filter(isnull("zone_id") | (col("count") > 1))
        .first()
    )
    if invalid is not None:
        reason = (
            "a row without a zone id"
            if invalid.zone_id is None
            else f"zone {invalid.zone_id} more than once"
        )
        raise ValueError(f"{source} has {reason}")
    if Location(spark, table_path).names():
        validate_schema(
            spark.read.parquet(table_path).schema, ZONE, f"files in {table_path}"
        )
    zones.write.mode("overwrite").parquet(table_path)
    return read_zones(spark, table_path)
