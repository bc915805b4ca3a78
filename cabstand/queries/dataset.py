"""Readers and reporting period for a folder of trip tables, each a Parquet file or folder named ``<name>.parquet``."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand import schemas
from cabstand.plans.warehouse import Warehouse
from cabstand.schemas import TableLayout
from cabstand.session import configure
from cabstand.sources.folders import MessageFolder
from cabstand.sources.raw_files import read_raw_trips
from cabstand.sources.tables import DayTable
from cabstand.sources.zones import to_zone_dimension
from cabstand.workspace import create_temp_folder

# The reporting month, with fixed load and mart build timestamps so that results are reproducible.
MONTH = (date(2024, 1, 1), date(2024, 1, 31))
LOAD_TIME = datetime(2024, 2, 1, tzinfo=UTC)
BUILD_TIME = datetime(2024, 2, 1, 6, tzinfo=UTC)

# Tables holding the initial warehouse state, before any job has run.
STORED_TABLES = {
    "trip_facts": schemas.FACTS,
    "prior_zone_stats": schemas.ZONE_MART,
    "prior_hourly_patterns": schemas.HOURLY_MART,
}


class Dataset:
    """Read access to the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def raw_trips(self, name: str = "raw_trips") -> DataFrame:
        """Read source rows in the raw trip schema."""
        return read_raw_trips(self.spark, self.path(name))

    def messages(self) -> DataFrame:
        return MessageFolder(self.spark, self.path("trip_messages")).read()

    def facts(self) -> DataFrame:
        return self.table("trip_facts", schemas.TRIP)

    def zones(self) -> DataFrame:
        return to_zone_dimension(self.table("zone_lookup", schemas.ZONE_LIST))

    def requests(self) -> DataFrame:
        return self.table("report_requests", schemas.REPORT_REQUEST)

    def warehouse(self) -> Warehouse:
        """Return a warehouse pointing at the original fact table and both marts, for read-only jobs."""
        return Warehouse(*map(self.path, STORED_TABLES))

    def working_copy(self, name: str) -> DayTable:
        """Copy one of ``STORED_TABLES`` to a temporary date-partitioned table, for jobs that write."""
        layout = STORED_TABLES[name]
        temp_table = create_temp_table(self.spark, layout)
        temp_table.append(self.table(name, layout.schema))
        return temp_table


def create_temp_table(spark: SparkSession, layout: TableLayout) -> DayTable:
    """Create an empty temporary table in the shared folder."""
    return DayTable(spark, create_temp_folder(spark, "table").path, layout)
