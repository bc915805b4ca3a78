"""Storage locations of the fact table and the two marts."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cabstand.schemas import FACTS, HOURLY_MART, ZONE_MART
from cabstand.sources.tables import DayTable


@dataclass(frozen=True)
class Warehouse:
    """Paths of the three warehouse tables."""

    facts: str
    zone_mart: str
    hourly_mart: str

    @classmethod
    def under(cls, root: str) -> "Warehouse":
        """Return the default layout, with all three tables directly under ``root``."""
        root = root.rstrip("/")
        return cls(
            f"{root}/clean_trips", f"{root}/zone_stats", f"{root}/hourly_patterns"
        )

    def create(self, spark: SparkSession) -> "Warehouse":
        """Create any tables that do not exist yet. Existing tables are left unchanged."""
        for path, layout in (
            (self.facts, FACTS),
            (self.zone_mart, ZONE_MART),
            (self.hourly_mart, HOURLY_MART),
        ):
            DayTable.create(spark, path, layout)
        return self
