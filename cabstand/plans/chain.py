"""End-to-end pipeline in one call: raw files -> messages -> fact table -> zone mart -> top zones."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.clock import resolve_as_of
from cabstand.operators.reports import top_zones
from cabstand.plans.ingest import ingest_backlog
from cabstand.plans.marts import Mart
from cabstand.plans.publish import publish_trips
from cabstand.plans.warehouse import Warehouse
from cabstand.schemas import FACTS
from cabstand.sources.folders import subfolder_for_sources
from cabstand.sources.tables import DayTable
from cabstand.storage import Location


def run_chain(
    spark: SparkSession,
    sources: str | Sequence[str],
    root: str,
    *,
    as_of: datetime | None = None
) -> DataFrame:
    """Run every pipeline stage on the raw files, writing outputs under ``root``, and return each date's top ten zones.

    Every stage writes only what is missing from its output, so an interrupted run can be resumed by rerunning it.
    The mart is rebuilt only for the days affected by ``sources``.
    """
    now = resolve_as_of(as_of)
    root_folder = Location(spark, root)
    message_folder = (root_folder / "messages").path
    dead_letter_folder = (root_folder / "dead_letters").path

    publish_trips(spark, sources, message_folder, as_of=now)
    warehouse = Warehouse.under(root).create(spark)
    published_path = (root_folder / "messages" / subfolder_for_sources(sources)).path
    days = ingest_backlog(
        spark, published_path, warehouse.facts, dead_letter_folder, as_of=now
    )
    mart = Mart.zone(spark, warehouse.zone_mart)
    mart.rebuild_from(
        partial(DayTable(spark, warehouse.facts, FACTS).read_days, days), now
    )
    return top_zones(mart.table.read_all())
