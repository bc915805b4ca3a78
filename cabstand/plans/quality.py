"""Run data quality checks on the warehouse tables, or on raw files before they are loaded."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.clock import Day
from cabstand.operators import canonical, quality
from cabstand.plans.warehouse import Warehouse
from cabstand.schemas import FACTS, HOURLY_MART, ZONE_MART, TableLayout
from cabstand.settings import Thresholds
from cabstand.sources.raw_files import read_raw_trips
from cabstand.sources.tables import DayTable
from cabstand.workspace import materialize


@dataclass(frozen=True)
class QualityResult:
    """Quality metrics and status for each checked date."""

    checks: DataFrame
    limits: Thresholds

    @property
    def reports(self) -> DataFrame:
        """The text report for each date that has facts."""
        return quality.render_text_reports(self.checks, self.limits)

    def materialized(self) -> "QualityResult":
        """Return a materialized copy of this result that can be reused without another scan."""
        return QualityResult(materialize(self.checks), self.limits)

    def raise_on_failure(self) -> None:
        """Raise a ``QualityError`` listing the failed checks, if there are any."""
        quality.raise_on_failure(quality.evaluate_gates(self.checks, self.limits))


def check_warehouse(
    spark: SparkSession,
    start: Day,
    end: Day,
    warehouse: Warehouse,
    *,
    also_other_dates: bool = False,
    fail_on_error: bool = False,
    limits: Thresholds = Thresholds(),
) -> QualityResult:
    """Run the quality checks for every date from ``start`` to ``end``. Dates without facts fail.

    ``also_other_dates`` includes out-of-range dates found in any table, which reveals unexpected partitions.
    With ``fail_on_error``, a failed gate raises a ``QualityError``.
    """

    def read_table(path: str, layout: TableLayout) -> DataFrame:
        table = DayTable(spark, path, layout)
        return table.read_all() if also_other_dates else table.read(start, end)

    metrics_df = quality.with_mart_counts(
        quality.compute_trip_metrics(read_table(warehouse.facts, FACTS), limits),
        read_table(warehouse.zone_mart, ZONE_MART),
        read_table(warehouse.hourly_mart, HOURLY_MART),
    )
    result = QualityResult(
        quality.with_status(
            quality.with_expected_dates(metrics_df, start, end), limits
        ),
        limits,
    )
    if fail_on_error:
        result = result.materialized()
        result.raise_on_failure()
    return result


def check_raw_files(
    spark: SparkSession,
    sources: str | Sequence[str],
    start: Day,
    end: Day,
    *,
    fail_on_error: bool = False,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one result per gate and date, covering ``start`` to ``end`` and any other pickup date in the files."""
    trips_df = canonical.to_trips(read_raw_trips(spark, sources).filter("conforms"))
    results_df = quality.evaluate_gates(
        quality.with_expected_dates(
            quality.compute_trip_metrics(trips_df, limits), start, end
        ),
        limits,
    )
    if fail_on_error:
        results_df = materialize(results_df)
        quality.raise_on_failure(results_df)
    return results_df
