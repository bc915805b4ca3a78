"""Data quality audits of raw files, message deliveries and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.audits import deliveries, duplicates, money, raw_files, reconciliation
from cabstand.operators import canonical, messages
from cabstand.plans.ingest import RawLoad
from cabstand.queries.dataset import LOAD_TIME, Dataset
from cabstand.schemas import ZONE_MART


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of each raw file."""
    return raw_files.profile_columns(
        spark.read.parquet(Dataset(spark, data_dir).path("raw_trips"))
    )


def validation_rule_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the violation rate of each business rule per file and vendor."""
    return raw_files.compute_rule_violation_rates(
        canonical.to_trips(Dataset(spark, data_dir).raw_trips(), LOAD_TIME), LOAD_TIME
    )


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw trips whose total differs from the sum of their fare components."""
    return money.find_total_mismatches(Dataset(spark, data_dir).raw_trips())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses."""
    return money.match_refunds(Dataset(spark, data_dir).raw_trips())


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that are outliers for their route."""
    return money.find_fare_outliers(Dataset(spark, data_dir).facts())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips stored more than once, and where their copies disagree."""
    return duplicates.find_conflicting_duplicates(Dataset(spark, data_dir).facts())


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs of near-duplicate trips whose timestamps differ by a few seconds."""
    return duplicates.find_near_duplicate_groups(Dataset(spark, data_dir).facts())


def message_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose trip ID or attributes are inconsistent with their payload."""
    return deliveries.find_integrity_violations(
        messages.parse(Dataset(spark, data_dir).messages())
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily deliveries by outcome: rejected, late, stored or duplicate."""
    return deliveries.summarize_delivery_outcomes(
        messages.screen(Dataset(spark, data_dir).messages())
    )


def lateness_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trips and revenue that would be lost at each allowed-lateness threshold."""
    return deliveries.compute_late_data_loss(
        messages.screen(Dataset(spark, data_dir).messages())
    )


def source_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile valid raw trips with the fact table per date."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.compute_load_completeness(
        RawLoad(dataset.raw_trips(), LOAD_TIME).valid_copies(), dataset.facts()
    )


def mart_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the prior zone mart and the fact table."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.detect_mart_drift(
        dataset.table("prior_zone_stats", ZONE_MART.schema), dataset.facts()
    )
