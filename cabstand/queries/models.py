"""Model queries. Predictive models train on facts before the last week of the month and are evaluated on that week."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.models import anomalies, demand, tipping, trip_estimates, zone_clusters
from cabstand.models.evaluation import Evaluation
from cabstand.queries.dataset import Dataset

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2024, 1, 25)


def fare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted fare for each trip in the holdout set."""
    return _report_evaluation(
        trip_estimates.estimate_fares(
            Dataset(spark, data_dir).facts(), HOLDOUT_START_DATE
        )
    )


def trip_duration_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration in minutes for each trip in the holdout set."""
    return _report_evaluation(
        trip_estimates.estimate_durations(
            Dataset(spark, data_dir).facts(), HOLDOUT_START_DATE
        )
    )


def generous_tip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and predicted probability of a generous tip (20% of the fare) for each holdout card trip."""
    dataset = Dataset(spark, data_dir)
    return _report_evaluation(
        tipping.score_generous_tips(
            dataset.facts(), dataset.zones(), HOLDOUT_START_DATE
        )
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast pickups per zone for every hour of the holdout week."""
    return _report_evaluation(
        demand.forecast_week(Dataset(spark, data_dir).facts(), HOLDOUT_START_DATE)
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return zone_clusters.cluster_by_hourly_profile(Dataset(spark, data_dir).facts())


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason for each fact row."""
    return anomalies.compute_anomaly_scores(Dataset(spark, data_dir).facts())


def _report_evaluation(evaluation: Evaluation) -> DataFrame:
    log.info("%s", evaluation)
    return evaluation.predictions
