"""Trend, flow, approximation and graph queries over the full fact table."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.analytics import flows, payments, sampling, sketches, zone_graph, zones
from cabstand.queries.dataset import Dataset, create_temp_table
from cabstand.queries.marts import daily_zone_stats, hourly_patterns


def borough_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by zone, with zone names, borough and date subtotals, and a grand total."""
    dataset = Dataset(spark, data_dir)
    return zones.compute_borough_rollup(dataset.facts(), dataset.zones())


def zone_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly zone statistics."""
    return zones.compute_period_stats(Dataset(spark, data_dir).facts())


def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's week-over-week change in daily demand, its rank and its month-to-date revenue."""
    return zones.compute_demand_trend(daily_zone_stats(spark, data_dir))


def zone_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a zone's trip count is an outlier relative to the preceding two weeks."""
    return zones.detect_volume_anomalies(daily_zone_stats(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's demand profile by day of week and hour."""
    return zones.compute_weekly_profile(hourly_patterns(spark, data_dir))


def payment_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's daily payment type distribution, with revenue and tip metrics."""
    return payments.compute_payment_mix(Dataset(spark, data_dir).facts())


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix."""
    dataset = Dataset(spark, data_dir)
    return flows.build_route_matrix(dataset.facts(), dataset.zones())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals, departures and net flow per zone and hour."""
    return flows.compute_net_flow(Dataset(spark, data_dir).facts())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per hour."""
    return flows.compute_hourly_peak_concurrency(Dataset(spark, data_dir).facts())


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of fare, distance and duration per pickup zone."""
    return sketches.compute_zone_quantiles(Dataset(spark, data_dir).facts())


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use only those to estimate distinct trips and routes per day, per month and overall."""
    sketch_table = create_temp_table(spark, sketches.DAILY_SKETCHES)
    sketch_table.merge(sketches.build_daily_sketches(Dataset(spark, data_dir).facts()))
    return sketches.estimate_distinct_counts(sketch_table.read_all())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2 percent of all trips, with approximate counts."""
    return sketches.frequent_routes(Dataset(spark, data_dir).facts())


def sample_trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of 100 raw trips per pickup zone."""
    return sampling.sample_by_zone(Dataset(spark, data_dir).raw_trips())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by their long-run probability in a random walk over observed trips."""
    return zone_graph.flow_rank(Dataset(spark, data_dir).facts())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones over observed routes."""
    return zone_graph.travel_times(Dataset(spark, data_dir).facts())
