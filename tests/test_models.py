import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from cabstand.models import anomalies, demand, tipping, trip_estimates, zone_clusters
from cabstand.models.regression import fit_robust_regression
from cabstand.queries import models
from cabstand.queries.dataset import Dataset
from cabstand.queries.marts_sql import DURATION_MICROS
from cabstand.queries.models import HOLDOUT_START_DATE
from tests.builders import make_fact_df, make_fact_row, jan
from tests.comparison import collect_rows, fetch_sql_rows, values

PLAUSIBLE_TRIP_FILTER = f"trip_distance > 0 AND trip_distance <= 200 AND {DURATION_MICROS} / 1e6 BETWEEN 30 AND 86400"
UNSEEN_CATEGORY_TRIP = make_fact_row(
    "stranger",
    jan(30),
    pickup_location_id=-77,
    dropoff_location_id=None,
    vendor_id=None,
)


@pytest.fixture
def data(spark, medium_dir):
    return Dataset(spark, medium_dir)


def column(df, name: str) -> np.ndarray:
    return np.array(values(df, name), dtype=float)


def fetch_scalar(data_dir: str, sql: str):
    ((value,),) = (row.values() for row in fetch_sql_rows(data_dir, sql))
    return value


def with_modified_holdout(facts, **changes):
    is_holdout = col("pickup_date") >= HOLDOUT_START_DATE
    return facts.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in changes.items()
        }
    )


def test_regression_is_robust_to_outliers(spark):
    df = spark.range(1000).selectExpr(
        "id % 50 AS x", "(3 + 2.5D * (id % 50)) * if(id % 97 = 0, 10, 1) AS y"
    )
    fit = fit_robust_regression(df, [col("x"), lit(1)], col("y"))
    assert (fit.intercept + fit.slopes[1], fit.slopes[0]) == pytest.approx(
        (3, 2.5), abs=0.01
    )


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_fare_error_is_at_most_a_third_of_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    from_clause = f"FROM trip_facts WHERE {PLAUSIBLE_TRIP_FILTER} AND pickup_date"
    baseline = fetch_scalar(
        data_dir,
        f"SELECT median(fare_amount) {from_clause} < '2024-01-25' AND fare_amount BETWEEN 0 AND 1000",
    )
    estimates = models.fare_estimates(spark, data_dir)
    fares = column(estimates, "fare_amount")
    predicted = column(estimates, "predicted_fare")
    valid_mask = (fares >= 0) & (fares <= 1000)
    assert len(fares) == fetch_scalar(
        data_dir, f"SELECT count(*) {from_clause} >= '2024-01-25'"
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert (
        np.median(abs(fares - predicted)[valid_mask])
        <= np.median(abs(fares - baseline)[valid_mask]) / 3
    )


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_duration_error_is_at_most_half_of_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    from_clause = f"FROM trip_facts WHERE {PLAUSIBLE_TRIP_FILTER} AND pickup_date"
    baseline = fetch_scalar(
        data_dir, f"SELECT median({DURATION_MICROS} / 6e7) {from_clause} < '2024-01-25'"
    )
    estimates = models.trip_duration_estimates(spark, data_dir)
    actual = column(estimates, "actual_minutes")
    predicted = column(estimates, "predicted_minutes")
    assert len(actual) == fetch_scalar(
        data_dir, f"SELECT count(*) {from_clause} >= '2024-01-25'"
    )
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    assert np.median(abs(actual - predicted)) <= np.median(abs(actual - baseline)) / 2


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_tip_model_auc_meets_threshold_and_matches_reported_metric(
    spark, request, dataset
):
    data = Dataset(spark, request.getfixturevalue(dataset))
    evaluation = tipping.score_generous_tips(
        data.facts(), data.zones(), HOLDOUT_START_DATE
    )
    scores = column(evaluation.predictions, "score")
    is_generous = column(evaluation.predictions, "generous") == 1
    auc = (
        np.sign(scores[is_generous, None] - scores[None, ~is_generous]).mean() + 1
    ) / 2
    assert ((scores >= 0) & (scores <= 1)).all()
    assert auc >= 0.65
    assert evaluation.model == pytest.approx(auc)


@pytest.mark.parametrize(
    ("model", "prediction", "changes"),
    [
        (
            trip_estimates.estimate_fares,
            "predicted_fare",
            {"fare_amount": "500D", "total_amount": "0D"},
        ),
        (
            trip_estimates.estimate_durations,
            "predicted_minutes",
            {"dropoff_datetime": "ingestion_timestamp"},
        ),
        (
            tipping.score_generous_tips,
            "score",
            {"tip_amount": "fare_amount", "total_amount": "0D"},
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions_even_for_unseen_zones(
    spark, data, model, prediction, changes
):
    facts = data.facts().unionByName(make_fact_df(spark, UNSEEN_CATEGORY_TRIP))
    modified_facts = with_modified_holdout(
        facts, **{name: expr(value) for name, value in changes.items()}
    )
    model_args = (
        (data.zones(), HOLDOUT_START_DATE)
        if model is tipping.score_generous_tips
        else (HOLDOUT_START_DATE,)
    )
    before = dict(values(model(facts, *model_args).predictions, "trip_id", prediction))
    after = dict(
        values(model(modified_facts, *model_args).predictions, "trip_id", prediction)
    )
    common_ids = before.keys() & after.keys()
    assert len(common_ids) > 500 and before["stranger"] > 0
    assert {trip_id: after[trip_id] for trip_id in common_ids} == pytest.approx(
        {trip_id: before[trip_id] for trip_id in common_ids}, rel=1e-4
    )


def test_duplicates_add_weight_in_models_and_baselines(spark, data):
    def fit_and_predict(cheap_copies: int, expensive_copies: int) -> list[float]:
        cheap = [
            make_fact_row(
                f"cheap {n}", seconds=600, fare_amount=10 + n / 99, tip_amount=0.0
            )
            for n in range(9)
        ]
        expensive = [
            make_fact_row(
                f"dear {n}", seconds=600, fare_amount=11 + n / 99, tip_amount=5.0
            )
            for n in range(9)
        ]
        slow = [
            row | {"dropoff_datetime": jan(15, 10, 42), "fare_amount": None}
            for row in expensive
        ]
        rows = [
            *cheap * cheap_copies,
            *(expensive + slow) * expensive_copies,
            make_fact_row("asked", jan(29, 10, 30), seconds=600),
        ]
        facts = make_fact_df(spark, *rows)
        fare_evaluation = trip_estimates.estimate_fares(facts, HOLDOUT_START_DATE)
        return [
            fare_evaluation.baseline,
            fare_evaluation.predictions.first().predicted_fare,
            trip_estimates.estimate_durations(facts, HOLDOUT_START_DATE)
            .predictions.first()
            .predicted_minutes,
            tipping.score_generous_tips(facts, data.zones(), HOLDOUT_START_DATE)
            .predictions.first()
            .score,
        ]

    mostly_cheap = fit_and_predict(3, 1)
    mostly_expensive = fit_and_predict(1, 3)
    assert all(
        low + 0.3 < high
        for low, high in zip(mostly_cheap, mostly_expensive, strict=True)
    )
    assert (mostly_cheap[-1], mostly_expensive[-1]) == pytest.approx(
        (0.25, 0.75), abs=0.01
    )


def test_tip_model_zone_features_do_not_collide(spark, data):
    tips_by_zone = {300: 0.0, 300 + 512: 5.0}
    rows = [
        make_fact_row(
            f"{zone} {day}", jan(day), pickup_location_id=zone, tip_amount=tip
        )
        for zone, tip in tips_by_zone.items()
        for day in range(-100, 26)
    ]
    scored = tipping.score_generous_tips(
        make_fact_df(spark, *rows), data.zones(), HOLDOUT_START_DATE
    ).predictions
    no_tip_score, generous_score = values(scored.orderBy("trip_id"), "score")
    assert no_tip_score < 0.15 and generous_score > 0.85


def test_model_without_training_data_warns_and_predicts_a_constant(spark, data):
    facts = make_fact_df(spark, UNSEEN_CATEGORY_TRIP)
    with pytest.warns(UserWarning, match="no trips to learn from"):
        assert values(
            trip_estimates.estimate_fares(facts, HOLDOUT_START_DATE).predictions,
            "predicted_fare",
        ) == [0]
    with pytest.warns(UserWarning, match="no trips to learn from"):
        assert values(
            tipping.score_generous_tips(
                facts, data.zones(), HOLDOUT_START_DATE
            ).predictions,
            "score",
        ) == [0.5]


def test_forecast_covers_the_week_and_beats_seasonal_naive_baseline(spark, awkward_dir):
    sql = "SELECT pickup_location_id, date_trunc('hour', pickup_datetime), count(*) FROM trip_facts GROUP BY ALL"
    counts = {
        (zone, hour): trips
        for zone, hour, trips in (
            row.values() for row in fetch_sql_rows(awkward_dir, sql)
        )
    }
    zones = {zone for zone, hour in counts if hour < jan(25)}

    forecast = models.zone_demand_forecast(spark, awkward_dir)

    assert sorted(values(forecast, *forecast.columns[:4])) == sorted(
        (
            zone,
            jan(25, hour),
            counts.get((zone, jan(25, hour)), 0),
            counts.get((zone, jan(18, hour)), 0),
        )
        for zone in zones
        for hour in range(168)
    )
    actual, baseline, predicted = (
        column(forecast, name) for name in forecast.columns[2:]
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert ((predicted - actual) ** 2).mean() < ((baseline - actual) ** 2).mean()


def test_holdout_week_does_not_leak_into_forecast(data):
    def collect_predictions(evaluation) -> list[float]:
        return values(
            evaluation.predictions.orderBy("zone_id", "hour_start"), "predicted_trips"
        )

    with_holdout = demand.forecast_week(data.facts(), HOLDOUT_START_DATE)
    without_holdout = demand.forecast_week(
        data.facts().filter(col("pickup_date") < HOLDOUT_START_DATE), HOLDOUT_START_DATE
    )
    assert collect_predictions(with_holdout) == pytest.approx(
        collect_predictions(without_holdout)
    )
    assert with_holdout.model < with_holdout.baseline


def test_busy_zone_forecast_is_robust_to_missing_and_duplicated_days(spark):
    days = [day for day in range(-3, 25) if day != 9] + [13]
    facts = make_fact_df(spark, *(make_fact_row("a", jan(day, 8)) for day in days))
    replicated_facts = facts.select("*", explode(sequence(lit(1), lit(2000))))
    forecast = demand.forecast_week(
        replicated_facts, HOLDOUT_START_DATE
    ).predictions.filter("hour(hour_start) = 8")
    assert values(forecast, "predicted_trips") == pytest.approx([2000] * 7, rel=0.01)


def test_forecast_uses_old_history_and_is_robust_to_outlier_dates(spark, data):
    def forecast_zone_totals(*extra_rows: dict) -> dict[int, float]:
        facts = data.facts().unionByName(make_fact_df(spark, *extra_rows))
        predictions = demand.forecast_week(facts, HOLDOUT_START_DATE).predictions
        return dict(
            values(
                predictions.groupBy("zone_id").sum("predicted_trips"),
                "zone_id",
                "sum(predicted_trips)",
            )
        )

    baseline = forecast_zone_totals()
    with_outliers = forecast_zone_totals(
        *(
            make_fact_row("stray", jan(-100 * n, n), pickup_location_id=117)
            for n in range(1, 15)
        )
    )
    with_old_zone = forecast_zone_totals(
        *(
            make_fact_row("old", jan(day, 8), pickup_location_id=999)
            for day in range(-150, -65)
        )
    )
    assert sum(with_outliers.values()) == pytest.approx(
        sum(baseline.values()), rel=0.01
    )
    assert with_old_zone[999] > 1 and with_old_zone[117] == pytest.approx(
        baseline[117], rel=0.02
    )


def test_clustering_halves_weighted_inertia_on_large_dataset(spark, data_root):
    clusters = models.zone_profile_clusters(spark, str(data_root / "sf0.1")).orderBy(
        "zone_id"
    )
    weights = column(clusters, "trip_count")
    profiles = column(clusters, "profile")
    squared_deviations = (
        (profiles - np.average(profiles, axis=0, weights=weights)) ** 2
    ).sum(axis=1)
    assert (
        weights.sum() >= 50_000
        and weights @ column(clusters, "distance") ** 2
        <= 0.5 * weights @ squared_deviations
    )


def test_clustering_converges_with_lower_inertia_than_a_single_cluster(
    spark, awkward_dir
):
    clusters = models.zone_profile_clusters(spark, awkward_dir).orderBy("zone_id")
    weights = column(clusters, "trip_count")
    profiles = column(clusters, "profile")
    labels = values(clusters, "cluster_id")
    assert weights.sum() == fetch_scalar(awkward_dir, "SELECT count(*) FROM trip_facts")
    assert profiles.sum(axis=1) == pytest.approx(1)
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]

    membership = np.array(labels)[:, None] == np.arange(4)
    centroids = (membership.T * weights) @ profiles / (membership.T @ weights)[:, None]
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert column(clusters, "distance") == pytest.approx(distances[membership])
    assert distances[membership] == pytest.approx(distances.min(axis=1))
    squared_deviations = (
        (profiles - np.average(profiles, axis=0, weights=weights)) ** 2
    ).sum(axis=1)
    assert weights @ distances[membership] ** 2 <= 0.95 * weights @ squared_deviations


def test_cluster_count_does_not_exceed_distinct_profile_count(spark):
    hours_by_zone = {5: [22], 6: [8, 9, 9], 7: [8, 8, 9, 9, 9, 9]}
    rows = [
        make_fact_row("a", jan(1, hour), pickup_location_id=zone)
        for zone in hours_by_zone
        for hour in hours_by_zone[zone]
    ]
    clusters = zone_clusters.cluster_by_hourly_profile(
        make_fact_df(spark, *rows)
    ).orderBy("zone_id")
    assert values(clusters, "cluster_id", "distance") == [(0, 0.0), (1, 0.0), (1, 0.0)]
    assert zone_clusters.cluster_by_hourly_profile(make_fact_df(spark)).isEmpty()


def test_injected_anomalies_pass_validation_but_score_above_p99(spark, data):
    typical = {
        "trip_distance": 3.0,
        "fare_amount": 16.0,
        "tip_amount": 3.0,
        "total_amount": 23.0,
        "seconds": 840,
    }
    injected = {
        "fare_for_distance": {"fare_amount": 400.0, "total_amount": 407.0},
        "time_for_distance": {"seconds": 15 * 3600},
        "tip_for_fare": {"tip_amount": 300.0, "total_amount": 320.0},
        "surcharges": {"total_amount": 900.0},
    }
    rows = [
        make_fact_row(name, **typical | overrides)
        for name, overrides in injected.items()
    ] + [make_fact_row("usual", **typical)]
    rows.append(make_fact_row("blank", **dict.fromkeys(typical)))
    scored = collect_rows(
        anomalies.compute_anomaly_scores(
            data.facts().unionByName(make_fact_df(spark, *rows))
        )
    )
    by_id = {row["trip_id"]: row for row in scored}
    p99_score = np.quantile([row["anomaly_score"] for row in scored], 0.99)

    assert len(scored) == data.facts().count() + len(rows)
    for aspect in injected:
        assert (
            by_id[aspect]["passes_rules"] and by_id[aspect]["oddest_aspect"] == aspect
        )
        assert by_id[aspect]["anomaly_score"] > p99_score
    assert by_id["usual"]["anomaly_score"] < 3
    assert (by_id["blank"]["anomaly_score"], by_id["blank"]["oddest_aspect"]) == (
        0,
        None,
    )


def test_models_are_robust_to_a_heavily_duplicated_outlier(spark, data):
    outlier_df = make_fact_df(
        spark,
        make_fact_row(
            "odd",
            seconds=20_000,
            fare_amount=900.0,
            pickup_location_id=246,
            vendor_id=2,
        ),
    )
    duplicates_df = outlier_df.withColumn(
        "copy", explode(sequence(lit(1), lit(4500)))
    ).drop("copy")
    with_outlier = data.facts().unionByName(outlier_df)
    with_duplicates = data.facts().unionByName(duplicates_df)

    def evaluate_models(facts) -> list[float]:
        return [
            trip_estimates.estimate_fares(facts, HOLDOUT_START_DATE).model,
            trip_estimates.estimate_durations(facts, HOLDOUT_START_DATE).model,
            tipping.score_generous_tips(facts, data.zones(), HOLDOUT_START_DATE).model,
            anomalies.compute_anomaly_scores(facts)
            .filter("trip_id = 'odd'")
            .first()
            .anomaly_score,
        ]

    assert evaluate_models(with_duplicates) == pytest.approx(
        evaluate_models(with_outlier), rel=0.02
    )
