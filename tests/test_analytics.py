import heapq
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

from cabstand.analytics import flows, sampling, sketches, zone_graph
from cabstand.queries import analytics
from cabstand.queries.dataset import Dataset
from cabstand.queries.marts_sql import DURATION_MICROS
from tests.builders import make_fact_df, make_fact_row, jan
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows, values


def count_trips_by_route(data_dir: str) -> Counter:
    sql = "SELECT pickup_location_id, dropoff_location_id FROM trip_facts WHERE dropoff_location_id IS NOT NULL"
    return Counter(tuple(row.values()) for row in fetch_sql_rows(data_dir, sql))


def make_route_trip(pickup_zone: int, dropoff_zone: int, seconds: float = 900) -> dict:
    return make_fact_row(
        seconds=seconds,
        pickup_location_id=pickup_zone,
        dropoff_location_id=dropoff_zone,
    )


def test_peak_concurrency_includes_pickup_time_and_excludes_dropoff_time(spark):
    facts_df = make_fact_df(
        spark,
        *[make_fact_row("long", jan(15, 22, 30), seconds=9000)] * 2,
        make_fact_row("first", jan(15, 22, 40), seconds=300),
        make_fact_row("second", jan(15, 22, 45), seconds=300),
        make_fact_row("empty", jan(15, 22, 41), seconds=0),
    )
    assert sorted(
        values(
            flows.compute_hourly_peak_concurrency(facts_df),
            "hour_start",
            "peak_trips",
            "peak_at",
        )
    ) == [
        (jan(15, 22), 2, jan(15, 22, 40)),
        (jan(15, 23), 1, jan(15, 23)),
        (jan(16), 1, jan(16)),
    ]


def test_flow_rank_matches_stationary_distribution(spark, awkward_dir):
    route_counts = count_trips_by_route(awkward_dir)
    zones = sorted({zone for route in route_counts for zone in route})
    trip_matrix = np.array([[route_counts[src, dst] for dst in zones] for src in zones])
    departures = trip_matrix.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, trip_matrix / np.maximum(departures, 1), 1 / len(zones)
    )
    expected_scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T,
        np.full(len(zones), 0.15 / len(zones)),
    )

    result_df = analytics.zone_flow_rank(spark, awkward_dir).orderBy("zone_id")

    expected_counts = list(
        zip(zones, trip_matrix.sum(axis=1), trip_matrix.sum(axis=0), strict=True)
    )
    assert values(result_df, "zone_id", "departures", "arrivals") == expected_counts
    assert values(result_df, "score") == pytest.approx(expected_scores, rel=1e-8)


def test_travel_times_match_dijkstra(spark, awkward_dir):
    sql = f"""SELECT pickup_location_id, dropoff_location_id, list_sort(list({DURATION_MICROS} // 1000000))
        FROM trip_facts
        WHERE pickup_location_id != dropoff_location_id AND {DURATION_MICROS} / 1e6 BETWEEN 30 AND 86400
        GROUP BY ALL"""
    edges = defaultdict(dict)
    for src, dst, seconds in (row.values() for row in fetch_sql_rows(awkward_dir, sql)):
        edges[src][dst] = seconds[(len(seconds) - 1) // 2]

    expected = []
    for origin in list(edges):
        shortest, queue = {}, [(0, 0, origin)]
        while queue:
            seconds, hops, zone = heapq.heappop(queue)
            if zone not in shortest:
                shortest[zone] = seconds, hops
                for dst, cost in edges[zone].items():
                    heapq.heappush(queue, (seconds + cost, hops + 1, dst))
        expected += [
            (origin, zone, *shortest[zone], edges[origin].get(zone))
            for zone in shortest
            if zone != origin
        ]

    result_df = analytics.zone_travel_times(spark, awkward_dir)
    assert sorted(values(result_df, *result_df.columns)) == sorted(expected)


def test_travel_times_break_ties_by_fewest_legs(spark):
    result_df = zone_graph.travel_times(
        make_fact_df(
            spark,
            make_route_trip(1, 2, 60),
            make_route_trip(2, 3, 60.9),
            make_route_trip(1, 3, 120),
            make_route_trip(1, 3, 500),
        )
    )
    assert values(
        result_df.filter("from_zone = 1 AND to_zone = 3"), "best_seconds", "legs"
    ) == [(120, 1)]


@pytest.mark.parametrize(
    "analysis",
    [zone_graph.flow_rank, zone_graph.travel_times, sketches.frequent_routes],
)
def test_route_analyses_ignore_trips_with_null_dropoff_zone(spark, analysis):
    assert analysis(make_fact_df(spark, make_route_trip(1, None))).isEmpty()


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, medium_dir):
    sql = f"""SELECT pickup_location_id AS zone_id, metric, list(value) AS sample
        FROM (SELECT pickup_location_id, fare_amount AS fare, trip_distance AS distance,
            {DURATION_MICROS} / 1e6 AS seconds FROM trip_facts) UNPIVOT (value FOR metric IN (fare, distance, seconds))
        GROUP BY ALL"""
    samples = {
        (row["zone_id"], row["metric"]): np.array(row["sample"])
        for row in fetch_sql_rows(medium_dir, sql)
    }
    for row in collect_rows(analytics.approx_zone_quantiles(spark, medium_dir)):
        sample = samples.pop((row["zone_id"], row["metric"]))
        assert row["value_count"] == len(sample)
        for name, quantile in sketches.QUANTILES.items():
            assert (
                (sample < row[name]).mean() - 0.005
                <= quantile
                <= (sample <= row[name]).mean() + 0.005
            )
    assert not samples


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    sql = """SELECT period, count(*) AS row_count, count(DISTINCT trip_id) AS distinct_trips,
            count(DISTINCT pickup_location_id || ' ' || dropoff_location_id) AS distinct_routes
        FROM (SELECT *, unnest([pickup_date::VARCHAR, strftime(pickup_date, '%Y-%m'), 'all']) AS period FROM trip_facts)
        GROUP BY period"""
    exact_counts = {row.pop("period"): row for row in fetch_sql_rows(data_dir, sql)}
    for row in collect_rows(analytics.approx_distinct_trips(spark, data_dir)):
        expected = exact_counts.pop(row.pop("period"))
        assert row["row_count"] == expected["row_count"]
        assert row == pytest.approx(expected, rel=0.05, abs=2)
    assert not exact_counts


def assert_frequent_route_estimates(result_df, route_counts: Counter) -> None:
    total = route_counts.total()
    estimates = {
        (src, dst): estimate
        for src, dst, estimate in values(result_df, *result_df.columns[:3])
    }
    assert set(values(result_df, "total_trips")) == {total}
    assert {
        route for route, count in route_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for route, estimate in estimates.items():
        assert (
            route_counts[route] >= 0.001 * total >= abs(estimate - route_counts[route])
        )


def test_frequent_routes_on_fact_table_are_within_error_bounds(spark, awkward_dir):
    assert_frequent_route_estimates(
        analytics.approx_frequent_routes(spark, awkward_dir),
        count_trips_by_route(awkward_dir),
    )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    pickup_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 IN (1, 2, 4) THEN -2 WHEN id % 1500 = 5 THEN -3 ELSE id END"
    ids_df = spark.range(0, 150_000, numPartitions=6)
    facts_df = ids_df.selectExpr(
        f"{pickup_expr} AS pickup_location_id", "7L AS dropoff_location_id"
    )
    assert_frequent_route_estimates(
        sketches.frequent_routes(facts_df), Counter(values(facts_df, *facts_df.columns))
    )


def test_stratified_sample_is_uniform_complete_and_deterministic(spark, medium_dir):
    raw_df = Dataset(spark, medium_dir).raw_trips()
    seqs_by_zone = defaultdict(list)
    for source_seq, zone in sorted(values(raw_df, "source_seq", "pulocationid")):
        seqs_by_zone[zone].append(source_seq)

    sample = collect_rows(analytics.sample_trips_by_zone(spark, medium_dir))

    assert Counter(row["zone_id"] for row in sample) == {
        zone: min(len(seqs), 100) for zone, seqs in seqs_by_zone.items()
    }
    assert sum(row["weight"] for row in sample) == pytest.approx(raw_df.count())
    relative_positions = [
        (seqs_by_zone[row["zone_id"]].index(row["source_seq"]) + 0.5) / row["zone_rows"]
        for row in sample
    ]
    assert 0.47 <= np.mean(relative_positions) <= 0.53
    assert_same_rows(
        collect_rows(sampling.sample_by_zone(raw_df.repartition(3, "fare_amount"))),
        sample,
    )
    assert set(values(sampling.sample_by_zone(raw_df, seed=1), "source_seq")) != {
        row["source_seq"] for row in sample
    }


def test_sampling_expands_undersized_candidate_set(spark, awkward_dir):
    raw_df = Dataset(spark, awkward_dir).raw_trips()
    hash_order_window = Window.partitionBy("pulocationid").orderBy(
        pmod(xxhash64(lit(0), "source_seq"), lit(2**53))
    )
    expected_df = raw_df.withColumn(
        "place", row_number().over(hash_order_window)
    ).filter("place = 1")
    sample_df = sampling.sample_by_zone(raw_df, size=1)
    assert sorted(values(sample_df, "source_seq")) == sorted(
        values(expected_df, "source_seq")
    )
