"""Check that skew-aware operators, which split hot keys, match naive reference implementations."""

import random
from collections import defaultdict
from math import ceil

import pyarrow as pa
from pyspark.sql.functions import col

from cabstand.operators import skew
from cabstand.operators.components import connected_components
from tests.brute_force import find_connected_components
from tests.comparison import values


def group_values_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return {key: sorted(group_values) for key, group_values in groups.items()}


def make_key_value_df(spark, pairs):
    return spark.createDataFrame(
        pa.table(list(zip(*pairs, strict=True)), names=["key", "value"])
    )


def sample_skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.5 else rng.randrange(300)


def test_order_statistics_are_exact(spark):
    rng = random.Random(1)

    def sample_value() -> float | None:
        return rng.choice(
            (rng.gauss(0, 50), 9.5 + rng.random() / 1000, 0.0, None, -1e300)
        )

    pairs = [(sample_skewed_key(rng), sample_value()) for _ in range(3000)]
    quantiles = {"low": 0.25, "middle": 0.5, "high": 0.75, "top": 1.0}
    positions = {
        name: skew.quantile_position(quantile) for name, quantile in quantiles.items()
    }

    stats_df = skew.order_statistics(
        make_key_value_df(spark, pairs), ["key"], col("value"), positions
    )

    assert sorted(values(stats_df, "key", "value_count", *quantiles)) == sorted(
        (
            key,
            len(group_values),
            *(
                group_values[ceil(len(group_values) * quantile) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, group_values in group_values_by_key(pairs).items()
    )


def test_row_numbers_and_group_minimums_are_correct_across_buckets(spark):
    rng = random.Random(2)
    pairs = [
        (sample_skewed_key(rng), value)
        for value in rng.sample(range(-(10**6), 10**6), 3000)
    ]
    df = skew.with_row_number(
        make_key_value_df(spark, pairs), ["key"], "value", "place"
    )
    df = skew.with_group_minimum(df, ["key"], "value", "least")
    assert sorted(values(df, "key", "value", "place", "least")) == sorted(
        (key, value, row_number, group_values[0])
        for key, group_values in group_values_by_key(pairs).items()
        for row_number, value in enumerate(group_values, start=1)
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1200), 200)
    edges = (
        list(zip(path, path[1:], strict=False))
        + [(5000, leaf) for leaf in range(4000, 4300)]
        + [(9000, 9000)]
    )
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    assert sorted(
        values(
            connected_components(make_key_value_df(spark, edges)), "node", "component"
        )
    ) == sorted(find_connected_components(edges).items())
