"""Time-based train/test splitting and model evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from cabstand.functions.clock import Day, to_date
from cabstand.workspace import materialize_with_metrics

EMPTY_TRAINING_SET_MESSAGE = (
    "there are no trips to learn from, so all predictions are the same"
)


@dataclass(frozen=True)
class Evaluation:
    """Predictions for the held-out dates, with ``metric`` values for the model and a naive baseline."""

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None

    @classmethod
    def measure(
        cls, predictions: DataFrame, metric: str, model: Column, baseline: Column
    ) -> "Evaluation":
        """Materialize ``predictions`` and compute the ``model`` and ``baseline`` aggregates in the same pass."""
        materialized_df, metrics = materialize_with_metrics(
            predictions, model=model, baseline=baseline
        )
        return cls(materialized_df, metric, **metrics)

    def __str__(self) -> str:
        model, baseline = (
            "unknown" if value is None else f"{value:.4f}"
            for value in (self.model, self.baseline)
        )
        return f"{self.metric}: model {model}, baseline {baseline}"


def split_train_test(
    trips: DataFrame, test_start_date: Day
) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set before ``test_start_date`` and a test set from that date onward.

    Training rows are deduplicated, with a ``copies`` count to use as the sample weight.
    """
    is_train = col("pickup_date") < to_date(test_start_date)
    return trips.filter(is_train).groupBy(*trips.columns).agg(
        count("*").alias("copies")
    ), trips.filter(~is_train)


def compute_training_median(
    trips: DataFrame, test_start_date: Day, value: Column
) -> float:
    """Return the median over all rows before ``test_start_date``, including duplicates, or 0 if there are none."""
    return (
        trips.filter(col("pickup_date") < to_date(test_start_date))
        .agg(median(value))
        .first()[0]
        or 0.0
    )


def median(value: Column) -> Column:
    """Return the approximate median using a bounded-size sketch with a relative rank error of 0.001."""
    return percentile_approx(value, 0.5, 1000)
