"""Linear regression that a few wild rows cannot pull off course."""

from collections.abc import Sequence
from dataclasses import dataclass
from warnings import warn

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from cabstand.models.evaluation import EMPTY_TRAINING_SET_MESSAGE, median

# Just enough regularization for a feature that is constant or repeats another.
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class LinearFit:
    """A fitted line."""

    intercept: float
    slopes: tuple[float, ...]

    def predict(self, features: Sequence[Column]) -> Column:
        """The prediction as plain arithmetic, so that scoring stays in generated code."""
        terms = (
            feature * slope
            for feature, slope in zip(features, self.slopes, strict=True)
        )
        return sum(terms, lit(self.intercept))


def fit_robust_regression(
    rows: DataFrame,
    features: Sequence[Column],
    target: Column,
    copies: Column | None = None,
    refits: int = 2,
) -> LinearFit:
    """Iteratively reweighted least squares under the Geman-McClure loss, with each row weighted by its ``copies``.

    Trip data has tenfold amounts and meters left running for hours, and one such trip may be stored a million times.
    So the starting line and the typical miss are taken with every row counted once. From there each refit counts all
    copies, and gives a row the less say the further off it is. This takes several passes over ``rows``, so cache them.
    """
    inputs = array(*features).cast("array<double>").alias("inputs")
    data = rows.select(
        inputs,
        target.alias("label"),
        (lit(1) if copies is None else copies).alias("copies"),
    )
    if data.isEmpty():
        warn(EMPTY_TRAINING_SET_MESSAGE, stacklevel=2)
        return LinearFit(0.0, (0.0,) * len(features))

    def solve(weight: Column) -> LinearFit:
        weighted = data.withColumns(
            {"features": array_to_vector(col("inputs")), "weight": weight}
        )
        model = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
        ).fit(weighted)
        return LinearFit(model.intercept, tuple(model.coefficients.toArray().tolist()))

    fit = solve(lit(1.0))
    for _ in range(refits):
        miss = F.abs(
            col("label")
            - fit.predict([col("inputs")[place] for place in range(len(features))])
        )
        (typical_miss,) = data.agg(median(miss)).first()
        if typical_miss == 0:
            break
        fit = solve(col("copies") * geman_mcclure_weight(miss, 3 * typical_miss))
    return fit


def geman_mcclure_weight(miss: Column, scale: float) -> Column:
    """The Geman-McClure weight: near 1 for a small ``miss``, and fading with its fourth power beyond ``scale``."""
    return F.pow(1 + F.pow(miss / scale, 2), -2)
