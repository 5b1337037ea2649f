"""Helpers for fitting regression models and building training examples from historical data."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    col,
    datediff,
    explode,
    lit,
    log1p,
)

from traitmill.functions.times import month_start

L2_REG_PARAM = 0.003


def fit(
    examples: DataFrame, num_features: int, family: str
) -> GeneralizedLinearRegressionModel:
    """Fit a GLM of `label` on `features`: 'binomial' for probabilities, 'poisson' for counts.

    Training takes a few passes, in which tasks exchange only a `num_features` by `num_features`
    matrix. Four neutral synthetic examples act as a prior, keeping the fit well defined when the
    training data is small, constant or empty.
    """
    row_id = col("id")
    prior_examples = examples.sparkSession.range(0, 4, numPartitions=1).select(
        array_to_vector(array_repeat((row_id >= 2).cast("double"), num_features)),
        row_id % 2,
    )
    training_df = (
        examples.select("features", col("label").cast("double"))
        .union(prior_examples)
        .persist()
    )
    try:
        return GeneralizedLinearRegression(
            family=family, regParam=L2_REG_PARAM, tol=1e-3
        ).fit(training_df)
    finally:
        training_df.unpersist()


def build_log_scaled_features(*metrics: Column) -> Column:
    """Build a feature vector from non-negative metrics, applying log1p to dampen outliers."""
    return array_to_vector(array(*map(log1p, metrics))).alias("features")


def expand_to_monthly_snapshots(
    daily_metrics: DataFrame, month: date, lookback_months: int
) -> DataFrame:
    """Replicate daily rows into a snapshot for `month` and each of the preceding `lookback_months`.

    Adds the snapshot `month`, `age` (days from `day` to the start of that month) and an `in_month`
    flag. Days after the snapshot month are dropped. Rows with `age` >= 1 provide the snapshot's
    features, and rows within the month provide its label.
    """
    months = [month_start(month, -offset) for offset in range(lookback_months + 1)]
    return (
        daily_metrics.withColumn("month", explode(lit(months)))
        .filter(col("day") < add_months("month", 1))
        .withColumn("age", datediff("month", "day"))
        .withColumn("in_month", col("age") < 1)
    )
