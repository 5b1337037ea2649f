"""Forecast each buyer's spend for the coming month.

A few bulk orders would dominate a regression on spend, so the model predicts the purchase count
instead and multiplies it by the buyer's smoothed average order value.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from traitmill import DEFAULT_MONTH
from traitmill.functions.aggregates import total
from traitmill.functions.times import day_of, in_date_range, month_start
from traitmill.plans.models.regression import (
    fit,
    build_log_scaled_features,
    expand_to_monthly_snapshots,
)
from traitmill.sources.facts import get_paid_purchases
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_tables

WINDOW_DAYS = (30, 90, 365)
TRAINING_MONTHS = 3

# Purchase count per window, lifetime purchase count, and days since the last and first purchase.
NUM_FEATURES = len(WINDOW_DAYS) + 3

# Pseudo-count of purchases for smoothing a buyer's average order value towards the global average.
AVERAGE_WEIGHT = 10


@settled
def spend_forecast(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Predict each existing buyer's spend in `month` from earlier purchases.

    `actual_cents` holds the buyer's actual month-to-date spend.
    """
    return forecast_spend(
        *read_tables(spark, data_dir, "accounts", "purchases"), month_start(month)
    )


def forecast_spend(accounts: DataFrame, purchases: DataFrame, month: date) -> DataFrame:
    """Forecast spend for each account in `accounts` with a paid purchase before `month` starts."""
    examples = materialize(
        _build_examples(accounts, purchases, month), "spend-examples"
    )
    model = fit(examples.filter(col("month") < month), NUM_FEATURES, "poisson")
    buyers = examples.filter(col("month") == month)
    global_avg_cents = buyers.agg(F.sum("cents") / F.sum("purchases")).scalar()
    smoothed_avg_cents = (col("cents") + global_avg_cents * AVERAGE_WEIGHT) / (
        col("purchases") + AVERAGE_WEIGHT
    )
    month_purchases = purchases.filter(
        in_date_range("ordered_at", month, month_start(month, 1))
    )
    actual_spend = (
        get_paid_purchases(month_purchases, "amount_cents")
        .groupBy("account_id")
        .agg(F.sum("amount_cents").alias("actual_cents"))
    )
    return (
        model.transform(buyers)
        .select(
            "account_id",
            (col("prediction") * smoothed_avg_cents).alias("predicted_cents"),
        )
        .join(actual_spend, "account_id", "left")
        .fillna(0, "actual_cents")
    )


def _build_examples(
    accounts: DataFrame, purchases: DataFrame, month: date
) -> DataFrame:
    """Build one example per month and existing buyer, labelled with that month's purchase count."""
    cents = greatest("amount_cents", lit(0)).cast("double")
    daily_metrics = (
        get_paid_purchases(
            purchases, day_of("ordered_at").alias("day"), "amount_cents", before=month
        )
        .groupBy("account_id", "day")
        .agg(count("*").alias("bought"), F.sum(cents).alias("paid"))
    )
    age = col("age")
    is_before_month = ~col("in_month")
    features = build_log_scaled_features(
        *[total("bought", where=age.between(1, days)) for days in WINDOW_DAYS],
        total("bought", where=is_before_month),
        coalesce(F.min(when(is_before_month, age)), lit(0)),
        greatest(F.max(age), lit(0)),
    )
    return (
        expand_to_monthly_snapshots(daily_metrics, month, TRAINING_MONTHS)
        .groupBy("account_id", "month")
        .agg(
            features,
            total("bought", where=~is_before_month).alias("label"),
            total("bought", where=is_before_month).alias("purchases"),
            total("paid", where=is_before_month).alias("cents"),
        )
        .filter(col("purchases") > 0)
        .join(accounts, "account_id", "left_semi")
    )
