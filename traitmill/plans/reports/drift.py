"""Drift detection for changes in audience behavior or the upstream data feed."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, lit, log, when

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import total
from traitmill.functions.times import in_date_range, midnight
from traitmill.sources.facts import account_events, get_paid_purchases
from traitmill.sources.tables import read_tables, union_by_name

TRAITS = ("events", "purchases", "spend_cents")
PERIOD = timedelta(days=30)

# Conventional population stability index (PSI) threshold at which drift warrants investigation.
PSI_THRESHOLD = 0.1


def trait_drift(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure month-over-month drift in per-account activity and spend."""
    return compute_drift(
        *read_tables(spark, data_dir, "accounts", "activity_log", "purchases"), as_of
    )


def compute_drift(
    accounts: DataFrame, events: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Compute each trait's PSI, comparing the last 30 days with the previous 30.

    Accounts are counted in log2 bins, and `stability_index` is 0 if the bin proportions are the
    same in both periods. Additive smoothing of 0.5 per bin prevents an empty bin from making
    the index infinite.
    """
    value, is_recent = col("value"), col("recent")
    bin_index = when(value > 0, length(F.bin(value))).otherwise(0)
    bin_counts = (
        _compute_traits_by_period(accounts, events, purchases, as_of)
        .unpivot("recent", list(TRAITS), "trait", "value")
        .groupBy("trait", bin_index)
        .agg(count_if(~is_recent).alias("before"), count_if(is_recent).alias("now"))
    )

    def bin_share(period: str) -> Column:
        return (col(period) + 0.5) / F.sum(col(period) + 0.5).over(
            Window.partitionBy("trait")
        )

    psi_term = (bin_share("now") - bin_share("before")) * log(
        bin_share("now") / bin_share("before")
    )
    return (
        bin_counts.withColumn("shift", psi_term)
        .groupBy("trait")
        .agg(
            F.sum("before").alias("accounts_before"),
            F.sum("now").alias("accounts_now"),
            F.sum("shift").alias("stability_index"),
            (F.sum("shift") >= PSI_THRESHOLD).alias("has_drifted"),
        )
    )


def _compute_traits_by_period(
    accounts: DataFrame, events: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per period and account created before its end, including inactive ones."""
    baseline_start = as_of - 2 * PERIOD
    recent_start = as_of - PERIOD

    def is_recent(time_col: str) -> Column:
        return (col(time_col) >= midnight(recent_start)).alias("recent")

    accounts_by_period = [
        accounts.filter(col("created_at") < midnight(end)).select(
            "account_id", lit(end == as_of).alias("recent"), lit(True).alias("exists")
        )
        for end in (recent_start, as_of)
    ]
    period_events = account_events(
        events.filter(in_date_range("occurred_at", baseline_start, as_of)),
        is_recent("occurred_at"),
        lit(1).alias("events"),
    )
    paid_purchases = get_paid_purchases(
        purchases.filter(in_date_range("ordered_at", baseline_start, as_of)),
        is_recent("ordered_at"),
        lit(1).alias("purchases"),
        col("amount_cents").alias("spend_cents"),
    )
    return (
        union_by_name(*accounts_by_period, period_events, paid_purchases)
        .groupBy("account_id", "recent")
        .agg(
            F.max("exists").alias("listed"),
            *[total(trait).alias(trait) for trait in TRAITS]
        )
        .filter("listed")
    )
