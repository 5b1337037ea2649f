"""Audience metrics for every combination of city, tier and channel."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping_id

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import total
from traitmill.functions.times import in_date_range, month_start
from traitmill.sources.facts import compute_purchase_totals
from traitmill.sources.tables import read_tables

DIMENSIONS = ("city", "tier", "channel")


def audience_cube(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count accounts, active accounts, buyers and spend by city, tier and channel, with subtotals.

    Activity and spend are month-to-date as of the day before `as_of`.
    """
    tables = read_tables(spark, data_dir, "accounts", "activity_log", "purchases")
    return cube(*tables, month_start(as_of - timedelta(days=1)), as_of)


def cube(
    accounts: DataFrame, events: DataFrame, purchases: DataFrame, start: date, end: date
) -> DataFrame:
    """Build the cube. Bitmask `rolled_up` (city=4, tier=2, channel=1) tells subtotals from nulls."""
    event_counts = (
        events.filter(in_date_range("occurred_at", start, end))
        .groupBy("account_id")
        .count()
    )
    purchase_totals = compute_purchase_totals(
        purchases.filter(in_date_range("ordered_at", start, end))
    )
    metrics = {
        "accounts": count("*"),
        "active_accounts": count("count"),
        "buyers": count("purchases"),
        "spend_cents": total("spend_cents"),
    }
    # All metrics are additive, so cube the finest-grain aggregates instead of the account rows.
    base_aggregates = (
        accounts.join(event_counts, "account_id", "left")
        .join(purchase_totals, "account_id", "left")
        .groupBy(*DIMENSIONS)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    subtotals = base_aggregates.cube(*DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in metrics],
    )
    return subtotals.select("rolled_up", *DIMENSIONS, *metrics)
