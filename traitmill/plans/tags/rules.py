"""Assign tags from recent behaviour using table-driven rules.

As the lookback window grows, an account's metrics change only on days with activity. Each
account is therefore reduced to a few intervals of window lengths with constant metrics, and
each rule is evaluated against the interval that contains its window length. The query plan is
the same for any number of rules and windows.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from traitmill import DEFAULT_AS_OF
from traitmill.functions.times import days_before, midnight
from traitmill.operators.joins import lookup_join
from traitmill.session import run_concurrently
from traitmill.sources.facts import account_events, get_paid_purchases
from traitmill.sources.store import open_store
from traitmill.sources.tables import read_tables

EVENT_METRICS = ("events", "active_days")
PURCHASE_METRICS = ("purchases", "spend_cents")
METRICS = EVENT_METRICS + PURCHASE_METRICS


def rule_tags_assign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Evaluate the tag rules against each account's behaviour before `as_of` and write the tags.

    Writes `rule_tags` and `rule_problems` to the `as_of=<date>` directory and returns
    `rule_tags`. A rerun overwrites only that date.
    """
    rules, *sources = read_tables(
        spark, data_dir, "tag_rules", "accounts", "activity_log", "purchases"
    )
    store = open_store(spark, out_dir, f"as_of={as_of}")
    run_concurrently(
        spark,
        lambda: store.replace("rule_problems", rule_problems(rules)),
        lambda: store.replace("rule_tags", assign_tags(rules, *sources, as_of)),
    )
    store.commit()
    return store.read("rule_tags")


def rule_problems(rules: DataFrame) -> DataFrame:
    """Return the rules that can never match, with the validation error in `problem`."""
    return rules.withColumn("problem", _rule_validation_error()).filter(
        col("problem").isNotNull()
    )


def assign_tags(
    rules: DataFrame,
    accounts: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per account and tag, with the lowest matching `rule_id` and its metric value.

    An account with no activity in the window has a metric value of 0, which can still match.
    """
    rules = rules.filter(_rule_validation_error().isNull())
    window_days = greatest("window_days", lit(0))
    max_event_days, max_purchase_days = rules.agg(
        F.max(when(col("metric").isin(*EVENT_METRICS), window_days)),
        F.max(when(col("metric").isin(*PURCHASE_METRICS), window_days)),
    ).first()
    intervals = _compute_metrics_by_window(
        accounts,
        events.filter(_is_within_window("occurred_at", max_event_days, as_of)),
        purchases.filter(_is_within_window("ordered_at", max_purchase_days, as_of)),
        as_of,
    )

    value = col("metric_value")
    in_interval = (window_days >= col("age")) & (
        isnull("next_age") | (window_days < col("next_age"))
    )
    meets_lower_bound = isnull("min_value") | (value >= col("min_value"))
    meets_upper_bound = isnull("max_value") | (value < col("max_value"))
    return (
        lookup_join(intervals, rules, ["metric"])
        .filter(in_interval & meets_lower_bound & meets_upper_bound)
        .groupBy("account_id", "tag")
        .agg(
            F.min("rule_id").alias("rule_id"),
            min_by(value, "rule_id").alias("metric_value"),
        )
    )


def _rule_validation_error() -> Column:
    return (
        when(~col("metric").isin(*METRICS), "unknown metric")
        .when(col("min_value") > col("max_value"), "reversed bounds")
        .when(col("min_value") == col("max_value"), "empty bounds")
    )


def _is_within_window(time_col: str, days: int | None, as_of: date) -> Column:
    """Return a predicate that drops rows older than the lookback window to reduce shuffle size."""
    days = min(days or 0, (as_of - date.min).days)
    return col(time_col) >= midnight(as_of - timedelta(days=days))


def _compute_metrics_by_window(
    accounts: DataFrame, events: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Return each account's `metric_value` for window lengths in [`age`, `next_age`) days."""
    zero, one = lit(0), lit(1)
    activity = account_events(
        events, days_before(as_of, "occurred_at").alias("age"), before=as_of
    )
    paid_purchases = get_paid_purchases(
        purchases,
        days_before(as_of, "ordered_at").alias("age"),
        "amount_cents",
        before=as_of,
    )
    additive_metrics = ("events", "purchases", "spend_cents")
    daily_metrics = (
        accounts.select("account_id", zero, zero, zero, zero)
        .union(activity.select("account_id", "age", one, zero, zero))
        .union(paid_purchases.select("account_id", "age", zero, one, "amount_cents"))
        .toDF("account_id", "age", *additive_metrics)
        .groupBy("account_id", "age")
        .agg(*[F.sum(metric).alias(metric) for metric in additive_metrics])
        .withColumn("active_days", least("events", one))
    )

    # Only ids in `accounts` have the all-zero row at age 0, so use it to filter out unknown ids.
    by_age = Window.partitionBy("account_id").orderBy("age")
    intervals = daily_metrics.select(
        "account_id",
        "age",
        lead("age").over(by_age).alias("next_age"),
        (F.min("age").over(by_age) == 0).alias("listed"),
        *[F.sum(metric).over(by_age).alias(metric) for metric in METRICS],
    ).filter("listed")
    metric_structs = [
        struct(lit(metric), col(metric).alias("value")) for metric in METRICS
    ]
    return intervals.select(
        "account_id",
        "age",
        "next_age",
        inline(array(*metric_structs)).alias("metric", "metric_value"),
    )
