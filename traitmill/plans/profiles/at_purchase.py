"""Point-in-time buyer features for each purchase.

Each metric is a step function of time: a purchase, event or tag increments it at one timestamp
and may decrement it at another. A single running sum over an account's deltas covers all of its
purchases, which avoids a range join between purchases and the rows being counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, stack, when, xxhash64

from traitmill.functions.times import MICROSECOND, epoch_micros
from traitmill.operators.hot_keys import is_hot_key
from traitmill.operators.joins import salted_join
from traitmill.operators.periods import merge_periods
from traitmill.operators.running import compute_running_by_range, running_sum
from traitmill.operators.sizing import repartition_by_memory
from traitmill.sources.facts import has_positive_duration
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_tables, union_by_name

EVENT_WINDOW = timedelta(days=7)
METRICS = ("earlier_purchases", "earlier_spend_cents", "events_7d", "tags_held")

# Hash bucket count and estimated memory per row when converting intervals to deltas.
NUM_BUCKETS = 2**16
INTERVAL_ROW_BYTES = 600


@settled
def profile_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the buyer's purchase, event and tag metrics as of that time.

    Data that occurred or arrived later is excluded, so it cannot leak into model training.
    """
    return compute_point_in_time_features(
        *read_tables(spark, data_dir, "purchases", "activity_log", "tag_grants")
    )


def compute_point_in_time_features(
    purchases: DataFrame, events: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return one row per account purchase of any status. Metrics count only paid purchases."""
    tables = [df.dropna(subset="account_id") for df in (purchases, events, grants)]
    num_intervals = 2 * purchases.count() + events.count() + grants.count()
    deltas = materialize(
        _compute_metric_deltas(_build_intervals(*tables), num_intervals), "steps"
    )
    running_sums = {metric: running_sum(metric) for metric in METRICS}
    features = compute_running_by_range(
        deltas, ["account_id"], ["instant"], running_sums
    ).filter("asked")
    purchase_keys = tables[0].select(
        "purchase_id", "account_id", epoch_micros("ordered_at").alias("instant")
    )
    enriched = salted_join(
        purchase_keys.distinct(), features, ["account_id", "instant"]
    )
    return enriched.select("purchase_id", "account_id", *METRICS)


def _build_intervals(
    purchases: DataFrame, events: DataFrame, grants: DataFrame
) -> DataFrame:
    """Build metric intervals from `start` to `end`, plus lookup rows flagged as `asked`."""
    ordered_micros = epoch_micros("ordered_at")
    one = lit(1)
    lookup_points = purchases.select(
        "account_id", ordered_micros.alias("start"), lit(True).alias("asked")
    )
    purchase_intervals = purchases.filter(col("status") == "paid").select(
        "account_id",
        col("purchase_id").alias("source_id"),
        (ordered_micros + 1).alias("start"),
        one.alias("earlier_purchases"),
        col("amount_cents").alias("earlier_spend_cents"),
    )
    event_intervals = events.select(
        "account_id",
        col("event_id").alias("source_id"),
        (epoch_micros(greatest("occurred_at", "received_at")) + 1).alias("start"),
        (epoch_micros("occurred_at") + EVENT_WINDOW // MICROSECOND + 1).alias("end"),
        one.alias("events_7d"),
    )
    tag_keys = ["account_id", "tag"]
    tag_intervals = merge_periods(
        grants.filter(has_positive_duration()), tag_keys, is_hot_key(grants, tag_keys)
    ).select(
        "account_id",
        "tag",
        epoch_micros("valid_from").alias("start"),
        epoch_micros("valid_to").alias("end"),
        one.alias("tags_held"),
    )
    return union_by_name(
        lookup_points, purchase_intervals, event_intervals, tag_intervals
    )


def _compute_metric_deltas(intervals: DataFrame, num_intervals: int) -> DataFrame:
    """Compute metric deltas, with at most one row per bucket, account and timestamp.

    Duplicate intervals share a bucket, so deduplication and aggregation need only one shuffle.
    """
    # An event that arrives after its 7-day window gets a zero-length interval and never counts.
    end = when(col("end") < col("start"), col("start")).otherwise(col("end"))
    endpoints = stack(lit(2), "start", lit(1), end, lit(-1)).alias("instant", "sign")
    deltas = [F.sum(col(metric) * col("sign")).alias(metric) for metric in METRICS]
    intervals = intervals.withColumn(
        "lot", pmod(xxhash64(*intervals.columns), lit(NUM_BUCKETS))
    )
    return (
        repartition_by_memory(intervals, num_intervals * INTERVAL_ROW_BYTES, "lot")
        .distinct()
        .select("*", endpoints)
        .dropna(subset="instant")
        .groupBy("lot", "account_id", "instant")
        .agg(*deltas, F.max("asked").alias("asked"))
        .drop("lot")
    )
