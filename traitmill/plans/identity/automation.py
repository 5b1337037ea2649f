"""Detect bots and shared accounts, whose activity does not represent a single person."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, sequence

from traitmill.functions.times import MICROSECOND, day_of, epoch_micros, time_bucket
from traitmill.sources.facts import account_events
from traitmill.sources.tables import read_table

MINUTE = timedelta(minutes=1)
BOT_EVENTS_PER_MINUTE = 60
SHARED_DEVICES_PER_DAY = 5


def automated_account_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with excessive event rates or device counts so that jobs can exclude them."""
    return flag_accounts(read_table(spark, data_dir, "activity_log"))


def flag_accounts(events: DataFrame) -> DataFrame:
    """Return peak event rate, peak daily device count and their flags per account with events."""
    peak_devices = (
        events.filter(col("device_id") != "")
        .groupBy("account_id", day_of("occurred_at"))
        .agg(count_distinct("device_id").alias("devices"))
        .groupBy("account_id")
        .agg(F.max("devices").alias("peak_day_devices"))
    )
    return (
        _compute_peak_event_rates(events)
        .join(peak_devices, "account_id", "left")
        .fillna(0, "peak_day_devices")
        .withColumn("is_robot", col("peak_minute") >= BOT_EVENTS_PER_MINUTE)
        .withColumn("is_shared", col("peak_day_devices") >= SHARED_DEVICES_PER_DAY)
    )


def _compute_peak_event_rates(events: DataFrame) -> DataFrame:
    """Return each account's maximum event count in any 60-second window."""
    counts = _count_events_per_rolling_minute(events)
    return counts.groupBy("account_id").agg(F.max("in_minute").alias("peak_minute"))


def _count_events_per_rolling_minute(events: DataFrame) -> DataFrame:
    """Count each account's events in the one-minute window starting at each event timestamp.

    Each time bucket is processed independently and includes the first minute of the next bucket.
    Counts starting in that overlap are complete only in the next bucket. Each count is the
    difference of two running sums, which, unlike a sliding sum, stay linear even for dense bursts.
    """
    event_micros = col("instant")
    minute_micros = MINUTE // MICROSECOND
    buckets = sequence(
        time_bucket(event_micros - minute_micros), time_bucket(event_micros)
    )
    bucket_window = Window.partitionBy("account_id", "slice").orderBy("instant")

    def count_up_to(offset: int) -> Column:
        return F.sum("count").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    rolling_count = count_up_to(minute_micros - 1) - count_up_to(0) + col("count")
    return (
        account_events(events, epoch_micros("occurred_at").alias("instant"))
        .groupBy("account_id", "instant")
        .count()
        .withColumn("slice", explode(buckets))
        .select("account_id", rolling_count.alias("in_minute"))
    )
