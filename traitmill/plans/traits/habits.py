"""Compute each account's activity patterns by time and platform."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hour,
    lag,
    lit,
    pmod,
    stack,
    weekday,
    when,
)

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import total, top_value_by
from traitmill.functions.times import day_of, days_before
from traitmill.operators.hot_keys import salt_bucket_count
from traitmill.session import get_shuffle_partitions
from traitmill.sources.facts import account_events
from traitmill.sources.tables import read_table

SATURDAY = 5


def activity_habits(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find each account's peak hour, weekend share, main platform and streaks of active days."""
    return habits(read_table(spark, data_dir, "activity_log"), as_of)


def habits(events: DataFrame, as_of: date) -> DataFrame:
    """Return one row per account with an event before `as_of`. Hours and days are in UTC.

    The current streak is the one that ends on the day before `as_of`.
    """
    dimensions = {
        "hour": hour("occurred_at"),
        "platform": col("context.platform"),
        "day": day_of("occurred_at"),
    }
    events, partition_cols = _repartition_events(
        events.withColumns(dimensions), list(dimensions)
    )
    # Aggregation leaves at most 24 rows per day and platform, so even a hot account fits one task.
    hourly_counts = (
        account_events(events, *partition_cols, before=as_of)
        .groupBy("account_id", *dimensions)
        .count()
        .repartition("account_id")
    )
    # Emulate grouping sets: each row covers one dimension and leaves the other two null.
    stack_values = [
        col(name) if name == dim else lit(None)
        for dim in dimensions
        for name in dimensions
    ]
    counts = (
        hourly_counts.select(
            "account_id",
            "count",
            stack(lit(len(dimensions)), *stack_values).alias(*dimensions),
        )
        .groupBy("account_id", *dimensions)
        .agg(F.sum("count").alias("events"))
        .withColumn("age", days_before(as_of, "day"))
    )

    age = col("age")
    by_age = Window.partitionBy("account_id").orderBy("age")
    is_streak_end = ~lag("age").over(by_age).eqNullSafe(age - 1)
    streaks = counts.withColumn("end_age", when(is_streak_end, age)).withColumn(
        "end_age", F.max("end_age").over(by_age)
    )
    weekend_events = total("events", where=weekday("day") >= SATURDAY)
    return streaks.groupBy("account_id").agg(
        top_value_by("hour", "events").alias("peak_hour"),
        (weekend_events / total("events", where=age.isNotNull())).alias(
            "weekend_share"
        ),
        top_value_by("platform", "events").alias("main_platform"),
        F.max(age - col("end_age") + 1).alias("longest_streak"),
        count_if(col("end_age") == 1).cast("int").alias("current_streak"),
    )


def _repartition_events(
    events: DataFrame, partition_cols: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Repartition events by account and `partition_cols`, salting skewed partitions by event id.

    Returns the events and `partition_cols`, plus the salt column if one was added. Duplicate
    events share these values, so one shuffle serves both deduplication and counting.
    """
    # Partial and final aggregation run in the same task here, so halve the rows per task.
    num_partitions = 2 * get_shuffle_partitions(events.sparkSession)
    events = events.withColumn(
        "_task", pmod(F.hash("account_id", *partition_cols), lit(num_partitions))
    )
    salt_buckets = salt_bucket_count(
        events.filter(col("account_id").isNotNull()), ["_task"]
    )
    if salt_buckets is not None:
        events = events.withColumn("_salt", when(salt_buckets > 1, col("event_id")))
        partition_cols = [*partition_cols, "_salt"]
    return (
        events.repartition(num_partitions, "account_id", *partition_cols),
        partition_cols,
    )
