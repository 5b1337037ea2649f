"""Per-account summary of event counts and event types."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    max_by,
    row_number,
    struct,
)

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import collect_by_rank
from traitmill.functions.times import midnight
from traitmill.sources.facts import account_events
from traitmill.sources.tables import read_table

WINDOW_DAYS = (7, 30, 90)
NUM_TOP_EVENT_TYPES = 2


def activity_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize each account's activity: recent event counts, device count and top event types."""
    return summarize_activity(read_table(spark, data_dir, "activity_log"), as_of)


def summarize_activity(events: DataFrame, as_of: date) -> DataFrame:
    """Return one summary row for each account that has an event before `as_of`."""
    count_exprs = {"events": count("*")}
    for days in WINDOW_DAYS:
        window_start = midnight(as_of - timedelta(days=days))
        count_exprs[f"events_{days}d"] = count_if(col("occurred_at") >= window_start)
    frequency_window = Window.partitionBy("account_id").orderBy(
        desc("events"), "event_type"
    )
    event_type_stats = (
        account_events(events, "occurred_at", "event_type", before=as_of)
        .groupBy("account_id", "event_type")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(struct("occurred_at", "event_id")).alias("latest"),
        )
        .withColumn("place", row_number().over(frequency_window))
    )
    attribute_exprs = {
        "last_seen_at": F.max("latest.occurred_at"),
        "last_event_type": max_by("event_type", "latest"),
        "top_event_types": collect_by_rank(
            "event_type", where=col("place") <= NUM_TOP_EVENT_TYPES
        ),
    }
    summary = event_type_stats.groupBy("account_id").agg(
        *[F.sum(name).alias(name) for name in count_exprs],
        *[expr.alias(name) for name, expr in attribute_exprs.items()],
    )
    device_counts = (
        events.filter((col("occurred_at") < midnight(as_of)) & (col("device_id") != ""))
        .groupBy("account_id")
        .agg(count_distinct("device_id").alias("devices"))
    )
    return (
        summary.join(device_counts, "account_id", "left")
        .fillna(0, "devices")
        .select("account_id", *count_exprs, "devices", *attribute_exprs)
    )
