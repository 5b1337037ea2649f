"""Daily activity counts per account, maintained from the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from traitmill.functions.aggregates import total
from traitmill.functions.times import day_of
from traitmill.session import run_concurrently
from traitmill.sources.facts import has_plausible_timestamp
from traitmill.sources.scratch import materialize
from traitmill.sources.store import Days, Store, collect_distinct_days, open_store
from traitmill.streaming.feeds import process_available_batches, read_feed

TABLE = "daily_activity"
COUNTED_EVENTS_TABLE = "counted_events"
UNTIMELY_EVENTS_TABLE = "untimely_events"

KEYS = ["account_id", "day"]
METRIC_COLUMNS = ("events", "checkouts", "dwell_ms")


def stream_daily_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Aggregate the event stream into daily events, checkouts and dwell time per account.

    Duplicate deliveries of an event count once. Events with an implausible timestamp go to
    `untimely_events` instead. Returns `daily_activity`.
    """
    store = open_store(spark, out_dir)
    process_available_batches(
        store, read_feed(store, data_dir, "activity_log", batches), count_events
    )
    return store.read(TABLE)


def count_events(store: Store, events: DataFrame) -> None:
    """Add new events to the stored counts, quarantining those with an implausible timestamp.

    Duplicates of an event share its day, so only ids in the batch's day partitions are checked.
    """
    events = materialize(_deduplicate_events(events), "event-batch")
    days = collect_distinct_days(events)
    valid_events = events.filter(col("untimely").isNull())
    new_events = store.unseen(COUNTED_EVENTS_TABLE, valid_events, "event_id", days)
    untimely_events = store.unseen(
        UNTIMELY_EVENTS_TABLE, events.dropna(subset="untimely"), "event_id", days
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert(
            TABLE, _increment_counts(store, new_events, days), KEYS, days=days
        ),
        lambda: store.append(
            COUNTED_EVENTS_TABLE, valid_events.select("event_id", "day"), days=days
        ),
        lambda: store.append(
            UNTIMELY_EVENTS_TABLE,
            untimely_events.select("untimely.*", "day"),
            days=days,
        ),
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Project and deduplicate events. `untimely` ones keep the full row and use their arrival day."""
    projected = events.filter(
        col("account_id").isNotNull() | ~has_plausible_timestamp()
    ).select(
        "event_id",
        "account_id",
        "dwell_ms",
        (col("event_type") == "checkout").alias("is_checkout"),
        when(has_plausible_timestamp(), day_of("occurred_at"))
        .otherwise(day_of("received_at"))
        .alias("day"),
        when(~has_plausible_timestamp(), struct("*")).alias("untimely"),
    )
    return projected.distinct()


def _increment_counts(store: Store, new_events: DataFrame, days: Days) -> DataFrame:
    increments = new_events.groupBy(*KEYS).agg(
        count("*").alias("events"),
        count_if("is_checkout").alias("checkouts"),
        total("dwell_ms", where=col("dwell_ms") > 0).alias("dwell_ms"),
    )
    if not store.has(TABLE):
        return increments
    stored_counts = store.read(
        TABLE, days, matching=new_events.select("account_id").distinct()
    )
    stored_counts = stored_counts.select(*KEYS, struct(*METRIC_COLUMNS).alias("stored"))
    updated_metrics = {
        name: col(name) + coalesce(f"stored.{name}", lit(0)) for name in METRIC_COLUMNS
    }
    return (
        increments.join(stored_counts, KEYS, "left")
        .withColumns(updated_metrics)
        .drop("stored")
    )
