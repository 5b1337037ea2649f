"""Sessionization of account events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from traitmill.functions.times import epoch_micros, shift_time, time_bucket
from traitmill.operators.hot_keys import is_hot_key
from traitmill.sources.facts import account_events
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import publish
from traitmill.sources.tables import read_table

SESSION_TIMEOUT = timedelta(minutes=30)


@releasing()
def account_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each account's cross-device sessions, split on gaps of more than 30 minutes."""
    return publish(
        sessionize(read_table(spark, data_dir, "activity_log")), out_dir, "sessions"
    )


def sessionize(events: DataFrame, gap: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Return one row per session with its time range, counts, entry type and conversion flag."""
    # Time slices are `gap` wide, so an account's events in one slice belong to the same session.
    sliced_events = _to_partial_sessions(events).withColumn(
        "slice", time_bucket(epoch_micros("started_at"), gap)
    )
    partial_sessions = materialize(
        _merge_partial_sessions(sliced_events, "slice", "product_id"), "session-pieces"
    )
    is_hot = is_hot_key(partial_sessions, ["account_id"])
    regular_df = _assign_session_numbers(partial_sessions.filter(~is_hot), gap)
    hot_df = _assign_session_numbers_by_slice(partial_sessions.filter(is_hot), gap)
    return _summarize_sessions(regular_df).union(_summarize_sessions(hot_df))


def _to_partial_sessions(events: DataFrame) -> DataFrame:
    """Deduplicate signed-in events and convert each one to a mergeable partial session."""
    return account_events(events, "occurred_at", "event_type", "product_id").select(
        "account_id",
        "product_id",
        struct("occurred_at", "event_id", "event_type").alias("first"),
        col("occurred_at").alias("started_at"),
        col("occurred_at").alias("ended_at"),
        lit(1).alias("events"),
        (col("event_type") == "checkout").alias("converted"),
    )


def _merge_partial_sessions(partial_sessions: DataFrame, *group_cols: str) -> DataFrame:
    return partial_sessions.groupBy("account_id", *group_cols).agg(
        F.min("first").alias("first"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        count("product_id").alias("products"),
        F.max("converted").alias("converted"),
    )


def _assign_session_numbers(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Add `session_no` to activity intervals, starting at 1 for each account."""
    account_window = Window.partitionBy("account_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("started_at") <= shift_time(max_previous_end, gap)
    flagged_df = intervals.withColumn("opens", when(is_same_session, 0).otherwise(1))
    return flagged_df.withColumn("session_no", F.sum("opens").over(account_window))


def _assign_session_numbers_by_slice(
    partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Add `session_no` for hot accounts, which have too many rows to sort in a single task.

    Only the time slices need to be numbered, and even a continuously active account has only
    about 17,500 slices per year.
    """
    session_numbers = _assign_session_numbers(
        _merge_partial_sessions(partial_sessions, "slice"), gap
    ).select("account_id", "slice", "session_no")
    return partial_sessions.join(session_numbers, ["account_id", "slice"])


def _summarize_sessions(partial_sessions: DataFrame) -> DataFrame:
    # Aggregate by product first so that the second aggregation counts distinct products.
    sessions = _merge_partial_sessions(
        _merge_partial_sessions(partial_sessions, "session_no", "product_id"),
        "session_no",
    )
    return sessions.select(
        "account_id",
        "session_no",
        "started_at",
        "ended_at",
        "events",
        col("first.event_type").alias("entry_type"),
        "products",
        "converted",
    )
