"""Incremental refresh of lifetime activity totals.

Each source file is read once, and the required columns of its new events are staged, partitioned
by arrival date. A load covers one or more of these dates and reads only the rows added since they
were last loaded. A partial day can therefore be loaded, then loaded again as more events arrive.
"""

import math
import operator
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    least,
    lit,
    nvl2,
    size,
    struct,
)

from traitmill.functions.aggregates import total
from traitmill.functions.times import day_of, in_dates
from traitmill.sources.facts import account_events
from traitmill.sources.logs import read_incremental_batches
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import (
    Store,
    collect_distinct_days,
    open_store,
    repartition_for_write,
)

TABLE = "activity_totals"
STAGING_TABLE = "staged_events"

# Per-column functions for merging a load's totals into the stored totals.
MERGE_FUNCTIONS = {
    "events": operator.add,
    "checkouts": operator.add,
    "dwell_ms": operator.add,
    "first_seen_at": least,
    "last_seen_at": greatest,
    "active_days": array_union,
    "last_load": greatest,
}


@releasing()
def profile_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    loads: int = 3,
) -> DataFrame:
    """Add the events that arrived from `first_day` to `last_day` to the stored lifetime totals.

    Previously loaded events are skipped. The rest are merged in at most `loads` batches, each
    committed with the dates it covers. Returns the totals for all accounts.
    """
    store = open_store(spark, out_dir)
    for events in read_incremental_batches(store, data_dir, "activity_log"):
        stage_events(store, events)

    pending_days = sorted(map(date.fromisoformat, store.notes["waiting_days"]))
    days = [
        day for day in pending_days if (first_day or day) <= day <= (last_day or day)
    ]
    batch_size = max(math.ceil(len(days) / loads), 1)
    for start in range(0, len(days), batch_size):
        merge_staged_events(store, days[start : start + batch_size])
    if not store.has(TABLE):
        merge_staged_events(store, [])
    return store.read(TABLE).withColumn(
        "active_days", size("active_days").cast("bigint")
    )


def get_loaded_days(store: Store) -> list[str]:
    return store.notes.get("loaded_days", [])


def stage_events(store: Store, events: DataFrame) -> None:
    """Stage new events and record each day's earliest pending batch ID (`delivery`).

    Duplicate events share an arrival time, so deduplication scans only the batch's partitions.
    """
    deduplicated = account_events(
        events,
        "occurred_at",
        "dwell_ms",
        (col("event_type") == "checkout").alias("is_checkout"),
        day_of("received_at").alias("day"),
    )
    deduplicated = materialize(deduplicated, "delivered-events")
    days = collect_distinct_days(deduplicated)
    batch_id = store.commits
    new_events = store.unseen(STAGING_TABLE, deduplicated, "event_id", days).withColumn(
        "delivery", lit(batch_id)
    )
    store.append(
        STAGING_TABLE,
        repartition_for_write(new_events, "day", "event_id"),
        ["day"],
        days,
    )
    pending_days = dict.fromkeys(map(str, days), batch_id)
    store.notes["waiting_days"] = pending_days | store.notes.get("waiting_days", {})


def merge_staged_events(store: Store, days: Sequence[date]) -> None:
    """Merge pending events for `days` into the totals and mark them loaded in the same commit."""
    pending_days = dict(store.notes["waiting_days"])
    first_batch_by_day = {day: pending_days.pop(str(day)) for day in days}
    is_pending = lit(False)
    for batch_id in set(first_batch_by_day.values()):
        day_filter = in_dates(
            "day", [day for day in days if first_batch_by_day[day] == batch_id]
        )
        is_pending |= day_filter & (col("delivery") >= batch_id)
    events = store.read(STAGING_TABLE, days).filter(is_pending)

    totals = _aggregate_account_totals(events)
    if store.has(TABLE):
        stored = store.read(TABLE, matching=events.select("account_id").distinct())
        stored = stored.select("account_id", struct(*MERGE_FUNCTIONS).alias("stored"))
        totals = totals.join(stored, "account_id", "left").withColumns(
            {
                name: nvl2("stored", merge_fn(col(name), col(f"stored.{name}")), name)
                for name, merge_fn in MERGE_FUNCTIONS.items()
            }
        )
    store.upsert(TABLE, totals.drop("stored"), ["account_id"])
    store.commit(
        loaded_days=sorted({*get_loaded_days(store), *map(str, days)}),
        waiting_days=pending_days,
    )


def _aggregate_account_totals(events: DataFrame) -> DataFrame:
    """Aggregate events per account. `active_days` keeps the dates to deduplicate across loads."""
    return events.groupBy("account_id").agg(
        count("*").alias("events"),
        count_if("is_checkout").alias("checkouts"),
        total("dwell_ms", where=col("dwell_ms") > 0).alias("dwell_ms"),
        F.min("occurred_at").alias("first_seen_at"),
        F.max("occurred_at").alias("last_seen_at"),
        collect_set(day_of("occurred_at")).alias("active_days"),
        F.max("day").alias("last_load"),
    )
