"""Enforce raw event retention, rolling up expired events into monthly totals.

Events are partitioned by arrival date, so whole partitions expire without rewriting data. A single
commit adds days to the totals and advances the retention cutoff, so each is counted exactly once.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, trunc

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import total
from traitmill.functions.times import day_of, month_start
from traitmill.sources import files
from traitmill.sources.logs import read_incremental_batches
from traitmill.sources.store import (
    Store,
    collect_distinct_days,
    open_store,
    repartition_for_write,
)
from traitmill.sources.tables import union_by_name

log = logging.getLogger(__name__)

EVENTS_TABLE = "events"
TOTALS_TABLE = "monthly_totals"
GROUP_KEYS = ["account_id", "month", "event_type"]
EXPIRED_METRICS = ("expired_events", "expired_dwell_ms")


def event_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    keep_days: int = 90,
    earlier_months: int = 1,
) -> DataFrame:
    """Ingest new events and roll up those received over `keep_days` days ago into monthly totals.

    A backlog is expired incrementally: as of the start of each of the `earlier_months`, then as of
    `as_of`. Expired partitions written by this run are deleted. Those from earlier runs are
    excluded from reads and listed in the store's `to_delete` note for external cleanup.

    Returns retained and expired event totals per account, month and event type.
    """
    store = open_store(spark, out_dir)
    for events in read_incremental_batches(store, data_dir, "activity_log"):
        store_events(store, events)
    run_dates = [month_start(as_of, offset) for offset in range(-earlier_months, 0)]
    for run_date in [*run_dates, as_of]:
        expire_events(store, run_date - timedelta(days=keep_days))
    _purge_expired_folders(store)

    retained_counts = (
        _add_month(read_retained_events(store))
        .groupBy(GROUP_KEYS)
        .agg(count("*").alias("kept_events"))
    )
    return _sum_metrics(
        union_by_name(retained_counts, store.read(TOTALS_TABLE)),
        ("kept_events", *EXPIRED_METRICS),
    )


def read_retained_events(store: Store) -> DataFrame:
    """Read the stored events that have not expired, including their arrival `day`."""
    return store.read(EVENTS_TABLE).filter(_is_retained(store))


def store_events(store: Store, events: DataFrame) -> None:
    """Deduplicate and append new events.

    Events from expired days are assumed to be duplicates, as those days' IDs are no longer stored.
    """
    events = events.withColumn("day", day_of("received_at"))
    events = events.filter(_is_retained(store))
    days = collect_distinct_days(events)
    new_events = repartition_for_write(
        store.unseen(EVENTS_TABLE, events, "event_id", days), "day", "event_id"
    )
    store.append(EVENTS_TABLE, new_events.distinct(), ["day"], days)


def expire_events(store: Store, retention_cutoff: date) -> None:
    """Roll up retained events that arrived before `retention_cutoff` and commit the new cutoff."""
    if store.has(TOTALS_TABLE) and retention_cutoff <= _get_retention_cutoff(store):
        return
    expiring_events = _add_month(
        read_retained_events(store).filter(col("day") < retention_cutoff)
    )
    new_totals = expiring_events.groupBy(GROUP_KEYS).agg(
        count("*").alias("expired_events"),
        total("dwell_ms", where=col("dwell_ms") > 0).alias("expired_dwell_ms"),
    )
    store.merge(
        TOTALS_TABLE, new_totals, ["month", "account_id", "event_type"], _sum_metrics
    )
    store.commit(first_kept_day=str(retention_cutoff))


def _purge_expired_folders(store: Store) -> None:
    """Delete the expired partitions written by this run.

    All other expired partitions, including those from failed runs, are recorded in `to_delete`.
    """
    spark = store.spark
    table_dir = f"{store.folder}/{EVENTS_TABLE}"
    pending_deletes = []
    for version in files.list_names(spark, table_dir):
        for partition in files.list_names(spark, f"{table_dir}/{version}"):
            if partition >= f"day={_get_retention_cutoff(store)}":
                break
            if f"{table_dir}/{version}" in store.written:
                files.remove(spark, f"{table_dir}/{version}/{partition}")
            else:
                pending_deletes.append(f"{table_dir}/{version}/{partition}")
    if pending_deletes:
        log.warning(
            "%d folders of expired events in %s await deletion",
            len(pending_deletes),
            table_dir,
        )
    if pending_deletes != store.notes.get("to_delete"):
        store.commit(to_delete=pending_deletes)


def _get_retention_cutoff(store: Store) -> date:
    return date.fromisoformat(store.notes.get("first_kept_day", str(date.min)))


def _is_retained(store: Store) -> Column:
    return col("day") >= lit(str(_get_retention_cutoff(store))).cast("date")


def _add_month(events: DataFrame) -> DataFrame:
    return events.withColumn("month", trunc(day_of("occurred_at"), "month"))


def _sum_metrics(
    rows: DataFrame, figures: Sequence[str] = EXPIRED_METRICS
) -> DataFrame:
    return rows.groupBy(GROUP_KEYS).agg(
        *[total(metric).alias(metric) for metric in figures]
    )
