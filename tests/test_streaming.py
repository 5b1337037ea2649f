"""Tests that streaming results are independent of file arrival order and restarts."""

from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.messy import generate_messy_rows
from tests.tables import at, rows_of, write_file
from traitmill.plain_sql import load_job_sql
from traitmill.sources.store import Store
from traitmill.streaming import (
    stream_abandoned_carts,
    stream_daily_activity,
    stream_live_profile,
)


def write_feed_files(source_dir: Path, name: str, **rows: list[dict]) -> None:
    """Write a new Parquet file to each of the activity_log and purchases feeds."""
    for table in ("activity_log", "purchases"):
        write_file(
            source_dir / f"{table}.parquet" / f"{name}.parquet",
            table,
            rows.get(table, []),
        )


@pytest.mark.parametrize(
    "job", [stream_abandoned_carts, stream_daily_activity, stream_live_profile]
)
def test_out_of_order_files_and_crashes_do_not_affect_results(
    spark, tmp_path, out, crash, job
):
    rows = generate_messy_rows(seed=2)
    source = str(tmp_path)
    batches = [{table: rows[table][offset::3] for table in rows} for offset in range(3)]
    write_feed_files(tmp_path, "a", **batches[0])
    write_feed_files(tmp_path, "b", **batches[1])
    crash(lambda: job(spark, source, out), at_commit=2)
    assert Store(spark, out).commits == 1
    crash(lambda: job(spark, source, out), at_commit=1, committed=True)
    write_feed_files(tmp_path, "c", **batches[2])
    assert_matches_sql(job(spark, source, out), load_job_sql(job), source)


def test_single_file_is_replayed_in_batches_exactly_once(spark, tables, out):
    source = tables(
        activity_log=[{"account_id": account_id} for account_id in (1, 2, 1, 1)]
    )
    for _ in range(2):
        assert stream_live_profile(spark, source, out, batches=2).count() == 2
        assert Store(spark, out).commits == 2
    versions = Store(spark, out).locations("live_profiles")
    assert sorted(spark.read.parquet(version).count() for version in versions) == [1, 2]


def test_late_and_future_dated_events_are_quarantined_once(spark, tmp_path, out):
    arrival_times = [
        "2024-03-04 12:00",
        "2024-03-04 12:00:00.000001",
        "2024-03-01 11:55",
        "2024-03-01 11:54:59",
    ]
    events = [
        {
            "account_id": 1,
            "occurred_at": "2024-03-01 12:00",
            "received_at": time,
            "device_id": "d",
        }
        for time in arrival_times
    ]
    write_feed_files(tmp_path, "a", activity_log=events)
    write_feed_files(tmp_path, "b", activity_log=events)
    counts_df = stream_daily_activity(spark, str(tmp_path), out)
    assert rows_of(counts_df, "day", "events") == [(date(2024, 3, 1), 2)]
    quarantined_df = Store(spark, out).read("untimely_events")
    assert rows_of(quarantined_df, "event_id", "device_id") == [(2, "d"), (4, "d")]


def test_abandoned_cart_triggers_once_and_only_when_due(spark, tmp_path, out):
    cart_events = [
        {
            "account_id": 1,
            "event_type": "cart",
            "product_id": product_id,
            "occurred_at": time,
        }
        for product_id, time in enumerate(
            ["2024-03-01", "2024-03-02 10:00", "2024-03-02 10:00"]
        )
    ]
    write_feed_files(tmp_path, "a", activity_log=cart_events)
    triggers_df = stream_abandoned_carts(
        spark, str(tmp_path), out, as_of=date(2024, 3, 3)
    )
    assert rows_of(triggers_df, "event_id") == [(1,)]

    purchase = {"account_id": 1, "product_id": 1, "ordered_at": "2024-03-03 10:00"}
    write_feed_files(tmp_path, "b", activity_log=cart_events, purchases=[purchase])
    triggers_df = stream_abandoned_carts(
        spark, str(tmp_path), out, as_of=date(2024, 3, 4)
    )
    assert rows_of(triggers_df, "event_id", "due_at") == [
        (1, at("2024-03-02")),
        (3, at("2024-03-03 10:00")),
    ]


def test_late_arriving_purchase_retracts_cart_trigger(spark, tmp_path, out):
    cart_events = [
        {
            "account_id": 1,
            "event_type": "cart",
            "product_id": n,
            "occurred_at": "2024-03-01 10:00",
        }
        for n in (1, 2)
    ]
    write_feed_files(tmp_path, "a", activity_log=cart_events)
    assert stream_abandoned_carts(spark, str(tmp_path), out).count() == 2

    purchase = {"account_id": 1, "product_id": 1, "ordered_at": "2024-03-01 11:00"}
    write_feed_files(tmp_path, "b", purchases=[purchase])
    rebuild_dir = str(tmp_path / "fresh")
    for out_dir in (out, rebuild_dir):
        assert rows_of(
            stream_abandoned_carts(spark, str(tmp_path), out_dir), "event_id"
        ) == [(2,)]
    for table in ("cart_triggers", "open_carts", "seen_purchases"):
        assert rows_of(Store(spark, out).read(table)) == rows_of(
            Store(spark, rebuild_dir).read(table)
        )
