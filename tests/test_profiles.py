"""Tests for building, refreshing and exporting profiles."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.tables import rows_of, corrupt_file, write_file
from traitmill.plain_sql import load_job_sql
from traitmill.plans.profiles import (
    profile_at_purchase,
    profile_daily_refresh,
    profile_document_export,
    profile_full_build,
)
from traitmill.plans.profiles.daily_refresh import get_loaded_days
from traitmill.sources.store import Store
from traitmill.sources.tables import SourceError, table_path


def test_rerun_atomically_replaces_only_its_own_snapshot(spark, tables, out, crash):
    def read_cities(day: str) -> list[tuple]:
        return rows_of(Store(spark, f"{out}/as_of={day}").read("profiles"), "city")

    old_source = tables(accounts=[{"city": "Old"}])
    new_source = tables(accounts=[{"city": "New"}])
    profile_full_build(spark, old_source, out, as_of=date(2024, 6, 1))
    profile_full_build(spark, old_source, out, as_of=date(2024, 7, 1))
    crash(
        lambda: profile_full_build(spark, new_source, out, as_of=date(2024, 7, 1)),
        at_commit=1,
    )
    assert read_cities("2024-07-01") == [("Old",)]

    profile_full_build(spark, new_source, out, as_of=date(2024, 7, 1))
    assert (read_cities("2024-06-01"), read_cities("2024-07-01")) == (
        [("Old",)],
        [("New",)],
    )


def test_full_build_writes_nothing_when_source_validation_fails(spark, tables, out):
    source = tables(purchases=[{"status": None}])
    with pytest.raises(SourceError, match="purchases.status holds nulls"):
        profile_full_build(spark, source, out)

    accounts_path = table_path(source, "accounts")
    pq.write_table(pq.read_table(accounts_path).drop_columns("tier"), accounts_path)
    with pytest.raises(SourceError, match="accounts.tier is missing"):
        profile_full_build(spark, source, out)
    assert not Path(out).exists()


def test_overlapping_and_interrupted_loads_match_full_rebuild(spark, messy, out, crash):
    load_options = {
        "first_day": date(2024, 3, 1),
        "last_day": date(2024, 6, 1),
        "loads": 1,
    }
    profile_daily_refresh(spark, messy, out, **load_options)
    days = get_loaded_days(Store(spark, out))
    assert "2024-03-01" <= days[0] and days[-1] == "2024-06-01"

    commits = Store(spark, out).commits
    profile_daily_refresh(spark, messy, out, **load_options)
    assert Store(spark, out).commits == commits
    crash(lambda: profile_daily_refresh(spark, messy, out, loads=4), at_commit=2)
    result_df = profile_daily_refresh(spark, messy, out, loads=2)
    assert_matches_sql(result_df, load_job_sql(profile_daily_refresh), messy)


def test_refresh_skips_already_loaded_partitions(spark, tmp_path, out):
    def get_partition_file(day: str) -> Path:
        return tmp_path / f"activity_log.parquet/received_on={day}/events.parquet"

    event = {"account_id": 1, "occurred_at": "2024-03-01 10:00"}
    write_file(get_partition_file("2024-03-01"), "activity_log", [event])
    profile_daily_refresh(spark, str(tmp_path), out)

    corrupt_file(get_partition_file("2024-03-01"))
    late_event = event | {"event_id": 2, "received_at": "2024-03-05"}
    write_file(get_partition_file("2024-03-05"), "activity_log", [late_event])
    totals_df = profile_daily_refresh(spark, str(tmp_path), out)
    assert rows_of(totals_df, "events", "active_days", "last_load") == [
        (2, 1, date(2024, 3, 5))
    ]


def test_single_file_refresh_reads_only_the_required_staged_partition(
    spark, tables, out
):
    events = [
        {"account_id": 1, "occurred_at": f"2024-03-0{day}"} for day in (1, 2, 2, 3)
    ]
    source = tables(activity_log=events)
    profile_daily_refresh(spark, source, out, last_day=date(2024, 3, 1))

    corrupt_file(Path(table_path(source, "activity_log")))
    other_partition_files = list(
        Path(out).glob("staged_events/*/day=2024-03-0[13]/part-*")
    )
    assert len(other_partition_files) == 2
    for file in other_partition_files:
        corrupt_file(file)
    totals_df = profile_daily_refresh(spark, source, out, last_day=date(2024, 3, 2))
    assert rows_of(totals_df, "events", "last_load") == [(3, date(2024, 3, 2))]


def test_reloading_partially_loaded_day_matches_full_rebuild(spark, tables, out):
    events = [
        {"account_id": 1, "occurred_at": f"2024-03-01 1{hour}:00"} for hour in range(3)
    ]
    source = tables(activity_log=events[:2])
    profile_daily_refresh(spark, source, out)
    write_file(table_path(source, "activity_log"), "activity_log", events)
    totals_df = profile_daily_refresh(spark, source, out)
    assert_matches_sql(totals_df, load_job_sql(profile_daily_refresh), source)
    assert rows_of(totals_df, "events") == [(3,)]


def test_manifest_counts_documents_per_shard(spark, messy, out):
    accounts = rows_of(
        profile_document_export(spark, messy, out, shard_size=10), "account_id"
    )
    store = Store(spark, out)
    (documents_dir,) = store.locations("documents")
    shards = {
        file.name: [json.loads(line) for line in file.read_bytes().splitlines()]
        for file in Path(documents_dir).glob("part-*")
    }
    assert len(shards) >= 4
    assert dict(store.read("manifest").collect()) == {
        name: len(shards[name]) for name in shards
    }
    assert (
        sorted((doc["account_id"],) for docs in shards.values() for doc in docs)
        == accounts
    )


def test_profile_at_purchase_excludes_data_at_or_after_purchase_time(spark, tables):
    purchase_time = "2024-03-10 12:00"
    base_row = {"account_id": 1}
    source = tables(
        purchases=[
            base_row | {"ordered_at": "2024-01-10", "amount_cents": -5},
            base_row | {"ordered_at": purchase_time},
            base_row | {"ordered_at": purchase_time},
        ],
        activity_log=[
            base_row | {"occurred_at": "2024-03-03 12:00"},
            base_row | {"occurred_at": "2024-03-03 11:59:59.999999"},
            base_row | {"occurred_at": "2024-03-09", "received_at": purchase_time},
        ],
        tag_grants=[
            base_row | {"tag": "starts", "valid_from": purchase_time},
            base_row
            | {"tag": "ends", "valid_from": "2024-03-01", "valid_to": purchase_time},
        ],
    )
    assert rows_of(profile_at_purchase(spark, source)) == [
        (1, 1, 0, 0, 0, 0),
        (2, 1, 1, -5, 1, 1),
        (3, 1, 1, -5, 1, 1),
    ]
