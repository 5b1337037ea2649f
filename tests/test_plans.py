"""Tests that query plans stay distributed and avoid unnecessary scans and shuffles."""

import random
import re
import string
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import rank, spark_partition_id

from tests.plans import assert_distributed, plan_of
from tests.tables import at, rows_of, corrupt_file, write_file
from traitmill.jobs import JOBS
from traitmill.operators import edit_distance, running, sizing
from traitmill.plain_sql import load_job_sql
from traitmill.plans.tags import tag_spelling_fixes
from traitmill.plans.traits import activity_habits, category_interests, habits
from traitmill.sources.schemas import get_id_column


def test_assert_distributed_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(9).repartition(2)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(rank().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            assert_distributed(unscalable_df)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not load_job_sql(job)]
)
def test_estimates_and_models_are_distributed_and_clean_up_temp_data(
    spark, messy, written, left_behind, name
):
    assert_distributed(JOBS[name](spark, messy), *written)
    assert left_behind() <= {"output", name}


def test_scans_prune_unused_columns(spark, messy):
    assert re.findall(
        "ReadSchema: (.*)", plan_of(activity_habits(spark, messy), "formatted")
    ) == [
        "struct<event_id:bigint,occurred_at:timestamp_ntz,account_id:bigint,"
        "context:struct<platform:string>>"
    ]


def test_filters_are_pushed_down(spark, messy):
    plan = plan_of(category_interests(spark, messy), "formatted")
    assert re.search(r"PushedFilters: .*In\(event_type", plan)


@pytest.mark.parametrize(
    "name",
    [
        "shopping_funnel",
        "person_profiles",
        "profile_at_purchase",
        "account_sessions",
        "automated_account_flags",
        "anonymous_event_stitching",
    ],
)
def test_activity_log_is_scanned_at_most_twice(spark, messy, as_if_large, work, name):
    JOBS[name](spark, messy).collect()
    assert 1 <= work.scans_of("activity_log.parquet") <= 2


@pytest.mark.parametrize("name", ["profile_at_purchase", "anonymous_event_stitching"])
def test_burst_within_half_an_hour_is_split_across_tasks(
    spark, tables, monkeypatch, name
):
    chunk_sizes = []
    original_running = running.running

    def spy_running(df, keys, order, chunk, measures):
        chunk_sizes.extend(
            size for (size,) in rows_of(df.groupBy(*keys, chunk).count(), "count")
        )
        return original_running(df, keys, order, chunk, measures)

    monkeypatch.setattr(running, "running", spy_running)
    times = [
        at("2024-03-01") + timedelta(milliseconds=number) for number in range(12_000)
    ]
    events = [{"device_id": "kiosk", "occurred_at": time} for time in times]
    source = tables(
        purchases=[{"account_id": 1, "ordered_at": time} for time in times],
        activity_log=[*events, events[0] | {"account_id": 1}],
    )
    assert JOBS[name](spark, source).filter("account_id = 1").count() == len(times)
    assert len(chunk_sizes) == 4 and max(chunk_sizes) < 0.4 * sum(chunk_sizes)


@pytest.mark.parametrize("events", [20_000, 40_000])
def test_task_size_stays_bounded_as_event_count_grows(
    spark, tables, monkeypatch, work, events
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 2**20)
    times = [at("2024-03-01") + timedelta(seconds=number) for number in range(events)]
    source = tables(
        purchases=[{"account_id": 1, "ordered_at": "2024-03-02"}],
        activity_log=[
            {"account_id": n % 100, "occurred_at": time} for n, time in enumerate(times)
        ],
    )
    assert rows_of(JOBS["profile_at_purchase"](spark, source), "events_7d") == [
        (events // 100,)
    ]
    assert work.most_rows_per_task() < 7000


def test_activity_habits_shuffles_each_event_and_hourly_count_once(spark, tables, work):
    events = [{"account_id": number % 500} for number in range(4000)]
    assert len(activity_habits(spark, tables(activity_log=events)).collect()) == 500
    assert work.shuffled_rows() < 4000 + 500 + 100


def test_activity_habits_splits_single_hour_burst_across_partitions(
    spark, tables, monkeypatch
):
    partition_sizes = []
    original_account_events = habits.account_events

    def spy_account_events(events_df, *columns, before):
        partition_sizes.extend(
            size
            for _, size in events_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_account_events(events_df, *columns, before=before)

    monkeypatch.setattr(habits, "account_events", spy_account_events)
    friday = {"account_id": 1, "occurred_at": "2024-03-01 10:00"}
    burst = [friday | {"event_id": number} for number in range(11_999)]
    saturday = {"account_id": 1, "occurred_at": "2024-03-02 08:00"}
    result = activity_habits(
        spark, tables(activity_log=[*burst, saturday, *burst[:500]])
    )
    assert rows_of(result) == [(1, 10, 1 / 12_000, None, 2, 0)]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_fuzzy_matching_has_bounded_shuffle_for_small_blocks(spark, tables, work):
    # The names are synthetic.
    accounts = [
        {"full_name": name, "city": f"City {number}", "birth_date": "1990-01-01"}
        for number in range(200)
        for name in ("Ana Berg", "Anna Berg", "Olaf Lindqvist")
    ]
    assert (
        JOBS["fuzzy_duplicate_accounts"](spark, tables(accounts=accounts)).count()
        == 200
    )
    assert work.shuffled_rows() < 8 * len(accounts)


def test_tags_with_shared_prefix_are_not_compared_pairwise(spark, tables, monkeypatch):
    pair_counts = []
    original_compared = edit_distance._compared

    def spy_compared(shorter_df, longer_df, block):
        pair_counts.append(shorter_df.join(longer_df, "_remainder").count())
        return original_compared(shorter_df, longer_df, block)

    monkeypatch.setattr(edit_distance, "_compared", spy_compared)
    rng = random.Random(1)
    names = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(6000)]
    tags = [f"occupation:{name}" for name in names]
    grants = [
        {"account_id": account, "tag": tag}
        for tag in tags[:1000]
        for account in range(10)
    ]
    grants += [{"tag": tag} for tag in [*tags[1000:], tags[0][:-1]]]
    fixes_df = tag_spelling_fixes(spark, tables(tag_grants=grants))
    assert (tags[0][:-1], tags[0], 1) in rows_of(
        fixes_df, "tag", "suggestion", "distance"
    )
    assert sum(pair_counts) < 10 * len(tags)


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("consent_state", "consent_log", {"purpose": "marketing", "decision": "grant"}),
        (
            "account_change_merge",
            "account_changes",
            {"attr": "city", "new_value": "Aarvik"},
        ),
        ("tracker_ingest", "tracker_lines", {}),
        ("profile_daily_refresh", "activity_log", {}),
        ("stream_daily_activity", "activity_log", {}),
        ("stream_live_profile", "activity_log", {}),
        (
            "stream_abandoned_carts",
            "activity_log",
            {"event_type": "cart", "product_id": 1},
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_incremental_run_does_not_read_or_shuffle_processed_data(
    spark, tmp_path, out, work, name, table, row
):
    def write_batch(filename: str, ids: range) -> Path:
        # The payloads are synthetic.
        payload = '{"event_id": %d, "ts": "2024-01-01T00:00:00Z", "type": "view"}'
        if table == "tracker_lines":
            rows = [{"line_id": n, "payload": payload % n} for n in ids]
        else:
            rows = [row | {get_id_column(table): n, "account_id": n} for n in ids]
        write_file(tmp_path / f"{table}.parquet" / filename, table, rows)
        return tmp_path / f"{table}.parquet" / filename

    for static_table in ("accounts", "purchases"):
        write_file(tmp_path / f"{static_table}.parquet/none.parquet", static_table, [])
    old_file = write_batch("old.parquet", range(20_000))
    JOBS[name](spark, str(tmp_path), out)

    corrupt_file(old_file)
    write_batch("new.parquet", range(19_998, 20_003))
    shuffled_before = work.shuffled_rows()
    result = JOBS[name](spark, str(tmp_path), out)
    assert work.shuffled_rows() - shuffled_before < 500
    assert result.count() == 20_003
