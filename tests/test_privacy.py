"""Tests for consent, erasure, access requests and event expiry."""

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import at, rows_of, write_file
from traitmill.plain_sql import load_job_sql
from traitmill.plans.privacy import (
    access,
    access_request_export,
    consent_state,
    erasure_apply,
    event_expiry,
)
from traitmill.plans.privacy.erasure import TABLES, IncompleteErasureError
from traitmill.sources.store import Store
from traitmill.sources.tables import read_table, table_path


@pytest.fixture
def shop(tables):
    """Account 1 requested erasure. It has one exclusive device and one shared with account 2."""
    accounts = [{"account_id": 1}, {"account_id": 2}]
    return tables(
        consent_log=[
            accounts[0] | {"decision": "erase"},
            accounts[1] | {"decision": "grant"},
        ],
        accounts=accounts,
        account_changes=accounts,
        tag_grants=[*accounts, {"grant_id": 2, "account_id": 2}],
        purchases=[*accounts, {}],
        identity_links=[
            {"account_id": 1, "id_value": "own"},
            {"account_id": 1, "id_value": "shared"},
            {"account_id": 2, "id_value": "shared"},
        ],
        activity_log=[
            {"account_id": 1, "device_id": "shared"},
            {"account_id": 2, "device_id": "own"},
            {"device_id": "own"},
            {"device_id": "shared"},
        ],
    )


def test_consent_is_upserted_and_erasure_overrides_later_grants(spark, tables, out):
    def make_row(
        account_id: int, decision: str, day: str, purpose: str | None = "marketing"
    ) -> dict:
        return dict(
            account_id=account_id, purpose=purpose, decision=decision, decided_at=day
        )

    initial = [
        make_row(1, "withdraw", "2024-02-01"),
        make_row(2, "erase", "2024-02-01", None),
        make_row(3, "grant", "2024-02-01"),
        make_row(4, "withdraw", "2024-02-01"),
    ]
    updates = [
        make_row(1, "grant", "2024-03-01"),
        make_row(2, "grant", "2024-03-01"),
        make_row(3, "erase", "2024-01-01", None),
        make_row(4, "grant", "2024-02-01"),
    ]
    consent_state(spark, tables(consent_log=initial), out)
    assert rows_of(
        consent_state(spark, tables(consent_log=initial + updates), out, batches=2)
    ) == [
        (1, "marketing", True, at("2024-03-01"), 1),
        (2, "marketing", False, at("2024-03-01"), 0),
        (3, "marketing", False, at("2024-02-01"), 0),
        (4, "marketing", False, at("2024-02-01"), 1),
    ]


def test_erasure_resumes_after_crash_and_is_idempotent(spark, shop, out, crash):
    crash(lambda: erasure_apply(spark, shop, out), at_commit=1)
    written_files = read_table(spark, out, "activity_log").inputFiles()
    assert not Store(spark, out).has("erasure_audit")

    assert rows_of(erasure_apply(spark, shop, out)) == [
        ("account_changes", 2, 1, 0, 1),
        ("accounts", 2, 1, 0, 1),
        ("activity_log", 4, 2, 0, 2),
        ("identity_links", 3, 2, 0, 1),
        ("purchases", 3, 0, 1, 3),
        ("tag_grants", 3, 1, 0, 2),
    ]
    assert read_table(spark, out, "activity_log").inputFiles() == written_files
    assert rows_of(read_table(spark, out, "activity_log"), "event_id") == [(2,), (4,)]
    assert rows_of(read_table(spark, out, "purchases"), "account_id") == [
        (2,),
        (None,),
        (None,),
    ]
    assert read_table(spark, shop, "accounts").count() == 2

    rerun_audit_df = erasure_apply(spark, out, consent_dir=shop)
    assert rows_of(rerun_audit_df, "rows_removed", "rows_anonymized") == [(0, 0)] * len(
        TABLES
    )


def test_audit_is_not_written_when_erasure_is_incomplete(spark, shop, out):
    write_file(table_path(out, "accounts"), "accounts", [{"account_id": 1}])
    with pytest.raises(IncompleteErasureError, match="accounts"):
        erasure_apply(spark, shop, out)
    assert not Store(spark, out).has("erasure_audit")


def test_erasure_preserves_partitions_and_undeclared_columns(
    spark, shop, tmp_path, out
):
    source = str(tmp_path / "source")
    for name in (*TABLES, "consent_log"):
        df = read_table(spark, shop, name)
        path = table_path(source, name)
        if name == "activity_log":
            df = df.withColumn("note", lit("kept"))
            path += "/received_on=2024-01-01"
        df.write.parquet(path)
    erasure_apply(spark, source, out)
    output_df = spark.read.parquet(
        f"{table_path(out, 'activity_log')}/received_on=2024-01-01"
    )
    assert rows_of(output_df, "event_id", "note") == [(2, "kept"), (4, "kept")]


def to_json_value(value):
    if isinstance(value, dict):
        return {
            key: to_json_value(item) for key, item in value.items() if item is not None
        }
    return (
        value.isoformat(timespec="microseconds")
        if isinstance(value, datetime)
        else value
    )


def get_owner_id(row: dict):
    try:
        record = json.loads(row["payload"]) if "payload" in row else row
    except (TypeError, ValueError):
        return None
    owner_id = record.get("account_id") if isinstance(record, dict) else None
    return owner_id if type(owner_id) is int else None


@pytest.mark.parametrize("scale", ["sf0.001", "messy"])
def test_export_contains_each_requested_record_once(
    spark, sample, messy, out, scale, request
):
    source = messy if scale == "messy" else sample(scale)
    if scale == "messy":
        request.getfixturevalue("as_if_large")
    requests_sql = (
        "SELECT account_id, max(requested_at) FROM access_requests GROUP BY account_id"
    )
    latest_requests = dict(connect_duckdb(source).sql(requests_sql).fetchall())
    expected = {
        (table, next(iter(row.values()))): (
            get_owner_id(row),
            latest_requests[get_owner_id(row)],
            to_json_value(row),
        )
        for table in access.TABLES
        for row in read_table(spark, source, table).toArrow().to_pylist()
        if get_owner_id(row) is not None and get_owner_id(row) in latest_requests
    }
    rows = access_request_export(spark, source, out, document_size=100).collect()
    assert len(rows) == len(expected)
    assert {row[3:5]: (*row[:2], json.loads(row.record)) for row in rows} == expected

    document_sizes = Counter((row.account_id, row.document_no) for row in rows)
    assert max(document_sizes.values()) == 100
    for account_id, num_documents, num_records in (
        Store(spark, out).read("manifest").collect()
    ):
        assert num_documents == -(-num_records // 100)
        assert (
            sum(document_sizes[account_id, i + 1] for i in range(num_documents))
            == num_records
        )


def test_tracker_line_is_exported_only_for_its_owner(spark, tables, empty):
    # Synthetic payloads. Only the first is a valid JSON object with a top-level integer account_id.
    payloads = ['{"account_id": 1}', '{"account_id": "1"}', '{"account_id": 1.0}']
    payloads += [
        '{"account_id": 1} x',
        '{"user": {"account_id": 1}}',
        '[{"account_id": 1}]',
    ]
    lines = [{"payload": payload} for payload in payloads]
    source = tables(access_requests=[{"account_id": 1}], tracker_lines=lines)
    exported = rows_of(access_request_export(spark, source), "table_name", "record_id")
    assert exported == [("access_requests", 1), ("tracker_lines", 1)]
    assert access_request_export(spark, empty).isEmpty()


def test_incomplete_export_is_not_published(spark, tables, out, monkeypatch):
    original = access.bind_documents
    monkeypatch.setattr(
        access, "bind_documents", lambda *args: original(*args).limit(1)
    )
    source = tables(access_requests=[{"account_id": 1}, {"account_id": 2}])
    with pytest.raises(access.IncompleteExportError, match="1 of 2"):
        access_request_export(spark, source, out)
    assert not Store(spark, out).has("documents")


def test_export_missing_all_documents_is_not_published(spark, tables, out, monkeypatch):
    original = access.bind_documents
    monkeypatch.setattr(
        access, "bind_documents", lambda *args: original(*args).limit(0)
    )
    with pytest.raises(access.IncompleteExportError, match="0 of 1"):
        access_request_export(spark, tables(access_requests=[{"account_id": 1}]), out)
    assert not Store(spark, out).has("documents")


def test_export_counts_materialized_records_once(spark, tables, work):
    access_request_export(spark, tables(access_requests=[{"account_id": 1}])).collect()
    # One scan each to count the records, detect skewed accounts, and build the documents.
    assert work.scans_of("requested-records") == 3


def test_export_deduplicates_records_and_excludes_null_account_ids(spark, tables, out):
    purchase = {"purchase_id": 7, "account_id": 1}
    source = tables(
        access_requests=[{"account_id": 1}, {"account_id": None}],
        purchases=[
            purchase,
            purchase,
            purchase | {"quantity": 2},
            {"account_id": None},
        ],
    )
    exported_df = access_request_export(spark, source, out)
    assert rows_of(exported_df, "record_id") == [(1,), (7,), (7,)]
    assert rows_of(Store(spark, out).read("manifest")) == [(1, 1, 3)]
    assert access_request_export(
        spark, tables(access_requests=[{"account_id": None}])
    ).isEmpty()


def test_expiry_resumes_and_deletes_or_lists_every_expired_partition(
    spark, messy, out, crash
):
    def list_partitions_before(cutoff: str) -> list[str]:
        return sorted(
            str(d) for d in Path(out).glob("events/*/day=*") if d.name < f"day={cutoff}"
        )

    event_expiry(spark, messy, out, as_of=date(2024, 6, 1), earlier_months=0)
    assert (
        list_partitions_before("2024-03-03")
        == Store(spark, out).notes["to_delete"]
        == []
    )

    crash(lambda: event_expiry(spark, messy, out), at_commit=1)
    for _ in range(2):
        assert_matches_sql(
            event_expiry(spark, messy, out), load_job_sql(event_expiry), messy
        )
    assert (
        list_partitions_before("2024-04-02")
        == Store(spark, out).notes["to_delete"]
        != []
    )
