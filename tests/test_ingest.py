"""Tests for tracker line ingestion. All payloads, valid or not, are synthetic."""

from pathlib import Path

from tests.tables import at, rows_of
from traitmill.plans.ingest import tracker_ingest
from traitmill.sources.store import Store


def payload(event_id="1", ts='"2024-03-01T10:00:00Z"', kind='"view"', more="") -> str:
    return f'{{"event_id": {event_id}, "ts": {ts}, "type": {kind}{more}}}'


VALID_PAYLOADS = [
    payload("1"),
    payload(str(2**63 - 1), more=', "account_id": null'),
    payload(str(-(2**63)), more=', "account_id": -0'),
    payload("2", kind='""'),
    payload("3", more=', "Event_ID": "other", "nested": {"ts": [1, {"type": 2}]}'),
    payload("4", more=', "broken": "a member like any other", "_mark": 1'),
    payload(
        "5", more=f', "long": "{"x" * 100_000}", "huge": 1e999, "digits": {"9" * 80}'
    ),
    payload("6", ts='"2024-02-29T23:59:59.123456-23:59"'),
    f"\t {payload('7')}\r\n",
]
INVALID_PAYLOADS = [
    "{}",
    *map(payload, ['"1"', "1.0", "1e3", "null", "true", str(2**63), "9" * 50]),
    *[payload(kind=kind) for kind in ("1", "null", "[]", "{}", '{"a": 1, "a": 2}')],
    *[
        payload(more=f', "account_id": {value}')
        for value in ('"1"', "1.5", "2.0", "false", "[1]")
    ],
    *[
        payload(ts=f'"{ts}"')
        for ts in (
            "2023-02-29T10:00:00Z",
            "2024-03-01T24:00:00Z",
            "2024-03-01T10:00:60Z",
            "2024-03-01T10:00:00",
            "2024-03-01T10:00Z",
            "2024-03-01T10:00:00.1234567Z",
            "2024-03-01T10:00:00.Z",
            "2024-03-01T10:00:00+0200",
            "2024-03-01T10:00:00Z\\n",
        )
    ],
    payload(ts="1709287200"),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    f"[{payload()}]",
    payload()[:-1],
    payload() + "x",
    payload() + payload(),
    payload() + "," + payload(),
    payload() + "]}",
    payload(more=","),
    payload("01"),
    payload("NaN"),
    payload().replace('"', "'"),
]


def test_assigns_line_status_and_quarantines_bad_payloads(spark, tables, out):
    cases = {
        "accepted": VALID_PAYLOADS,
        "invalid": INVALID_PAYLOADS,
        "malformed": MALFORMED_PAYLOADS,
    }
    expected = [(text, status) for status, texts in cases.items() for text in texts]
    source = tables(tracker_lines=[{"payload": text} for text, _ in expected])
    statuses = rows_of(tracker_ingest(spark, source, out), "line_id", "status")
    assert [
        (expected[line_id - 1][0], status) for line_id, status in statuses
    ] == expected
    quarantined = rows_of(
        Store(spark, out).read("quarantine"), "line_id", "payload", "status"
    )
    assert [row[1:] for row in quarantined] == expected[len(VALID_PAYLOADS) :]


def test_ingest_is_exactly_once_across_reruns_and_restarts(spark, tables, out, crash):
    first_batch = [
        {"payload": payload("1", kind='"retry"'), "received_at": "2024-03-02"},
        {
            "payload": payload("1", ts='"2024-03-01T00:30:00+02:00"'),
            "received_at": "2024-03-01",
        },
        {"payload": "{"},
    ]
    second_batch = [
        {"payload": payload(event_id), "received_at": "2024-03-03"} for event_id in "12"
    ]
    source = tables(tracker_lines=first_batch)
    updated_source = tables(tracker_lines=first_batch + second_batch)
    tracker_ingest(spark, source, out)
    crash(lambda: tracker_ingest(spark, updated_source, out), at_commit=1)
    tracker_ingest(spark, updated_source, out)
    lines_df = tracker_ingest(spark, updated_source, out)

    assert [status for _, status in rows_of(lines_df, "line_id", "status")] == [
        "duplicate",
        "accepted",
        "malformed",
        "duplicate",
        "accepted",
    ]
    store = Store(spark, out)
    assert rows_of(store.read("events"), "event_id", "occurred_at", "event_type") == [
        (1, at("2024-02-29 22:30"), "view"),
        (2, at("2024-03-01 10:00"), "view"),
    ]
    assert store.read("quarantine").count() == 1
    partitions = {Path(file).parent.name for file in store.read("events").inputFiles()}
    assert partitions == {"day=2024-02-29", "day=2024-03-01"}


def test_deduplication_keeps_earliest_received_line_when_loaded_late(
    spark, tables, out, tmp_path
):
    retry = {"payload": payload("1", kind='"retry"'), "received_at": "2024-03-02"}
    original = {
        "payload": payload("1", ts='"2024-02-20T10:00:00Z"'),
        "received_at": "2024-03-01",
    }
    other = {"payload": payload("2"), "received_at": "2024-03-01"}
    tracker_ingest(spark, tables(tracker_lines=[retry, other]), out)
    source = tables(tracker_lines=[retry, other, original])
    full_load_dir = str(tmp_path / "fresh")
    lines_df = tracker_ingest(spark, source, out)
    assert rows_of(lines_df.filter("status = 'accepted'"), "line_id") == [(2,), (3,)]

    tracker_ingest(spark, source, full_load_dir)
    for table in ("lines", "events", "quarantine"):
        assert rows_of(Store(spark, out).read(table)) == rows_of(
            Store(spark, full_load_dir).read(table)
        )
