"""Tests for shared-identifier and bot-detection thresholds. All emails are synthetic."""

from datetime import timedelta

from tests.tables import at, rows_of
from traitmill.plans.identity import (
    anonymous_event_stitching,
    automated_account_flags,
    golden_records,
    identity_resolution,
)

# One identifier is shared by 20 accounts (at the limit), the other by 21 (over the limit).
SHARED_IDENTIFIER_ROWS = [
    (account, "family" if account <= 20 else "public") for account in range(1, 42)
]


def test_ignores_identifiers_shared_by_over_twenty_accounts(spark, tables):
    links = [
        {"account_id": account, "id_value": value}
        for account, value in SHARED_IDENTIFIER_ROWS * 2
    ]
    assert rows_of(identity_resolution(spark, tables(identity_links=links))) == [
        (account, 1, 20) if value == "family" else (account, account, 1)
        for account, value in SHARED_IDENTIFIER_ROWS
    ]


def test_golden_records_ignore_emails_shared_by_over_twenty_accounts(spark, tables):
    accounts = [
        {"email": f"{value}@example.org"} for _, value in SHARED_IDENTIFIER_ROWS
    ]
    assert rows_of(
        golden_records(spark, tables(accounts=accounts)), "account_ids", "email"
    ) == [
        (list(range(1, 21)), "family@example.org"),
        *[([account], None) for account in range(21, 42)],
    ]


def test_events_are_stitched_on_private_devices_within_thirty_days(spark, tables):
    events = [
        {"account_id": account, "device_id": device}
        for account, device in SHARED_IDENTIFIER_ROWS
    ] + [
        {"device_id": "family", "occurred_at": "2024-01-31"},
        {"device_id": "family", "occurred_at": "2024-01-31 00:00:00.000001"},
        {"device_id": "public"},
    ]
    assert rows_of(anonymous_event_stitching(spark, tables(activity_log=events))) == [
        (42, 1, 1),
        (43, None, None),
        (44, None, None),
    ]


def test_detects_bursts_in_sliding_one_minute_window(spark, tables):
    start = at("2024-03-01 23:59:31.5")
    events = [
        {"account_id": account, "occurred_at": start + timedelta(seconds=second)}
        for account, seconds in {1: range(60), 2: [*range(59), 60]}.items()
        for second in seconds
    ]
    flags_df = automated_account_flags(spark, tables(activity_log=events))
    assert rows_of(flags_df) == [(1, 60, 0, True, False), (2, 59, 0, False, False)]
