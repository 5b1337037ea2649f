"""Tests for the side outputs of the tag and segment jobs. All email addresses are synthetic."""

import hashlib
from datetime import date
from pathlib import Path

from tests.tables import rows_of
from traitmill.plans.segments import segment_contact_export, segment_membership
from traitmill.plans.tags import rule_tags_assign, tag_member_index, tag_periods_merge
from traitmill.plans.tags.member_index import read_accounts_with_tag
from traitmill.sources.store import Store


def test_invalid_rules_are_reported_and_tags_are_stored_per_date(spark, tables, out):
    source = tables(
        accounts=[{}],
        activity_log=[{"account_id": 1, "occurred_at": "2024-06-30"}],
        tag_rules=[
            {"tag": "idle", "metric": "events", "max_value": 1},
            {"tag": "busy", "metric": "events", "min_value": 1},
            {"metric": "clicks"},
            {"metric": "events", "min_value": 5, "max_value": 2},
        ],
    )
    rule_tags_assign(spark, source, out, as_of=date(2024, 6, 1))
    assert rows_of(rule_tags_assign(spark, source, out), "tag") == [("busy",)]
    june_store = Store(spark, f"{out}/as_of=2024-06-01")
    assert rows_of(june_store.read("rule_tags"), "tag") == [("idle",)]
    assert rows_of(june_store.read("rule_problems"), "rule_id", "problem") == [
        (3, "unknown metric"),
        (4, "reversed bounds"),
    ]


def test_empty_and_reversed_grants_are_quarantined(spark, tables, out):
    grants = [{"valid_to": end} for end in (None, "2024-01-01", "2023-12-01")]
    assert rows_of(
        tag_periods_merge(spark, tables(tag_grants=grants), out), "grants"
    ) == [(1,)]
    assert rows_of(Store(spark, out).read("quarantine"), "grant_id") == [(2,), (3,)]


def test_index_is_partitioned_by_tag_and_supports_single_tag_lookup(spark, tables, out):
    account_ids = [-65537, -1, 0, 65535, 2**40]
    grants = [{"account_id": account, "tag": "a/b"} for account in account_ids] + [
        {"tag": "A/B"}
    ]
    tag_member_index(spark, tables(tag_grants=grants), out)
    store = Store(spark, out)
    assert rows_of(read_accounts_with_tag(store, "a/b")) == [
        (account,) for account in account_ids
    ]
    assert len(list(Path(store.locations("tag_index")[0]).glob("tag_key=*"))) == 2


def test_sizes_include_empty_segments(spark, tables, out):
    source = tables(
        accounts=[{}, {}],
        tag_grants=[{"account_id": 1, "tag": "a"}],
        segment_rules=[{}, {"no_tags": ["a"]}, {"all_tags": ["a"], "no_tags": ["a"]}],
    )
    segment_membership(spark, source, out)
    store = Store(spark, out)
    assert rows_of(store.read("members")) == [(1, 1, 0), (1, 2, 0), (2, 2, 0)]
    assert rows_of(store.read("sizes"), "segment_id", "members") == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_contact_export_contains_only_hashed_emails_of_consenting_accounts(
    spark, tables, out
):
    source = tables(
        accounts=[{"email": " Ana@Example.org"}, {"email": "bo@example.org"}],
        consent_log=[{"account_id": 1, "purpose": "marketing", "decision": "grant"}],
        segment_rules=[{}, {"all_tags": ["nobody"]}],
    )
    segment_contact_export(spark, source, out)
    (file,) = Path(out).rglob("*.csv")
    digest = hashlib.sha256(b"ana@example.org").hexdigest()
    assert file.parent.name == "segment_id=1"
    assert file.read_text().splitlines() == ["email_sha256,accounts", f"{digest},1"]
