"""Edge-case tests for the jobs' business rules, with hand-computed expected rows.

All names, addresses and search queries are synthetic.
"""

import math
from datetime import date

import pytest
from pytest import approx

from tests.tables import at, rows_of
from traitmill.jobs import JOBS


@pytest.fixture
def run(spark, tables):
    return lambda job_name, **table_rows: JOBS[job_name](spark, tables(**table_rows))


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build row dicts from space-separated column names and tuples. `account_id` defaults to 1."""
    return [
        {"account_id": 1, **defaults, **dict(zip(columns.split(), row))}
        for row in values
    ]


def make_products(categories: str) -> list[dict]:
    return [{"category": category} for category in categories]


def test_quality_audit_counts_rows_just_past_each_threshold(run):
    events = rows(
        "event_id account_id received_at",
        (1, 1, "2024-03-02 12:00"),
        (2, 2, "2024-03-02 12:00:01"),
        (2, 2, "2024-03-02 12:00:01"),
        (3, None, "2024-03-01 11:54:59"),
        (4, 1, "2024-03-01 11:55"),
        occurred_at="2024-03-01 12:00",
    )
    report = run("source_quality_audit", accounts=[{}], activity_log=events)
    assert report.count() == 24
    assert rows_of(
        report.filter("failed > 0"), "check_name", "failed", "failed_share"
    ) == [
        ("future", 1, 0.2),
        ("late", 2, 0.4),
        ("no_account", 1, 0.2),
        ("repeated", 1, 0.2),
        ("unknown_account", 2, 0.4),
    ]


def test_history_keeps_last_change_per_timestamp_and_closes_on_delete(run):
    changes = rows(
        "changed_at op new_value",
        ("2024-02-01", "set", "A"),
        ("2024-03-01", "set", "X"),
        ("2024-03-01", "set", "B"),
        ("2024-04-01", "delete", None),
        ("2024-05-01", "set", "B"),
        attr="city",
    )
    history = run("account_history", accounts=[{"city": "A"}], account_changes=changes)
    assert rows_of(history, "valid_from", "valid_to", "attr_value") == [
        (at("2024-01-01"), at("2024-03-01"), "A"),
        (at("2024-03-01"), at("2024-04-01"), "B"),
        (at("2024-05-01"), None, "B"),
    ]


def test_wide_table_prefers_confidence_over_recency(run):
    grants = rows(
        "tag confidence valid_from valid_to",
        ("occupation:cook", 0, "2024-01-01", None),
        ("occupation:nurse", None, "2024-06-01", None),
        ("contact:mail", 99, "2024-01-01", "2024-07-01"),
        ("hobby:a:b", 1, "2024-07-01", None),
        ("hobby:Z", 1, "2024-01-01", None),
    )
    wide = run("tag_wide_table", accounts=[{}, {}], tag_grants=grants)
    assert rows_of(wide) == [
        (1, "cook", None, None, ["Z", "a:b"], []),
        (2, None, None, None, [], []),
    ]


def test_daily_coverage_ignores_intraday_gaps(run):
    periods = [("2023-12-30", "2024-01-02 08:00"), ("2024-01-02 20:00", "2024-01-04")]
    coverage = run(
        "tag_daily_coverage", tag_grants=rows("valid_from valid_to", *periods)
    )
    assert coverage.count() == 183
    assert [row[2:] for row in rows_of(coverage)[:5]] == [(1, 0, 0)] * 3 + [
        (0, 0, 1),
        (0, 0, 0),
    ]


def test_segment_entries_and_exits_compare_only_the_two_cutoffs(run):
    grants = rows(
        "account_id valid_from valid_to",
        (1, "2024-07-01", None),
        (2, "2024-06-01", "2024-07-01"),
        (3, "2024-06-10", "2024-06-20"),
        tag="barred",
    )
    transitions = run(
        "segment_entries_exits",
        accounts=[{}, {}, {}, {"created_at": "2024-07-01"}],
        tag_grants=grants,
        segment_rules=[{"no_tags": ["barred", None]}],
    )
    assert rows_of(transitions) == [
        (1, 1, "left"),
        (1, 2, "entered"),
        (1, 4, "entered"),
    ]


def test_overlap_and_affinity_for_populated_and_empty_segments(run):
    inputs = {
        "accounts": [{}] * 4,
        "tag_grants": rows("account_id tag", (1, "a"), (2, "a"), (2, "b"), (9, "b")),
        "segment_rules": [{"all_tags": [tag]} for tag in ("a", "b", "none", "nor")],
    }
    assert rows_of(run("segment_overlap", **inputs)) == [
        (1, 2, 2, 1, 1, 0.5),
        (1, 3, 2, 0, 0, 0),
        (1, 4, 2, 0, 0, 0),
        (2, 3, 1, 0, 0, 0),
        (2, 4, 1, 0, 0, 0),
        (3, 4, 0, 0, 0, None),
    ]
    assert rows_of(run("segment_tag_affinity", **inputs)) == [
        (1, "a", 2, 1, 0.5, 2),
        (1, "b", 1, 0.5, 0.25, 2),
        (2, "a", 1, 1, 0.5, 2),
        (2, "b", 1, 1, 0.25, 4),
    ]


def test_holdout_is_ten_percent_per_tier_rounded_down(run):
    accounts = [{"tier": "gold"}] * 9 + [{"tier": "basic"}] * 29 + [{}] * 10
    assignments = run("segment_holdouts", accounts=accounts, segment_rules=[{}])
    assert rows_of(assignments.filter("held_out"), "tier") == [
        ("basic",),
        ("basic",),
        ("unknown",),
    ]


def test_summary_window_start_is_inclusive(run):
    events = rows(
        "occurred_at event_type device_id",
        ("2024-04-01 23:59:59", "view", "a"),
        ("2024-04-02", "view", ""),
        ("2024-06-24", "login", "b"),
        ("2024-06-24", "cart", None),
        ("2024-07-01", "ping", "c"),
    )
    assert rows_of(run("activity_summary", activity_log=events)) == [
        (1, 4, 2, 2, 3, 2, at("2024-06-24"), "cart", ["view", "cart"])
    ]


def test_streaks_span_leap_day(run):
    times = ["02-28 09", "02-29 09", "03-01 07", "06-29 07", "06-30 23"]
    events = rows("occurred_at", *[(f"2024-{time}:00",) for time in times])
    assert rows_of(run("activity_habits", activity_log=events)) == [
        (1, 7, 0.4, None, 3, 2)
    ]


def test_habits_skip_duplicates_and_events_with_null_account_or_timestamp(run):
    sunday_event = {"event_id": 1, "account_id": 1, "occurred_at": "2024-06-30 09:00"}
    events = [
        sunday_event,
        sunday_event,
        sunday_event | {"occurred_at": "2024-06-30 09:30"},
        sunday_event | {"occurred_at": "2024-06-28 07:00", "context": {"platform": ""}},
        sunday_event | {"event_id": 2, "account_id": None},
        sunday_event | {"event_id": 3, "occurred_at": None},
    ]
    assert rows_of(run("activity_habits", activity_log=events)) == [
        (1, 7, 0.5, "", 1, 1)
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_session(run):
    events = rows(
        "occurred_at event_type product_id",
        ("2024-03-01 23:45", "search", 5),
        ("2024-03-01 23:45", "cart", 6),
        ("2024-03-02 00:15", "checkout", 5),
        ("2024-03-02 00:45:00.000001", "view", None),
    )
    first_ts = at("2024-03-01 23:45")
    last_ts = at("2024-03-02 00:45:00.000001")
    assert rows_of(run("account_sessions", activity_log=events)) == [
        (1, 1, first_ts, at("2024-03-02 00:15"), 3, "search", 2, True),
        (1, 2, last_ts, last_ts, 1, "view", 0, False),
    ]


def test_rfm_ties_get_the_lower_score(run):
    orders = zip(
        range(1, 6), [10, 10, 10, 99, -1], ["06-30", "06-30", "06-01", "06-01", "05-02"]
    )
    purchases = [(account, cents, f"2024-{day}") for account, cents, day in orders]
    scores = run(
        "rfm_scores", purchases=rows("account_id amount_cents ordered_at", *purchases)
    )
    assert rows_of(scores) == [
        (1, 1, 1, 10, 4, 1, 2),
        (2, 1, 1, 10, 4, 1, 2),
        (3, 30, 1, 10, 2, 1, 2),
        (4, 30, 1, 99, 2, 1, 5),
        (5, 60, 1, -1, 1, 1, 1),
    ]


def test_refunds_affect_only_refund_rate(run):
    purchases = rows(
        "ordered_at amount_cents discount_cents payment status product_id",
        ("2024-03-01 08:00", -10, None, "wallet", "paid", 1),
        ("2024-03-01 20:00", 0, 0, "card", "paid", 9),
        ("2024-03-03", 5, 1, None, "paid", 9),
        ("2024-03-08", 1000, None, None, "paid", None),
        ("2024-05-01", 7, 3, "wallet", "refunded", 2),
    )
    traits = run(
        "purchase_traits",
        purchases=purchases,
        products=[{"brand": "Z"}, {"brand": "A"}],
    )
    assert rows_of(traits) == [(1, 4, 0.2, 2.5, 0.25, 3.5, "card", "Z")]


def test_interests_use_180_day_lookback(run):
    events = rows(
        "occurred_at event_type product_id",
        ("2024-01-03", "checkout", 1),
        ("2024-01-02 23:59", "checkout", 1),
        ("2024-06-01 18:00", "cart", 2),
        ("2024-07-01", "cart", 2),
    )
    interests = run(
        "category_interests", activity_log=events, products=make_products("ab")
    )
    assert rows_of(interests) == [
        (1, "a", 1, approx(10 / 64), approx(1 / 17)),
        (1, "b", 1, approx(2.5), approx(16 / 17)),
    ]


def test_term_used_by_all_accounts_has_zero_tfidf(run):
    searches = rows(
        "account_id search_text", (1, "Tea, TEA_thé!"), (2, "thé"), event_type="search"
    )
    assert rows_of(run("search_keywords", activity_log=searches)) == [
        (1, 1, "tea", 2, approx(2 * math.log(2))),
        (1, 2, "thé", 1, 0),
        (2, 1, "thé", 1, 0),
    ]


def test_home_city_ranks_by_day_count_then_recency(run):
    days = ["03-01", "03-01", "03-02", "03-03"]
    visits = zip(days, ["0.0.0.9", "0.0.1.0", "0.0.0.010", "0.0.1.1"])
    events = rows(
        "occurred_at context", *[(f"2024-{day}", {"ip": ip}) for day, ip in visits]
    )
    blocks = [
        {"first_ip": 0, "last_ip": 256, "city": "Around"},
        {"first_ip": 10, "last_ip": 10, "city": "Inner"},
    ]
    cities = run("home_city", activity_log=events, ip_blocks=blocks)
    assert rows_of(cities) == [(1, "Inner", 1, 2, 2)]


def test_account_transitions_through_all_lifecycle_stages(run):
    accounts = [{"created_at": "2024-01-02"}]
    events = rows("occurred_at", ("2024-03-02",))
    stages = run("lifecycle_stages", accounts=accounts, activity_log=events)
    assert [row[2:] for row in rows_of(stages)] == [
        ("new", None, None),
        ("never", "new", None),
        ("active", "never", 30),
        ("dormant", "active", 60),
        ("lost", "dormant", 91),
        ("lost", "lost", 121),
    ]


def test_fuzzy_match_counts_transposition_as_two_edits_and_is_not_transitive(run):
    names = ["Ana Berg", " ana  BERG", "Ana Breg", "Anne Breg"]
    accounts = [
        {"full_name": name, "city": "A", "birth_date": "1990-01-01"} for name in names
    ]
    accounts.append(accounts[0] | {"birth_date": "01/01/1990"})
    pairs = run("fuzzy_duplicate_accounts", accounts=accounts)
    assert rows_of(pairs) == [(1, 2, 0), (1, 3, 2), (2, 3, 2), (3, 4, 2)]


def test_fuzzy_match_pairs_each_duplicate_id_row_and_skips_incomplete_rows(run):
    accounts = rows(
        "account_id full_name city",
        *[(account, "Ana Berg", "A") for account in (1, 1, 2)],
        (3, "Olaf Lind", "A"),
        (3, "Olav Lind", "A"),
        *[(account, name, "A") for account in (4, 5) for name in (None, "", " ")],
        *[(account, "Ana Berg", city) for account in (6, 7) for city in (None, "")],
        birth_date="1990-01-01",
    )
    accounts += [
        accounts[0] | {"account_id": account, "birth_date": None} for account in (8, 9)
    ]
    pairs = run("fuzzy_duplicate_accounts", accounts=accounts)
    assert rows_of(pairs) == [(1, 2, 0), (1, 2, 0), (3, 3, 1)]


def test_cohorts_and_retention_weeks_start_on_monday(run):
    accounts = [{"created_at": f"2024-06-{day}"} for day in ("17", "23 23:59", "24")]
    events = rows(
        "account_id occurred_at",
        (2, "2024-06-17"),
        (3, "2024-06-23"),
        (3, "2024-06-30"),
    )
    assert rows_of(run("cohort_retention", accounts=accounts, activity_log=events)) == [
        (date(2024, 6, 17), "unknown", 0, 2, 1, 0.5),
        (date(2024, 6, 17), "unknown", 1, 2, 0, 0),
        (date(2024, 6, 24), "unknown", 0, 1, 1, 1),
    ]


def test_cube_distinguishes_null_city_from_rollup_total(run):
    purchases = rows("ordered_at amount_cents", ("2024-06-01", -5), ("2024-07-01", 70))
    cube = run("audience_cube", accounts=[{"city": "A"}, {}], purchases=purchases)
    assert rows_of(cube.filter("rolled_up IN (3, 7)").drop("tier", "channel")) == [
        (3, "A", 1, 0, 1, -5),
        (3, None, 1, 0, 0, 0),
        (7, None, 2, 0, 1, -5),
    ]


def test_identity_resolution_does_not_link_through_erased_account(run):
    profiles = run(
        "person_profiles",
        accounts=[{"city": "Old"}, {"city": "New", "created_at": "2024-02-01"}, {}, {}],
        identity_links=rows("account_id id_value", *zip([1, 2, 3, 3, 4], "aaabb")),
        consent_log=rows("account_id decision", (3, "erase")),
        purchases=rows("account_id amount_cents", (1, 5), (2, 7), (3, 100)),
    )
    assert rows_of(profiles, "accounts", "city", "spend_cents") == [
        (1, None, 0),
        (2, "New", 12),
    ]


def test_takeover_signals_ignore_noop_changes(run):
    changes = [
        (1, "03-02", "own"),
        (2, "03-02", "new"),
        (3, "01-05", "new"),
        (3, "03-02", "new"),
    ]
    changes.append((4, "03-02", None))
    changes = [(account, f"2024-{day}", value) for account, day, value in changes]
    devices = [
        (account, *device_month)
        for account in range(1, 5)
        for device_month in ("a1", "b3")
    ]
    signals = run(
        "takeover_signals",
        accounts=[{"email": "own"}] * 4,
        account_changes=rows("account_id changed_at new_value", *changes, attr="email"),
        identity_links=rows(
            "account_id id_value seen_at",
            *[(a, name, f"2024-0{n}-01") for a, name, n in devices],
        ),
        purchases=rows("account_id", (1,), (2,), (3,), (4,), ordered_at="2024-03-08"),
    )
    assert rows_of(signals, "account_id", "contact_changed_at", "new_device_at") == [
        (account, at("2024-03-02"), at("2024-03-01")) for account in (2, 4)
    ]


def test_spend_is_suppressed_for_fewer_than_ten_buyers(run):
    account_ids = [(account,) for account in range(1, 22)]
    report = run(
        "anonymous_audience_report",
        accounts=[{"city": "A"}] * 10 + [{"city": "B"}] * 10 + [{"city": "C"}],
        consent_log=rows(
            "account_id", *account_ids, purpose="sharing", decision="grant"
        ),
        purchases=rows("account_id", *account_ids[:19], amount_cents=3),
    )
    assert rows_of(report, "city", "buyers", "spend_cents") == [
        ("A", 10, 30),
        ("B", 9, None),
    ]


def test_repurchase_curve_includes_weeks_without_repurchases(run):
    orders = [(1, "03-01"), (1, "03-08"), (2, "03-01"), (2, "03-22"), (3, "06-15")]
    purchases = rows(
        "account_id ordered_at", *[(buyer, f"2024-{day}") for buyer, day in orders]
    )
    curve = run("repurchase_curve", accounts=[{}] * 3, purchases=purchases).drop(
        "channel"
    )
    third = approx(1 / 3)
    assert rows_of(curve) == [
        (0, 3, 0, 0),
        (1, 3, 1, third),
        (2, 2, 0, third),
        (3, 1, 1, 1),
    ]


def test_funnel_counts_only_in_order_steps(run):
    steps = [(1, "view", 1), (1, "checkout", 2), (1, "cart", 3), (1, "checkout", 7)]
    steps += [
        (2, "cart", 1),
        (2, "view", 2),
        (2, "checkout", 3),
        (3, "view", 4),
        (3, "cart", 4),
    ]
    events = [
        (product, step, f"2024-03-01 0{hour}:00") for product, step, hour in steps
    ]
    funnel = run(
        "shopping_funnel",
        activity_log=rows("product_id event_type occurred_at", *events),
    )
    assert rows_of(funnel) == [(1, 3, 2, 1, 6)]


def test_completeness_treats_invalid_and_expired_values_as_missing(run):
    accounts = [
        {"email": "broken", "full_name": "Ana Berg", "city": " ", "gender": "f"}
    ]
    grants = rows(
        "tag valid_to", ("hobby:chess", None), ("occupation:cook", "2024-02-01")
    )
    scores = run("profile_completeness", accounts=accounts, tag_grants=grants)
    missing = ["email", "city", "phone", "birth_date", "household", "occupation"]
    assert rows_of(scores) == [(1, 30, missing, "email")]


def test_drift_compares_bin_proportions(run):
    drift = run(
        "trait_drift", accounts=[{}], activity_log=rows("occurred_at", ("2024-06-01",))
    )
    assert rows_of(drift) == [
        ("events", 1, 1, approx(math.log(3)), True),
        ("purchases", 1, 1, 0, False),
        ("spend_cents", 1, 1, 0, False),
    ]


def test_first_send_determines_arm_and_14_day_conversion_window(run):
    arms = [
        (1, "contacted"),
        (2, "contacted"),
        (3, "held_out"),
        (4, "held_out"),
        (3, "contacted"),
    ]
    purchases = [
        (1, "2024-01-01", 30),
        (1, "2024-01-14 23:59", -10),
        (2, "2024-01-15", 99),
    ]
    uplift = run(
        "campaign_uplift",
        campaign_sends=rows("account_id arm", *arms),
        purchases=rows("account_id ordered_at amount_cents", *purchases),
    )
    assert rows_of(uplift) == [("x", 1, 2, 2, 1, 0, 0.5, 0.5, 10, 10)]


def test_attribution_uses_30_day_lookback_and_7_day_half_life(run):
    sends = zip(
        ["old", "a", "b", "a", "late"],
        ["02-29 23:59", "03-01", "03-08", "03-15", "04-01"],
    )
    attribution = run(
        "campaign_attribution",
        campaign_sends=rows(
            "campaign sent_at", *[(name, f"2024-{day}") for name, day in sends]
        ),
        purchases=rows(
            "account_id", (1,), (None,), ordered_at="2024-03-31", amount_cents=700
        ),
    )
    assert rows_of(attribution) == [
        (1, "a", 2, 700, 700, approx(500)),
        (1, "b", 1, 0, 0, approx(200)),
        (2, None, 0, 700, 700, 700),
    ]


def test_only_allowed_sends_count_toward_weekly_frequency_cap(run):
    times = [
        "02-29",
        "03-01 12:00",
        "03-02",
        "03-03",
        *[f"03-08 {h:02d}:00" for h in range(8, 14)],
    ]
    times += [
        "03-15 08:00",
        "03-15 09:00",
        "03-15 10:00",
        "03-15 11:00",
        "03-15 12:00",
        "04-01",
    ]
    decisions = [("grant", "2024-03-01 12:00"), ("erase", "2024-04-01")]
    audit = run(
        "contact_policy_audit",
        campaign_sends=rows("sent_at", *[(f"2024-{time}",) for time in times]),
        consent_log=rows("decision decided_at", *decisions, purpose="marketing"),
    )
    capped = ("over_limit", 3)
    assert [row[3:] for row in rows_of(audit)] == [
        ("no_consent", 0),
        *[("allowed", 0), ("allowed", 1), ("allowed", 2)],
        *[capped, capped, capped, capped, ("allowed", 2), capped],
        *[("allowed", 1), ("allowed", 2), capped, capped, ("allowed", 2)],
        ("erased", 0),
    ]


def test_cross_sell_rules_require_min_support_and_confidence(run):
    items = (
        [(a, 1) for a in range(6)] + [(a, 2) for a in range(3, 10)] + [(0, 3), (1, 3)]
    )
    rules = run(
        "cross_sell_rules",
        purchases=rows("account_id product_id", *items),
        products=make_products("abc"),
    )
    assert rows_of(rules) == [(["a"], "b", 3, 0.5, approx(5 / 7))]


def test_journey_paths_can_overlap_and_span_entire_session(run):
    steps = ["view", "view", "cart"] * 9 + ["checkout"]
    events = [(account, step, "2024-03-01") for account in range(5) for step in steps]
    events.append((0, "view", "2024-03-01 00:30:01"))
    paths = run(
        "journey_paths", activity_log=rows("account_id event_type occurred_at", *events)
    )
    counts = {tuple(path): metrics for path, *metrics in paths.collect()}
    assert len(counts) == 17 + 16 + 18
    assert counts["view", "cart", "view"] == [5, 5, 40, 0, 40]
    assert counts[("view", "cart") * 9 + ("checkout",)] == [5, 5, 5, 5, 0]
