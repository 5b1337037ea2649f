"""Audit campaign messages against consent and a weekly frequency cap.

Only allowed messages count towards the cap, so each verdict depends on all earlier ones. However,
a message can be allowed only if it is among the first few of its day, or the first few after an
earlier message expires from the cap window. Verdicts are computed from these candidates, whose
number is bounded by the date range regardless of an account's message volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnull,
    size,
    sort_array,
    struct,
    when,
)

from traitmill.functions.times import day_of, shift_time
from traitmill.operators.groups import top_per_group
from traitmill.operators.joins import lookup_join
from traitmill.operators.running import running_max, compute_running_by_range
from traitmill.plans.campaigns.uplift import CONTACTED
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import open_store
from traitmill.sources.tables import read_tables, union_by_name

CONSENT_PURPOSE = "marketing"
FREQUENCY_CAP = 3
FREQUENCY_CAP_WINDOW = timedelta(days=7)

ORDER_COLUMNS = ["sent_at", "send_id"]


@releasing()
def contact_policy_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check every campaign message against consent at send time and a cap of three per week.

    Writes and returns `verdicts`, and writes the disallowed messages to `violations`.
    """
    store = open_store(spark, out_dir)
    store.replace(
        "verdicts",
        audit_sends(*read_tables(spark, data_dir, "campaign_sends", "consent_log")),
    )
    store.replace(
        "violations", store.read("verdicts").filter(col("verdict") != "allowed")
    )
    store.commit()
    return store.read("verdicts")


def audit_sends(sends: DataFrame, consent: DataFrame) -> DataFrame:
    """Return each message's `verdict` and the number of allowed messages in the preceding week."""
    messages = materialize(_add_consent_violations(sends, consent), "messages")
    allowed = _apply_frequency_cap(messages.filter(isnull("objection")))
    current_send = struct(*ORDER_COLUMNS)
    allowed_sends = coalesce("allowed", array())

    def is_recent(send: Column) -> Column:
        return (send < current_send) & (
            send["sent_at"] > shift_time("sent_at", -FREQUENCY_CAP_WINDOW)
        )

    recent_count = size(F.filter(allowed_sends, is_recent))
    verdict = coalesce(
        "objection",
        when(recent_count < FREQUENCY_CAP, "allowed").otherwise("over_limit"),
    )
    return lookup_join(messages, allowed, ["account_id"], "left").select(
        "send_id",
        "account_id",
        "campaign",
        verdict.alias("verdict"),
        recent_count.alias("recent_allowed"),
    )


def _add_consent_violations(sends: DataFrame, consent: DataFrame) -> DataFrame:
    """Deduplicate messages and add `objection`, the consent violation as of send time, if any."""
    messages = sends.filter(col("arm") == CONTACTED).select(
        "account_id", "campaign", *ORDER_COLUMNS
    )
    decision = col("decision")
    is_consent_change = (col("purpose") == CONSENT_PURPOSE) & decision.isin(
        "grant", "withdraw"
    )
    consent_state = struct("decided_at", (decision == "withdraw").alias("refuses"))
    decisions = consent.filter(is_consent_change | (decision == "erase")).select(
        "account_id",
        col("decided_at").alias("sent_at"),
        when(is_consent_change, consent_state).alias("choice"),
        (decision == "erase").alias("erases"),
    )
    timeline = compute_running_by_range(
        materialize(union_by_name(messages, decisions).distinct(), "consent-timeline"),
        keys=["account_id"],
        order=ORDER_COLUMNS,
        measures={"latest": running_max("choice"), "erased": running_max("erases")},
    )
    has_consent = col("latest.refuses").eqNullSafe(False)
    violation = when(col("erased"), "erased").when(~has_consent, "no_consent")
    return timeline.dropna(subset="send_id").select(
        *messages.columns, violation.alias("objection")
    )


def _apply_frequency_cap(messages: DataFrame) -> DataFrame:
    """Return each account's `allowed` messages, expanding the candidate set until it converges."""
    messages = messages.select(
        "account_id", day_of("sent_at").alias("day"), *ORDER_COLUMNS
    )
    first_per_day = top_per_group(
        messages, ["account_id", "day"], ORDER_COLUMNS, FREQUENCY_CAP + 1
    )
    first_per_day = materialize(first_per_day, "heads")
    candidates = first_per_day.filter(col("place") <= FREQUENCY_CAP).select(
        messages.columns
    )
    over_cap_days = first_per_day.filter(col("place") > FREQUENCY_CAP).select(
        "account_id", "day"
    )
    over_cap_day_sends = materialize(
        lookup_join(messages, over_cap_days, over_cap_days.columns), "busy-days"
    )

    while True:
        sorted_sends = sort_array(collect_list(struct(*ORDER_COLUMNS)))
        allowed = candidates.groupBy("account_id").agg(
            _select_allowed_sends(sorted_sends).alias("allowed")
        )
        allowed = materialize(allowed, "allowed")
        expiries = allowed.select(
            "account_id", explode("allowed.sent_at").alias("opens_at")
        )
        expiries = expiries.withColumn(
            "opens_at", shift_time("opens_at", FREQUENCY_CAP_WINDOW)
        )
        after_expiry = over_cap_day_sends.join(
            expiries.withColumn("day", day_of("opens_at")), over_cap_days.columns
        )
        after_expiry = after_expiry.filter(col("sent_at") >= col("opens_at")).distinct()
        first_after_expiry = top_per_group(
            after_expiry, ["account_id", "opens_at"], ORDER_COLUMNS, FREQUENCY_CAP
        )
        new_candidates = materialize(
            first_after_expiry.select(messages.columns).subtract(candidates),
            "candidates",
        )
        if new_candidates.isEmpty():
            return allowed
        candidates = materialize(candidates.union(new_candidates), "candidates")


def _select_allowed_sends(sorted_sends: Column) -> Column:
    def append_if_under_cap(allowed: Column, send: Column) -> Column:
        oldest_sent_at = get(allowed, size(allowed) - FREQUENCY_CAP)["sent_at"]
        is_capped = oldest_sent_at > shift_time(send["sent_at"], -FREQUENCY_CAP_WINDOW)
        return when(is_capped, allowed).otherwise(array_append(allowed, send))

    return aggregate(sorted_sends, F.slice(sorted_sends, 1, 0), append_if_under_cap)
