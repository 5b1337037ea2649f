"""Measure the purchase uplift of a campaign's treatment group over its control group."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from traitmill.functions.aggregates import total
from traitmill.functions.times import epoch_micros, shift_time, time_bucket
from traitmill.operators.joins import salted_join
from traitmill.sources.facts import get_paid_purchases
from traitmill.sources.tables import read_tables, union_by_name

CONTACTED, HELD_OUT = ARMS = ("contacted", "held_out")
RESPONSE_WINDOW = timedelta(days=14)


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 14-day conversion and spend between the two arms of each campaign segment."""
    return compute_uplift(*read_tables(spark, data_dir, "campaign_sends", "purchases"))


def compute_uplift(sends: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each metric's difference in means and standard error per campaign and segment.

    Uplift is null if an arm is empty. Standard error is null if an arm has fewer than two members.
    """
    audience_keys = ["campaign", "segment_id"]

    def metric_for_arm(arm: str, metric: str) -> Column:
        return when(col("arm") == arm, col(metric))

    def compare_arms(metric: str) -> list[Column]:
        treatment, control = (metric_for_arm(arm, metric) for arm in ARMS)
        variance = sum(
            try_divide(var_samp(arm), count(arm)) for arm in (treatment, control)
        )
        return [
            (avg(treatment) - avg(control)).alias(f"{metric}_uplift"),
            sqrt(variance).alias(f"{metric}_error"),
        ]

    return (
        compute_responses(sends, purchases, audience_keys)
        .groupBy(audience_keys)
        .agg(
            *[count(metric_for_arm(arm, "buying")).alias(arm) for arm in ARMS],
            *[
                total(metric_for_arm(arm, "buying")).alias(f"{arm}_buyers")
                for arm in ARMS
            ],
            *compare_arms("buying"),
            *compare_arms("spend"),
        )
    )


def compute_responses(
    sends: DataFrame, purchases: DataFrame, audience_keys: Sequence[str]
) -> DataFrame:
    """Return `buying`, `spend` and the first send's `arm` and `sent_at` per audience and account.

    A purchase joins only to the account's memberships that began in the same or previous period.
    """
    member_keys = [*audience_keys, "account_id", "arm", "sent_at"]
    members = (
        sends.filter(col("arm").isin(*ARMS))
        .groupBy(*audience_keys, "account_id")
        .agg(F.min(struct("sent_at", "send_id", "arm")).alias("first"))
        .select(*audience_keys, "account_id", "first.arm", "first.sent_at")
    )

    def to_period(time_col: str) -> Column:
        return time_bucket(epoch_micros(time_col), RESPONSE_WINDOW)

    paid_purchases = get_paid_purchases(purchases, "ordered_at", "amount_cents")
    response_periods = explode(array(to_period("sent_at"), to_period("sent_at") + 1))
    member_purchases = salted_join(
        paid_purchases.withColumn("period", to_period("ordered_at")),
        members.withColumn("period", response_periods),
        ["account_id", "period"],
    )
    ordered_at = col("ordered_at")
    in_window = (ordered_at >= col("sent_at")) & (
        ordered_at < shift_time("sent_at", RESPONSE_WINDOW)
    )
    return (
        union_by_name(members, member_purchases.filter(in_window))
        .groupBy(member_keys)
        .agg(
            (count("purchase_id") > 0).cast("int").alias("buying"),
            total("amount_cents").alias("spend"),
        )
    )
