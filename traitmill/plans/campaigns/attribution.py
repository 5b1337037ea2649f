"""Attribute each purchase to the campaigns that contacted the buyer in the preceding 30 days.

Time is bucketed into periods as long as the lookback window, so a window spans the start of the
purchase's period and the end of the previous one. Reversing time in the latter makes both parts
running totals over a campaign's sends, which avoids joining purchases to individual sends.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, struct, when

from traitmill.functions.times import MICROSECOND, epoch_micros, time_bucket
from traitmill.operators.joins import salted_join
from traitmill.operators.running import (
    running_max,
    running_min,
    compute_running_by_range,
    running_sum,
)
from traitmill.plans.campaigns.uplift import CONTACTED
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import publish
from traitmill.sources.tables import read_tables, union_by_name

LOOKBACK_WINDOW = timedelta(days=30)
HALF_LIFE = timedelta(days=7)

PERIOD_KEYS = ["account_id", "period", "reversed"]


@releasing()
def campaign_attribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write first-touch, last-touch and time-decay campaign attribution for paid purchases."""
    tables = read_tables(spark, data_dir, "purchases", "campaign_sends")
    return publish(attribute_purchases(*tables), out_dir, "credit_ledger")


def attribute_purchases(purchases: DataFrame, sends: DataFrame) -> DataFrame:
    """Return one row per purchase and attributed campaign, with a null campaign if there is none.

    Touchpoint weights have a seven-day half-life. Each model's credits sum to the purchase amount.
    """
    paid_purchases = purchases.filter(col("status") == "paid")
    paid_purchases = paid_purchases.select(
        "purchase_id", "account_id", "ordered_at", "amount_cents"
    ).distinct()
    purchase_window = Window.partitionBy("purchase_id")
    amount = col("amount_cents")

    def single_touch_credit(touch_col: str, touch_agg: Column) -> Column:
        return when(
            col(touch_col).eqNullSafe(touch_agg.over(purchase_window)), amount
        ).otherwise(0)

    decay_share = coalesce(
        col("weight") / F.sum("weight").over(purchase_window), lit(1.0)
    )
    return paid_purchases.join(
        _aggregate_touchpoints(paid_purchases, sends), "purchase_id", "left"
    ).select(
        "purchase_id",
        "campaign",
        coalesce("touches", lit(0)).alias("touches"),
        single_touch_credit("first", F.min("first")).alias("first_cents"),
        single_touch_credit("last", F.max("last")).alias("last_cents"),
        (amount * decay_share).alias("faded_cents"),
    )


def _aggregate_touchpoints(paid_purchases: DataFrame, sends: DataFrame) -> DataFrame:
    """Return the touch count, total weight, and first and last touch per purchase and campaign."""
    sent_micros = epoch_micros("sent_at")
    ordered_micros = epoch_micros("ordered_at")
    period_micros = LOOKBACK_WINDOW // MICROSECOND

    def stack_directions(
        forward_period: Column,
        forward_time: Column,
        reverse_period: Column,
        reverse_time: Column,
    ) -> Column:
        stacked = stack(
            lit(2),
            forward_period,
            lit(False),
            forward_time,
            reverse_period,
            lit(True),
            -reverse_time,
        )
        return stacked.alias("period", "reversed", "at")

    send_period = time_bucket(sent_micros, LOOKBACK_WINDOW)
    order_period = time_bucket(ordered_micros, LOOKBACK_WINDOW)
    # Weights are normalized per purchase, so they can be relative to the start of its period.
    weight = F.pow(
        2.0, (sent_micros - col("period") * period_micros) / (HALF_LIFE // MICROSECOND)
    )
    messages = (
        sends.filter(col("arm") == CONTACTED)
        .select("account_id", "campaign", "sent_at", "send_id")
        .distinct()
        .select(
            "*",
            stack_directions(send_period, sent_micros, send_period + 1, sent_micros),
        )
        .withColumns({"touch": struct("sent_at", "send_id"), "own_weight": weight})
    )
    messages = materialize(messages.drop("sent_at"), "messages")
    purchase_probes = paid_purchases.dropna().select(
        "account_id",
        "purchase_id",
        stack_directions(
            order_period, ordered_micros, order_period, ordered_micros - period_micros
        ),
    )
    purchase_probes = salted_join(
        purchase_probes,
        messages.select(*PERIOD_KEYS, "campaign").distinct(),
        PERIOD_KEYS,
    )
    running_totals = compute_running_by_range(
        materialize(union_by_name(messages, purchase_probes), "touch-timeline"),
        keys=[*PERIOD_KEYS, "campaign"],
        order=["at", "purchase_id", "send_id"],
        measures={
            "touches": running_sum(col("send_id").isNotNull().cast("bigint")),
            "weight": running_sum("own_weight"),
            "first": running_min("touch"),
            "last": running_max("touch"),
        },
    )
    attributed = running_totals.filter(
        col("purchase_id").isNotNull() & (col("touches") > 0)
    )
    return attributed.groupBy("purchase_id", "campaign").agg(
        F.sum("touches").alias("touches"),
        F.sum("weight").alias("weight"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
