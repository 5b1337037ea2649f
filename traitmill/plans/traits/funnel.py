"""Compute each account's conversion funnel from product view to checkout."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from traitmill import DEFAULT_AS_OF
from traitmill.functions.times import MICROSECOND, epoch_micros, midnight
from traitmill.operators.joins import lookup_join
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_table

FUNNEL_KEYS = ["account_id", "product_id"]


@settled
def shopping_funnel(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the products that each account viewed, then added to its cart, then checked out."""
    return compute_funnel(read_table(spark, data_dir, "activity_log"), as_of)


def compute_funnel(events: DataFrame, as_of: date) -> DataFrame:
    """Return funnel counts for each account that viewed a product.

    A step counts only if it occurs at or after the previous step. `hours_to_checkout` is the
    mean time from first view to checkout.
    """
    event_type = col("event_type")
    event_time = col("occurred_at")
    steps = (
        events.filter(
            event_type.isin("view", "cart", "checkout") & (event_time < midnight(as_of))
        )
        .dropna(subset=FUNNEL_KEYS)
        # Only the first view per account and product is needed.
        .groupBy(*FUNNEL_KEYS, event_type, when(event_type != "view", event_time))
        .agg(F.min(event_time).alias("at"))
    )
    steps = materialize(steps.select(*FUNNEL_KEYS, event_type, "at"), "funnel-steps")

    def advance_funnel(step_type: str, previous_step: DataFrame) -> DataFrame:
        joined = lookup_join(
            steps.filter(event_type == step_type), previous_step, FUNNEL_KEYS
        )
        in_sequence = joined.filter(col("at") >= col("reached_at"))
        return in_sequence.groupBy(*FUNNEL_KEYS, "started_at").agg(
            F.min("at").alias("reached_at")
        )

    viewed = steps.filter(event_type == "view").select(*FUNNEL_KEYS, "at", "at")
    viewed = viewed.toDF(*FUNNEL_KEYS, "started_at", "reached_at")
    carted = materialize(advance_funnel("cart", viewed), "carted")
    hours = (epoch_micros("reached_at") - epoch_micros("started_at")) / (
        timedelta(hours=1) / MICROSECOND
    )
    checkouts = (
        advance_funnel("checkout", carted)
        .groupBy("account_id")
        .agg(count("*").alias("checked_out"), avg(hours).alias("hours_to_checkout"))
    )
    return (
        viewed.groupBy("account_id")
        .agg(count("*").alias("viewed"))
        .join(
            carted.groupBy("account_id").agg(count("*").alias("carted")),
            "account_id",
            "left",
        )
        .join(checkouts, "account_id", "left")
        .fillna(0, ["carted", "checked_out"])
    )
