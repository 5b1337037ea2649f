"""Survival analysis of the time to a buyer's second purchase."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    product,
    sequence,
    when,
)

from traitmill import DEFAULT_AS_OF
from traitmill.functions.times import day_of, midnight
from traitmill.operators.groups import top_per_group
from traitmill.sources.tables import read_tables


def repurchase_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the cumulative repurchase rate by week for each signup channel."""
    return estimate_repurchase_rates(
        *read_tables(spark, data_dir, "accounts", "purchases"), as_of
    )


def estimate_repurchase_rates(
    accounts: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per channel and week since first purchase, up to the longest duration.

    Buyers yet to repurchase are right-censored. The Kaplan-Meier estimate counts them as at risk
    (`waiting`) only while observed, so recent buyers do not bias the rate downward.
    """
    paid_purchases = purchases.filter(
        (col("status") == "paid") & (col("ordered_at") < midnight(as_of))
    )
    purchase_days = paid_purchases.select(
        "account_id", day_of("ordered_at").alias("day")
    ).distinct()
    has_repurchased = count("*") == 2
    duration_days = datediff(
        when(has_repurchased, F.max("day")).otherwise(as_of), F.min("day")
    )
    weekly_counts = (
        top_per_group(purchase_days, ["account_id"], ["day"], 2)
        .groupBy("account_id")
        .agg(
            has_repurchased.alias("came_back"),
            (duration_days / 7).cast("int").alias("week_no"),
        )
        .join(accounts, "account_id")
        .groupBy(coalesce("channel", lit("unknown")).alias("channel"), "week_no")
        .agg(count("*").alias("ended"), count_if("came_back").alias("returned"))
    )
    channel_window = Window.partitionBy("channel")
    survival_rate = product(1 - col("returned") / col("waiting"))
    week_numbers = explode(sequence(lit(0), F.max("week_no"))).alias("week_no")
    return (
        weekly_counts.groupBy("channel")
        .agg(week_numbers)
        .join(weekly_counts, ["channel", "week_no"], "left")
        .fillna(0, ["ended", "returned"])
        .withColumn(
            "waiting", F.sum("ended").over(channel_window.orderBy(desc("week_no")))
        )
        .withColumn(
            "returned_share", 1 - survival_rate.over(channel_window.orderBy("week_no"))
        )
        .select("channel", "week_no", "waiting", "returned", "returned_share")
    )
