"""Compute purchase behaviour traits per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    try_divide,
)

from traitmill.functions.aggregates import total, top_value_by
from traitmill.functions.times import day_of
from traitmill.operators.hot_keys import is_hot_key
from traitmill.operators.joins import lookup_join
from traitmill.operators.running import exact_median
from traitmill.sources.facts import get_paid_purchases
from traitmill.sources.tables import read_tables


def purchase_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's purchase traits.

    These cover median spend, discount share, refund rate, mean gap between purchase days, and
    most frequent payment method and brand.
    """
    return compute_purchase_traits(
        *read_tables(spark, data_dir, "purchases", "products")
    )


def compute_purchase_traits(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per account with a paid purchase.

    All metrics use paid purchases only, except `refund_rate`, which also counts refunded ones.
    """
    is_hot = is_hot_key(purchases, ["account_id"])
    amounts = get_paid_purchases(purchases, "amount_cents")
    medians = exact_median(amounts, ["account_id"], "amount_cents", is_hot)
    refunds = (
        purchases.filter(col("status") == "refunded")
        .groupBy("account_id")
        .agg(count_distinct("purchase_id").alias("refunds"))
    )
    refund_count = coalesce("refunds", lit(0))
    return (
        _compute_purchase_preferences(purchases, products)
        .join(medians, "account_id")
        .join(refunds, "account_id", "left")
        .select(
            "account_id",
            "purchases",
            (refund_count / (refund_count + col("purchases"))).alias("refund_rate"),
            col("median").alias("median_cents"),
            (col("discounts") / col("purchases")).alias("discount_share"),
            "mean_gap_days",
            "main_payment",
            "main_brand",
        )
    )


def _compute_purchase_preferences(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    paid_purchases = get_paid_purchases(
        purchases,
        "product_id",
        "payment",
        day_of("ordered_at").alias("day"),
        (col("discount_cents") > 0).alias("discounted"),
    )
    # Each grouping set covers one dimension and leaves the other two null.
    dimensions = ("day", "payment", "brand")
    counts = (
        lookup_join(
            paid_purchases,
            products.select("product_id", "brand"),
            ["product_id"],
            "left",
        )
        .groupingSets(
            [["account_id", dim] for dim in dimensions], "account_id", *dimensions
        )
        .agg(count("*").alias("bought"), count_if("discounted").alias("discounts"))
    )
    is_day_row = col("day").isNotNull()
    span_days = datediff(F.max("day"), F.min("day"))
    return counts.groupBy("account_id").agg(
        total("bought", where=is_day_row).alias("purchases"),
        total("discounts", where=is_day_row).alias("discounts"),
        try_divide(span_days, count("day") - 1).alias("mean_gap_days"),
        top_value_by("payment", "bought").alias("main_payment"),
        top_value_by("brand", "bought").alias("main_brand"),
    )
