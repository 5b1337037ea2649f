"""Approximate percentiles of buyer spend per city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    get,
    lit,
    percentile_approx,
    posexplode,
)

from traitmill.sources.facts import compute_purchase_totals
from traitmill.sources.tables import read_tables

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error within a city is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of lifetime spend among each city's buyers."""
    return compute_spend_percentiles(
        *read_tables(spark, data_dir, "accounts", "purchases")
    )


def compute_spend_percentiles(
    accounts: DataFrame, purchases: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one row per city and percentile. Values are observed spend, not interpolated.

    Only small quantile summaries are shuffled, so even the largest city needs no sort.
    """
    quantiles = percentile_approx(
        "spend_cents",
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        accounts.join(compute_purchase_totals(purchases), "account_id")
        .groupBy(coalesce("city", lit("unknown")).alias("city"))
        .agg(count("*").alias("buyers"), quantiles.alias("levels"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percent"))
        .select(
            "city", "percent", "buyers", get("levels", "position").alias("spend_cents")
        )
    )
