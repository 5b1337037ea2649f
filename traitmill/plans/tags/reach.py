"""Estimate audience sizes for tag pairs from one theta sketch per tag."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from traitmill import DEFAULT_AS_OF
from traitmill.operators.grid import tiled_self_join
from traitmill.sources.facts import is_active_on
from traitmill.sources.store import publish
from traitmill.sources.tables import read_table

# A theta sketch keeps 2**14 hashes: 128 KiB, with a standard error of 0.8%.
HLL_PRECISION = 14


def approx_tag_reach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a sketch of each tag's accounts and use them to estimate each tag pair's reach."""
    sketches = build_tag_sketches(read_table(spark, data_dir, "tag_grants"), as_of)
    return estimate_pairwise_reach(publish(sketches, out_dir, "tag_sketches"))


def build_tag_sketches(grants: DataFrame, as_of: date) -> DataFrame:
    sketch = theta_sketch_agg("account_id", HLL_PRECISION).alias("sketch")
    return grants.filter(is_active_on(as_of)).groupBy("tag").agg(sketch)


def estimate_pairwise_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the number of accounts in the union and intersection of every tag pair."""
    estimates = tiled_self_join(sketches, "tag").select(
        "tag_a",
        "tag_b",
        theta_sketch_estimate(theta_union("sketch_a", "sketch_b", HLL_PRECISION)).alias(
            "either"
        ),
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")).alias("both"),
    )
    return estimates.select(
        "tag_a",
        "tag_b",
        col("either").alias("reach_either"),
        least("both", "either").alias("reach_both"),
    )
