"""Stratified holdout groups for measuring campaign lift within a segment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, substring

from traitmill import DEFAULT_AS_OF
from traitmill.operators.running import running, running_sum
from traitmill.plans.segments.matching import (
    SOURCES,
    get_account_tags,
    match_segment_members,
)
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import publish
from traitmill.sources.tables import read_tables

STRATUM_KEYS = ["segment_id", "tier"]

# The hex hash prefix splits each stratum, however large, into 4,096 evenly sized buckets.
HASH_PREFIX_LENGTH = 3


@releasing()
def segment_holdouts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    campaign: str = "default",
    percent: int = 10,
) -> DataFrame:
    """Assign an exact percentage of the members in each segment and tier to a control group."""
    accounts, grants, rules = read_tables(spark, data_dir, *SOURCES)
    tiers = accounts.select(
        "account_id", coalesce("tier", lit("unknown")).alias("tier")
    )
    audience = match_segment_members(
        get_account_tags(accounts, grants, as_of), rules
    ).join(tiers, "account_id")
    return publish(assign_holdouts(audience, campaign, percent), out_dir, "holdouts")


def assign_holdouts(audience: DataFrame, campaign: str, percent: int) -> DataFrame:
    """Mark `percent` of each stratum, rounded down, as `held_out`.

    Members are ranked by a hash of the campaign and account ID, so assignment is deterministic
    across reruns and mostly consistent across overlapping segments.
    """
    sampling_hash = sha2(concat_ws(":", lit(campaign), "account_id"), 256)
    audience = materialize(audience.select(*STRATUM_KEYS, "account_id"), "audience")
    hashed = audience.withColumn("draw", sampling_hash)
    bucket = substring("draw", 1, HASH_PREFIX_LENGTH)
    ranked = running(
        hashed, STRATUM_KEYS, ["draw"], bucket, {"place": running_sum(lit(1))}
    )
    is_holdout = col("place") * 100 <= col("place_total") * percent
    return ranked.select(
        "segment_id", "account_id", "tier", is_holdout.alias("held_out")
    )
