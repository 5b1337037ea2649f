"""Compute each segment's member list and size."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from traitmill import DEFAULT_AS_OF
from traitmill.plans.segments.matching import (
    SOURCES,
    get_account_tags,
    match_segment_members,
)
from traitmill.session import run_concurrently
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import open_store, repartition_for_write
from traitmill.sources.tables import read_tables


@releasing()
def segment_membership(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Evaluate every segment against the tags active on `as_of` and write its members and size.

    Returns the `members` table, which is partitioned by segment. The `sizes` table lists every
    segment, including empty ones.
    """
    accounts, grants, rules = read_tables(spark, data_dir, *SOURCES)
    members = materialize(
        match_segment_members(get_account_tags(accounts, grants, as_of), rules),
        "members",
    )
    repartitioned = repartition_for_write(members, "segment_id", "account_id")
    store = open_store(spark, out_dir)
    run_concurrently(
        spark,
        lambda: store.replace("members", repartitioned, ["segment_id"]),
        lambda: store.replace("sizes", compute_segment_sizes(members, rules)),
    )
    store.commit()
    return store.read("members")


def compute_segment_sizes(members: DataFrame, rules: DataFrame) -> DataFrame:
    counts = members.groupBy("segment_id").agg(count("*").alias("members"))
    return (
        rules.select("segment_id", "segment_name")
        .join(counts, "segment_id", "left")
        .fillna(0)
    )
