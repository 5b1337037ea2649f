"""Find tags that are over- or underrepresented in each segment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from traitmill import DEFAULT_AS_OF
from traitmill.plans.segments.matching import (
    SOURCES,
    get_account_tags,
    match_segment_members,
)
from traitmill.sources.tables import read_tables


def segment_tag_affinity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each tag's prevalence in each segment with its prevalence across all accounts."""
    accounts, grants, rules = read_tables(spark, data_dir, *SOURCES)
    return compute_tag_lift(get_account_tags(accounts, grants, as_of), rules)


def compute_tag_lift(account_tags: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per segment and tag found among its members.

    A lift of 1 means the tag's share in the segment equals its overall share.
    """
    # A null segment represents all accounts. The null sentinel tag's count is the segment size.
    segment_tags = (
        match_segment_members(account_tags, rules)
        .join(account_tags, "account_id")
        .select("segment_id", "tag")
    )
    counts = (
        segment_tags.unionByName(account_tags.select("tag"), allowMissingColumns=True)
        .groupBy("segment_id", "tag")
        .agg(count("*").alias("holders"))
    )

    def get_rollup_value(null_col: str, value_col: str, partition_by: str) -> Column:
        return F.max(when(isnull(null_col), col(value_col))).over(
            Window.partitionBy(partition_by)
        )

    return (
        counts.withColumn(
            "members", get_rollup_value("tag", "holders", partition_by="segment_id")
        )
        .withColumn("segment_share", col("holders") / col("members"))
        .withColumn(
            "overall_share",
            get_rollup_value("segment_id", "segment_share", partition_by="tag"),
        )
        .withColumn("lift", col("segment_share") / col("overall_share"))
        .dropna(subset=["segment_id", "tag"])
        .drop("members")
    )
