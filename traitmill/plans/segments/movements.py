"""Compute segment membership changes between two dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from traitmill import DEFAULT_AS_OF
from traitmill.functions.times import midnight, month_start
from traitmill.plans.segments.matching import (
    SOURCES,
    get_account_tags,
    match_segment_members,
)
from traitmill.sources.tables import read_tables


def segment_entries_exits(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """List the accounts that entered or left each segment, for incremental downstream syncs.

    `since` is the date of the previous run. It defaults to the first of the month before `as_of`.
    """
    tables = read_tables(spark, data_dir, *SOURCES)
    return compute_membership_changes(*tables, since or month_start(as_of, -1), as_of)


def compute_membership_changes(
    accounts: DataFrame,
    grants: DataFrame,
    rules: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row per segment and account that is a member on exactly one of the two dates."""

    def get_members_on(day: date, sign: int) -> DataFrame:
        existing = accounts.filter(col("created_at") <= midnight(day))
        return match_segment_members(
            get_account_tags(existing, grants, day), rules
        ).withColumn("sign", lit(sign))

    change_type = when(F.sum("sign") > 0, "entered").when(F.sum("sign") < 0, "left")
    return (
        get_members_on(start_date, -1)
        .union(get_members_on(end_date, 1))
        .groupBy("segment_id", "account_id")
        .agg(change_type.alias("movement"))
        .filter(col("movement").isNotNull())
    )
