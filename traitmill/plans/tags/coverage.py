"""Count the accounts that have, gain and lose each tag per day.

To avoid exploding grants into one row per day, deltas are emitted only on the days an account
gains or loses a tag. The holder count is the running sum of those deltas.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, greatest, least, lit, stack

from traitmill import DEFAULT_AS_OF, DEFAULT_FIRST_DAY
from traitmill.functions.times import (
    MICROSECOND,
    day_of,
    explode_date_range,
    shift_time,
)
from traitmill.sources.tables import read_table


def tag_daily_coverage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count each tag's holders, gains and losses per day to detect broken or drifting feeds."""
    return compute_daily_coverage(
        read_table(spark, data_dir, "tag_grants"), first_day, last_day
    )


def compute_daily_coverage(
    grants: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per tag and day, including zero counts, measured at the start of the day."""
    baseline_day = first_day - timedelta(days=1)
    deltas = _compute_coverage_deltas(
        grants, baseline_day, last_day + timedelta(days=1)
    )
    daily_changes = deltas.groupBy("tag", "day").agg(
        count_if(col("change") > 0).alias("gained"),
        count_if(col("change") < 0).alias("lost"),
    )
    date_spine = (
        grants.select("tag")
        .distinct()
        .withColumn("day", explode_date_range(baseline_day, last_day))
    )
    holders = F.sum(col("gained") - col("lost")).over(
        Window.partitionBy("tag").orderBy("day")
    )
    return (
        date_spine.join(daily_changes, ["tag", "day"], "left")
        .fillna(0)
        .select("tag", "day", holders.alias("holders"), "gained", "lost")
        .filter(col("day") >= lit(first_day))
    )


def _compute_coverage_deltas(
    grants: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the net `change` per account, tag and `day`: 1 if gained and -1 if lost."""

    def ceil_to_day(time_col: str) -> Column:
        return date_add(day_of(shift_time(time_col, -MICROSECOND)), 1)

    # Pre-aggregate by start day, so each window partition below has at most one row per day.
    start = greatest(ceil_to_day("valid_from"), lit(start_date))
    stop = least(ceil_to_day("valid_to"), lit(end_date))
    intervals = (
        grants.select("account_id", "tag", start.alias("start"), stop.alias("stop"))
        .groupBy("account_id", "tag", "start")
        .agg(F.max("stop").alias("stop"))
    )

    # Trim overlaps to make the intervals disjoint. Deltas at a shared boundary cancel out.
    by_start = Window.partitionBy("account_id", "tag").orderBy("start")
    max_prior_stop = F.max("stop").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_deltas = stack(lit(2), "start", lit(1), "stop", lit(-1)).alias(
        "day", "change"
    )
    return (
        intervals.withColumn("start", greatest("start", max_prior_stop))
        .filter(col("start") < col("stop"))
        .select("account_id", "tag", boundary_deltas)
        .groupBy("account_id", "tag", "day")
        .agg(F.sum("change").alias("change"))
    )
