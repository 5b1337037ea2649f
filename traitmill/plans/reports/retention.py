"""Account retention by weekly signup cohort."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    sequence,
)

from traitmill import DEFAULT_AS_OF, DEFAULT_FIRST_DAY
from traitmill.functions.times import in_date_range, start_of_week
from traitmill.sources.tables import read_tables

COHORT_KEYS = ["cohort_week", "channel"]


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return weekly retention rates by signup week and channel."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, "accounts", "activity_log"), first_day, as_of
    )


def compute_cohort_retention(
    accounts: DataFrame, events: DataFrame, first_day: date, as_of: date
) -> DataFrame:
    """Return one row per cohort and week up to `as_of`, including zeros. Weeks start on Monday."""
    cohort_accounts = accounts.filter(
        in_date_range("created_at", first_day, as_of)
    ).select(
        "account_id",
        start_of_week("created_at").alias("cohort_week"),
        coalesce("channel", lit("unknown")).alias("channel"),
    )
    first_monday = first_day - timedelta(days=first_day.weekday())
    active_counts = (
        events.filter(in_date_range("occurred_at", first_monday, as_of))
        .select("account_id", start_of_week("occurred_at").alias("week"))
        .distinct()
        .join(cohort_accounts, "account_id")
        .groupBy(*COHORT_KEYS, _weeks_since_cohort_start(col("week")).alias("week_no"))
        .agg(count("*").alias("active"))
    )
    week_numbers = sequence(
        lit(0), _weeks_since_cohort_start(lit(as_of - timedelta(days=1)))
    )
    return (
        cohort_accounts.groupBy(*COHORT_KEYS)
        .agg(count("*").alias("cohort_size"))
        .withColumn("week_no", explode(week_numbers))
        .join(active_counts, [*COHORT_KEYS, "week_no"], "left")
        .fillna(0, "active")
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def _weeks_since_cohort_start(day: Column) -> Column:
    return floor(datediff(day, "cohort_week") / 7).cast("int")
