"""Daily, weekly and monthly active accounts, estimated from daily HyperLogLog sketches."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from traitmill import DEFAULT_AS_OF, DEFAULT_FIRST_DAY
from traitmill.functions.times import day_of, explode_date_range
from traitmill.sources.store import publish
from traitmill.sources.tables import read_table

PERIOD_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}

# A HyperLogLog sketch has 2**14 registers: 16 KiB, with a standard error of 0.8%.
HLL_PRECISION = 14


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = DEFAULT_FIRST_DAY,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Store daily sketches of active accounts and use them to estimate each period's count."""
    sketches = build_daily_sketches(read_table(spark, data_dir, "activity_log"))
    stored_sketches = publish(sketches, out_dir, "daily_sketches")
    return estimate_active_accounts(
        stored_sketches, first_day, as_of - timedelta(days=1)
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    return (
        events.filter(col("account_id").isNotNull())
        .groupBy(day_of("occurred_at").alias("day"))
        .agg(hll_sketch_agg("account_id", HLL_PRECISION).alias("sketch"))
    )


def estimate_active_accounts(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate active accounts over rolling 1-, 7- and 30-day windows ending on each day."""
    calendar = sketches.sparkSession.range(1).select(
        explode_date_range(first_day, last_day).alias("day")
    )
    day_offsets = sequence(lit(0), lit(max(PERIOD_DAYS.values()) - 1))

    def estimate_count(window_days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("age") < window_days, col("sketch")))
        )

    return (
        sketches.withColumn("age", explode(day_offsets))
        .withColumn("day", date_add("day", "age"))
        .filter(col("day").between(first_day, last_day))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(*[estimate_count(days).alias(name) for name, days in PERIOD_DAYS.items()])
    )
