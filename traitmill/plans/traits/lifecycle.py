"""Compute each account's lifecycle stage at the start of each month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, get, lag, lit, posexplode, when

from traitmill import DEFAULT_AS_OF
from traitmill.functions.times import day_of, midnight, month_start
from traitmill.sources.tables import read_tables

NEW_DAYS = 30
ACTIVE_DAYS = 30
DORMANT_DAYS = 90


def lifecycle_stages(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, months: int = 6
) -> DataFrame:
    """Classify each account as new, active, dormant, lost or never seen for each month."""
    snapshot_dates = [month_start(as_of, offset) for offset in range(1 - months, 1)]
    return assign_lifecycle_stages(
        *read_tables(spark, data_dir, "accounts", "activity_log"), snapshot_dates
    )


def assign_lifecycle_stages(
    accounts: DataFrame, events: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return each account's current and previous stage per snapshot date after its creation."""
    event_time = col("occurred_at")
    last_seen = events.groupBy("account_id").agg(
        array(
            *[
                F.max(when(event_time < midnight(day), event_time))
                for day in snapshot_dates
            ]
        ).alias("seen")
    )
    snapshots = (
        accounts.join(last_seen, "account_id", "left")
        .select("*", posexplode(lit(list(snapshot_dates))).alias("position", "as_of"))
        .withColumn("age_days", datediff("as_of", day_of("created_at")))
        .withColumn("idle_days", datediff("as_of", day_of(get("seen", "position"))))
        .filter(col("age_days") > 0)
    )
    stage = (
        when(col("age_days") <= NEW_DAYS, "new")
        .when(col("idle_days") <= ACTIVE_DAYS, "active")
        .when(col("idle_days") <= DORMANT_DAYS, "dormant")
        .when(col("idle_days").isNotNull(), "lost")
        .otherwise("never")
    )
    previous_stage = lag("stage").over(
        Window.partitionBy("account_id").orderBy("as_of")
    )
    return snapshots.withColumn("stage", stage).select(
        "account_id",
        "as_of",
        "stage",
        previous_stage.alias("previous_stage"),
        "idle_days",
    )
