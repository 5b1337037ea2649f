"""Score each account's interest in product categories."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from traitmill import DEFAULT_AS_OF
from traitmill.functions.times import days_before, in_date_range
from traitmill.sources.facts import account_events, with_category
from traitmill.sources.tables import read_tables

# Interest weight per event type, and the half-life of its exponential decay.
EVENT_WEIGHTS = {"view": 1, "favorite": 3, "cart": 5, "checkout": 10}
HALF_LIFE_DAYS = 30
LOOKBACK_WINDOW = timedelta(days=180)


def category_interests(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score each account's interest in product categories using time-decayed event weights."""
    return compute_interest_scores(
        *read_tables(spark, data_dir, "activity_log", "products"), as_of
    )


def compute_interest_scores(
    events: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per account and category it interacted with. Shares sum to 1 per account."""
    event_type = col("event_type")
    weight = coalesce(
        *[when(event_type == name, value) for name, value in EVENT_WEIGHTS.items()]
    )
    interactions = account_events(
        events.filter(
            event_type.isin(*EVENT_WEIGHTS)
            & in_date_range("occurred_at", as_of - LOOKBACK_WINDOW, as_of)
        ),
        "product_id",
        weight.alias("weight"),
        days_before(as_of, "occurred_at").alias("age"),
    )
    decayed_weight = col("weight") * F.pow(0.5, col("age") / HALF_LIFE_DAYS)
    return (
        with_category(interactions, products)
        .groupBy("account_id", "category")
        .agg(count("*").alias("events"), F.sum(decayed_weight).alias("score"))
        .withColumn(
            "share",
            col("score") / F.sum("score").over(Window.partitionBy("account_id")),
        )
    )
