"""Infer each account's primary location using IP geolocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, unix_date, when

from traitmill.functions.network import ipv4_to_int
from traitmill.functions.times import day_of
from traitmill.operators.ranges import join_narrowest_range
from traitmill.sources.scratch import settled
from traitmill.sources.tables import read_tables


@settled
def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each account's primary city from the IPv4 addresses of its events."""
    return infer_primary_cities(
        *read_tables(spark, data_dir, "activity_log", "ip_blocks")
    )


def infer_primary_cities(events: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Return the city with the most active days per account, breaking ties by recency.

    Counting days instead of events keeps a traffic burst from skewing the result. Each address
    resolves to the narrowest IP block that contains it and has a non-null city.
    """
    visits = (
        events.filter(col("account_id").isNotNull() & col("context.ip").isNotNull())
        .select("account_id", day_of("occurred_at").alias("day"), "context.ip")
        .distinct()
        .select("account_id", "day", ipv4_to_int(col("ip")).alias("address"))
    )
    ip_ranges = ip_blocks.filter(col("city").isNotNull()).withColumnsRenamed(
        {"block_id": "range_id", "first_ip": "first", "last_ip": "last"}
    )
    geolocated = (
        join_narrowest_range(visits, "address", ip_ranges, "city")
        .drop("address")
        .distinct()
    )

    # The grouping sets produce one row per account and city, and one per account and day.
    counts = (
        geolocated.withColumn("day_number", unix_date("day"))
        .groupingSets(
            [["account_id", "city"], ["account_id", "day"]], "account_id", "city", "day"
        )
        .agg(count("*").alias("days"), F.max("day_number").alias("last_day"))
    )
    sort_key = when(
        col("city").isNotNull(), struct(-col("days"), -col("last_day"), "city")
    )
    return counts.groupBy("account_id").agg(
        min_by("city", sort_key).alias("city"),
        min_by("days", sort_key).alias("city_days"),
        count("day").alias("located_days"),
        count("city").alias("cities"),
    )
