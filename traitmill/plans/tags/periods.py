"""Merge renewed and overlapping tag grants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from traitmill.operators.hot_keys import is_hot_key
from traitmill.operators.periods import merge_periods
from traitmill.session import run_concurrently
from traitmill.sources.facts import has_positive_duration
from traitmill.sources.store import open_store
from traitmill.sources.tables import read_table


def tag_periods_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the continuous validity periods for each account and tag.

    Returns `tag_periods`. Grants that end at or before their start go to `quarantine`.
    """
    grants = read_table(spark, data_dir, "tag_grants")
    store = open_store(spark, out_dir)
    run_concurrently(
        spark,
        lambda: store.replace("tag_periods", merge_tag_periods(grants)),
        lambda: store.replace(
            "quarantine", grants.filter(~has_positive_duration()).distinct()
        ),
    )
    store.commit()
    return store.read("tag_periods")


def merge_tag_periods(grants: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent grants, keeping the grant count and maximum confidence."""
    valid_grants = (
        grants.filter(has_positive_duration())
        .drop("origin")
        .distinct()
        .withColumn("grants", lit(1))
    )
    keys = ["account_id", "tag"]
    aggregations = {"grants": F.sum, "confidence": F.max}
    merged = merge_periods(valid_grants, keys, is_hot_key(grants, keys), aggregations)
    return merged.select(*keys, "valid_from", "valid_to", *aggregations)
