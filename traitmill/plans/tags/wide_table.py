"""Pivot active tags into one row per account, with a column per tag group."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, substr, when

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import latest_value, sorted_set
from traitmill.sources.facts import is_active_on
from traitmill.sources.store import publish
from traitmill.sources.tables import read_tables

# Single-value groups become scalar columns. Multi-value groups map to the named array column.
SINGLE_VALUE_GROUPS = ("occupation", "contact", "household")
MULTI_VALUE_GROUPS = {"hobby": "hobbies", "program": "programs"}


def tag_wide_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write one row per account with its tags active on `as_of`, resolving conflicting values."""
    accounts, grants = read_tables(spark, data_dir, "accounts", "tag_grants")
    return publish(pivot_tags(accounts, grants, as_of), out_dir, "wide_tags")


def pivot_tags(accounts: DataFrame, grants: DataFrame, as_of: date) -> DataFrame:
    """Pivot tags by group, resolving single-value conflicts by highest confidence, then recency."""
    pivoted = (
        grants.filter(is_active_on(as_of))
        .groupBy("account_id")
        .agg(
            *[
                latest_value(
                    _extract_tag_value(group), "confidence", "valid_from", "grant_id"
                ).alias(group)
                for group in SINGLE_VALUE_GROUPS
            ],
            *[
                sorted_set(_extract_tag_value(group)).alias(name)
                for group, name in MULTI_VALUE_GROUPS.items()
            ],
        )
    )
    return accounts.join(pivoted, "account_id", "left").select(
        "account_id",
        *SINGLE_VALUE_GROUPS,
        *[coalesce(name, array()).alias(name) for name in MULTI_VALUE_GROUPS.values()],
    )


def _extract_tag_value(group: str) -> Column:
    """Return the value after the `group:` prefix, or null if the tag is in another group."""
    return when(col("tag").startswith(f"{group}:"), substr("tag", lit(len(group) + 2)))
