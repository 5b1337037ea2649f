"""Match accounts to segment definitions.

A segment requires all of `all_tags`, at least one of `any_tags` and none of `no_tags`. The
definitions are indexed by tag, so an account is joined only to segments that reference one of
its tags. Every account also gets a null sentinel tag, which joins it to the segments that have
no required tags.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    lit,
    size,
    when,
)

from traitmill.operators.joins import lookup_join
from traitmill.operators.sizing import repartition_by_memory
from traitmill.sources.facts import is_active_on

SOURCES = ("accounts", "tag_grants", "segment_rules")

# Estimated memory used by matching, per account row and per grant row.
MATCHING_BYTES = 1500


def get_account_tags(accounts: DataFrame, grants: DataFrame, day: date) -> DataFrame:
    """Return one row per account and `tag` active on `day`, including the null sentinel tag.

    Matching fans each account out into many rows, so repartition to bound the memory per task.
    """
    tags = (
        grants.filter(is_active_on(day))
        .groupBy("account_id")
        .agg(collect_set("tag").alias("tags"))
    )
    tags_with_sentinel = array_append(
        _coalesce_to_empty_array(col("tags")), lit(None).cast("string")
    )
    estimated_bytes = (accounts.count() + grants.count()) * MATCHING_BYTES
    tagged = repartition_by_memory(
        accounts.join(tags, "account_id", "left"), estimated_bytes, "account_id"
    )
    return tagged.select("account_id", explode(tags_with_sentinel).alias("tag"))


def match_segment_members(account_tags: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per segment and member, given the output of `get_account_tags`.

    `matched_any` is the number of the segment's `any_tags` that the account has.
    """
    matches = lookup_join(
        _encode_tag_join_key(account_tags),
        _encode_tag_join_key(_explode_rules_by_tag(rules)),
        ["key"],
    )
    counts = matches.groupBy("account_id", "segment_id", "needs_all", "needs_any").agg(
        count_if("in_all").alias("matched_all"),
        count_if("in_any").cast("int").alias("matched_any"),
        count_if("in_no").alias("matched_no"),
    )
    return counts.filter(
        (col("matched_all") == col("needs_all"))
        & (col("matched_any") >= col("needs_any"))
        & (col("matched_no") == 0)
    ).select("segment_id", "account_id", "matched_any")


def _encode_tag_join_key(df: DataFrame) -> DataFrame:
    """Replace `tag` with a non-null join `key`, so the null sentinel matches in an equi-join."""
    join_key = coalesce(concat(lit("tag "), "tag"), lit("everyone"))
    return df.withColumn("key", join_key).drop("tag")


def _coalesce_to_empty_array(tags: Column) -> Column:
    return coalesce(tags, array())


def _explode_rules_by_tag(rules: DataFrame) -> DataFrame:
    tag_cols = ("all_tags", "any_tags", "no_tags")
    normalized = rules.withColumns(
        {
            name: array_distinct(array_compact(_coalesce_to_empty_array(col(name))))
            for name in tag_cols
        }
    )
    has_no_required_tags = size("all_tags") + size("any_tags") == 0
    sentinel = _coalesce_to_empty_array(
        when(has_no_required_tags, array(lit(None).cast("string")))
    )
    return normalized.withColumn(
        "tag", explode(array_distinct(concat(*tag_cols, sentinel)))
    ).select(
        "tag",
        "segment_id",
        size("all_tags").alias("needs_all"),
        least(size("any_tags"), lit(1)).alias("needs_any"),
        array_contains("all_tags", col("tag")).alias("in_all"),
        array_contains("any_tags", col("tag")).alias("in_any"),
        array_contains("no_tags", col("tag")).alias("in_no"),
    )
