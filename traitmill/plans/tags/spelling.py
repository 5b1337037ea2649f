"""Detect misspelled tags from upstream systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, lower, trim, when

from traitmill.functions.aggregates import top_value_by
from traitmill.operators.edit_distance import edit_distance_join
from traitmill.operators.groups import top_per_group
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_table

# A suggestion must have at least this many times as many accounts as the tag it corrects.
MIN_FREQUENCY_RATIO = 10


@settled
def tag_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a similar, much more frequent tag as the spelling correction for each rare tag."""
    return suggest_spelling_corrections(read_table(spark, data_dir, "tag_grants"))


def suggest_spelling_corrections(grants: DataFrame) -> DataFrame:
    """Return the best correction for each tag that has a candidate within edit distance 2.

    Candidates are ranked by distance, then frequency. Case and leading or trailing spaces are
    ignored. The join only compares tags rare enough to be corrected with tags frequent enough
    to be suggested.
    """
    tags = grants.groupBy("tag").agg(count_distinct("account_id").alias("accounts"))
    tags = materialize(tags.withColumn("form", lower(trim("tag"))), "tags")
    common_forms = (
        tags.filter(col("accounts") >= MIN_FREQUENCY_RATIO)
        .groupBy(col("form").alias("near"))
        .agg(
            top_value_by("tag", "accounts").alias("suggestion"),
            F.max("accounts").alias("suggestion_accounts"),
        )
    )
    max_accounts = tags.agg(F.max("accounts")).first()[0]
    rare_forms = (
        tags.filter(MIN_FREQUENCY_RATIO * col("accounts") <= max_accounts)
        .select("form")
        .distinct()
    )

    def build_join_side(rare_first: bool) -> DataFrame:
        common = common_forms.select("near", lit(not rare_first))
        return rare_forms.withColumn("rare_first", lit(rare_first)).union(common)

    def select_by_side(rare_first_col: str, common_first_col: str) -> Column:
        return when(col("rare_first"), col(rare_first_col)).otherwise(
            col(common_first_col)
        )

    candidates = (
        edit_distance_join(
            build_join_side(True), build_join_side(False), ["rare_first"], "form"
        )
        .withColumns(
            {
                "form": select_by_side("text_a", "text_b"),
                "near": select_by_side("text_b", "text_a"),
            }
        )
        .join(common_forms, "near")
        .join(tags, "form")
        .filter(col("suggestion_accounts") >= MIN_FREQUENCY_RATIO * col("accounts"))
    )
    order_by = ["distance", desc("suggestion_accounts"), "suggestion"]
    return top_per_group(candidates, ["tag"], order_by, 1).select(
        "tag", "accounts", "suggestion", "suggestion_accounts", "distance"
    )
