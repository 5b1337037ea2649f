"""Fuzzy duplicate detection for accounts whose names differ only by typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, lower, trim

from traitmill.functions.text import single_spaced
from traitmill.operators.edit_distance import edit_distance_self_join
from traitmill.operators.groups import with_group_size
from traitmill.operators.joins import lookup_join
from traitmill.plans.accounts.standardize import PLACEHOLDER_BIRTH_DATE
from traitmill.session import get_shuffle_partitions
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_table

BLOCKING_KEYS = ["city", "birth_date"]


@settled
def fuzzy_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with the same city and birth date whose names are at most two edits apart."""
    return find_fuzzy_duplicates(read_table(spark, data_dir, "accounts"))


def find_fuzzy_duplicates(accounts: DataFrame) -> DataFrame:
    """Return each matching pair once with its name edit distance, ignoring case and extra spaces.

    Comparison runs on distinct names rather than accounts, so a frequently repeated name only
    costs as much as the pairs it adds to the output.
    """
    candidates = materialize(_filter_match_candidates(accounts), "comparable-accounts")
    names = materialize(
        candidates.groupBy(*BLOCKING_KEYS, "name").count(), "distinct-names"
    )
    exact_matches = names.filter(col("count") > 1).select(
        *BLOCKING_KEYS, "name", "name", lit(0)
    )
    name_pairs = materialize(
        edit_distance_self_join(names, BLOCKING_KEYS, "name").union(exact_matches),
        "name-pairs",
    )

    def join_account_ids(pairs: DataFrame, side: str) -> DataFrame:
        side_accounts = candidates.withColumnsRenamed(
            {"name": f"text_{side}", "account_id": side}
        )
        return lookup_join(pairs, side_accounts, [*BLOCKING_KEYS, f"text_{side}"])

    pairs_with_a = join_account_ids(name_pairs, "a").repartition(
        get_shuffle_partitions(accounts.sparkSession), "a"
    )
    return (
        join_account_ids(pairs_with_a, "b")
        .filter((col("distance") > 0) | (col("a") < col("b")))
        .select(least("a", "b"), greatest("a", "b"), "distance")
        .toDF("account_a", "account_b", "distance")
    )


def _filter_match_candidates(accounts: DataFrame) -> DataFrame:
    """Keep accounts with a name, city and non-placeholder birth date, in blocks of two or more."""
    has_name_and_city = (trim("full_name") != "") & (col("city") != "")
    has_birth_date = ~col("birth_date").isin("", PLACEHOLDER_BIRTH_DATE.isoformat())
    candidates = accounts.filter(has_name_and_city & has_birth_date).select(
        "account_id", *BLOCKING_KEYS, "full_name"
    )
    return (
        with_group_size(candidates, BLOCKING_KEYS, "block_size")
        .filter(col("block_size") > 1)
        .select(
            "account_id",
            *BLOCKING_KEYS,
            single_spaced(trim(lower("full_name"))).alias("name"),
        )
    )
