"""Profile completeness scores, missing fields and the next field to request per account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, get, isnull, lit, nvl2, when

from traitmill import DEFAULT_AS_OF
from traitmill.functions.text import trim_to_null
from traitmill.plans.accounts.standardize import standardize
from traitmill.plans.tags.wide_table import pivot_tags
from traitmill.sources.facts import get_erased_accounts
from traitmill.sources.tables import read_tables

# Weights sum to 100. Fields are listed in the order they should be requested.
FIELD_WEIGHTS = {
    "email": 25,
    "full_name": 15,
    "city": 15,
    "phone": 10,
    "birth_date": 10,
    "hobbies": 10,
    "household": 5,
    "occupation": 5,
    "gender": 5,
}


def profile_completeness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score each profile's completeness and identify its highest-priority missing field."""
    tables = read_tables(spark, data_dir, "accounts", "tag_grants", "consent_log")
    return score_completeness(*tables, as_of)


def score_completeness(
    accounts: DataFrame, grants: DataFrame, consent: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per non-erased account. Invalid values and expired tags count as missing."""
    profiles = (
        standardize(accounts, keep=["city"])
        .join(get_erased_accounts(consent), "account_id", "left_anti")
        .join(pivot_tags(accounts, grants, as_of), "account_id")
        .withColumns({"city": trim_to_null("city"), "hobbies": get("hobbies", 0)})
    )
    score = sum(
        nvl2(field, lit(weight), lit(0)) for field, weight in FIELD_WEIGHTS.items()
    )
    missing = array_compact(
        array(*[when(isnull(field), field) for field in FIELD_WEIGHTS])
    )
    scored = profiles.select(
        "account_id", score.alias("points"), missing.alias("missing")
    )
    return scored.withColumn("ask_next", get("missing", 0))
