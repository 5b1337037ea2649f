"""Merge accounts registered with the same email into master records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    min_by,
    sort_array,
    struct,
    when,
)

from traitmill.functions.aggregates import latest_value
from traitmill.functions.text import normalize_email, trim_to_null
from traitmill.operators.groups import filter_small_groups
from traitmill.plans.identity.persons import MAX_ACCOUNTS_PER_IDENTIFIER
from traitmill.sources.store import publish
from traitmill.sources.tables import read_table

FIELDS = ("full_name", "phone", "city")
CREATION_ORDER_COLUMNS = ("created_at", "account_id")


def golden_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge accounts by email into master records with the latest values, and publish them."""
    master_records = build_master_records(read_table(spark, data_dir, "accounts"))
    return publish(master_records, out_dir, "master_records")


def build_master_records(accounts: DataFrame) -> DataFrame:
    """Return one row per email group, using the oldest account's ID as `master_id`.

    Accounts with a missing, invalid or widely shared placeholder email are not merged.
    Each field takes its value from the newest account where it is populated.
    """
    emails = accounts.select(
        "account_id", normalize_email("email").alias("email")
    ).dropna()
    usable_emails = filter_small_groups(
        emails, ["email"], "account_id", MAX_ACCOUNTS_PER_IDENTIFIER
    )
    singleton_key = when(isnull("email"), col("account_id"))
    return (
        accounts.drop("email")
        .join(usable_emails, "account_id", "left")
        .groupBy("email", singleton_key)
        .agg(
            min_by("account_id", struct(*CREATION_ORDER_COLUMNS)).alias("master_id"),
            sort_array(collect_list("account_id")).alias("account_ids"),
            *[
                latest_value(trim_to_null(name), *CREATION_ORDER_COLUMNS).alias(name)
                for name in FIELDS
            ],
        )
        .select("master_id", "account_ids", "email", *FIELDS)
    )
