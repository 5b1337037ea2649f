"""Lists of hashed emails per segment, for a campaign tool."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, sha2

from traitmill import DEFAULT_AS_OF
from traitmill.functions.text import normalize_email
from traitmill.plans.privacy.consent import get_consenting_accounts
from traitmill.plans.segments.matching import (
    SOURCES,
    get_account_tags,
    match_segment_members,
)
from traitmill.sources.store import open_store, repartition_for_write
from traitmill.sources.tables import read_tables

CONSENT_PURPOSE = "marketing"


def segment_contact_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the hashed emails of segment members with marketing consent as CSV.

    Output has one partition per segment with contacts. Plaintext emails are never written, and
    all partitions are committed together once complete.
    """
    tables = read_tables(spark, data_dir, *SOURCES, "consent_log")
    contacts = repartition_for_write(
        build_contact_list(*tables, as_of), "segment_id", "email_sha256"
    )
    store = open_store(spark, out_dir)
    store.replace(
        "contacts", contacts, ["segment_id"], file_format="csv", header="true"
    )
    store.commit()
    return store.read("contacts")


def build_contact_list(
    accounts: DataFrame,
    grants: DataFrame,
    rules: DataFrame,
    consent: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per segment and email hash, with its count of consenting members."""
    contactable_accounts = (
        accounts.select(
            "account_id", sha2(normalize_email("email"), 256).alias("email_sha256")
        )
        .filter(col("email_sha256").isNotNull())
        .join(
            get_consenting_accounts(consent, CONSENT_PURPOSE), "account_id", "left_semi"
        )
    )
    return (
        match_segment_members(get_account_tags(accounts, grants, as_of), rules)
        .join(contactable_accounts, "account_id")
        .groupBy("segment_id", "email_sha256")
        .agg(count("*").alias("accounts"))
    )
