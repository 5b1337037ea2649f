"""One profile per person, aggregated across all of their accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import latest_value, total
from traitmill.operators.joins import lookup_join
from traitmill.plans.identity.automation import flag_accounts
from traitmill.plans.identity.persons import get_private_identifiers, resolve_persons
from traitmill.plans.profiles.full_build import activity_totals
from traitmill.sources.facts import (
    account_events,
    get_erased_accounts,
    compute_purchase_totals,
)
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import publish
from traitmill.sources.tables import read_tables

SOURCES = ("accounts", "identity_links", "activity_log", "purchases", "consent_log")


@releasing()
def person_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write each person's activity and spend before the cutoff, summed over their accounts."""
    profiles = build_person_profiles(*read_tables(spark, data_dir, *SOURCES), as_of)
    return publish(profiles, out_dir, "person_profiles")


def build_person_profiles(
    accounts: DataFrame,
    links: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    consent: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build one profile per person, taking the city from their newest account that has one.

    Bot, shared and erased accounts are excluded from both profiles and identity resolution.
    """
    events = materialize(
        account_events(events, "occurred_at", "device_id"), "account-events"
    )
    flagged = flag_accounts(events).filter(col("is_robot") | col("is_shared"))
    excluded_ids = flagged.select("account_id").union(get_erased_accounts(consent))
    eligible_accounts = accounts.join(excluded_ids, "account_id", "left_anti")
    eligible_accounts = materialize(
        eligible_accounts.select("account_id", "created_at", "city"),
        "personal-accounts",
    )
    identifiers = lookup_join(
        get_private_identifiers(links), eligible_accounts, ["account_id"], "left_semi"
    )
    return (
        resolve_persons(eligible_accounts, identifiers)
        .join(activity_totals(events, as_of), "account_id", "left")
        .join(compute_purchase_totals(purchases, before=as_of), "account_id", "left")
        .groupBy("person_id")
        .agg(
            count("*").alias("accounts"),
            F.min("created_at").alias("first_created_at"),
            latest_value("city", "created_at", "account_id").alias("city"),
            total("events").alias("events"),
            F.max("last_seen_at").alias("last_seen_at"),
            total("purchases").alias("purchases"),
            total("spend_cents").alias("spend_cents"),
        )
    )
