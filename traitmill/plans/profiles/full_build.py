"""Full profile snapshot for a cutoff date, with one wide row per account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    count,
    lit,
    when,
)

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import sorted_set, top_value_by
from traitmill.functions.times import days_before
from traitmill.operators.joins import lookup_join
from traitmill.sources.facts import (
    account_events,
    get_erased_accounts,
    is_active_on,
    get_paid_purchases,
)
from traitmill.sources.store import open_store
from traitmill.sources.tables import validate_sources, read_tables

SOURCES = (
    "accounts",
    "activity_log",
    "purchases",
    "products",
    "tag_grants",
    "consent_log",
)
RECENT_DAYS = 30


def profile_full_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate the sources, then publish every account's profile as of the cutoff date.

    Each snapshot has its own directory, `as_of=<date>`. A rerun replaces only that snapshot, and
    only after the new one is complete.
    """
    validate_sources(spark, data_dir, SOURCES)
    store = open_store(spark, out_dir, f"as_of={as_of}")
    store.replace(
        "profiles", build_profiles(*read_tables(spark, data_dir, *SOURCES), as_of)
    )
    store.commit()
    return store.read("profiles")


def build_profiles(
    accounts: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    grants: DataFrame,
    consent: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build one profile per account, excluding accounts that requested erasure.

    Each source is aggregated to one row per account before joining to avoid skew.
    """
    tags = (
        grants.filter(is_active_on(as_of))
        .groupBy("account_id")
        .agg(sorted_set("tag").alias("tags"))
    )
    return (
        accounts.join(get_erased_accounts(consent), "account_id", "left_anti")
        .join(activity_totals(events, as_of), "account_id", "left")
        .join(_aggregate_purchases(purchases, products, as_of), "account_id", "left")
        .join(tags, "account_id", "left")
        .fillna(0, ["events", "active_days_30d", "purchases", "spend_cents"])
        .select(
            "account_id",
            "city",
            "tier",
            days_before(as_of, "created_at").alias("tenure_days"),
            "events",
            "last_seen_at",
            "active_days_30d",
            "purchases",
            "spend_cents",
            "last_purchase_at",
            "top_category",
            coalesce("tags", array()).alias("tags"),
        )
    )


def activity_totals(events: DataFrame, as_of: date) -> DataFrame:
    """Return each account's event count, last event time and recent active days before `as_of`."""
    # Use a bitmask with one bit per recent day to count distinct days without an extra shuffle.
    age_days = days_before(as_of, "occurred_at")
    day_bit = when(
        age_days <= RECENT_DAYS,
        call_function("shiftleft", lit(1).cast("bigint"), age_days),
    )
    return (
        account_events(events, "occurred_at", before=as_of)
        .groupBy("account_id")
        .agg(
            count("*").alias("events"),
            F.max("occurred_at").alias("last_seen_at"),
            bit_count(bit_or(day_bit)).cast("bigint").alias("active_days_30d"),
        )
    )


def _aggregate_purchases(
    purchases: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    paid_purchases = get_paid_purchases(
        purchases, "ordered_at", "product_id", "amount_cents", before=as_of
    )
    categories = products.select("product_id", "category")
    categorized = lookup_join(paid_purchases, categories, ["product_id"], "left")
    category_totals = categorized.groupBy("account_id", "category").agg(
        count("*").alias("purchases"),
        F.sum("amount_cents").alias("spend_cents"),
        F.max("ordered_at").alias("last_purchase_at"),
    )
    return category_totals.groupBy("account_id").agg(
        top_value_by("category", "spend_cents").alias("top_category"),
        F.sum("purchases").alias("purchases"),
        F.sum("spend_cents").alias("spend_cents"),
        F.max("last_purchase_at").alias("last_purchase_at"),
    )
