"""Source table filters and transformations shared across jobs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from traitmill.functions.times import midnight, shift_time
from traitmill.operators.joins import lookup_join

# How far a device's clock may be ahead of the collector's, and how late an event may arrive.
MAX_CLOCK_SKEW = timedelta(minutes=5)
MAX_ARRIVAL_DELAY = timedelta(hours=72)


def account_events(
    events: DataFrame, *columns: str | Column, before: date | None = None
) -> DataFrame:
    """Return deduplicated signed-in events with `event_id`, `account_id` and the given columns.

    Redelivered rows are exact duplicates, so `distinct` on the selected columns removes them.
    Unlike deduplicating by ID, this uses a hash aggregation regardless of the column types.
    """
    events = events.filter(col("account_id").isNotNull())
    if before is not None:
        events = events.filter(col("occurred_at") < midnight(before))
    return events.select("event_id", "account_id", *columns).distinct()


def filter_events_as_of(events: DataFrame, as_of: date) -> DataFrame:
    """Return events that both occurred and were received before the start of `as_of`."""
    cutoff = midnight(as_of)
    return events.filter((col("occurred_at") < cutoff) & (col("received_at") < cutoff))


def is_future_dated() -> Column:
    """Check whether `occurred_at` is more than `MAX_CLOCK_SKEW` after `received_at`."""
    return col("occurred_at") > shift_time("received_at", MAX_CLOCK_SKEW)


def has_plausible_timestamp() -> Column:
    """Check whether an event is within the allowed clock skew and arrival delay."""
    return ~is_future_dated() & (
        col("received_at") <= shift_time("occurred_at", MAX_ARRIVAL_DELAY)
    )


def get_paid_purchases(
    purchases: DataFrame, *columns: str | Column, before: date | None = None
) -> DataFrame:
    """Return deduplicated paid purchases that belong to an account.

    The result contains `purchase_id`, `account_id` and the given columns.
    """
    paid_purchases = purchases.filter(
        (col("status") == "paid") & col("account_id").isNotNull()
    )
    if before is not None:
        paid_purchases = paid_purchases.filter(col("ordered_at") < midnight(before))
    return paid_purchases.select("purchase_id", "account_id", *columns).distinct()


def compute_purchase_totals(
    purchases: DataFrame, before: date | None = None
) -> DataFrame:
    """Return each buyer's paid purchase count (`purchases`) and total spend (`spend_cents`)."""
    paid_purchases = get_paid_purchases(purchases, "amount_cents", before=before)
    return paid_purchases.groupBy("account_id").agg(
        count("*").alias("purchases"), F.sum("amount_cents").alias("spend_cents")
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's `category`, dropping rows whose product is unknown or uncategorized."""
    product_categories = products.filter(col("category").isNotNull()).select(
        "product_id", "category"
    )
    return lookup_join(df, product_categories, ["product_id"])


def count_by_category(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """The `count` of each account's distinct rows on the listed products of each `category`."""
    deduplicated_df = interactions.dropna(
        subset=["account_id", "product_id"]
    ).distinct()
    return (
        with_category(deduplicated_df, products)
        .groupBy("account_id", "category")
        .count()
    )


def has_positive_duration() -> Column:
    """Check whether a tag grant has a non-empty validity interval."""
    return col("valid_to").isNull() | (col("valid_to") > col("valid_from"))


def is_active_on(day: date) -> Column:
    """Check whether a tag grant is active at the start of `day`."""
    day_start = midnight(day)
    is_open_ended = col("valid_to").isNull()
    return (col("valid_from") <= day_start) & (
        is_open_ended | (col("valid_to") > day_start)
    )


def get_erased_accounts(consent: DataFrame) -> DataFrame:
    """Return the distinct `account_id` values that have ever requested erasure."""
    return consent.filter(col("decision") == "erase").select("account_id").distinct()
