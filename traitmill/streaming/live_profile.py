"""Live profiles with each account's latest activity and open cart.

The streaming state holds the latest event per account, and per product that the account has added
to its cart or checked out. "Latest" is a max aggregate, so tasks pre-aggregate a high-volume
account's events before the shuffle, and neither duplicates nor late events need special handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from traitmill.functions.aggregates import latest_value, sorted_set
from traitmill.functions.text import null_if_empty
from traitmill.sources.facts import is_future_dated
from traitmill.sources.scratch import materialize
from traitmill.sources.store import Store, open_store
from traitmill.streaming.feeds import process_available_batches, read_feed

TABLE = "live_profiles"
LATEST_ACTION_COLUMNS = (
    "last_seen_at",
    "last_event_type",
    "last_platform",
    "last_search",
)


def stream_live_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Track each account's latest action, platform, search and open cart from the event stream."""
    store = open_store(spark, out_dir)
    events = read_feed(store, data_dir, "activity_log", batches)
    process_available_batches(store, get_latest_actions(events), upsert_profiles)
    return store.read(TABLE)


def get_latest_actions(events: DataFrame) -> DataFrame:
    """Return the latest action per account and cart `item`, plus a null-item row per account overall."""
    event_type = col("event_type")
    order_columns = ("occurred_at", "event_id")
    item = when(event_type.isin("cart", "checkout"), col("product_id"))
    search = when(event_type == "search", null_if_empty("search_text"))
    return (
        events.filter(col("account_id").isNotNull() & ~is_future_dated())
        .withColumn("item", explode(array_distinct(array(item, lit(None)))))
        .groupBy("account_id", "item")
        .agg(
            F.max("occurred_at").alias("last_seen_at"),
            latest_value(event_type, *order_columns).alias("last_event_type"),
            latest_value("context.platform", *order_columns).alias("last_platform"),
            latest_value(search, *order_columns).alias("last_search"),
        )
    )


def upsert_profiles(store: Store, actions: DataFrame) -> None:
    """Upsert the profiles of accounts whose `get_latest_actions` rows changed in this batch."""
    item = col("item")
    in_cart = col("last_event_type") == "cart"
    updates = actions.groupBy("account_id").agg(
        F.max(when(item.isNull(), struct(*LATEST_ACTION_COLUMNS))).alias("latest"),
        sorted_set(when(in_cart, item)).alias("put_in"),
        sorted_set(when(~in_cart, item)).alias("checked_out"),
    )
    cart = col("put_in")
    if store.has(TABLE):
        updates = materialize(updates, "changed-profiles")
        stored_profiles = store.read(TABLE, matching=updates.select("account_id"))
        updates = updates.join(stored_profiles, "account_id", "left")
        remaining_items = array_except(coalesce("open_cart", array()), "checked_out")
        cart = sort_array(array_union(remaining_items, cart))
    profiles = updates.select("account_id", "latest.*", cart.alias("open_cart"))
    store.upsert(TABLE, profiles, ["account_id"])
