"""Triggers for cart additions with no matching purchase within a day.

Either stream may be ahead of the other. Additions with no known matching purchase are partitioned
by due date, and purchases are stored to match late-arriving additions.
A batch reads only the day partitions it affects. A purchase that arrives after its addition has
triggered retracts the trigger, so the tables never depend on the order of delivery.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack

from traitmill import DEFAULT_AS_OF
from traitmill.functions.times import day_of, shift_time
from traitmill.operators.joins import lookup_join
from traitmill.session import run_concurrently
from traitmill.sources.facts import has_plausible_timestamp
from traitmill.sources.scratch import materialize
from traitmill.sources.store import TOMBSTONE_COLUMN, Store, open_store
from traitmill.sources.tables import union_by_name
from traitmill.streaming.feeds import process_available_batches, read_feed

TABLE = "cart_triggers"
OPEN_CARTS_TABLE = "open_carts"
SEEN_PURCHASES_TABLE = "seen_purchases"

JOIN_KEYS = ["account_id", "product_id"]
DAY = timedelta(days=1)


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    batches: int = 3,
) -> DataFrame:
    """Emit a trigger for each product added to a cart that its account didn't buy within 24 hours.

    Only triggers due before the cutoff are released. Later additions wait for the next run.
    Returns all triggers released so far that have not been retracted.
    """
    store = open_store(spark, out_dir)
    is_addition = (col("event_type") == "cart") & has_plausible_timestamp()
    additions, purchases = run_concurrently(
        spark,
        lambda: read_feed(store, data_dir, "activity_log", batches, only=is_addition),
        lambda: read_feed(store, data_dir, "purchases", batches),
    )
    process_available_batches(
        store, union_carts_and_purchases(additions, purchases), settle_carts
    )
    release_triggers(store, as_of)
    return store.read(TABLE).drop("day")


def union_carts_and_purchases(additions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union cart additions, which have a `due_at`, with purchases, which have an `ordered_at`."""
    carts = additions.select(
        "event_id", *JOIN_KEYS, shift_time("occurred_at", DAY).alias("due_at")
    )
    return union_by_name(carts, purchases.select(*JOIN_KEYS, "ordered_at")).dropna(
        subset=JOIN_KEYS
    )


def settle_carts(store: Store, batch: DataFrame) -> None:
    """Store the batch's purchases and unmatched additions, and delete the additions now purchased."""
    is_cart = col("due_at").isNotNull()
    batch = batch.distinct().withColumn("day", day_of(coalesce("due_at", "ordered_at")))
    batch = materialize(batch, "cart-batch")
    batch_days = batch.select(is_cart, "day").distinct().collect()
    due_days, order_days = (
        {day for cart_flag, day in batch_days if cart_flag == expected}
        for expected in (True, False)
    )
    affected_days = order_days | {day + DAY for day in order_days}

    carts = batch.filter(is_cart).drop("ordered_at")
    purchases = batch.filter(~is_cart).select(*JOIN_KEYS, "ordered_at", "day")
    known_purchases = purchases
    stored_carts = carts.limit(0)
    if store.has(OPEN_CARTS_TABLE):
        previous_days = {day - DAY for day in due_days}
        known_purchases = purchases.union(
            store.read(
                SEEN_PURCHASES_TABLE,
                due_days | previous_days,
                carts.select(JOIN_KEYS).distinct(),
            )
        )
        stored_carts = store.read(
            OPEN_CARTS_TABLE, affected_days, purchases.select(JOIN_KEYS).distinct()
        )
    flagged_carts = _mark_settled_carts(
        union_by_name(carts.withColumn("is_new", lit(True)), stored_carts),
        known_purchases,
    )
    changes = flagged_carts.filter(
        col("is_new").isNull() == col(TOMBSTONE_COLUMN)
    ).drop("is_new")
    changes = materialize(changes, "cart-changes")
    run_concurrently(
        store.spark,
        lambda: store.upsert(
            OPEN_CARTS_TABLE, changes, ["event_id"], days=due_days | affected_days
        ),
        lambda: store.append(SEEN_PURCHASES_TABLE, purchases, days=order_days),
    )
    cutoff = _get_release_cutoff(store)
    if released_days := {day for day in due_days | affected_days if day < cutoff}:
        store.upsert(
            TABLE, changes.filter(col("day") < cutoff), ["event_id"], days=released_days
        )
    waiting_days = {str(day) for day in due_days if day >= cutoff}
    store.notes["waiting_days"] = sorted(
        waiting_days.union(store.notes.get("waiting_days", []))
    )


def release_triggers(store: Store, as_of: date) -> None:
    """Release the triggers due before the cutoff. Subsequent batches keep those days up to date."""
    waiting_days = list(map(date.fromisoformat, store.notes["waiting_days"]))
    if as_of > _get_release_cutoff(store):
        days = [day for day in waiting_days if day < as_of]
        store.append(
            TABLE,
            store.read(OPEN_CARTS_TABLE, days).withColumn(TOMBSTONE_COLUMN, lit(False)),
            days=days,
        )
        remaining_days = [str(day) for day in waiting_days if day >= as_of]
        store.commit(released_before=str(as_of), waiting_days=remaining_days)


def _get_release_cutoff(store: Store) -> date:
    return date.fromisoformat(store.notes.get("released_before", str(date.min)))


def _mark_settled_carts(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Set the tombstone flag on settled additions, i.e. those purchased within 24 hours.

    A purchase matches additions due later that day, or up to the same time on the next day.
    Two timestamps per account, product and day therefore suffice, so the join never fans out.
    """
    window_start = col("ordered_at")
    window_end = shift_time("ordered_at", DAY)
    window_bounds = stack(lit(2), window_start, lit(None), lit(None), window_end)
    daily_bounds = (
        purchases.select(*JOIN_KEYS, window_bounds.alias("since", "until"))
        .groupBy(*JOIN_KEYS, day_of(coalesce("since", "until")).alias("day"))
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    is_settled = (col("due_at") >= col("since")) | (col("due_at") <= col("until"))
    joined = lookup_join(carts, daily_bounds, [*JOIN_KEYS, "day"], "left")
    return joined.select(
        *carts.columns, is_settled.eqNullSafe(True).alias(TOMBSTONE_COLUMN)
    )
