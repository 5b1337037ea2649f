"""Detect purchases that show signs of account takeover."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, max_by

from traitmill.functions.times import epoch_micros, midnight, shift_time
from traitmill.operators.joins import salted_join
from traitmill.operators.periods import build_value_periods
from traitmill.operators.running import (
    running_max,
    reverse_running_min,
    compute_running_by_range,
)
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_tables, union_by_name

CONTACT_ATTRS = ("email", "phone")
LOOKBACK_WINDOW = timedelta(days=7)


@settled
def takeover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List purchases made within a week after both a contact change and a new device."""
    table_names = ("purchases", "accounts", "account_changes", "identity_links")
    return find_suspicious_purchases(*read_tables(spark, data_dir, *table_names))


def find_suspicious_purchases(
    purchases: DataFrame, accounts: DataFrame, changes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return suspicious purchases of any status, with each signal's latest time as of the order.

    A contact change is any edit that sets or clears a contact so it differs from its previous
    value, starting from the registered one. A device is new when first seen with an account
    that has already used a different device.
    """
    orders = (
        purchases.select("account_id", "purchase_id", "ordered_at").dropna().distinct()
    )
    timeline = _build_timeline(
        orders.drop("purchase_id"), _detect_contact_changes(accounts, changes), links
    )
    signals = compute_running_by_range(
        materialize(timeline, "account-timeline"),
        keys=["account_id"],
        order=["instant"],
        measures={
            "contact_changed_at": running_max("changed_at"),
            "new_device_at": running_max("seen_at"),
            "first_device_at": reverse_running_min("seen_at"),
        },
    )

    def is_recent(time_column: str) -> Column:
        return col(time_column) >= shift_time("ordered_at", -LOOKBACK_WINDOW)

    is_additional_device = col("new_device_at") > col("first_device_at_total")
    is_suspicious = (
        is_recent("contact_changed_at")
        & is_recent("new_device_at")
        & is_additional_device
    )
    return salted_join(
        orders, signals.filter(is_suspicious), ["account_id", "ordered_at"]
    ).select(
        "purchase_id", "account_id", "ordered_at", "contact_changed_at", "new_device_at"
    )


def _detect_contact_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return contact change times per account. Simultaneous edits use the highest `change_id`."""
    min_timestamp = midnight(date.min)
    initial_values = accounts.unpivot(
        "account_id", list(CONTACT_ATTRS), "attr", "value"
    )
    edits = (
        changes.filter((col("op") == "set") & col("attr").isin(*CONTACT_ATTRS))
        .groupBy("account_id", "attr", "changed_at")
        .agg(max_by("new_value", "change_id").alias("value"))
    )
    contact_history = union_by_name(
        initial_values.withColumn("changed_at", min_timestamp), edits
    )
    return (
        build_value_periods(
            contact_history, ["account_id", "attr"], "changed_at", "value"
        )
        .select(
            "account_id", explode(array("valid_from", "valid_to")).alias("changed_at")
        )
        .filter(col("changed_at") > min_timestamp)
    )


def _build_timeline(
    orders: DataFrame, contact_changes: DataFrame, links: DataFrame
) -> DataFrame:
    devices = (
        links.filter((col("id_type") == "device") & (col("id_value") != ""))
        .groupBy("account_id", "id_value")
        .agg(F.min("seen_at").alias("seen_at"))
        .drop("id_value")
    )
    timeline = union_by_name(orders, contact_changes, devices).distinct()
    return timeline.withColumn(
        "instant", epoch_micros(coalesce("ordered_at", "changed_at", "seen_at"))
    )
