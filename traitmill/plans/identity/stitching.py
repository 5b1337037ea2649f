"""Identity stitching: attribute anonymous events to accounts by device and time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, isnull, least, struct, when

from traitmill.functions.times import MICROSECOND, epoch_micros
from traitmill.operators.joins import lookup_join, salted_join
from traitmill.operators.running import (
    running_max,
    reverse_running_min,
    compute_running_by_range,
)
from traitmill.plans.identity.persons import MAX_ACCOUNTS_PER_IDENTIFIER
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_table

MAX_TIME_GAP = timedelta(days=30)


@settled
def anonymous_event_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous event to the account that used its device closest in time."""
    return stitch_anonymous_events(read_table(spark, data_dir, "activity_log"))


def stitch_anonymous_events(events: DataFrame) -> DataFrame:
    """Return each anonymous event with the nearest signed-in event and its account, or nulls.

    Public devices and events more than 30 days apart are not matched. Ties are broken by
    earliest timestamp, then lowest event ID.
    """
    is_anonymous = col("account_id").isNull()
    device_time_keys = ["device_id", "instant"]
    timeline = materialize(_deduplicate_events(events), "device-timeline")
    devices = materialize(_find_eligible_devices(timeline), "devices")
    signed_in_event = when(~is_anonymous, struct("instant", "event_id", "account_id"))
    device_instants = (
        lookup_join(timeline, devices, ["device_id"], "left_semi")
        .groupBy(*device_time_keys)
        .agg(
            F.min(signed_in_event).alias("sighting"), F.max(is_anonymous).alias("asked")
        )
    )
    signed_in_event = col("sighting")
    neighbours = compute_running_by_range(
        materialize(device_instants, "device-moments"),
        keys=["device_id"],
        order=["instant"],
        measures={
            "before": running_max(_invert_id_order(signed_in_event)),
            "after": reverse_running_min(signed_in_event),
        },
    )
    nearest = least(
        _build_match_candidate(_invert_id_order(col("before"))),
        _build_match_candidate(col("after")),
    )["sighting"]
    matches = neighbours.filter("asked").select(
        *device_time_keys, nearest.alias("nearest")
    )
    return salted_join(
        timeline.filter(is_anonymous), matches, device_time_keys, "left"
    ).select(
        "event_id",
        "nearest.account_id",
        col("nearest.event_id").alias("matched_event_id"),
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep distinct anonymous events and the lowest event ID per device, account and timestamp."""
    anonymous_id = when(isnull("account_id"), col("event_id"))
    return (
        events.filter(isnull("account_id") | (col("device_id") != ""))
        .groupBy(
            "device_id",
            "account_id",
            epoch_micros("occurred_at").alias("instant"),
            anonymous_id,
        )
        .agg(F.min("event_id").alias("event_id"))
        .select("device_id", "account_id", "instant", "event_id")
    )


def _find_eligible_devices(timeline: DataFrame) -> DataFrame:
    """Return the private devices that have both signed-in and anonymous events."""
    device_accounts = (
        timeline.filter(col("device_id") != "")
        .select("device_id", "account_id")
        .distinct()
    )
    is_private = count("account_id").between(1, MAX_ACCOUNTS_PER_IDENTIFIER)
    is_eligible = (is_private & F.max(isnull("account_id"))).alias("wanted")
    return (
        device_accounts.groupBy("device_id")
        .agg(is_eligible)
        .filter("wanted")
        .select("device_id")
    )


def _invert_id_order(event: Column) -> Column:
    """Invert `event_id` so `max` picks the lowest ID on timestamp ties. Apply again to restore."""
    return event.withField("event_id", bitwise_not(event["event_id"]))


def _build_match_candidate(event: Column) -> Column:
    time_gap = F.abs(event["instant"] - col("instant"))
    is_within_max_gap = time_gap <= MAX_TIME_GAP // MICROSECOND
    return when(
        is_within_max_gap, struct(time_gap.alias("distance"), event.alias("sighting"))
    )
