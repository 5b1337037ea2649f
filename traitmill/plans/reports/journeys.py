"""Frequent path mining over the event sequences within sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from traitmill.functions.times import shift_time
from traitmill.operators.joins import lookup_join
from traitmill.operators.running import (
    preceding_max,
    following_min,
    compute_running_by_range,
    running_sum,
)
from traitmill.plans.traits.sessions import SESSION_TIMEOUT
from traitmill.sources.facts import account_events
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_table, union_by_name

# Minimum support: both an absolute account count and a 1-in-N share of accounts with events.
MIN_ACCOUNTS = 5
MIN_SUPPORT_DIVISOR = 100

# Each pass extends the previous pass's frequent paths by up to this many steps.
STEPS_PER_PASS = 8
# Split sessions into blocks of this many steps so that very long sessions do not cause skew.
STEPS_PER_BLOCK = 10_000

SESSION_KEYS = ["account_id", "session"]
ORDER_COLUMNS = ["occurred_at", "event_id"]
METRICS = ("occurrences", "exits", "conversions")


@settled
def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent session paths, with their exit and checkout conversion counts."""
    return mine_frequent_paths(
        build_session_steps(read_table(spark, data_dir, "activity_log"))
    )


def build_session_steps(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Sessionize events and collapse consecutive events of the same type into one step.

    `place` is the step's position within the account. `step` holds the event type, `exits` (the
    step ends its session) and `converts` (a checkout follows in the same session).
    """
    current_row = struct(*ORDER_COLUMNS, "event_type")
    event_type = col("event_type")
    events = materialize(
        account_events(events, "occurred_at", "event_type"), "journey-events"
    )
    events = compute_running_by_range(
        events, ["account_id"], ORDER_COLUMNS, {"previous": preceding_max(current_row)}
    )
    is_session_start = ~(
        col("occurred_at") <= shift_time("previous.occurred_at", timeout)
    ).eqNullSafe(True)
    step_starts = events.filter(
        is_session_start | (event_type != col("previous.event_type"))
    )
    step_starts = step_starts.select(
        "account_id", *ORDER_COLUMNS, event_type, is_session_start.alias("opens")
    )

    current_row = struct(*ORDER_COLUMNS, "opens")
    steps = compute_running_by_range(
        materialize(step_starts, "journey-steps"),
        keys=["account_id"],
        order=ORDER_COLUMNS,
        measures={
            "place": running_sum(lit(1)),
            "session": running_sum(col("opens").cast("int")),
            "next": following_min(current_row),
            "outcome": following_min(
                when(col("opens") | (event_type == "checkout"), current_row)
            ),
        },
    )
    is_exit = ~col("next.opens").eqNullSafe(False)
    has_conversion = col("outcome.opens").eqNullSafe(False)
    step = struct(event_type, is_exit.alias("exits"), has_conversion.alias("converts"))
    return steps.select(*SESSION_KEYS, "place", step.alias("step"))


def mine_frequent_paths(steps: DataFrame) -> DataFrame:
    """Return exact counts for each frequent `path` of two or more steps, with no length limit.

    A path can be frequent only if its prefix is, so most candidates are pruned between passes.
    """
    lookahead = materialize(_add_lookahead_steps(steps), "steps-ahead")
    min_support = max(
        MIN_ACCOUNTS, lookahead.filter(col("place") == 1).count() / MIN_SUPPORT_DIVISOR
    )
    candidates = lookahead.withColumn("behind", array().cast("array<string>"))
    results = []
    while True:
        frequent_paths = materialize(
            _aggregate_path_metrics(candidates).filter(col("accounts") >= min_support),
            "common-paths",
        )
        results.append(frequent_paths)
        prefixes = frequent_paths.filter(size("path") == STEPS_PER_PASS * len(results))
        if prefixes.isEmpty():
            return union_by_name(*results)
        extended = candidates.select(
            *SESSION_KEYS,
            (col("place") + STEPS_PER_PASS).alias("place"),
            concat("behind", "ahead.event_type").alias("behind"),
        )
        extended = lookup_join(
            extended, prefixes.select(col("path").alias("behind")), ["behind"]
        )
        candidates = materialize(
            extended.join(lookahead, [*SESSION_KEYS, "place"]), "walks"
        )


def _add_lookahead_steps(steps: DataFrame) -> DataFrame:
    """Collect each row's current and next session steps. Blocks overlap to cover boundaries."""
    primary_block = floor(col("place") / STEPS_PER_BLOCK)
    blocks = sequence(
        floor((col("place") - STEPS_PER_PASS) / STEPS_PER_BLOCK), primary_block
    )
    block_window = Window.partitionBy(*SESSION_KEYS, "block").orderBy("place")
    lookahead_window = block_window.rowsBetween(0, STEPS_PER_PASS - 1)
    return (
        steps.withColumn("block", explode(blocks))
        .withColumn("ahead", collect_list("step").over(lookahead_window))
        .filter(col("block") == primary_block)
        .select(*SESSION_KEYS, "place", "ahead")
    )


def _aggregate_path_metrics(candidates: DataFrame) -> DataFrame:
    path = concat("behind", F.slice("ahead.event_type", 1, col("pos") + 1))
    metric_sums = [F.sum(name).alias(name) for name in METRICS]
    return (
        candidates.select("*", posexplode("ahead").alias("pos", "last"))
        .filter(size("behind") + col("pos") > 0)
        .groupBy(path.alias("path"), *SESSION_KEYS)
        .agg(
            count("*").alias("occurrences"),
            count_if("last.exits").alias("exits"),
            count_if("last.converts").alias("conversions"),
        )
        .groupBy("path", "account_id")
        .agg(count("*").alias("sessions"), *metric_sums)
        .groupBy("path")
        .agg(
            count("*").alias("accounts"),
            F.sum("sessions").alias("sessions"),
            *metric_sums,
        )
    )
