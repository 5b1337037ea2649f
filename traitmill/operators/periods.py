"""Operators that merge overlapping validity periods and derive periods from value changes.

A period runs from `valid_from`, inclusive, to `valid_to`, exclusive; null means open-ended. Both
operators first work within time buckets, so that only one or two rows per bucket have to be
combined with the rest of the key's history.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, row_number, when

from traitmill.functions.times import epoch_micros, time_bucket

_MAX_INSTANT = 2**63 - 1


def merge_periods(
    periods: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Transitively merge each key's overlapping or adjacent non-empty periods.

    Only keys matching `is_hot` are bucketed by time. `aggregations` maps column names to their
    aggregate function: `F.sum`, `F.max` or `F.min`.
    """
    agg_exprs = [
        F.max("_end").alias("_end"),
        F.max("valid_to").alias("valid_to"),
        *[
            agg_func(name).alias(name)
            for name, agg_func in (aggregations or {}).items()
        ],
    ]

    def merge_within_groups(df: DataFrame, *group_cols: str) -> DataFrame:
        with_start = _with_run_start(
            df, Window.partitionBy(*group_cols).orderBy("valid_from")
        )
        return with_start.groupBy(*group_cols, col("_opened").alias("valid_from")).agg(
            *agg_exprs
        )

    periods = periods.withColumn(
        "_end", coalesce(epoch_micros("valid_to"), lit(_MAX_INSTANT))
    )
    hot_periods = periods.filter(is_hot).groupBy(*keys, "valid_from").agg(*agg_exprs)
    bucketed = hot_periods.withColumn("_slice", time_bucket(epoch_micros("valid_from")))
    bucket_periods = _with_run_start_across_buckets(
        merge_within_groups(bucketed, *keys, "_slice"), keys
    )
    return (
        merge_within_groups(periods.filter(~is_hot), *keys)
        .union(bucket_periods.groupBy(*keys, "_opened").agg(*agg_exprs))
        .withColumn("valid_to", when(col("_end") < _MAX_INSTANT, col("valid_to")))
        .drop("_end")
    )


def _with_run_start_across_buckets(
    bucket_periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Periods within a bucket are disjoint, so only the last one can extend into later buckets.
    last_periods = bucket_periods.groupBy(*keys, "_slice").agg(
        F.max("valid_from").alias("valid_from"), F.max("_end").alias("_end")
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    previous_runs = _with_run_start(last_periods, key_window).select(
        *keys,
        "_slice",
        "_reach",
        lag("_opened").over(key_window).alias("_reaching_from")
    )
    inherited_start = when(
        epoch_micros("valid_from") <= col("_reach"), col("_reaching_from")
    )
    joined = bucket_periods.join(previous_runs, [*keys, "_slice"])
    return joined.withColumn("_opened", coalesce(inherited_start, "valid_from"))


def _with_run_start(periods: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `_reach`, the latest end of earlier periods, and `_opened`, the contiguous run's start."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts_run = col("_reach").isNull() | (epoch_micros("valid_from") > col("_reach"))
    with_max_end = periods.withColumn("_reach", F.max("_end").over(preceding_window))
    return with_max_end.withColumn(
        "_opened", F.max(when(starts_run, col("valid_from"))).over(running_window)
    )


def build_value_periods(
    updates: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Convert updates, unique by key and time, into periods with a constant non-null value.

    Repeating the current value does not start a new period. A null ends the current period.
    """
    event_time = col(time_col)
    value = col(value_col)
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    changes = (
        updates.withColumn("_slice", time_bucket(epoch_micros(time_col)))
        .withColumn("_first", row_number().over(bucket_window) == 1)
        .withColumn("_differs", ~lag(value_col).over(bucket_window).eqNullSafe(value))
        .filter(col("_first") | col("_differs"))
        .withColumn("_next", lead(time_col).over(bucket_window))
    )

    # Only a bucket's first and last changes depend on other buckets. These share one window
    # partition per key, while every interior change gets its own partition.
    interior_time = when(~col("_first") & col("_next").isNotNull(), event_time)
    boundary_window = Window.partitionBy(*keys, "_settled")
    following_window = boundary_window.orderBy(event_time.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_unchanged = col("_first") & lag(value_col).over(
        boundary_window.orderBy(time_col)
    ).eqNullSafe(value)
    change_time = when(col("_restates"), col("_next")).otherwise(event_time)
    return (
        changes.withColumn("_settled", interior_time)
        .withColumn("_restates", is_unchanged)
        .withColumn(
            "valid_to", coalesce("_next", F.min(change_time).over(following_window))
        )
        .filter(~col("_restates") & value.isNotNull())
        .select(*keys, event_time.alias("valid_from"), "valid_to", value_col)
    )
