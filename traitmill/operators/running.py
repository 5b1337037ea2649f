"""Exact running aggregates, ranks and medians over groups too large for one window partition.

Large groups are split into chunks by sort order. One window aggregates within each chunk, and a
second window over the chunk totals computes each chunk's offset. A window partition holds at most
one chunk's rows, or one row per chunk.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    spark_partition_id,
    when,
)

from traitmill.functions import as_column
from traitmill.operators.hot_keys import is_hot_key
from traitmill.operators.sizing import repartition_by_memory, estimate_num_partitions
from traitmill.session import get_shuffle_partitions
from traitmill.sources.scratch import materialize

# Estimated sort memory per field, including pointers and headroom.
SORTED_FIELD_BYTES = 24


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate's input, aggregate function, partial-result combiner and direction.

    An `exclusive` aggregate excludes the current row and requires an ordering without ties.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False
    exclusive: bool = False


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))


def running_sum(value: str | Column) -> RunningAggregate:
    """Define a sum over the current row and all preceding rows."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add)


def running_max(value: str | Column) -> RunningAggregate:
    """Define a maximum over the current row and all preceding rows."""
    return RunningAggregate(as_column(value), F.max, greatest)


def running_min(value: str | Column) -> RunningAggregate:
    """Define a minimum over the current row and all preceding rows."""
    return RunningAggregate(as_column(value), F.min, least)


def preceding_max(value: str | Column) -> RunningAggregate:
    """Define a maximum over all preceding rows, excluding the current row."""
    return RunningAggregate(as_column(value), F.max, greatest, exclusive=True)


def following_min(value: str | Column) -> RunningAggregate:
    """Define a minimum over all following rows, excluding the current row."""
    return RunningAggregate(
        as_column(value), F.min, least, backwards=True, exclusive=True
    )


def reverse_running_min(value: str | Column) -> RunningAggregate:
    """Define a minimum over the current row and all following rows."""
    return RunningAggregate(as_column(value), F.min, least, backwards=True)


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a running aggregate column per measure, plus `<measure>_total` over the whole group.

    Keys must be non-null. `chunk` must be non-decreasing in `order`, or null for every row of a
    group small enough not to need splitting. Tied rows are included in each other's window frame.
    """
    rows = rows.withColumn("_chunk", chunk)
    chunk_totals = (
        rows.filter(col("_chunk").isNotNull())
        .groupBy(*keys, "_chunk")
        .agg(
            *[
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    group_window = Window.partitionBy(*keys)
    chunk_window = Window.partitionBy(*keys, "_chunk")
    local_cols, offset_cols, result_cols = {}, {}, {}
    for name, measure in measures.items():
        direction = desc if measure.backwards else asc
        total_name = f"{name}_total"
        row_agg = measure.aggregate(measure.value)
        chunk_agg = measure.aggregate(col(name))
        offset_window = group_window.orderBy(direction("_chunk")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = chunk_window.orderBy(*map(direction, order))
        if measure.exclusive:
            running_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
        local_cols[name] = row_agg.over(running_window)
        local_cols[total_name] = row_agg.over(chunk_window)
        offset_cols[f"_{name}"] = chunk_agg.over(offset_window)
        offset_cols[f"_{total_name}"] = chunk_agg.over(group_window)
        result_cols[name] = measure.combine(col(f"_{name}"), col(name))
        result_cols[total_name] = coalesce(f"_{total_name}", total_name)
    chunk_offsets = chunk_totals.withColumns(offset_cols).select(
        *keys, "_chunk", *offset_cols
    )
    return (
        rows.withColumns(local_cols)
        .join(chunk_offsets, [*keys, "_chunk"], "left")
        .withColumns(result_cols)
        .drop("_chunk", *offset_cols)
    )


def compute_running_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    row_count: int | None = None,
) -> DataFrame:
    """Apply `running` to materialized rows, range-partitioning hot keys into similar-sized chunks.

    Unlike time buckets, ranges also split bursts. Larger inputs produce more chunks and tasks
    rather than larger ones. Triggers a count unless `row_count` is provided.
    """
    row_count = rows.count() if row_count is None else row_count
    memory_bytes = row_count * len(rows.columns) * SORTED_FIELD_BYTES
    tasks = max(
        estimate_num_partitions(memory_bytes), get_shuffle_partitions(rows.sparkSession)
    )
    is_hot = is_hot_key(rows, keys, tasks=tasks)
    unchunked = rows.filter(~is_hot).withColumn("_range", lit(None))
    chunked = unchunked.union(
        _assign_range_partitions(rows.filter(is_hot), keys, order, tasks)
    )
    chunked = repartition_by_memory(chunked, memory_bytes, *keys, "_range")
    return running(chunked, keys, order, col("_range"), measures).drop("_range")


def compute_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str, hot: Column | None = None
) -> DataFrame:
    """Return cumulative row counts for each group and distinct numeric value.

    `below` counts rows with a lower value, `up_to` counts rows with a lower or equal value, and
    `group_size` counts all rows in the group. If `hot` is given, only matching groups are chunked.
    """
    # Using 256 chunks per power of two keeps both chunk size and chunk count small.
    magnitude = F.abs(col(value_col).cast("double"))
    chunk = floor(signum(value_col) * log2(magnitude + 1) * 256)
    chunk = chunk if hot is None else when(hot, chunk)
    counts = rows.groupBy(*keys, value_col).count()
    return running(
        counts, keys, [value_col], chunk, {"up_to": running_sum("count")}
    ).select(
        *keys,
        value_col,
        (col("up_to") - col("count")).alias("below"),
        "up_to",
        col("up_to_total").alias("group_size"),
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, hot: Column
) -> DataFrame:
    """Return each group's `median` of non-null numbers, averaging the middle two for even counts."""
    midpoint = col("group_size") / 2
    is_middle = (col("below") <= midpoint) & (col("up_to") >= midpoint)
    cumulative_counts = compute_cumulative_counts(rows, keys, value_col, hot)
    return (
        cumulative_counts.filter(is_middle)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add a 1-based row number (`place`) and `group_size`. The ordering must have no ties."""
    chunked = _assign_range_partitions(
        rows, keys, order, get_shuffle_partitions(rows.sparkSession)
    )
    numbered = running(
        chunked, keys, order, col("_range"), {"place": running_sum(lit(1))}
    )
    return numbered.withColumnRenamed("place_total", "group_size").drop("_range")


def _assign_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], tasks: int
) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_range`.

    The result is materialized because Spark samples the boundaries, so recomputing could move them.
    """
    partitioned = rows.repartitionByRange(tasks, *keys, *order)
    return materialize(partitioned.withColumn("_range", spark_partition_id()), "ranges")
