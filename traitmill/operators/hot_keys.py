"""Hot key detection, so that only keys with too many rows for one task are split."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from traitmill.session import get_shuffle_partitions

MIN_HOT_ROWS = 5_000


def is_hot_key(
    df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    tasks: int | None = None,
) -> Column:
    """Return a predicate matching keys with more than one task's fair share of the rows in `df`.

    The predicate applies to any table with the same key columns. Rows are counted eagerly, so it
    is stable when Spark recomputes a later stage. `weight` names an optional column of row weights.
    `tasks` defaults to the number of shuffle partitions.
    """
    key = _combine_keys(df, keys)
    hot_keys = _find_hot_keys(df, key, weight, tasks)
    in_hot_keys = key.isin([value for value in hot_keys if value is not None])
    return (
        key.isNull() | in_hot_keys
        if None in hot_keys
        else key.isNotNull() & in_hot_keys
    )


def salt_bucket_count(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if no key is hot."""
    key = _combine_keys(df, keys)
    hot_keys = _find_hot_keys(df, key)
    if not hot_keys:
        return None
    default_count = when(key.isNull(), hot_keys.pop(None, 1)).otherwise(1)
    if not hot_keys:
        return default_count
    bucket_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(key.isin(list(hot_keys)), bucket_counts[key]).otherwise(default_count)


def fair_share(total_rows: int, tasks: int) -> float:
    """Return the row count above which a key is too large for a single task."""
    return max(total_rows / tasks, MIN_HOT_ROWS)


def salt(df: DataFrame, hash_cols: Sequence[str]) -> Column:
    """Return a salt that splits a group into as many buckets as there are shuffle partitions."""
    # A hash, unlike a random salt, assigns a row to the same partition after an executor is lost.
    return pmod(
        xxhash64(*hash_cols), lit(get_shuffle_partitions(df.sparkSession))
    ).cast("int")


def _combine_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    # A predicate on the raw key can be pushed down to the scan, unlike one on its hash.
    is_simple_key = [dtype for _, dtype in df.select(*keys).dtypes] in (
        ["bigint"],
        ["string"],
    )
    return col(keys[0]) if is_simple_key else xxhash64(*keys)


def _find_hot_keys(
    df: DataFrame, key: Column, weight: str | None = None, tasks: int | None = None
) -> dict:
    """Map each hot key to its salt bucket count. There are always fewer hot keys than tasks."""
    tasks = tasks or get_shuffle_partitions(df.sparkSession)
    key_sizes = df.groupBy(key.alias("value")).agg(
        F.sum(weight or lit(1)).alias("size")
    )
    top_keys = (
        key_sizes.orderBy(desc("size")).limit(tasks).withColumn("is_total", lit(False))
    )
    grand_total = key_sizes.agg(lit(None), coalesce(F.sum("size"), lit(0)), lit(True))
    *candidates, total = sorted(
        top_keys.union(grand_total).collect(), key=lambda row: row.is_total
    )
    threshold = fair_share(total.size, tasks)
    return {
        row.value: min(math.ceil(row.size / threshold), tasks)
        for row in candidates
        if row.size > threshold
    }
