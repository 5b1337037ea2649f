"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from traitmill.operators.hot_keys import salt_bucket_count, salt


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized table, using a broadcast join if it is small, else a salted join.

    A table is small if its files fit within `spark.sql.autoBroadcastJoinThreshold`. Tables of
    unknown size are treated as large. `how` must be an inner join or any left join type.
    """
    if _is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table of any size, salting the hot keys of `df` to spread them across tasks.

    Only the lookup rows for hot keys are replicated. `df` is evaluated one extra time to count
    its keys. `how` must be an inner join or any left join type.
    """
    # Cast to a common type: both sides must agree on the hot keys, and hashes depend on the type.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_casts = {
        field.name: col(field.name).cast(field.dataType) for field in key_schema
    }
    df = df.withColumns(key_casts)
    lookup_df = lookup_df.withColumns(key_casts)

    num_buckets = salt_bucket_count(df, keys)
    if num_buckets is None:
        return df.join(lookup_df, list(keys), how)
    # Include the partition id, since nothing else distinguishes duplicate rows.
    salted = df.withColumn(
        "_salt", (salt(df, df.columns) + spark_partition_id()) % num_buckets
    )
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def estimated_bytes(df: DataFrame) -> int:
    """Estimate a materialized table's file size. Returns a very large value if it is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_small(df: DataFrame) -> bool:
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
