"""Per-group operations that stay distributed when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from traitmill.operators.joins import salted_join


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add each group's row count as `output_col`. Rows with a null key are dropped."""
    return salted_join(df, df.groupBy(*keys).agg(count("*").alias(output_col)), keys)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so a task receives at most `limit` rows per
    group from each upstream task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def filter_small_groups(
    df: DataFrame, keys: Sequence[str], member_col: str, max_size: int
) -> DataFrame:
    """Keep only the rows of groups with at most `max_size` rows.

    The first `max_size + 1` rows are enough to detect an oversized group.
    """
    top_rows = top_per_group(df, keys, [member_col], max_size + 1)
    with_size = top_rows.withColumn("_size", count("*").over(Window.partitionBy(*keys)))
    return with_size.filter(col("_size") <= max_size).drop("place", "_size")
