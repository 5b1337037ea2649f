"""Choose partition counts from memory estimates to keep per-task memory bounded.

Spark coalesces shuffle partitions by compressed size, a poor proxy for the memory used by
downstream hash tables and sorts, and never exceeds the session's configured partition count.
"""

import math

from pyspark.sql import DataFrame

from traitmill.session import get_shuffle_partitions

TASK_BYTES = 256 * 2**20


def estimate_num_partitions(memory_bytes: int) -> int:
    """Return the partition count for a stage that needs `memory_bytes` of memory in total."""
    return max(math.ceil(memory_bytes / TASK_BYTES), 1)


def repartition_by_memory(df: DataFrame, memory_bytes: int, *keys: str) -> DataFrame:
    """Repartition by `keys` based on a memory estimate, with at least one partition per core."""
    spark = df.sparkSession
    num_partitions = max(
        estimate_num_partitions(memory_bytes), spark.sparkContext.defaultParallelism
    )
    # Spark would skip a shuffle identical to the previous one and coalesce that one's partitions.
    return df.repartition(
        (
            2 * num_partitions
            if num_partitions == get_shuffle_partitions(spark)
            else num_partitions
        ),
        *keys
    )
