"""Build an inverted index from tags to accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    size,
)

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import sorted_set
from traitmill.sources.facts import is_active_on
from traitmill.sources.store import Store, open_store, repartition_for_write
from traitmill.sources.tables import read_table

TABLE = "tag_index"

# Each row covers a block of 2**16 consecutive account ids, which bounds the row size.
BLOCK_BITS = 16


def tag_member_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write each tag's accounts on `as_of` in blocks, partitioned by tag for fast lookups."""
    blocks = build_index_blocks(read_table(spark, data_dir, "tag_grants"), as_of)
    keyed_blocks = blocks.withColumn("tag_key", _tag_partition_key(col("tag")))
    store = open_store(spark, out_dir)
    store.replace(
        TABLE, repartition_for_write(keyed_blocks, "tag_key", "block"), ["tag_key"]
    )
    store.commit()
    return store.read(TABLE).drop("tag_key")


def build_index_blocks(grants: DataFrame, as_of: date) -> DataFrame:
    """Return one row per tag and non-empty id block, with the accounts' offsets in that block."""
    block = shiftright("account_id", BLOCK_BITS).alias("block")
    offset = pmod("account_id", lit(2**BLOCK_BITS)).cast("int")
    return (
        grants.filter(is_active_on(as_of))
        .groupBy("tag", block)
        .agg(sorted_set(offset).alias("offsets"))
        .select(
            "tag", "block", size("offsets").cast("bigint").alias("members"), "offsets"
        )
    )


def read_accounts_with_tag(store: Store, tag: str) -> DataFrame:
    """Return each `account_id` that has the tag, reading only that tag's partition."""
    blocks = store.read(TABLE).filter(col("tag_key") == _tag_partition_key(lit(tag)))
    offsets = blocks.select("block", explode("offsets").alias("offset"))
    return offsets.select(
        (shiftleft("block", BLOCK_BITS) + col("offset")).alias("account_id")
    )


def _tag_partition_key(tag: Column) -> Column:
    # Raw tags are unsafe as directory names: they may be empty, very long or differ only in case.
    return sha2(tag, 256)
