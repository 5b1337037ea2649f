"""Compute pairwise segment overlap.

To avoid enumerating every segment pair per account, accounts are grouped into blocks and a
segment's members in each block are encoded as a bitmap. Segments are then intersected one block
at a time with a bitwise AND.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dense_rank,
    lit,
    shiftright,
    try_divide,
    when,
)

from traitmill import DEFAULT_AS_OF
from traitmill.operators.grid import tiled_self_join
from traitmill.operators.hot_keys import salt
from traitmill.plans.segments.matching import (
    SOURCES,
    get_account_tags,
    match_segment_members,
)
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_tables

# Number of 64-bit words in a block's bitmap, each stored in its own column.
BITMAP_WORDS = 16


@settled
def segment_overlap(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the overlap of every segment pair to find near-duplicate audiences."""
    accounts, grants, rules = read_tables(spark, data_dir, *SOURCES)
    return compute_segment_overlaps(
        match_segment_members(get_account_tags(accounts, grants, as_of), rules), rules
    )


def compute_segment_overlaps(members: DataFrame, rules: DataFrame) -> DataFrame:
    """Return exact counts and Jaccard similarity per segment pair, even if empty or disjoint."""
    bitmaps = materialize(_build_bitmaps(members), "segment-bits")
    sizes = bitmaps.groupBy("segment").agg(F.sum("size").alias("size"))
    segments = rules.select(col("segment_id").alias("segment")).join(
        sizes, "segment", "left"
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        tiled_self_join(segments, "segment")
        .join(_count_intersections(bitmaps), ["segment_a", "segment_b"], "left")
        .fillna(0, ["size_a", "size_b", "shared"])
        .select("segment_a", "segment_b", "size_a", "size_b", "shared")
        .withColumn("jaccard", try_divide("shared", union_size))
    )


def _build_bitmaps(members: DataFrame) -> DataFrame:
    # Rank accounts within evenly sized salt buckets, so bitmaps stay compact even with sparse ids.
    account_rank = dense_rank().over(Window.partitionBy("_salt").orderBy("account_id"))
    salted = members.withColumn("_salt", salt(members, ["account_id"]))
    ranked = salted.withColumn("number", account_rank)
    word_index = shiftright("number", 6)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), col("number") % 64)
    block = (word_index / BITMAP_WORDS).cast("int").alias("block")
    return ranked.groupBy("_salt", block, col("segment_id").alias("segment")).agg(
        count("*").alias("size"),
        *[
            bit_or(
                when(word_index % BITMAP_WORDS == index, bit_mask).otherwise(0)
            ).alias(f"word_{index}")
            for index in range(BITMAP_WORDS)
        ],
    )


def _count_intersections(bitmaps: DataFrame) -> DataFrame:
    intersection_size = sum(
        bit_count(col(f"a.word_{index}").bitwiseAND(col(f"b.word_{index}")))
        for index in range(BITMAP_WORDS)
    )
    return (
        bitmaps.alias("a")
        .join(bitmaps.alias("b"), ["_salt", "block"])
        .filter(col("a.segment") < col("b.segment"))
        .groupBy(
            col("a.segment").alias("segment_a"), col("b.segment").alias("segment_b")
        )
        .agg(F.sum(intersection_size).alias("shared"))
    )
