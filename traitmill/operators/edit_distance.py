"""Similarity joins for texts within edit distance 2, without an all-pairs comparison.

Each text is split into five segments. Two edits affect at most two of them, so the other three
occur unchanged in any match: those before the first edit as a prefix, those after the second as a
suffix, and those in between shifted by at most one position. These unedited segments cover three
fifths of the text and form the blocking key on which candidates are joined before comparison. This
extends the pigeonhole filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2011) so that a shared
first name is not enough to produce a candidate pair.

When many texts share a blocking key, such as a long prefix, they differ only in the two excluded
segments. These are halved, and the edits assigned to the halves, until the key is no longer hot.

Each text has dozens of blocking keys, and each is a row to shuffle, so only large blocks use this
method. Texts in small blocks are shuffled once and compared pairwise.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from traitmill.operators.joins import lookup_join
from traitmill.session import get_shuffle_partitions
from traitmill.sources.scratch import materialize
from traitmill.sources.tables import union_by_name

MAX_EDITS = 2
NUM_SEGMENTS = 5

# Maximum number of candidates per text and blocking key, unless all of them are matches.
CROWD = 64

# Maximum block size for direct pairwise comparison.
SMALL_BLOCK = 256


def edit_distance_self_join(
    rows: DataFrame, block: Sequence[str], text: str
) -> DataFrame:
    """Find pairs of different texts in the same block that are at most two edits apart.

    `rows` must be unique by block and text, and should be materialized, as it is read repeatedly.
    Returns the block columns, `text_a`, `text_b` and `distance` once per pair, shorter text first.
    """
    a_is_shorter = length("text_a") < length("text_b")
    is_ordered = a_is_shorter | (col("text_a") < col("text_b"))
    if not block:
        return edit_distance_join(rows, rows, block, text).filter(is_ordered)

    large_blocks = rows.groupBy(*block).count().filter(col("count") > SMALL_BLOCK)
    large_blocks = materialize(large_blocks.select(*block), "large-blocks")
    small_block_rows = lookup_join(rows, large_blocks, block, "left_anti")
    large_block_rows = lookup_join(rows, large_blocks, block, "left_semi")
    return union_by_name(
        _filter_by_edit_distance(
            _neighbours(small_block_rows, block, text).filter(is_ordered), block
        ),
        edit_distance_join(large_block_rows, large_block_rows, block, text).filter(
            is_ordered
        ),
    )


def edit_distance_join(
    shorter: DataFrame, longer: DataFrame, block: Sequence[str], text: str
) -> DataFrame:
    """Join two tables on texts in the same block that are at most two edits apart.

    `text_a` comes from `shorter`. `text_b` comes from `longer` and is at least as long.
    """
    segments, pairs = NUM_SEGMENTS, []
    segment_pairs = array(
        *[lit(list(pair)) for pair in combinations(range(segments), 2)]
    )
    sides = [
        rows.select(*block, col(text).alias("_text"))
        # Each text explodes into dozens of rows, which Spark cannot predict when sizing partitions.
        .repartition(get_shuffle_partitions(rows.sparkSession), *block, "_text")
        .withColumn("_grown", explode(lit(list(range(max_length_diff + 1)))))
        .withColumn("_edited", explode(segment_pairs))
        for rows, max_length_diff in ((shorter, 0), (longer, MAX_EDITS))
    ]
    while True:
        sides = [
            _with_blocking_key(side, block, segments, side is sides[1])
            for side in sides
        ]
        splittable_counts = (
            sides[0].filter(length("_text") > segments).groupBy("_remainder").count()
        )
        hot_keys = materialize(
            splittable_counts.filter(col("count") > CROWD), "crowded-remainders"
        )
        if hot_keys.isEmpty():
            return union_by_name(*pairs, _compared(*sides, block)).distinct()
        unskewed_sides = [
            side.join(hot_keys, "_remainder", "left_anti") for side in sides
        ]
        pairs.append(_compared(*unskewed_sides, block))
        sides = [
            _refine_edit_segments(side.join(hot_keys, "_remainder", "left_semi"))
            for side in sides
        ]
        segments *= 2


def _with_blocking_key(
    alignments: DataFrame, block: Sequence[str], segments: int, moves: bool
) -> DataFrame:
    """Add a blocking key that hashes the block, the shorter text's length and the unedited segments.

    Each candidate alignment gives two `_edited` segments and a length difference, `_grown`. Set
    `moves` for the longer side to emit a row per possible shift of the substring between the edits.
    """
    first = col("_edited")[0]
    second = col("_edited")[1]
    length_diff = col("_grown")
    shorter_length = length("_text") - length_diff

    def segment_start(segment: Column) -> Column:
        return (segment.cast("bigint") * shorter_length / segments).cast("int")

    def slice_text(start: Column, end: Column, offset: Column) -> Column:
        return substring("_text", start + offset + 1, end - start)

    blocking_key = xxhash64(
        *block,
        first,
        second,
        shorter_length,
        slice_text(lit(0), segment_start(first), lit(0)),
        slice_text(segment_start(first + 1), segment_start(second), col("_moved")),
        slice_text(segment_start(second + 1), shorter_length, length_diff),
    )
    shifts = when(lit(moves) & (second > first + 1), sequence(length_diff - 1, lit(1)))
    return (
        alignments.filter(shorter_length >= 0)
        .withColumn("_moved", explode(shifts.otherwise(lit([0]))))
        .withColumn("_remainder", blocking_key)
        .drop("_moved")
    )


def _refine_edit_segments(alignments: DataFrame) -> DataFrame:
    """Split both edited segments in half and emit an alignment for each pair of halves."""
    halves = [2 * col("_edited")[index] + half for index in (0, 1) for half in (0, 1)]
    segment_pairs = array(*[array(*pair) for pair in combinations(halves, 2)])
    materialized = materialize(alignments.drop("_remainder"), "crowded-guesses")
    repartitioned = materialized.repartition(
        get_shuffle_partitions(alignments.sparkSession), "_text"
    )
    return repartitioned.withColumn("_edited", explode(segment_pairs)).distinct()


def _compared(shorter: DataFrame, longer: DataFrame, block: Sequence[str]) -> DataFrame:
    join_keys = ["_remainder", *block]
    shorter = shorter.select(*join_keys, col("_text").alias("text_a"))
    longer = longer.select(*join_keys, col("_text").alias("text_b"))
    return _filter_by_edit_distance(
        longer.join(shorter.hint("merge"), join_keys), block
    )


def _neighbours(rows: DataFrame, block: Sequence[str], text: str) -> DataFrame:
    """Pair each `text_a` with every `text_b` in its block that is 0 to 2 characters longer."""
    shorter, longer = (
        rows.select(*block, col(text).alias(f"text_{side}")) for side in "ab"
    )
    length_diff = length("text_b") - length("text_a")
    return longer.join(shorter.hint("merge"), list(block)).filter(
        length_diff.between(0, MAX_EDITS)
    )


def _filter_by_edit_distance(candidates: DataFrame, block: Sequence[str]) -> DataFrame:
    return (
        candidates.withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter(col("distance") >= 0)
        .select(*block, "text_a", "text_b", "distance")
    )
