"""Range joins of 32-bit integers against ranges that may nest, overlap or leave gaps.

The ranges are first flattened into disjoint intervals, each within a single bucket of 65,536
values. The lookup is then an equi-join on the bucket with at most one match per row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from traitmill.operators.joins import lookup_join
from traitmill.sources.scratch import materialize

_DOMAIN_SIZE = 2**32
_REGION_BITS = 24
_BUCKET_BITS = 16

# During flattening, each range is indexed at the smallest cell size that is at least its width.
_CELL_BITS = range(4, 33, 4)


def join_narrowest_range(
    df: DataFrame, point_col: str, ranges: DataFrame, value_col: str
) -> DataFrame:
    """Add `value_col` from the narrowest range containing `point_col`, dropping unmatched rows.

    `ranges` has a `range_id` and inclusive bounds `first` and `last`. Ties go to the lowest id.
    """
    intervals = materialize(_build_disjoint_intervals(ranges, value_col), "stretches")
    # An explode, unlike a plain column, stops Spark from re-evaluating `point_col` in the
    # null filters that it infers from the join.
    bucketed = df.withColumn(point_col, explode(array(point_col))).withColumn(
        "_bucket", shiftright(point_col, _BUCKET_BITS)
    )
    return (
        lookup_join(bucketed, intervals, ["_bucket"])
        .filter((col(point_col) >= col("_start")) & (col(point_col) < col("_end")))
        .drop("_bucket", "_start", "_end")
    )


def _build_disjoint_intervals(ranges: DataFrame, value_col: str) -> DataFrame:
    """Flatten ranges into intervals [`_start`, `_end`), each with its narrowest range's value."""
    width = col("last").cast("decimal(20,0)") - col("first")
    clipped = ranges.select(
        struct(width.alias("width"), "range_id", value_col).alias("choice"),
        greatest("first", lit(0)).alias("first"),
        least("last", lit(_DOMAIN_SIZE - 1)).alias("last"),
    ).filter(col("first") <= col("last"))

    boundaries = clipped.select(
        explode(array("first", col("last") + 1)).alias("_start")
    )
    starts = boundaries.union(_bucket_starts(clipped)).distinct()

    # A range overlaps at most two cells of its size, and a start falls in one cell of each size.
    span = col("last") - col("first")
    range_cells = coalesce(
        *[
            when(span < 2**bits, array(_cell_id("first", bits), _cell_id("last", bits)))
            for bits in _CELL_BITS
        ]
    )
    start_cells = array(*[_cell_id("_start", bits) for bits in _CELL_BITS])
    indexed_ranges = clipped.withColumn("cell", explode(array_distinct(range_cells)))
    contains_start = col("_start").between(col("first"), col("last"))
    narrowest = (
        starts.withColumn("cell", explode(start_cells))
        .join(indexed_ranges, "cell", "left")
        .groupBy("_start")
        .agg(F.min(when(contains_start, col("choice")))[value_col].alias(value_col))
    )
    next_start = lead("_start", default=_DOMAIN_SIZE)
    return (
        narrowest.withColumn("_bucket", shiftright("_start", _BUCKET_BITS))
        .withColumn(
            "_end", next_start.over(Window.partitionBy("_bucket").orderBy("_start"))
        )
        .filter(col(value_col).isNotNull())
    )


def _bucket_starts(ranges: DataFrame) -> DataFrame:
    """Return the bucket start values in each of the domain's 256 regions that overlaps a range."""
    region_ids = sequence(
        shiftright("first", _REGION_BITS), shiftright("last", _REGION_BITS)
    )
    regions = ranges.select(explode(region_ids).alias("region")).distinct()
    start = shiftleft("region", _REGION_BITS)
    buckets = sequence(start, start + (2**_REGION_BITS - 1), lit(2**_BUCKET_BITS))
    return regions.select(explode(buckets))


def _cell_id(point_col: str, bits: int) -> Column:
    """Return the id of the aligned cell of size 2**bits that contains `point_col`."""
    return shiftright(col(point_col), bits) * 64 + bits
