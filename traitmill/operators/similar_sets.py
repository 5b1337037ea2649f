"""Approximate nearest-neighbour search for sets with a Jaccard similarity of at least 0.5.

Each LSH band hashes items into a few bins and assigns a set to the bucket keyed by its min-hash
in every bin (one permutation hashing; Li, Owen and Zhang, NIPS 2012). Sets in a bucket share
several items, so a single popular item cannot cause a collision. A bitmap filter prunes most
dissimilar pairs, and the rest are scored exactly. Each row holds a bounded chunk of a set.

A set is compared with only a few representatives per bucket, so cost scales with the number of
sets rather than pairs. In a small bucket, every set is a representative. A hot bucket in which a
set still needs neighbours is split by two further independent min-hashes, repeatedly, until the
sub-buckets are small (as in the chosen-path join; Christiani, Pagh and Sivertsen, ICDE 2018).

Each pass shuffles the bitmaps once: counting and searching buckets use the same partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    bit_count,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from traitmill.operators.groups import top_per_group
from traitmill.operators.sizing import repartition_by_memory
from traitmill.sources.scratch import materialize

# With these values, two sets at the similarity threshold share a bucket over 99% of the time.
BINS, BANDS = 3, 64

# Number of bands computed from each exploded item row and aggregated together.
BANDS_PER_ROW = 8

# Number of 64-bit words in a set's bitmap.
BITMAP_WORDS = 4

# Buckets with more sets than this are hot and are sampled to about this many representatives.
MAX_BUCKET_REPRESENTATIVES = 16

# Buckets still hot after MAX_SPLITS splits are searched exhaustively, in parts of SETS_PER_PART.
MAX_SPLITS = 8
SETS_PER_PART = 10_000

# Larger sets are split across multiple rows.
ITEMS_PER_ROW = 4096

# Estimated memory per (set, bucket) row during bucket assignment and search.
BUCKET_ROW_BYTES = 200

SKETCH_COLUMNS = ["owner", "size", *[f"word_{index}" for index in range(BITMAP_WORDS)]]


def find_similar_sets(items: DataFrame, min_size: int, top_k: int) -> DataFrame:
    """Return up to `top_k` neighbours per set as `owner`, `mate`, `shared` and `similarity`.

    `items` must have distinct (`owner`, `item`) rows. Sets smaller than `min_size` are excluded.
    """
    sets = materialize(_build_sets(items, min_size), "sets")
    bucketed = materialize(_assign_lsh_buckets(sets), "filed-sets")
    neighbours = None
    for depth in range(MAX_SPLITS + 1):
        hot_buckets = bucketed.groupBy("bucket").agg(count("*").alias("crowd"))
        hot_buckets = materialize(
            hot_buckets.filter(col("crowd") > MAX_BUCKET_REPRESENTATIVES), "crowds"
        )

        candidates = _generate_candidate_pairs(
            bucketed, hot_buckets, neighbours, top_k, in_full=depth == MAX_SPLITS
        )
        pairs = _score_candidate_pairs(materialize(candidates, "candidates"), sets)
        pairs = (
            pairs
            if neighbours is None
            else pairs.union(neighbours.drop("place")).distinct()
        )
        neighbours = top_per_group(
            pairs, ["owner"], [desc("similarity"), "mate"], top_k
        )

        if depth == MAX_SPLITS or hot_buckets.isEmpty():
            break
        neighbours = materialize(neighbours, "neighbours")
        hot_members = materialize(
            bucketed.join(hot_buckets, "bucket").select("bucket", "owner"), "crowded"
        )
        pending_buckets = (
            _filter_sets_needing_neighbours(hot_members, neighbours, top_k)
            .select("bucket")
            .distinct()
        )
        sets = materialize(
            sets.join(hot_members.select("owner").distinct(), "owner", "semi"), "sets"
        )
        bucketed = materialize(
            _split_hot_buckets(hot_members.join(pending_buckets, "bucket"), sets),
            "filed-sets",
        )
    return neighbours.drop("place")


def _filter_sets_needing_neighbours(
    df: DataFrame, neighbours: DataFrame | None, top_k: int
) -> DataFrame:
    if neighbours is None:
        return df
    return df.join(neighbours.filter(col("place") == top_k), "owner", "left_anti")


def _build_sets(items: DataFrame, min_size: int) -> DataFrame:
    """Collect each set's `items` into bounded range chunks, with its `size` and bitmap words."""
    bit_position = pmod(xxhash64("item"), lit(64 * BITMAP_WORDS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    word_index = shiftright(bit_position, 6)
    set_window = Window.partitionBy("owner")
    bitmap_cols = {
        f"word_{index}": bit_xor(when(word_index == index, bit_mask).otherwise(0)).over(
            set_window
        )
        for index in range(BITMAP_WORDS)
    }
    chunk_id = ceil(row_number().over(set_window.orderBy("item")) / ITEMS_PER_ROW)
    return (
        items.withColumn("piece", chunk_id)
        .withColumns({"size": count("*").over(set_window), **bitmap_cols})
        .filter(col("size") >= min_size)
        .groupBy(*SKETCH_COLUMNS, "piece")
        .agg(collect_list("item").alias("items"))
        .drop("piece")
    )


def _split_hot_buckets(hot_members: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each set to two sub-buckets. Sets with similarity 0.5 share one on average."""
    sub_buckets = array(
        *[F.min(xxhash64("bucket", lit(seed), "item")) for seed in (0, 1)]
    )
    # A sort-merge join keeps each set's rows adjacent, so they compress well when written.
    items = hot_members.join(sets.hint("merge"), "owner").withColumn(
        "item", explode("items")
    )
    rehashed = items.groupBy("bucket", *SKETCH_COLUMNS).agg(sub_buckets.alias("parts"))
    return rehashed.select(*SKETCH_COLUMNS, explode("parts").alias("bucket"))


def _assign_lsh_buckets(sets: DataFrame) -> DataFrame:
    """Return one row per set and band, with the `bucket`, set `size` and bitmap words."""
    band_offsets = sequence(lit(0), lit(BANDS - 1), lit(BANDS_PER_ROW))
    hash_cols = {
        f"draw_{n}": xxhash64("item", col("first_band") + n)
        for n in range(BANDS_PER_ROW)
    }
    return (
        repartition_by_memory(sets, sets.count() * BANDS * BUCKET_ROW_BYTES, "owner")
        .select(*SKETCH_COLUMNS, explode("items").alias("item"))
        .withColumn("first_band", explode(band_offsets))
        .withColumns(hash_cols)
        .groupBy(*SKETCH_COLUMNS, "first_band")
        .agg(array(*[_bucket(col(name)) for name in hash_cols]).alias("buckets"))
        .select(*SKETCH_COLUMNS, explode("buckets").alias("bucket"))
        .dropna(subset="bucket")
    )


def _bucket(item_hash: Column) -> Column:
    """Hash the per-bin min-hashes into a bucket ID, or return null if only one bin is non-empty."""
    min_hashes = [
        F.min(when(pmod(item_hash, lit(BINS)) == index, item_hash))
        for index in range(BINS)
    ]
    return when(
        sum(value.isNotNull().cast("int") for value in min_hashes) > 1,
        xxhash64(*min_hashes),
    )


def _generate_candidate_pairs(
    bucketed: DataFrame,
    hot_buckets: DataFrame,
    neighbours: DataFrame | None,
    top_k: int,
    in_full: bool,
) -> DataFrame:
    """Find candidates among the bucket representatives for each set that still needs neighbours."""
    is_representative = lit(in_full) | (
        pmod(xxhash64("owner", "bucket"), col("crowd")) < MAX_BUCKET_REPRESENTATIVES
    )
    oversized_buckets = broadcast(hot_buckets.filter(col("crowd") > SETS_PER_PART))
    has_oversized = not oversized_buckets.isEmpty()

    unsalted = (
        bucketed.join(oversized_buckets, "bucket", "left_anti")
        if has_oversized
        else bucketed
    )
    unsalted = (
        repartition_by_memory(unsalted, bucketed.count() * BUCKET_ROW_BYTES, "bucket")
        .withColumn("crowd", count("*").over(Window.partitionBy("bucket")))
        .filter(col("crowd") > 1)
    )
    # Comparing with a few representatives is cheaper than a shuffle to filter out completed sets.
    pairs = _candidates(
        (
            _filter_sets_needing_neighbours(unsalted, neighbours, top_k)
            if in_full
            else unsalted
        ),
        unsalted.filter(is_representative),
    )

    if has_oversized:
        skewed = bucketed.join(oversized_buckets, "bucket")
        num_salts = ceil(col("crowd") / SETS_PER_PART)
        salted_sides = (
            _filter_sets_needing_neighbours(skewed, neighbours, top_k).withColumn(
                "part", pmod(xxhash64("owner"), num_salts)
            ),
            skewed.filter(is_representative).withColumn(
                "part", explode(sequence(lit(0), num_salts - 1))
            ),
        )
        salted_key = struct("bucket", "part")
        pairs = pairs.union(
            _candidates(
                *[side.withColumn("bucket", salted_key) for side in salted_sides]
            )
        )
    return _filter_sets_needing_neighbours(pairs.distinct(), neighbours, top_k)


def _candidates(seeking: DataFrame, mates: DataFrame) -> DataFrame:
    """Return pairs of sets that share a bucket and pass the size and bitmap filters."""
    # The symmetric difference of similar sets is at most a third of their combined size, and each
    # differing bit implies at least one item in that difference.
    hamming_distance = sum(
        bit_count(col(f"a.word_{index}").bitwiseXOR(col(f"b.word_{index}")))
        for index in range(BITMAP_WORDS)
    )
    min_difference = greatest(hamming_distance, F.abs(col("a.size") - col("b.size")))
    return (
        seeking.alias("a")
        .join(mates.alias("b").hint("merge"), "bucket")
        .filter(3 * min_difference <= col("a.size") + col("b.size"))
        .select(
            "a.owner", col("b.owner").alias("mate"), expr("a.size + b.size AS sizes")
        )
        .filter(col("owner") != col("mate"))
    )


def _score_candidate_pairs(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    overlap = col("shared")
    combined_size = col("sizes")
    chunks = sets.select("owner", "items").hint("merge")
    overlap_start = greatest(array_min("items"), array_min("theirs"))
    overlap_end = least(array_max("items"), array_max("theirs"))
    return (
        candidates.join(chunks, "owner")
        .join(chunks.toDF("mate", "theirs"), "mate")
        .filter(overlap_start <= overlap_end)
        .groupBy("owner", "mate", "sizes")
        .agg(F.sum(size(array_intersect("items", "theirs"))).alias("shared"))
        .filter(3 * overlap >= combined_size)
        .select(
            "owner",
            "mate",
            "shared",
            (overlap / (combined_size - overlap)).alias("similarity"),
        )
    )
