"""Exact similarity search for passages that match an earlier one, using their rarest shingles.

A passage is represented by its `size` (distinct shingle count) and its `core`: the shingles that
also occur on the other side of the join, rarest first. Passages with the same size and core are
deduplicated before the search. The rarest shingle shared by two similar passages must fall in a
short prefix of both cores, so only the prefixes are joined
(prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    collect_set,
    explode,
    octet_length,
    size,
    struct,
    xxhash64,
)

from traitmill.llm.corpus import join_summary, map_chunks
from traitmill.llm.passage_match import (
    PassageMatchConfig,
    compute_passage_cores,
    extract_source_shingles,
    listed_shingles,
    sought_shingles,
)
from traitmill.llm.shared_keys import (
    group_by_partition,
    lookup_keys,
    merge_partial_aggregates,
    estimate_num_partitions,
    preaggregate_keys,
)
from traitmill.operators.joins import estimated_bytes, salted_join
from traitmill.sources.scratch import materialize, settled

SPAN_KEYS = ["doc_id", "version", "at"]
SHAPE_COLUMNS = ["shape", "size", "core", "bitmap"]

SHINGLE_BYTES = 8


def find_near_duplicate_passages(
    sought: DataFrame, held: DataFrame, repeats: PassageMatchConfig
) -> DataFrame:
    """Find passages in `sought` that match a passage in `held` with a lower document id.

    Each result has the earliest matching source and the positions of the `first` and `last`
    shingles that occur in an earlier document. The query spans (`sought`) and source spans (`held`)
    come from the same materialized table.
    """
    parts = estimate_num_partitions(held, estimated_bytes(held) // SHINGLE_BYTES)
    counts = _held_before(sought, held, repeats, parts)

    known_shingles = _known(sought, counts, parts)
    query_passages = materialize(
        _build_passage_cores(sought, known_shingles, repeats, later=True),
        "sought-passages",
    )
    min_overlap = F.min("needed").alias("needed")
    query_shapes = query_passages.groupBy(SHAPE_COLUMNS).agg(
        min_overlap, F.max("doc_id").alias("latest")
    )
    query_shapes = materialize(query_shapes, "sought-shapes")

    query_shingles = query_shapes.select(
        explode("core").alias("shingle"), "size"
    ).groupBy("shingle")
    query_shingles = query_shingles.agg(F.min("size").alias("smallest")).join(
        counts.drop("smallest"), "shingle"
    )
    source_shapes = _build_passage_cores(
        held, _known(held, query_shingles, parts), repeats, later=False
    )
    source = struct(
        col("doc_id").alias("source_id"), col("version").alias("source_version")
    )
    source_shapes = source_shapes.groupBy(SHAPE_COLUMNS).agg(
        min_overlap, F.min(source).alias("source")
    )

    earliest_sources = _find_earliest_matches(
        query_shapes, materialize(source_shapes, "held-shapes"), repeats
    )
    matches = join_summary(query_passages, earliest_sources, "shape")
    matches = matches.select("doc_id", "version", "source.*", "first", "last")
    return matches.filter(col("source_id") < col("doc_id"))


@settled
def _held_before(
    sought: DataFrame, held: DataFrame, repeats: PassageMatchConfig, parts: int
) -> DataFrame:
    """Aggregate source statistics for each query shingle that occurs in an earlier document.

    `since` is the lowest source document id, and `holders` is the frequency among the sources.
    """

    def count_partition(
        key: tuple, query_partition: pa.Table, source_partition: pa.Table
    ) -> pa.Table:
        (query_shingles, _, query_stats), (source_shingles, _, source_stats) = (
            merge_partial_aggregates(query_partition),
            merge_partial_aggregates(source_partition),
        )
        _, query_idx, source_idx = np.intersect1d(
            query_shingles, source_shingles, assume_unique=True, return_indices=True
        )
        source_idx = source_idx[
            source_stats["since"][source_idx] < query_stats["latest"][query_idx]
        ]
        key_columns = {
            "part": np.full(len(source_idx), key[0].as_py(), np.int32),
            "shingle": source_shingles[source_idx],
        }
        return pa.table(
            key_columns
            | {name: values[source_idx] for name, values in source_stats.items()}
        )

    source_agg_names = ["since", "holders", "smallest"]
    query_partials = preaggregate_keys(sought, sought_shingles, ["latest"], parts)
    source_partials = preaggregate_keys(
        held,
        lambda chunk: extract_source_shingles(chunk, repeats),
        source_agg_names,
        parts,
    )
    schema = "part int, shingle long, since long, holders long, smallest int"
    return (
        group_by_partition(query_partials, parts)
        .cogroup(group_by_partition(source_partials, parts))
        .applyInArrow(count_partition, schema)
    )


@settled
def _known(stretches: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """Collect each span's shingles found in `counts` as `known`, dropping spans with no hits."""
    counts = counts.select(
        "part", col("shingle").alias("key"), "since", "holders", "smallest"
    )
    return (
        lookup_keys(stretches, SPAN_KEYS, listed_shingles, counts, parts)
        .filter(octet_length("hits") > 0)
        .groupBy(SPAN_KEYS)
        .agg(collect_set("hits").alias("known"))
    )


def _build_passage_cores(
    stretches: DataFrame,
    known_shingles: DataFrame,
    repeats: PassageMatchConfig,
    later: bool,
) -> DataFrame:
    """Build the cores of passages with enough known shingles.

    Passages with the same `shape` (a hash of size and core) have the same matches.
    """
    stretches = stretches.join(known_shingles.hint("merge"), SPAN_KEYS)
    schema = (
        "doc_id long, version int, first int, last int, "
        "size int, needed int, core array<long>, bitmap long"
    )
    passages = map_chunks(
        stretches, lambda chunk: compute_passage_cores(chunk, repeats, later), schema
    )
    passages = passages.filter(size("core") >= col("needed"))
    return passages.withColumn("shape", xxhash64("size", "core"))


def _find_earliest_matches(
    query_shapes: DataFrame, source_shapes: DataFrame, repeats: PassageMatchConfig
) -> DataFrame:
    """Return the earliest `source` that meets the Jaccard threshold for each query `shape`."""

    def explode_prefix(passages: DataFrame, alias: str) -> DataFrame:
        prefix = F.slice("core", 1, size("core") - col("needed") + 1)
        return passages.select(struct(*passages.columns).alias(alias), explode(prefix))

    def meets_threshold(overlap: Column) -> Column:
        return 100 * overlap >= repeats.percent * (
            col("a.size") + col("b.size") - overlap
        )

    # Cores compress so well on disk that a broadcast could be far larger than its size estimate.
    pairs = salted_join(
        explode_prefix(query_shapes, "a"),
        explode_prefix(source_shapes, "b").hint("merge"),
        ["col"],
    )
    # Each differing bitmap bit implies a shingle in only one core, which bounds the overlap.
    hamming_distance = bit_count(col("a.bitmap").bitwiseXOR(col("b.bitmap")))
    passes_bitmap_filter = meets_threshold(
        (size("a.core") + size("b.core") - hamming_distance) / 2
    )
    is_earlier = col("b.source.source_id") < col("a.latest")
    return (
        pairs.filter(
            is_earlier
            & passes_bitmap_filter
            & meets_threshold(size(array_intersect("a.core", "b.core")))
        )
        .groupBy(col("a.shape").alias("shape"))
        .agg(F.min("b.source").alias("source"))
    )
