"""Near-duplicate documents: SuperMinHash, banding, verification on full sets, and union-find.

1. Documents with the same set of shingles are represented by the first of them.
2. Representatives that agree in a band meet at that bucket's first document, their host.
3. A host's guests are verified together in one task, which returns only a spanning forest.
4. Too many guests for one task are dealt into blocks, each with the host. Links between such
   blocks are then found exactly through rare shingles, unless they would connect nothing new.

So no bucket is ever expanded into its pairs, and none is cut short.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    every,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from traitmill.llm.corpus import (
    document_id,
    hint_hash_join,
    join_summary,
    map_chunks,
    sanitized_text,
    exclude_documents,
)
from traitmill.llm.superminhash import band_keys, compute_signatures
from traitmill.llm.words import (
    RaggedArray,
    to_list_array,
    sizes_to_bounds,
    distinct,
    concat_ranges,
    rehash,
    shingles,
)
from traitmill.operators.components import connected_components
from traitmill.operators.joins import lookup_join
from traitmill.sources.scratch import materialize, settled

# What one task verifies at a time. A document weighs its shingles plus a constant, which bounds
# the number of short documents.
BLOCK_WEIGHT = 1_000_000
DOCUMENT_WEIGHT = 200


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if their sets of word shingles overlap by `percent` of their union.

    With these bands, a pair at exactly 80 percent fails to meet with a chance of 5 in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows_per_band: int = 6

    def sets(self, texts: pa.Array) -> RaggedArray:
        return distinct(shingles(texts, self.shingle_words, keep_short=True))

    def suffices(self, overlap, size, other_size):
        """Whether this overlap links sets of these sizes, for numbers, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


@settled
def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Per row: `doc_id`, `n_shingles`, the least id that links reach as `component_id`, and `kept`.

    Words lie between ASCII white space, with A to Z in lower case. Fewer words than a shingle has
    form one shingle. A null text or one without words is linked with nothing, and so is a row
    without an id, which is kept. Rows that repeat an id each get a result, and may be linked
    through any text of that id.
    """
    texts = docs.select(document_id(), sanitized_text())
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    linkable = col("doc_id").isNotNull() & (col("size") > 0)
    firsts = (
        sketches.filter(linkable)
        .groupBy("digest")
        .agg(F.min(struct("doc_id", "size", "bands")).alias("first"))
    )
    firsts = materialize(firsts.select("digest", "first.*"), "representatives")

    seats = _assign_blocks(_find_lsh_candidates(firsts), block_weight)
    links = materialize(_verified(seats, texts, similarity), "links")
    groups = _label_components(links)
    crowd = seats.filter(col("blocks") > 1).select("doc_id")
    if not crowd.isEmpty():
        crowd = texts.join(
            hint_hash_join(crowd.distinct().join(groups, "doc_id", "left")), "doc_id"
        )
        crowd = crowd.withColumn("component_id", coalesce("component_id", "doc_id"))
        seats = _assign_blocks(_find_prefix_candidates(crowd, similarity), block_weight)
        groups = _label_components(links.union(_verified(seats, texts, similarity)))

    by_digest = firsts.join(groups, "doc_id", "left").select(
        "digest", coalesce("component_id", "doc_id").alias("component_id")
    )
    component = when(linkable, col("component_id")).otherwise(col("doc_id"))
    return lookup_join(sketches.drop("bands"), by_digest, ["digest"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """The rows with the least id of their group, with all their columns.

    Of the rows with one id and one text only one stays, the same in every run. Different texts
    under that id all stay, and so do rows without an id.
    """
    copies = _copies(docs, similarity)
    single = exclude_documents(docs, copies)
    repeated = copies.filter("kept")
    if repeated.isEmpty():
        return single
    rows = docs.join(repeated, "doc_id", "left_semi").select(struct("*").alias("doc"))
    first = min_by("doc", to_json("doc")).alias("first")
    once = rows.groupBy("doc.doc_id", xxhash64("doc.text")).agg(first)
    return single.unionByName(once.select("first.*"))


@settled
def _copies(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """The ids that are not `kept`, or have several rows.

    Stored on their own, they have a known size, and may spare the texts a shuffle.
    """
    groups = near_duplicate_groups(docs, similarity).dropna(subset="doc_id")
    ids = groups.groupBy("doc_id").agg(
        every("kept").alias("kept"), count("*").alias("n")
    )
    return ids.filter(~col("kept") | (col("n") > 1)).drop("n")


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch(chunk: pa.RecordBatch) -> dict:
        sets = similarity.sets(chunk["text"])
        signature = compute_signatures(
            sets, similarity.bands * similarity.rows_per_band
        )
        keys = band_keys(signature, similarity.bands)
        hashes = np.column_stack([sets.values, rehash(sets.values, -2)])
        sums = np.vstack([np.zeros((1, 2), np.uint64), np.cumsum(hashes, axis=0)])
        return {
            "doc_id": chunk["doc_id"],
            "size": sets.sizes,
            "digest": [row.tobytes() for row in np.diff(sums[sets.bounds], axis=0)],
            "bands": to_list_array(
                keys.reshape(-1), np.arange(len(chunk) + 1) * similarity.bands
            ),
        }

    return map_chunks(
        texts, sketch, "doc_id long, size long, digest binary, bands array<long>"
    )


def _find_lsh_candidates(firsts: DataFrame) -> DataFrame:
    """At most one row per band and document."""
    entries = firsts.select("doc_id", "size", explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("doc_id").alias("host"), count("*").alias("n")
    )
    hosted = join_summary(entries, buckets.filter(col("n") > 1).drop("n"), "band")
    return hosted.filter(col("doc_id") != col("host"))


def _find_prefix_candidates(crowd: DataFrame, similarity: Similarity) -> DataFrame:
    """The documents of different components that could be linked, by the prefix filter.

    With all sets ordered from rare to common, two sets overlap by no more than what either has
    left from their first shared shingle on. A shared passage or template comes too late for that.
    """

    def list_shingles(chunk: pa.RecordBatch) -> dict:
        sets = similarity.sets(chunk["text"])
        rows = sets.owners
        return {
            "row": rows,
            "size": sets.sizes[rows],
            "shingle": sets.values.view(np.int64),
        }

    layout = "doc_id long, component_id long, size long, shingle long"
    entries = materialize(map_chunks(crowd, list_shingles, layout), "shingles")
    shared = entries.groupBy("shingle").count().filter(col("count") > 1)
    common_first = Window.partitionBy("doc_id", "size").orderBy(
        desc("count"), "shingle"
    )
    left = col("left")
    size = col("size")
    host_size = col("host_size")
    prefixes = (
        lookup_join(entries, materialize(shared, "shared-shingles"), ["shingle"])
        .withColumn("left", dense_rank().over(common_first).cast("bigint"))
        .filter(similarity.suffices(left, size, left))
    )
    prefixes = materialize(prefixes.drop("count"), "prefixes")

    # The smaller set is the host. Hosts that are alike are ruled out together, not one by one.
    kind = ["shingle", "host_size", "host_component"]
    hosts = prefixes.filter(similarity.suffices(left, size, size))
    hosts = hosts.select("shingle", "size", "component_id", "doc_id").toDF(
        *kind, "host"
    )
    guests = prefixes.join(hosts.select(kind).distinct(), "shingle").filter(
        (col("component_id") != col("host_component"))
        & (host_size <= size)
        & similarity.suffices(F.least(left, host_size), size, host_size)
    )
    return lookup_join(materialize(guests, "guests"), hosts, kind)


def _assign_blocks(meetings: DataFrame, block_weight: int) -> DataFrame:
    """Deal each `host`'s guests into its `blocks`, and put the host into every one."""
    guests = materialize(
        meetings.select("host", "doc_id", "size").distinct(), "meetings"
    )
    weight = F.sum(col("size") + DOCUMENT_WEIGHT)
    hosts = guests.groupBy("host").agg(ceil(weight / block_weight).alias("blocks"))
    hosts = materialize(hosts, "hosts")
    own_block = pmod(xxhash64("doc_id"), col("blocks")).alias("block")
    every_block = explode(sequence(lit(0), col("blocks") - 1))
    seats = guests.join(hosts, "host").select("host", "blocks", "doc_id", own_block)
    return seats.union(hosts.select("host", "blocks", "host", every_block))


def _verified(seats: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    def verify(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        sets = similarity.sets(block["text"].combine_chunks())
        ids = block["doc_id"].to_numpy()
        roots = find_component_roots(sets, similarity)
        linked = roots != np.arange(len(roots))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    blocks = texts.join(hint_hash_join(seats), "doc_id").groupBy("host", "block")
    return blocks.applyInArrow(verify, "a long, b long")


def find_component_roots(sets: RaggedArray, similarity: Similarity) -> np.ndarray:
    """For each set, the first of the sets that links among them lead to.

    Two sets are compared only while they are not connected, and only if each shares enough
    shingles with all the others to make a link possible.
    """
    _, numbers, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts[numbers] > 1
    shared = RaggedArray(numbers[is_shared], sizes_to_bounds(is_shared)[sets.bounds])
    sizes, at_most = sets.sizes, shared.sizes
    roots = np.arange(len(sizes))
    marked = np.zeros(len(counts), bool)

    # The most typical sets come first, since they connect the most.
    order = np.argsort(sizes - at_most, kind="stable")
    order = order[((sizes > 0) & similarity.suffices(at_most, sizes, at_most))[order]]
    for place, one in enumerate(order[:-1]):
        others = order[place + 1 :]
        bound = np.minimum(at_most[one], at_most[others])
        possible = similarity.suffices(bound, sizes[one], sizes[others])
        others = others[possible & (roots[others] != roots[one])]
        if not len(others):
            continue
        own = shared.values[shared.bounds[one] : shared.bounds[one + 1]]
        marked[own] = True
        found = marked[
            shared.values[concat_ranges(shared.bounds[others], at_most[others])]
        ]
        marked[own] = False
        overlaps = np.add.reduceat(
            found, sizes_to_bounds(at_most[others])[:-1], dtype=np.int64
        )
        linked = others[similarity.suffices(overlaps, sizes[one], sizes[others])]
        if len(linked):
            united = np.append(roots[linked], roots[one])
            roots[np.isin(roots, united)] = united.min()
    return roots


def _label_components(links: DataFrame) -> DataFrame:
    """`doc_id` and `component_id` of every linked document."""
    labels = connected_components(links)
    least = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = labels.withColumnRenamed("node", "doc_id")
    return join_summary(labels, least, "component").drop("component")
