"""Detect benchmark items in documents, including copies with different numbers, names or units.

Sliding windows over the document templates are hash-joined with those of the items. Windows that
match an item at the same alignment count only if they fill its slots consistently. Plain-word
windows are joined as well, so verbatim copies are detected regardless of case.

Items that share an instruction or a template produce hot join keys. Items with identical hot
windows form an equivalence class, which is compared with each document once. A class member is
compared individually only if it also shares a rare window with the document.

When only a boolean result is needed, a hot window is first joined to a single representative item
(`host`), since one leak is enough to flag a document. The remaining documents are then checked
exactly against all items, once per distinct set of windows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from traitmill.llm.corpus import (
    document_id,
    map_chunks,
    sanitized_text,
    text_version,
    exclude_documents,
)
from traitmill.llm.templates import FIXED, NAME, extract_templates
from traitmill.llm.words import (
    to_list_array,
    sizes_to_bounds,
    concat_ranges,
    window_hashes,
)
from traitmill.operators.joins import lookup_join
from traitmill.sources.scratch import materialize, settled

# A Bloom filter prunes nearly all document windows before the join. Its size is capped at
# 32 MB, so a very large benchmark only raises the false positive rate.
FILTER_BITS_PER_KEY = 512
MOST_FILTER_BITS = 1 << 28
PROBE_SHIFTS = (0, 32)

# Maximum number of items that can share a window before it is treated as a hot key.
CROWD = 16
JOIN_KEYS = ["templated", "key"]


@dataclass(frozen=True)
class ContaminationConfig:
    """An item has leaked if matching windows cover at least `min_words` of its words, or all of them.

    A template window needs `min_fixed` non-slot words, since any sequence of numbers or names
    would match any other. An item shorter than `window` forms a single window of its own length.
    """

    window: int = 8
    min_words: int = 13
    min_fixed: int = 3

    def places(self) -> Column:
        """Return the word positions covered by the item window at `start`."""
        return sequence("start", col("start") + size("words") - 1)

    def suffices(self) -> Column:
        """Return whether `matched_words` meets the threshold for an item of length `n_words`."""
        return col("matched_words") >= least("n_words", lit(self.min_words))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Check the documents against the `text` of each `item_id` in the benchmark.

    Returns one row per input row with `doc_id`, `contaminated`, the number of leaked `items`, and
    the `item_id`, `matched_words` and `changed_slots` of the item with the most matched words.
    Ties are broken by fewest changed slots, then by lowest id.

    Null texts, texts and items with no words, and rows with a null id never match. Rows that
    share an id all get the worst result among their texts. Items with identical text are
    deduplicated, keeping the lowest id.
    """
    rank = struct(-col("matched_words"), "changed_slots", "item_id")
    best = min_by(struct("matched_words", "changed_slots", "item_id"), rank).alias(
        "best"
    )
    matches = leaks(docs, benchmark, evidence).groupBy("doc_id")
    matches = matches.agg(F.sum("items").alias("items"), best).select(
        "doc_id", "items", "best.*"
    )
    count_cols = ["items", "matched_words", "changed_slots"]
    return (
        docs.select(document_id())
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            col("items").isNotNull().alias("contaminated"),
            *count_cols,
            "item_id",
        )
        .fillna(0, count_cols)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    return exclude_documents(docs, leaking_documents(docs, benchmark, evidence))


@settled
def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
    crowd: int = CROWD,
    each_item: bool = False,
) -> DataFrame:
    """Return the leaks per `doc_id`, with `item_id`, `matched_words`, `changed_slots` and `items`.

    Items that match identically, and only on windows shared by more than `crowd` items, collapse
    into one row with their lowest id and their count in `items`. Set `each_item` for a row per item.
    """
    items, item_windows, doc_windows, hot_keys = _build_window_index(
        docs, benchmark, evidence, crowd
    )
    if hot_keys.isEmpty():
        matches = _verified(
            lookup_join(doc_windows, item_windows, JOIN_KEYS), evidence
        ).withColumn("items", lit(1))
    else:
        tagged_windows = materialize(
            lookup_join(item_windows, hot_keys, JOIN_KEYS, "left"), "hosted-windows"
        )
        matches = _verify_by_class(
            doc_windows, tagged_windows, items, evidence, each_item
        )
    with_item_ids = matches.join(items, "item")
    return with_item_ids.select(
        "doc_id", "item_id", "matched_words", "changed_slots", "items"
    )


@settled
def leaking_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
    crowd: int = CROWD,
) -> DataFrame:
    """Return the distinct `doc_id` values with at least one leak."""
    _, item_windows, doc_windows, hot_keys = _build_window_index(
        docs, benchmark, evidence, crowd
    )
    if hot_keys.isEmpty():
        matches = _verified(lookup_join(doc_windows, item_windows, JOIN_KEYS), evidence)
    else:
        matches = materialize(
            _verified(
                _match_by_anchor_windows(doc_windows, item_windows, hot_keys), evidence
            ),
            "leaks",
        )
        remaining = materialize(
            doc_windows.join(matches, "doc_id", "left_anti"), "open-windows"
        )
        matches = matches.union(
            _verified(_match_by_key_sets(remaining, item_windows, evidence), evidence)
        )
    return matches.select("doc_id").distinct()


def _build_window_index(
    docs: DataFrame, benchmark: DataFrame, evidence: ContaminationConfig, crowd: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the items, item windows, document windows, and hot keys with their representatives."""
    items = benchmark.groupBy(sanitized_text()).agg(F.min("item_id").alias("item_id"))
    items = materialize(items.withColumn("item", xxhash64("text")), "items")
    n_fixed = size(F.filter("kinds", lambda kind: kind == FIXED))
    item_windows = _extract_windows(
        items.select("item", "text"), [evidence.window], keep_short=True
    )
    item_windows = item_windows.filter(
        ~col("templated") | (n_fixed >= evidence.min_fixed)
    )
    item_windows = materialize(item_windows, "item-windows")
    short_lengths = (
        item_windows.filter(col("n_words") < evidence.window)
        .select("n_words")
        .distinct()
    )
    widths = [evidence.window, *(width for (width,) in short_lengths.collect())]

    texts = docs.select(document_id(), text_version(), sanitized_text()).dropna(
        subset="doc_id"
    )
    doc_windows = _extract_windows(
        texts, widths, _build_bloom_filter(item_windows.select("key"))
    )
    doc_windows = doc_windows.select(
        "doc_id", "version", "templated", "key", "start", "words"
    )
    doc_windows = materialize(
        doc_windows.withColumnsRenamed({"start": "at", "words": "fillers"}), "windows"
    )

    item_keys = item_windows.select(*JOIN_KEYS, "item").distinct()
    hot_keys = item_keys.groupBy(JOIN_KEYS).agg(
        F.min("item").alias("host"), count("*").alias("n")
    )
    hot_keys = materialize(
        hot_keys.filter(col("n") > crowd).drop("n"), "crowded-windows"
    )
    return items.select("item", "item_id"), item_windows, doc_windows, hot_keys


def _verify_by_class(
    seen: DataFrame,
    tagged_windows: DataFrame,
    items: DataFrame,
    evidence: ContaminationConfig,
    each_item: bool,
) -> DataFrame:
    """Verify items individually if they share a rare window with a document, otherwise by class."""
    rare_pairs = lookup_join(
        seen, tagged_windows.filter(col("host").isNull()), JOIN_KEYS
    )
    rare_pairs = materialize(
        rare_pairs.select("doc_id", "item").distinct(), "singled-items"
    )
    item_leaks = _verified(
        lookup_join(rare_pairs, tagged_windows, ["item"]).join(
            seen, ["doc_id", *JOIN_KEYS]
        ),
        evidence,
    )

    members, class_windows = _build_item_classes(
        tagged_windows.filter(col("host").isNotNull()), items, evidence
    )
    checked = lookup_join(rare_pairs, members, ["item"]).groupBy("doc_id", "class")
    class_leaks = (
        _verified(_match_by_key_sets(seen, class_windows, evidence), evidence)
        .withColumnRenamed("item", "class")
        .join(
            checked.agg(collect_set("rank").alias("taken")), ["doc_id", "class"], "left"
        )
        .withColumn("taken", coalesce("taken", array()))
    )
    class_leaks = materialize(class_leaks, "class-leaks")
    n_checked = size("taken")
    if each_item:
        class_leaks = lookup_join(class_leaks, members, ["class"]).withColumn(
            "items", lit(1)
        )
        class_leaks = class_leaks.filter(~array_contains("taken", col("rank")))
    else:
        first_unchecked = array_min(
            array_except(sequence(lit(1), n_checked + 1), "taken")
        )
        class_leaks = lookup_join(
            class_leaks.withColumn("rank", first_unchecked), members, ["class", "rank"]
        )
        class_leaks = class_leaks.withColumn("items", col("members") - n_checked)
    item_leaks = item_leaks.withColumn("items", lit(1))
    return item_leaks.union(class_leaks.select(item_leaks.columns))


def _build_item_classes(
    hot_windows: DataFrame, items: DataFrame, evidence: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each item's `class`, `rank` and class size (`members`), and the windows per class."""
    start = col("start") - F.min("start").over(Window.partitionBy("item"))
    n_words = least("n_words", lit(evidence.min_words))
    hot_windows = hot_windows.withColumns({"start": start, "n_words": n_words})
    digests = collect_list(xxhash64(*JOIN_KEYS, "n_words", "start", "words", "kinds"))
    by_class = Window.partitionBy("class")
    members = (
        hot_windows.groupBy("item")
        .agg(xxhash64(sort_array(digests)).alias("class"))
        .join(items, "item")
        .withColumn("rank", row_number().over(by_class.orderBy("item_id", "item")))
        .select("item", "class", "rank", F.max("rank").over(by_class).alias("members"))
    )
    members = materialize(members, "class-members")
    class_windows = hot_windows.join(
        members.filter("rank = 1").select("item", "class"), "item"
    )
    class_windows = class_windows.drop("item").withColumnRenamed("class", "item")
    return members, materialize(class_windows, "class-windows")


def _match_by_anchor_windows(
    seen: DataFrame, item_windows: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Return all window matches in alignments anchored by a rare window or a hot key's `host` item."""
    tagged_windows = materialize(
        lookup_join(item_windows, hot_keys, JOIN_KEYS, "left"), "hosted-windows"
    )
    is_anchor = coalesce("host", "item") == col("item")
    anchor_matches = materialize(
        lookup_join(seen, tagged_windows.filter(is_anchor), JOIN_KEYS), "met-windows"
    )
    shift = (col("at") - col("start")).alias("shift")
    alignments = anchor_matches.select("doc_id", "version", "item", shift).distinct()
    expected = lookup_join(alignments, tagged_windows.filter(~is_anchor), ["item"])
    expected = expected.withColumn("at", col("start") + col("shift")).drop("shift")
    return anchor_matches.unionByName(
        expected.join(seen, ["doc_id", "version", "at", *JOIN_KEYS])
    )


def _match_by_key_sets(
    seen: DataFrame, item_windows: DataFrame, evidence: ContaminationConfig
) -> DataFrame:
    """Return all window matches for items where a document's keys could meet the coverage threshold.

    Candidates depend only on the key set, so they are computed once per distinct set.
    """
    keys = sort_array(collect_set(struct(*JOIN_KEYS))).alias("keys")
    key_sets = seen.groupBy("doc_id").agg(keys).withColumn("key_set", xxhash64("keys"))
    key_sets = materialize(key_sets, "key-sets")
    probes = key_sets.drop("doc_id").distinct().select("key_set", inline("keys"))
    candidates = (
        lookup_join(probes, item_windows, JOIN_KEYS)
        .groupBy("key_set", "item", "n_words")
        .agg(_count_distinct_positions(evidence.places()).alias("matched_words"))
        .filter(evidence.suffices())
    )
    candidates = materialize(candidates.select("key_set", "item"), "possible-items")
    pairs = lookup_join(key_sets.drop("keys"), candidates, ["key_set"])
    return lookup_join(pairs, item_windows, ["item"]).join(seen, ["doc_id", *JOIN_KEYS])


def _verified(window_matches: DataFrame, evidence: ContaminationConfig) -> DataFrame:
    """Return the (`doc_id`, `item`) pairs whose consistent alignments meet the coverage threshold."""
    alignment_cols = ["doc_id", "item", "n_words", "version", "templated", "shift"]
    positions = evidence.places().alias("places")
    word_matches = (
        window_matches.withColumn("shift", col("at") - col("start"))
        .select(
            *alignment_cols, inline(arrays_zip(positions, "kinds", "words", "fillers"))
        )
        .toDF(*alignment_cols, "place", "kind", "word", "filler")
    )
    changed_position = when(col("word") != col("filler"), col("place"))
    alignments = word_matches.groupBy(alignment_cols).agg(
        collect_set("place").alias("matched"),
        collect_set(changed_position).alias("changed"),
        _has_consistent_slots().alias("consistent"),
    )
    return (
        alignments.filter("consistent")
        .groupBy("doc_id", "item", "n_words")
        .agg(
            _count_distinct_positions(col("matched")).alias("matched_words"),
            _count_distinct_positions(col("changed")).alias("changed_slots"),
        )
        .filter(evidence.suffices())
    )


def _count_distinct_positions(positions: Column) -> Column:
    return size(array_distinct(flatten(collect_set(positions)))).cast("bigint")


def _has_consistent_slots() -> Column:
    """Check that each slot value maps to a single filler and that distinct names stay distinct."""

    def count_distinct(condition: Column, *cols: str) -> Column:
        return size(collect_set(when(condition, xxhash64("kind", *cols))))

    is_slot = col("kind") != FIXED
    is_name = col("kind") == NAME
    has_single_filler = count_distinct(is_slot, "word") == count_distinct(
        is_slot, "word", "filler"
    )
    return has_single_filler & (
        count_distinct(is_name, "word") == count_distinct(is_name, "filler")
    )


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    key_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    keep_short: bool = False,
) -> DataFrame:
    """Extract the plain and `templated` windows of each text, optionally pruned by `key_filter`."""
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.dtypes if name != "text"
    )

    def extract_chunk_windows(chunk: pa.RecordBatch) -> dict:
        template = extract_templates(chunk["text"])
        parts = []
        forms = [template.words, template.with_placeholders()]
        for width, (templated, hashes) in product(widths, enumerate(forms)):
            keys, bounds = window_hashes(hashes, width, keep_short)
            selected = key_filter(keys) if key_filter else np.arange(len(keys))
            row_idx = np.searchsorted(bounds, selected, "right") - 1
            flags = np.full(len(selected), bool(templated))
            sizes = hashes.sizes[row_idx].clip(max=width)
            parts.append(
                (
                    row_idx,
                    selected - bounds[row_idx],
                    keys[selected].view(np.int64),
                    flags,
                    sizes,
                )
            )
        row_idx, start, key, templated, sizes = map(
            np.concatenate, zip(*parts, strict=True)
        )
        positions = concat_ranges(template.words.bounds[row_idx] + start, sizes)
        bounds = sizes_to_bounds(sizes)
        return {
            "row": row_idx,
            "n_words": template.words.sizes[row_idx],
            "templated": templated,
            "key": key,
            "start": start,
            "words": to_list_array(
                template.words.values[positions].view(np.int64), bounds
            ),
            "kinds": to_list_array(template.kinds[positions], bounds),
        }

    schema = (
        f"{passthrough_schema}, n_words long, templated boolean, "
        "key long, start long, words array<long>, kinds array<byte>"
    )
    return map_chunks(texts, extract_chunk_windows, schema)


def _build_bloom_filter(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of `keys` and return a function giving the indices of possible hits."""
    n_bits = min(
        1 << (FILTER_BITS_PER_KEY * (keys.count() + 1)).bit_length(), MOST_FILTER_BITS
    )
    bits = array(
        *[shiftright("key", shift).bitwiseAND(n_bits - 1) for shift in PROBE_SHIFTS]
    )
    nonzero_words = (
        keys.select(explode(bits).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.uint64)
    bitset[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    broadcast_bitset = keys.sparkSession.sparkContext.broadcast(bitset)

    def probe(hashes: np.ndarray) -> np.ndarray:
        indices = np.arange(len(hashes))
        for shift in PROBE_SHIFTS:
            bit = (hashes >> shift) & (n_bits - 1)
            is_set = (
                broadcast_bitset.value[(bit >> 6).view(np.int64)] >> (bit & 63)
            ) & 1 == 1
            indices, hashes = indices[is_set], hashes[is_set]
        return indices

    return probe
