"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Index each text's compact windows by min-hash. For a min-hash shared by several documents, the
   earliest document is the candidate source.
2. Use an interval join to find passages where enough windows with a source overlap.
3. Verify these candidates against each of their sources by comparing shingles.
4. A passage that fails verification may have been paired with the wrong source. Fall back to an
   exact search over all passages of earlier documents that share enough min-hashes with any other
   document.

The per-document cost of a duplicated passage is therefore the same for two copies or a million.
Every duplicate that shares `min_hashes` min-hashes with its original is found, regardless of which
documents those hashes first occur in.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from traitmill.llm.compact_windows import keys_by_text
from traitmill.llm.corpus import (
    bind,
    document_id,
    hint_hash_join,
    map_chunks,
    sanitized_text,
    apply_findings,
    text_version,
)
from traitmill.llm.passage_match import (
    PassageMatchConfig,
    find_collisions,
    find_candidate_spans,
    find_shared_spans,
    find_unverified_spans,
    verify_candidates,
)
from traitmill.llm.passage_search import SPAN_KEYS, find_near_duplicate_passages
from traitmill.llm.shared_keys import HIT_BYTES, find_shared_keys
from traitmill.llm.words import RaggedArray, distinct
from traitmill.operators.joins import lookup_join
from traitmill.sources.scratch import materialize, settled

DOCUMENT_KEYS = ["doc_id", "version"]

# Typical size of a word plus its trailing space. Only affects the number of tasks.
WORD_BYTES = 6


def dedup_passages(
    docs: DataFrame, repeats: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages that duplicate a passage in a document with a lower id.

    Returns all rows and columns, with duplicates removed from `text` and these columns set:

    - `passages`: the removed ranges, from `first_word` up to `end_word` (exclusive), each with the
      `source_id` of the earlier document. Words are delimited by ASCII whitespace and indexed from
      0. Passages may overlap.
    - `removed_words`: the number of words removed, each along with its trailing whitespace.
    - `shares_passage`: whether the document had a passage removed or is the source of one.

    Duplicates within a document are kept. Null texts, texts shorter than a passage and rows with a
    null id are unchanged. Rows with the same id are never each other's source, and duplicate rows
    get the same result.
    """
    passages = coalesce("passages", array())
    spans = transform(
        passages, lambda passage: sequence(passage.first_word, passage.end_word - 1)
    )

    def remove_spans(words: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(words) - 1), flatten(spans)
        )
        return array_join(transform(retained_indices, lambda index: words[index]), "")

    words = regexp_extract_all("doc.text", lit(r"\s*+\S+\s*"), 0)
    columns = {
        "text": when(size(passages) > 0, bind(words, remove_spans)).otherwise(
            col("doc.text")
        ),
        "removed_words": size(array_distinct(flatten(spans))).cast("bigint"),
        "shares_passage": col("passages").isNotNull(),
        "passages": passages,
    }
    return apply_findings(docs, _repeated_passages(docs, repeats), columns)


@settled
def _repeated_passages(docs: DataFrame, repeats: PassageMatchConfig) -> DataFrame:
    """Return the duplicate `passages` per document, with an empty array for source-only ones."""
    texts = docs.select(document_id(), text_version(), sanitized_text()).dropna(
        subset="doc_id"
    )
    first_pass = _first_pass(texts, repeats)
    query_spans, source_spans = (
        first_pass.filter(col("part") == part).select(*SPAN_KEYS, "stretch")
        for part in ("sought", "held")
    )
    missed_matches = _find_missed_repeats(query_spans, source_spans, repeats)
    matches = missed_matches.union(
        first_pass.filter(col("part") == "verified").select(missed_matches.columns)
    )

    passage = struct("first_word", "end_word", "source_id")
    doc_and_source = array(
        struct(*DOCUMENT_KEYS, passage.alias("passage")),
        struct(
            col("source_id").alias("doc_id"),
            col("source_version").alias("version"),
            lit(None).alias("passage"),
        ),
    )
    passages = sort_array(collect_set("passage")).alias("passages")
    return matches.select(inline(doc_and_source)).groupBy(DOCUMENT_KEYS).agg(passages)


@settled
def _first_pass(texts: DataFrame, repeats: PassageMatchConfig) -> DataFrame:
    """Verify min-hash candidates and prepare the inputs of the exact search.

    The `part` column tags each row as a confirmed duplicate ("verified"), a span that still needs
    searching ("sought") or a deduplicated source span ("held").
    """
    spans = _stretches(texts, repeats)
    has_source = col("source_id").isNotNull()
    candidates = spans.filter(has_source).drop("proposed")
    shared_spans = spans.filter(~has_source)
    verified = materialize(_verified(candidates, texts, repeats), "passages")
    source_spans = shared_spans.groupBy("stretch").agg(
        F.min(struct(*SPAN_KEYS)).alias("earliest")
    )
    source_spans = source_spans.select(
        "earliest.*", "stretch", lit("held").alias("part")
    )
    query_spans = _select_unverified_spans(shared_spans, verified, repeats).withColumn(
        "part", lit("sought")
    )
    verified = verified.withColumn("part", lit("verified"))
    return verified.unionByName(
        query_spans.unionByName(source_spans), allowMissingColumns=True
    )


@settled
def _hits(texts: DataFrame, repeats: PassageMatchConfig) -> DataFrame:
    """Return the `hits` (shared min-hashes and their sources) of documents with enough of them."""

    def compute_min_hashes(chunk: pa.Array) -> RaggedArray:
        return distinct(keys_by_text(repeats.windows(chunk)[1], len(chunk)))

    estimated_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // WORD_BYTES
    estimated_windows = 2 * estimated_words * repeats.n_hashes // (repeats.width + 1)
    return (
        find_shared_keys(texts, compute_min_hashes, estimated_windows)
        .filter(octet_length("hits") >= HIT_BYTES * repeats.min_hashes)
        .groupBy(DOCUMENT_KEYS)
        .agg(collect_set("hits").alias("hits"))
    )


@settled
def _stretches(texts: DataFrame, repeats: PassageMatchConfig) -> DataFrame:
    """Build spans to verify against a `source_id`, plus all possibly shared spans (null source)."""

    def generate_spans(chunk: pa.RecordBatch) -> list[dict]:
        collisions, shared = find_collisions(chunk, repeats)
        return [
            find_candidate_spans(collisions, repeats),
            find_shared_spans(collisions, shared, repeats),
        ]

    schema = (
        "doc_id long, version int, source_id long, at long, "
        "stretch binary, windows binary, proposed binary"
    )
    return map_chunks(
        texts.join(hint_hash_join(_hits(texts, repeats)), DOCUMENT_KEYS),
        generate_spans,
        schema,
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, repeats: PassageMatchConfig
) -> DataFrame:
    schema = (
        "doc_id long, version int, source_id long, source_version int, "
        "first_start int, end_start int, first_word int, end_word int"
    )
    with_source_text = lookup_join(
        candidates, texts.toDF("source_id", "source_version", "text"), ["source_id"]
    )
    return map_chunks(
        with_source_text, lambda chunk: verify_candidates(chunk, repeats), schema
    )


def _select_unverified_spans(
    shared_spans: DataFrame, verified: DataFrame, repeats: PassageMatchConfig
) -> DataFrame:
    verified_ranges = collect_set(struct("first_start", "end_start")).alias("verified")
    shared_spans = shared_spans.select(*SPAN_KEYS, "stretch", "proposed")
    shared_spans = shared_spans.join(
        verified.groupBy(DOCUMENT_KEYS).agg(verified_ranges), DOCUMENT_KEYS, "left"
    )
    schema = "doc_id long, version int, at long, stretch binary"
    return map_chunks(
        shared_spans, lambda chunk: find_unverified_spans(chunk, repeats), schema
    )


def _find_missed_repeats(
    query_spans: DataFrame, source_spans: DataFrame, repeats: PassageMatchConfig
) -> DataFrame:
    """Find exact or near duplicates whose source is not where their min-hashes first occur."""
    matches = find_near_duplicate_passages(query_spans, source_spans, repeats)
    pair_keys = [*DOCUMENT_KEYS, "source_id", "source_version"]
    matches = matches.select(
        *pair_keys, explode(sequence("first", "last")).alias("start")
    )
    starts = matches.groupBy(pair_keys).agg(
        sort_array(collect_set("start")).alias("starts")
    )

    def find_run_boundaries(direction: int) -> Column:
        return array_except(
            "starts", transform("starts", lambda start: start - direction)
        )

    ends = transform(
        find_run_boundaries(1), lambda start: start + repeats.shingle_words
    )
    spans = arrays_zip(
        find_run_boundaries(-1).alias("first_word"), ends.alias("end_word")
    )
    return starts.select(*pair_keys, inline(spans))
