"""Jobs that run each operator on a directory of corpus tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    bit_count,
    col,
    crc32,
    lit,
    sort_array,
    when,
)

from traitmill.llm.chat import format_conversations, with_text_parts
from traitmill.llm.corpus import read_corpus, read_documents
from traitmill.llm.decontamination import find_contamination
from traitmill.llm.licenses import built_in_licenses, scan_licenses
from traitmill.llm.line_dedup import dedup_lines
from traitmill.llm.near_duplicates import Similarity, near_duplicate_groups
from traitmill.llm.packing import Limits, pack
from traitmill.llm.passages import dedup_passages
from traitmill.llm.quality import BASE_RULES, evaluate_quality
from traitmill.llm.token_files import ids_crc32, read_token_files, write_token_files
from traitmill.llm.tokens import load_vocabulary
from traitmill.llm.toxicity import score_toxicity, train_toxicity
from traitmill.sources.store import open_store

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers and names."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations for training, with a loss mask over the assistant's turns."""
    return format_conversations(
        with_text_parts(read_corpus(spark, data_dir, "conversations"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and list the rules it fails."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    tokens: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the documents into sequences and return each segment with a checksum of its token ids.

    A sequence needs `padding` unless it is full or its length is a power of two.
    """
    vocabulary = load_vocabulary(PACKING_TOKENIZER, tokenizer_dir)
    limits = Limits(tokens=tokens, loss_tokens=tokens)
    segments = pack(
        read_corpus(spark, data_dir, "documents"), vocabulary, PACKING_END_ID, limits
    )
    sequence_length = col("sequence_tokens")
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        when(bit_count(sequence_length) == 1, 0)
        .otherwise(tokens - sequence_length)
        .alias("padding"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licenses whose text or notice appears in each document."""
    matches = scan_licenses(read_documents(spark, data_dir), built_in_licenses(spark))
    return matches.withColumn("licenses", array_join("licenses", ","))


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= threshold).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group documents with at least 80% shingle overlap and keep the first in each group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), Similarity(shingle_words)
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ORC files, then read them back and return a summary per document."""
    store = open_store(spark, out_dir)
    vocabulary = load_vocabulary(FILE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus(spark, data_dir, "documents"), store, vocabulary, FILE_END_ID
    )
    checksum = ids_crc32(col("ids")).alias("ids_crc32")
    return read_token_files(store).select("doc_id", "start", "n_tokens", checksum)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, removing any within two edits of an earlier line."""
    deduplicated = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduplicated.select("doc_id", "removed_lines", "similar_lines", "text")


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = dedup_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "shares_passage",
        "removed_words",
        sort_array(array_distinct("passages.source_id")).alias("source_ids"),
        "text",
    )


JOBS = {
    job.__name__: job
    for job in (
        document_quality,
        document_licenses,
        document_toxicity,
        texts_without_repeated_lines,
        texts_without_repeated_passages,
        near_duplicate_documents,
        benchmark_contamination,
        formatted_conversations,
        packed_documents,
        token_file_export,
    )
}
