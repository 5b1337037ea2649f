"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of corpus
tables. Every stage except the last preserves the columns of its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from traitmill.llm.corpus import read_corpus, read_documents
from traitmill.llm.decontamination import decontaminate
from traitmill.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER
from traitmill.llm.line_dedup import dedup_lines
from traitmill.llm.near_duplicates import drop_near_duplicates
from traitmill.llm.packing import pack
from traitmill.llm.quality import WORD_PATTERN, drop_low_quality
from traitmill.llm.tokens import load_vocabulary
from traitmill.sources.scratch import materialize, settled


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass every quality rule. Rows with null or empty text are dropped."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all words.

    `n_chars` is recomputed for shortened texts. Other rows, including null texts, are unchanged.
    """
    doc_without_text = struct("*").withField("text", lit(""))
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", doc_without_text.alias("doc"))
    )
    has_removed_lines = col("removed_lines") > 0
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(has_removed_lines, length("text")).otherwise(col("doc.n_chars"))
        doc = doc.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(
        ~has_removed_lines | col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.select(doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in 2048-token sequences."""
    chunks_df = pack(docs, load_vocabulary(PACKING_TOKENIZER), PACKING_END_ID)
    return chunks_df.drop("loss_mask", "loss_tokens").withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


@settled
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
