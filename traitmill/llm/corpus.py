"""Corpus table readers, and helpers to compute per-document results and join them back."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from traitmill.llm.words import iter_chunks
from traitmill.operators.joins import estimated_bytes
from traitmill.sources.scratch import materialize
from traitmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it fits in one scan task."""
    docs = read_corpus(spark, data_dir, "documents")
    if estimated_bytes(docs) > spark._jconf.filesMaxPartitionBytes():
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_version() -> Column:
    """Hash `text` to distinguish different texts that share a `doc_id`."""
    return F.hash("text").alias("version")


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping | list[Mapping]],
    schema: str,
) -> DataFrame:
    """Apply `func` to size-bounded Arrow chunks and return a DataFrame with the given `schema`.

    `func` returns one or more mappings from column name to values. If a mapping includes `row`,
    the input row index of each result, its missing columns are copied from those input rows, or
    filled with null if the input has no such column.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    passthrough = [name for name in spark_schema.names if name in df.columns]

    def build_batch(columns: Mapping, chunk: pa.RecordBatch) -> pa.RecordBatch:
        if "row" in columns:
            nulls = {
                field.name: pa.nulls(len(columns["row"]), field.type)
                for field in arrow_schema
            }
            columns = (
                nulls
                | {name: chunk[name].take(columns["row"]) for name in passthrough}
                | columns
            )
        return pa.record_batch(
            [columns[name] for name in arrow_schema.names], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            result = func(chunk)
            for columns in result if isinstance(result, list) else [result]:
                yield build_batch(columns, chunk)

    return df.mapInArrow(process_partition, spark_schema)


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame as the build side of a shuffle hash join to avoid sorting texts."""
    return df.hint("shuffle_hash")


def join_summary(
    df: DataFrame, summary: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate with one row per join key.

    The aggregate is materialized first because Spark only splits a skewed partition across tasks
    when both sides of the join read directly from a shuffle.
    """
    return df.join(materialize(summary, "summary"), join_key, how)


def apply_findings(
    docs: DataFrame, findings: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Left-join `findings` to `docs` and add or replace `columns` on every document.

    `findings` must have at most one row per `doc_id` and `version`. Expressions can reference its
    columns (null for unmatched documents) and the original document as the `doc` struct.
    """
    keyed = docs.select(struct("*").alias("doc"), document_id(), text_version())
    doc = col("doc")
    for name, value in columns.items():
        doc = doc.withField(name, value)
    joined = keyed.join(hint_hash_join(findings), ["doc_id", "version"], "left")
    return joined.select(doc.alias("doc")).select("doc.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, using a left anti join."""
    excluded_ids = excluded.select(col("doc_id").alias("unwanted"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted"], "left_anti"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]
