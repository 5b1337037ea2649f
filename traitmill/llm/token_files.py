"""Read and write token ids as ORC files sorted by document.

ORC stores the ids with integer run-length encoding, in stripes that tasks can read in parallel.
Row indexes and Bloom filters on `doc_id` let readers skip row groups that don't match a filter.
The files are published through a `Store`, along with a small shard metadata table.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, spark_partition_id

from traitmill.llm.corpus import document_id, sanitized_text, text_version
from traitmill.llm.tokens import CHUNK_BYTES, worker_encoder
from traitmill.llm.words import RaggedArray, to_list_array, sizes_to_bounds, iter_chunks
from traitmill.operators.joins import lookup_join
from traitmill.session import get_shuffle_partitions
from traitmill.sources.store import Store

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000
ROWS = "doc_id bigint, shard bigint, start_in_shard bigint, n_tokens bigint, ids array<int>"


def write_token_files(
    docs: DataFrame,
    store: Store,
    vocabulary: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each full text, append `end_id` and publish the ids in ascending `doc_id` order.

    Each shard is one file covering a `doc_id` range. Null or empty text yields only `end_id`. All
    rows are written, including duplicates, and null document ids sort first. Rows with the same
    `doc_id` are ordered by text hash and can span several shards if there are many of them.
    """
    get_encoder = worker_encoder(docs.sparkSession, vocabulary)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            encoded = get_encoder().encode(chunk["text"])
            token_ids = np.insert(encoded.values, encoded.bounds[1:], end_id).view(
                np.int32
            )
            bounds = sizes_to_bounds(encoded.sizes + 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), TaskContext.get().partitionId()),
                    "start_in_shard": tokens_written + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_list_array(token_ids, bounds),
                }
            )
            tokens_written += len(token_ids)

    # Duplicate rows differ only in their input partition, so use it as a tiebreaker.
    sort_keys = ["doc_id", "version", "origin"]
    tokens_df = (
        docs.select(
            document_id(), text_version(), spark_partition_id().alias("origin"), "text"
        )
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
        .select("doc_id", sanitized_text())
        .mapInArrow(encode_shard, ROWS)
    )
    options = {
        "compression": "zstd",
        # This format version uses RLEv2, which supports bit packing.
        "orc.write.format": "0.12",
        "orc.stripe.size": str(stripe_bytes),
        "orc.rows.between.memory.checks": str(ROWS_PER_INDEX_ENTRY),
        "orc.row.index.stride": str(ROWS_PER_INDEX_ENTRY),
        "orc.bloom.filter.columns": "doc_id",
    }
    store.replace("tokens", tokens_df, file_format="orc", **options)
    store.replace("shards", _summarize_shards(store.read("tokens")))
    store.commit(end_id=end_id)


def read_token_files(store: Store) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes.
    """
    shards = store.read("shards").select("shard", "shard_start")
    global_offset = col("shard_start") + col("start_in_shard")
    tokens_df = lookup_join(store.read("tokens"), shards, ["shard"])
    return tokens_df.select("doc_id", global_offset.alias("start"), "n_tokens", "ids")


def ids_crc32(token_ids: Column) -> Column:
    """Compute the CRC-32 of an array of token ids encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        ids_per_row = RaggedArray(
            values, sizes_to_bounds(id_lists.value_lengths().to_numpy())
        ).runs()
        return pa.array(map(zlib.crc32, ids_per_row), pa.int64())

    return arrow_udf(compute_checksums, "bigint")(token_ids)


def _summarize_shards(tokens_df: DataFrame) -> DataFrame:
    """Compute per-shard statistics and start offsets without reading the `ids` column.

    There is only one row per file, so the unpartitioned window fits in a single task.
    """
    shards = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("shard_start", running_total - col("n_tokens"))
