"""Helpers to read a source table as a stream and write a stream to a store."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from traitmill.sources import files
from traitmill.sources.schemas import get_schema_ddl
from traitmill.sources.scratch import releasing
from traitmill.sources.store import Store
from traitmill.sources.tables import read_table, table_path

# A backlog that hits this limit takes more batches than requested.
MAX_FILES_PER_BATCH = 4000

# Small row groups let many tasks read a single-file batch in parallel.
REPLAY_ROW_GROUP_BYTES = 4 * 2**20


def read_feed(
    store: Store, data_dir: str, table: str, batches: int, only: Column | str = "true"
) -> DataFrame:
    """Stream the rows matching `only`, splitting the backlog into about `batches` micro-batches.

    A directory is read in place, as files land in it. A single-file table is first split into
    one file per batch, saved in the store's directory so that a restart can reuse them.
    """
    spark = store.spark
    feed_path = table_path(data_dir, table)
    if version := files.file_version(spark, feed_path):
        source_df = read_table(spark, data_dir, table).filter(only)
        writer = source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / batches)
        )
        writer = writer.option("parquet.block.size", REPLAY_ROW_GROUP_BYTES)
        feed_path = f"{store.folder}/replay/{table}"
        files.write_parquet_if_absent(spark, writer, f"{feed_path}/{version}")

    backlog = spark.read.schema(get_schema_ddl(table)).parquet(
        feed_path, recursiveFileLookup=True
    )
    # The file names stay in the JVM, where the stream has to list them anyway.
    files_per_batch = min(
        max(len(backlog._jdf.inputFiles()) // batches, 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(feed_path, recursiveFileLookup=True).filter(only)


def process_available_batches(
    store: Store, stream: DataFrame, process_batch: Callable[[Store, DataFrame], None]
) -> None:
    """Pass each available micro-batch to `process_batch` and commit its writes, then stop.

    The stream is checkpointed in the store's directory, so the next run resumes from here.
    After a failure Spark replays the unfinished batch, even if its store commit succeeded, so
    `process_batch` must be idempotent.
    """

    @releasing()
    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        process_batch(store, batch)
        store.commit()

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.commits:
        commit_batch(store.spark.createDataFrame([], stream.schema), 0)
