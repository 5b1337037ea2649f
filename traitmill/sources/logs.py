"""Incremental, exactly-once ingestion of an append-only log into a table store."""

import re
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_micros

from traitmill.session import run_concurrently
from traitmill.sources.schemas import get_schema_ddl, get_id_column
from traitmill.sources.scratch import materialize
from traitmill.sources.store import Store
from traitmill.sources.tables import create_small_dataframe, table_path

MERGED_IDS_TABLE = "merged_ids"
FILE_SCHEMA = "modified bigint, path string, length bigint"

# A larger backlog is split across multiple batches.
FILES_PER_BATCH = 10_000


def read_incremental_batches(
    store: Store, data_dir: str, table: str
) -> Iterator[DataFrame]:
    """Yield batches of rows from source files that are new or modified since the last ingestion.

    Already processed files are listed but not opened. When the caller requests the next batch,
    the previous batch's files are marked as processed and committed with the caller's pending
    writes. A new store always gets one batch, even if there are no files.
    """
    spark = store.spark
    processed_files_table = f"{table}_files"
    source_files = spark.read.load(
        table_path(data_dir, table), "binaryFile", recursiveFileLookup=True
    )
    source_files = source_files.select(
        unix_micros("modificationTime").alias("modified"), "path", "length"
    )
    while True:
        is_resuming = store.has(processed_files_table)
        pending_files = (
            source_files.join(
                store.read(processed_files_table), source_files.columns, "left_anti"
            )
            if is_resuming
            else source_files
        )
        batch_files = pending_files.orderBy("modified", "path").take(FILES_PER_BATCH)
        if batch_files or not is_resuming:
            escaped_paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in batch_files
            ]
            yield spark.read.schema(get_schema_ddl(table)).parquet(*escaped_paths)
            store.append(
                processed_files_table,
                create_small_dataframe(spark, batch_files, FILE_SCHEMA).coalesce(1),
            )
            store.commit()
        if len(batch_files) < FILES_PER_BATCH:
            return


def merge_log(
    store: Store,
    data_dir: str,
    table: str,
    merge_batch: Callable[[Store, DataFrame], None],
    num_batches: int,
) -> None:
    """Pass unprocessed records to `merge_batch`, in batches of ascending ID ranges.

    Each batch is committed together with its IDs, so an interrupted run resumes after the last
    committed batch, redelivered records are skipped, and late records are still merged.
    Duplicates that arrive together are placed in the same batch.
    """
    id_col = get_id_column(table)
    for records in read_incremental_batches(store, data_dir, table):
        if store.has(MERGED_IDS_TABLE):
            records = materialize(
                store.unseen(MERGED_IDS_TABLE, records, id_col), "unseen-records"
            )
            if records.isEmpty():
                continue
        for batch in _split_into_batches(records, col(id_col), num_batches):
            run_concurrently(
                store.spark,
                partial(merge_batch, store, batch),
                partial(
                    store.append, MERGED_IDS_TABLE, batch.select(id_col).distinct()
                ),
            )
            store.commit()


def _split_into_batches(
    df: DataFrame, range_col: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Split `df` into similarly sized ranges of `range_col` that can be scanned separately."""
    if num_batches > 1:
        quantiles = [i / num_batches for i in range(1, num_batches)]
        for upper_bound in (
            df.agg(percentile_approx(range_col, quantiles, 100 * num_batches)).first()[
                0
            ]
            or []
        ):
            yield df.filter(range_col <= upper_bound)
            df = df.filter(range_col > upper_bound)
    yield df
