"""Aggregate and join document hashes, shuffling them as packed arrays instead of individual rows.

A document has hundreds of hashes, most of which match nothing. Each task batches rows into pools,
deduplicates each pool's hashes and partitions them by hash. Each partition is processed across all
pools, and the results are joined back to the pools. With this map-side aggregation, even a hash
that occurs in every document is shuffled only once per pool.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from traitmill.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    iter_chunks,
    pack_binary,
    find_first_indices,
    unpack_binary,
)
from traitmill.session import get_shuffle_partitions
from traitmill.sources.scratch import materialize

# Approximate number of hashes per pool and per partition.
KEYS_PER_BATCH = 1 << 19

HIT_BYTES = 16

# Supported per-key aggregates, as name -> (reduce function, dtype).
KEY_AGGREGATES = {
    "since": (np.minimum, np.int64),
    "latest": (np.maximum, np.int64),
    "holders": (np.add, np.int32),
    "smallest": (np.minimum, np.int32),
}

LOOKUP_RESULT_SCHEMA = "pool long, part int, found binary, hits binary"

KeyExtractor = Callable[[pa.RecordBatch], tuple[RaggedArray, dict]]


def estimate_num_partitions(df: DataFrame, expected_keys: int) -> int:
    return max(get_shuffle_partitions(df.sparkSession), expected_keys // KEYS_PER_BATCH)


def find_shared_keys(
    texts: DataFrame, hash_texts: Callable[[pa.Array], RaggedArray], expected_keys: int
) -> DataFrame:
    """Find hashes shared between rows of `texts`, returning `doc_id`, `version` and `hits` per row.

    `hash_texts` returns the distinct 64-bit hashes of each text. Each hit is a packed pair of
    64-bit integers: a hash that also occurs in another row, and the lowest `doc_id` containing it.
    """

    def extract_keys(chunk: pa.RecordBatch) -> tuple[RaggedArray, dict]:
        keys = hash_texts(chunk["text"])
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), keys.sizes)
        return keys, {"since": doc_ids, "holders": np.ones(len(doc_ids), np.int32)}

    def find_partition_hits(partition: pa.Table) -> pa.Table:
        keys, key_indices, aggregates = merge_partial_aggregates(partition)
        is_shared = (aggregates["holders"] > 1)[key_indices]
        return _build_lookup_results(
            partition,
            is_shared,
            [keys[key_indices[is_shared]], aggregates["since"][key_indices[is_shared]]],
        )

    id_columns = ["doc_id", "version"]
    num_partitions = estimate_num_partitions(texts, expected_keys)
    pools = materialize(
        preaggregate_keys(
            texts, extract_keys, ["since", "holders"], num_partitions, id_columns
        ),
        "pools",
    )
    results = group_by_partition(pools, num_partitions).applyInArrow(
        find_partition_hits, LOOKUP_RESULT_SCHEMA
    )
    return _gather_row_hits(pools, id_columns, results, width=2, with_places=False)


def lookup_keys(
    df: DataFrame,
    id_columns: Sequence[str],
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Look up each row's keys in `lookup_df`, returning the row's `id_columns` and `hits`.

    `lookup_df` has `part` and `key` followed by integer value columns. Each hit is packed as 64-bit
    integers: the key's position among the row's keys, followed by the looked-up values.
    """
    value_columns = lookup_df.columns[2:]

    def find_partition_hits(partition: pa.Table, lookup_table: pa.Table) -> pa.Table:
        indices = find_first_indices(
            _unpack_column(partition, "keys", np.int64).values,
            lookup_table["key"].to_numpy(),
        )
        is_hit = indices >= 0
        return _build_lookup_results(
            partition,
            is_hit,
            [lookup_table[name].to_numpy()[indices[is_hit]] for name in value_columns],
        )

    pools = materialize(
        preaggregate_keys(df, extract_keys, [], num_partitions, id_columns), "pools"
    )
    cogrouped = group_by_partition(pools, num_partitions).cogroup(
        lookup_df.repartitionById(num_partitions, "part").groupBy("part")
    )
    results = cogrouped.applyInArrow(find_partition_hits, LOOKUP_RESULT_SCHEMA)
    return _gather_row_hits(
        pools, id_columns, results, width=len(value_columns), with_places=True
    )


def preaggregate_keys(
    df: DataFrame,
    extract_keys: KeyExtractor,
    agg_names: Sequence[str],
    num_partitions: int,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the distinct extracted `keys` and their partial aggregates per `pool` and `part`.

    If `id_columns` is given, also emit one row per input row, whose `slots` are the indices of its
    keys within its pool. Materialize the result in that case, because a recomputed task could form
    different pools.
    """
    packed_ddl = ", ".join(f"{name} binary" for name in ("keys", "slots", *agg_names))
    schema = StructType.fromDDL(f"pool long, part int, {packed_ddl}").fields
    schema = StructType(
        [*schema, *[df.schema.toNullable()[name] for name in id_columns]]
    )
    arrow_schema = to_arrow_schema(schema)

    def preaggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_pool_id = TaskContext.get().partitionId() << 32
        for pool_id, pool in enumerate(
            _iter_pools(batches, extract_keys, id_columns), first_pool_id
        ):
            for batch_data in _partition_pool(pool, id_columns, num_partitions):
                num_rows = len(next(iter(batch_data.values())))
                batch_data["pool"] = np.full(num_rows, pool_id)
                columns = [
                    batch_data.get(field.name, pa.nulls(num_rows, field.type))
                    for field in arrow_schema
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(preaggregate_batches, schema)


def group_by_partition(pools: DataFrame, num_partitions: int) -> GroupedData:
    agg_names = [name for name in pools.columns if name in KEY_AGGREGATES]
    partials = pools.dropna(subset="part").select("pool", "part", "keys", *agg_names)
    return partials.repartitionById(num_partitions, "part").groupBy("part")


def merge_partial_aggregates(
    partition: pa.Table,
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return a partition's distinct keys, each input key's index in them, and merged aggregates."""
    agg_names = [name for name in partition.column_names if name in KEY_AGGREGATES]
    partials = {
        name: _unpack_column(partition, name, KEY_AGGREGATES[name][1]).values
        for name in agg_names
    }
    return _aggregate_by_key(
        _unpack_column(partition, "keys", np.int64).values, partials
    )


def _iter_pools(
    batches: Iterator[pa.RecordBatch],
    extract_keys: KeyExtractor,
    id_columns: Sequence[str],
) -> Iterator:
    pool, size = [], 0
    for chunk in iter_chunks(batches):
        keys, agg_inputs = extract_keys(chunk)
        row_ids = {name: chunk[name].to_numpy().copy() for name in id_columns}
        pool.append({"keys": keys.values, "sizes": keys.sizes, **agg_inputs, **row_ids})
        if (size := size + len(chunk) + len(keys.values)) >= KEYS_PER_BATCH:
            yield pool
            pool, size = [], 0
    if pool:
        yield pool


def _partition_pool(
    pool: list[dict], id_columns: Sequence[str], num_partitions: int
) -> Iterator[dict]:
    combined = {
        name: np.concatenate([chunk[name] for chunk in pool]) for name in pool[0]
    }
    aggregates = {
        name: values for name, values in combined.items() if name in KEY_AGGREGATES
    }
    # Min-hashes are skewed toward small values, so partition on their low-order bytes.
    swapped_keys, key_indices, aggregates = _aggregate_by_key(
        combined["keys"].view(np.uint64).byteswap(), aggregates
    )
    partition_ids = ((swapped_keys >> 32) * num_partitions >> 32).astype(np.int32)
    partition_starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    arrays = {
        name: values.astype(KEY_AGGREGATES[name][1])
        for name, values in aggregates.items()
    }
    arrays["keys"], bounds = swapped_keys.byteswap(), np.append(
        partition_starts, len(swapped_keys)
    )
    yield {"part": partition_ids[partition_starts]} | {
        name: pack_binary(values, bounds) for name, values in arrays.items()
    }
    if id_columns:
        key_indices = pack_binary(key_indices, sizes_to_bounds(combined["sizes"]))
        yield {name: combined[name] for name in id_columns} | {"slots": key_indices}


def _aggregate_by_key(
    keys: np.ndarray, agg_inputs: dict
) -> tuple[np.ndarray, np.ndarray, dict]:
    order = np.argsort(keys)
    keys, is_group_start, key_indices = (
        keys[order],
        np.ones(len(keys), bool),
        np.empty(len(keys), np.int32),
    )
    is_group_start[1:] = keys[1:] != keys[:-1]
    key_indices[order], group_starts = np.cumsum(is_group_start) - 1, np.flatnonzero(
        is_group_start
    )
    aggregates = {
        name: KEY_AGGREGATES[name][0].reduceat(values[order], group_starts)
        for name, values in agg_inputs.items()
    }
    return keys[group_starts], key_indices, aggregates


def _build_lookup_results(
    partition: pa.Table, is_hit: np.ndarray, hit_values: list[np.ndarray]
) -> pa.Table:
    """Pack each pool's `found` mask over its keys in this partition, and the values of the hits."""
    bounds = _unpack_column(partition, "keys", np.int64).bounds
    hits = _pack_rows(np.column_stack(hit_values), sizes_to_bounds(is_hit)[bounds])
    packed_mask = pack_binary(is_hit, bounds).cast(pa.binary())
    return (
        partition.select(["pool", "part"])
        .append_column("found", packed_mask)
        .append_column("hits", hits)
    )


def _gather_row_hits(
    pools: DataFrame,
    id_columns: Sequence[str],
    results: DataFrame,
    width: int,
    with_places: bool,
) -> DataFrame:
    def gather_pool_hits(pool_rows: pa.Table, pool_results: pa.Table) -> pa.Table:
        pool_results = pool_results.sort_by("part")
        is_hit = _unpack_column(pool_results, "found", np.bool_).values
        key_indices, bounds = _unpack_column(pool_rows, "slots", np.int32)
        hit_positions = np.flatnonzero(is_hit[key_indices])
        hit_bounds = np.searchsorted(hit_positions, bounds)
        hits = _unpack_column(pool_results, "hits", np.int64).values.reshape(-1, width)
        hits = hits[sizes_to_bounds(is_hit)[key_indices[hit_positions]]]
        if with_places:
            hits = np.column_stack(
                [hit_positions - np.repeat(bounds[:-1], np.diff(hit_bounds)), hits]
            )
        return pool_rows.select(id_columns).append_column(
            "hits", _pack_rows(hits, hit_bounds)
        )

    rows_df = pools.where(isnull("part")).select("pool", *id_columns, "slots")
    schema = rows_df.select(*id_columns, col("slots").alias("hits")).schema
    return (
        rows_df.groupBy("pool")
        .cogroup(results.groupBy("pool"))
        .applyInArrow(gather_pool_hits, schema)
    )


def _unpack_column(table: pa.Table, name: str, dtype: type) -> RaggedArray:
    return unpack_binary(table[name].combine_chunks(), dtype)


def _pack_rows(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    flat_values = rows.astype(np.int64, copy=False).reshape(-1)
    return pack_binary(flat_values, rows.shape[1] * bounds).cast(pa.binary())
