"""Pack examples into training sequences under multiple capacity constraints.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011):
among the pieces that still fit, pick the one whose demand vector best aligns with the sequence's
remaining capacity. Each task encodes and packs its own partition, so no shuffle is needed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from traitmill.llm.corpus import document_id, sanitized_text
from traitmill.llm.tokens import CHUNK_BYTES, Encoder, worker_encoder
from traitmill.llm.words import sizes_to_bounds, iter_chunks
from traitmill.operators.joins import estimated_bytes

# Number of pieces the heuristic considers at a time. Each pool ends with one partial sequence.
PIECES_PER_POOL = 4096
# Smaller partitions are coalesced because they have too few pieces to pack efficiently.
MIN_TASK_BYTES = 2 << 20

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, loss_tokens bigint, "
    "ids binary, loss_mask binary, sequence_id bigint, offset bigint, sequence_tokens bigint"
)


@dataclass(frozen=True)
class Limits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    loss_tokens: int
    ids: bytes
    loss_mask: bytes


def pack(
    examples: DataFrame,
    vocabulary: str,
    eos_id: int,
    limits: Limits = Limits(),
    loss_spans: str | None = None,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id` and pack into sequences, returning one row per piece.

    An example is split only if it exceeds a limit by itself. Each piece holds `length` of its
    example's `doc_tokens` tokens, beginning at `start`, and is placed at `offset` in sequence
    `sequence_id`, whose total length is `sequence_tokens`. `ids` holds little-endian 32-bit token
    ids, and `loss_mask` has one byte per token.

    `loss_spans` optionally names a column of sorted code point spans, as produced by
    `format_conversations`. Only those spans and the EOS token then contribute to the loss. If it
    is omitted or a row's value is null, all tokens contribute.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null id are packed
    normally. Ties go to the lower id, and packing is deterministic across task retries.
    """
    schema = StructType.fromDDL(PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    get_encoder = worker_encoder(examples.sparkSession, vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _encode_pieces(batches, get_encoder(), eos_id, limits)
        sequence_id = TaskContext.get().partitionId() << 32
        while pool := list(islice(pieces, PIECES_PER_POOL)):
            demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pool])
            rows = []
            for indices in bin_pack_by_dot_product(demands, np.array(astuple(limits))):
                offset = 0
                sequence_tokens = sum(pool[index].length for index in indices)
                for index in indices:
                    rows.append((*pool[index], sequence_id, offset, sequence_tokens))
                    offset += pool[index].length
                sequence_id += 1
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    spans = col(loss_spans) if loss_spans else lit(None)
    spans = spans.cast("array<struct<start: bigint, length: bigint>>").alias("spans")
    num_partitions = min(
        max(math.ceil(estimated_bytes(examples) / MIN_TASK_BYTES), 1), 2**31 - 1
    )
    rows = examples.select(document_id(), sanitized_text(), spans).coalesce(
        num_partitions
    )
    return rows.sortWithinPartitions(rows.columns).mapInArrow(pack_partition, schema)


def build_padded_sequences(
    pieces: DataFrame, sequence_length: int = Limits.tokens, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids` and `loss_mask`, plus `segment_lengths`."""

    def concat_and_pad(field: str, pad_bytes: bytes) -> Column:
        concatenated = aggregate(
            f"pieces.{field}", lit(b""), lambda acc, x: concat(acc, x)
        )
        return rpad(
            concatenated, sequence_length * len(pad_bytes), lit(pad_bytes)
        ).alias(field)

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "ids", "loss_mask"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat_and_pad("ids", pad_id.to_bytes(4, "little")),
            concat_and_pad("loss_mask", b"\0"),
            col("pieces.length").alias("segment_lengths"),
        )
    )


def bin_pack_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield the row indices of `demands` assigned to each bin. Each row must fit in an empty bin."""
    normalized = demands / capacity
    # Weight each dimension by its mean demand so the scarcest resource dominates.
    weighted = normalized * normalized.mean(axis=0) / capacity
    demands_by_dim = np.ascontiguousarray(demands.T)
    unassigned = np.ones(len(demands), bool)
    # All empty bins rank the pieces identically, so sort only once.
    for best in np.argsort(-(weighted @ capacity), kind="stable").tolist():
        remaining, indices = capacity, []
        while unassigned[best]:
            indices.append(best)
            remaining, unassigned[best] = remaining - demands[best], False
            candidates = np.flatnonzero(
                (demands_by_dim <= remaining[:, None]).all(axis=0) & unassigned
            )
            if len(candidates):
                best = int(
                    candidates[(weighted.take(candidates, axis=0) @ remaining).argmax()]
                )
        if indices:
            yield indices


def _encode_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int, limits: Limits
) -> Iterator[Piece]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        # Non-loss and loss parts alternate. Encode them separately so no token crosses a boundary.
        parts_by_doc = list(
            map(_split_at_spans, chunk["text"].to_pylist(), chunk["spans"].to_pylist())
        )
        encoded = encoder.encode(
            pa.array([text for parts in parts_by_doc for text in parts], pa.string())
        )
        is_loss_part = [i % 2 == 1 for parts in parts_by_doc for i in range(len(parts))]
        bounds = encoded.bounds[sizes_to_bounds(list(map(len, parts_by_doc)))]
        ids = np.insert(encoded.values, bounds[1:], eos_id).astype("<u4", copy=False)
        mask = np.insert(np.repeat(is_loss_part, encoded.sizes), bounds[1:], True)
        spans = pairwise((bounds + np.arange(len(bounds))).tolist())
        for doc_id, (start, end) in zip(
            chunk["doc_id"].to_pylist(), spans, strict=True
        ):
            yield from _split_example(doc_id, ids[start:end], mask[start:end], limits)


def _split_at_spans(text: str, spans: list[dict] | None) -> list[str]:
    if spans is None:
        return ["", text]
    boundaries = [0]
    for span in spans:
        if span and None not in span.values():
            boundaries.append(max(boundaries[-1], span["start"]))
            boundaries.append(max(boundaries[-1], span["start"] + span["length"]))
    return [text[start:end] for start, end in pairwise([*boundaries, None])]


def _split_example(
    doc_id: int | None, ids: np.ndarray, mask: np.ndarray, limits: Limits
) -> Iterator[Piece]:
    start = 0
    while start < len(ids):
        piece_mask = mask[start : start + limits.tokens]
        loss_tokens = int(np.count_nonzero(piece_mask))
        if loss_tokens > limits.loss_tokens:
            piece_mask = piece_mask[: np.flatnonzero(piece_mask)[limits.loss_tokens]]
            loss_tokens = limits.loss_tokens
        id_bytes = ids[start : start + len(piece_mask)].tobytes()
        yield Piece(
            doc_id,
            start,
            len(piece_mask),
            len(ids),
            loss_tokens,
            id_bytes,
            piece_mask.tobytes(),
        )
        start += len(piece_mask)
