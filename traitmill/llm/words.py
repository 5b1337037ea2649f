"""Vectorised tokenisation and hashing of text batches, using flat arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, which bounds the number of short rows in a chunk.
ROW_BYTES = 128

_STRING_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "_" else 32
    for byte in range(256)
)


class RaggedArray(NamedTuple):
    """One variable-length row per text. Row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray | pa.Array
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def runs(self) -> list:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` of string data. Rows are never split."""
    for batch in filter(len, batches):
        string_columns = [
            column for column in batch.columns if column.type in _STRING_TYPES
        ]
        row_sizes = sum(
            pc.binary_length(column).to_numpy() for column in string_columns
        )
        chunk_ids = np.cumsum(row_sizes + ROW_BYTES) // chunk_bytes
        split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def raw_bytes(strings: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return RaggedArray(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row of numbers into one binary value."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def unpack_binary(binaries: pa.Array, dtype: type) -> RaggedArray:
    data, bounds = raw_bytes(binaries)
    return RaggedArray(data.view(dtype), bounds // np.dtype(dtype).itemsize)


def to_string_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace everything except letters, digits and underscores with spaces."""
    data, bounds = raw_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return to_string_array(data.tobytes().translate(_PUNCTUATION_TO_SPACE), bounds)


def split_words(texts: pa.Array) -> RaggedArray:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return RaggedArray(
        tokens.values.filter(non_empty),
        sizes_to_bounds(non_empty)[tokens.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rehash(values: np.ndarray, seed: int) -> np.ndarray:
    """Rehash hash values, using an independent hash function for each `seed`."""
    return mix64(values + np.uint64((seed + 1) * _HASH_BASE % 2**64))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, reading eight bytes at a time."""
    data, bounds = raw_bytes(strings)
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = ends - starts
        return mix64(
            mix64(blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    starts, ends = bounds[:-1], bounds[1:]
    hashes = hash_blocks(starts, ends)
    long_indices = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[long_indices] - starts[long_indices] - 1) // 8
    parents = np.repeat(long_indices, extra_blocks)
    np.add.at(
        hashes,
        parents,
        hash_blocks(
            starts[parents] + 8 * concat_ranges(1, extra_blocks), ends[parents]
        ),
    )
    return hashes


def window_hashes(
    hashes: RaggedArray, width: int, keep_short: bool = False
) -> RaggedArray:
    """Compute rolling hashes of `width` values. If `keep_short`, a shorter row is one window."""
    sizes = hashes.sizes
    counts = np.maximum(sizes - width + 1, (sizes > 0) * keep_short)
    starts = concat_ranges(hashes.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(sizes, width), counts)

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes.values), base, np.uint64))

    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes.values * powers(_HASH_BASE)))
    windows = (prefix_sums[ends] - prefix_sums[starts]) * powers(
        pow(_HASH_BASE, -1, 2**64)
    )[starts]
    return RaggedArray(mix64(windows), sizes_to_bounds(counts))


def shingles(texts: pa.Array, width: int, keep_short: bool = False) -> RaggedArray:
    """Return each text's word shingle hashes in order, after lowercasing ASCII letters."""
    words, bounds = split_words(pc.ascii_lower(texts))
    return window_hashes(RaggedArray(string_hashes(words), bounds), width, keep_short)


def distinct(hashes: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values in each row."""
    ordered = RaggedArray(hashes.values.copy(), hashes.bounds)
    for row in ordered.runs():
        row.sort()
    is_new = np.ones(len(ordered.values) + 1, bool)
    is_new[1:-1] = ordered.values[1:] != ordered.values[:-1]
    is_new[ordered.bounds] = True
    return RaggedArray(
        ordered.values[is_new[:-1]], sizes_to_bounds(is_new)[ordered.bounds]
    )


def find_first_indices(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each hash's first occurrence in `value_set`, or -1 if absent."""
    return pc.index_in(hashes, pa.array(value_set)).fill_null(-1).to_numpy()


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
