"""Compact windows (Peng, Wang and Deng, 2023): group a text's subsequences by min-hash.

The Cartesian tree of a text's token hashes has the minimum hash at its root, with subtrees built
from the tokens to its left and right. A node at `centre` spanning tokens `left` to `right` is a
compact window: a subsequence in that span has the node's hash as its min-hash if and only if it
includes the centre. Only nodes spanning at least `width` tokens are needed. There are about two
per `width` tokens of text, and they form the top of the tree.
"""

from typing import NamedTuple

import numpy as np

from traitmill.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    rehash,
    sliding_minima,
)


class CompactWindows(NamedTuple):
    """Compact windows, stored as offsets into the flattened tokens of a chunk of texts."""

    key: np.ndarray
    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open range of start offsets for `width`-token subsequences."""
        min_start = np.maximum(self.left, self.centre - width + 1)
        return min_start, np.minimum(self.centre, self.right - width + 1) + 1


def compact_windows(tokens: RaggedArray, width: int, n_hashes: int) -> CompactWindows:
    """Compute windows of at least `width` tokens for `n_hashes` hash functions, ordered by text."""
    starts = concat_ranges(tokens.bounds[:-1], np.maximum(tokens.sizes - width + 1, 0))
    windows_per_seed = []
    for seed in range(n_hashes):
        hashes = rehash(tokens.values, seed)
        text_idx, left, centre, right = find_wide_nodes(
            RaggedArray(hashes >> 32, tokens.bounds), width, starts
        )
        windows_per_seed.append(
            (hashes[centre].view(np.int64), text_idx, left, centre, right)
        )
    windows = CompactWindows(*map(np.concatenate, zip(*windows_per_seed, strict=True)))
    sort_order = np.argsort(windows.text, kind="stable")
    return CompactWindows(*(column[sort_order] for column in windows))


def keys_by_text(windows: CompactWindows, n_texts: int) -> RaggedArray:
    return RaggedArray(
        windows.key, sizes_to_bounds(np.bincount(windows.text, minlength=n_texts))
    )


def find_wide_nodes(
    hashes: RaggedArray, width: int, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return text index, left, centre and right of Cartesian tree nodes spanning >= `width` tokens.

    Hashes must be 32-bit; on ties, the leftmost is the ancestor. `starts` holds the start offsets
    of all `width`-token sliding windows that lie within a single text. A node qualifies if and only
    if it is the minimum of one of these windows, so narrower nodes (nearly all) are never built.
    """
    packed = hashes.values << 32 | np.arange(len(hashes.values), dtype=np.uint64)
    packed = sliding_minima(packed, width)[starts]
    ranks = np.append(packed[:1], packed[1:][packed[1:] != packed[:-1]])

    centre = (ranks & 0xFFFFFFFF).view(np.int64)
    text_idx = hashes.owners_at(centre)
    padded = np.concatenate([[-1], centre, [len(hashes.values)]])
    left = np.maximum(
        padded[_nearest_ancestors(ranks, -1)] + 1, hashes.bounds[text_idx]
    )
    right = (
        np.minimum(padded[_nearest_ancestors(ranks, 1)], hashes.bounds[text_idx + 1])
        - 1
    )
    return text_idx, left, centre, right


def _nearest_ancestors(ranks: np.ndarray, direction: int) -> np.ndarray:
    """Find the nearest smaller rank to the left (-1) or right (1) using binary lifting.

    Returned indices refer to the sentinel-padded array, where index 0 is the left sentinel.
    """
    padded = np.pad(ranks[::direction], 1)
    sparse_table, step = {1: padded}, 1
    while 2 * step < len(padded):
        mins = sparse_table[step]
        sparse_table[2 * step] = np.concatenate(
            [np.minimum(mins[:-step], mins[step:]), mins[-step:]]
        )
        step *= 2
    nearest = np.arange(2, len(padded))
    for step, mins in reversed(sparse_table.items()):
        nearest += step * (mins[nearest] > padded[1:-1])
    return nearest if direction > 0 else len(padded) - 1 - nearest[::-1]
