"""Task-local candidate generation (by interval join) and verification for duplicate passages.

Positions are shingle offsets across a whole chunk of rows, and a passage is identified by its
start position. The `row` field of each result is the index of its input row in the chunk.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from traitmill.llm.compact_windows import CompactWindows, compact_windows
from traitmill.llm.words import (
    RaggedArray,
    to_list_array,
    sizes_to_bounds,
    pack_binary,
    find_first_indices,
    concat_ranges,
    raw_bytes,
    shingles,
    sliding_minima,
    unpack_binary,
    window_hashes,
)

PAIRS_PER_BATCH = 8192


@dataclass(frozen=True)
class PassageMatchConfig:
    """Passages of `words` words match if their shingles' Jaccard similarity is at least `percent`.

    A passage is a candidate if at least `min_hashes` of its `n_hashes` MinHash values occurred
    earlier. This finds every exact duplicate and, by default, 99% of matches at exactly 80%.
    """

    words: int = 50
    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 8
    min_hashes: int = 4

    def __post_init__(self):
        if not (
            1 <= self.shingle_words < self.words
            and 1 <= self.min_hashes <= self.n_hashes
        ):
            raise ValueError(
                f"a passage needs two shingles, and can share only its hashes: {self}"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    def windows(self, texts: pa.Array) -> tuple[RaggedArray, CompactWindows]:
        tokens = shingles(texts, self.shingle_words)
        return tokens, compact_windows(tokens, self.width, self.n_hashes)

    def passages(self, tokens: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every passage."""
        hashes = window_hashes(tokens, self.width)
        return concat_ranges(tokens.bounds[:-1], hashes.sizes), hashes.values


class Collisions(NamedTuple):
    """A chunk's `tokens` and the compact windows whose MinHash first occurred in `source`.

    Each window covers the passages starting in [`first`, `end`) and has its MinHash at `centre`.
    """

    tokens: RaggedArray
    source: np.ndarray
    first: np.ndarray
    end: np.ndarray
    centre: np.ndarray

    def overlap_in(self, min_hashes: int) -> np.ndarray:
        """Return a mask of the positions covered by at least `min_hashes` intervals."""
        return (
            _coverage_depth(self.first, self.end, len(self.tokens.values)) >= min_hashes
        )


def find_collisions(
    chunk: pa.RecordBatch, config: PassageMatchConfig
) -> list[Collisions]:
    """Return two sets of MinHash collisions: with earlier texts, and with any other text.

    The `hits` column contains lists of packed (key, source) pairs.
    """
    tokens, windows = config.windows(chunk["text"])
    keys, sources = (
        unpack_binary(chunk["hits"].flatten(), np.int64).values.reshape(-1, 2).T
    )
    hit_idx = find_first_indices(windows.key, keys)
    is_shared = hit_idx >= 0
    seen_earlier = is_shared & (
        sources[hit_idx] < chunk["doc_id"].to_numpy()[windows.text]
    )
    columns = (sources[hit_idx], *windows.starts(config.width), windows.centre)
    return [
        Collisions(tokens, *(column[mask] for column in columns))
        for mask in (seen_earlier, is_shared)
    ]


def find_candidate_spans(collisions: Collisions, config: PassageMatchConfig) -> dict:
    """Return the spans to compare with each `source_id`, along with their colliding `windows`."""
    starts = np.flatnonzero(collisions.overlap_in(config.min_hashes))
    low = np.searchsorted(starts, collisions.first)
    high = np.searchsorted(starts, collisions.end)
    selected = np.flatnonzero(low < high)
    selected = selected[
        np.lexsort((collisions.centre[selected], collisions.source[selected]))
    ]
    sources = collisions.source[selected]
    centres = collisions.centre[selected]
    window_starts = starts[low[selected]]
    window_ends = starts[high[selected] - 1] + 1

    is_new_span = np.ones(len(selected), bool)
    is_new_span[1:] = (sources[1:] != sources[:-1]) | (
        np.diff(collisions.tokens.owners_at(centres)) != 0
    )
    is_new_span[1:] |= np.diff(centres) > 4 * config.width
    boundaries = np.flatnonzero(is_new_span)
    span_starts = np.minimum.reduceat(window_starts, boundaries)
    windows = (
        np.column_stack([window_starts, window_ends, centres])
        - span_starts[np.cumsum(is_new_span) - 1, None]
    )
    return _extract_spans(
        collisions.tokens,
        span_starts,
        np.maximum.reduceat(window_ends, boundaries),
        config.width,
    ) | {
        "source_id": sources[boundaries],
        "windows": pack_binary(
            windows.astype(np.int32).reshape(-1),
            3 * np.append(boundaries, len(is_new_span)),
        ),
    }


def find_shared_spans(
    earlier: Collisions, shared: Collisions, config: PassageMatchConfig
) -> dict:
    """Return spans that may be duplicates or sources, flagging candidate passages in `proposed`."""
    is_start = shared.overlap_in(config.min_hashes)
    starts, ends = _find_runs(is_start)
    candidate_mask = pack_binary(
        earlier.overlap_in(config.min_hashes)[is_start], sizes_to_bounds(ends - starts)
    )
    return _extract_spans(shared.tokens, starts, ends, config.width) | {
        "proposed": candidate_mask
    }


def verify_candidates(chunk: pa.RecordBatch, config: PassageMatchConfig) -> dict:
    """Verify candidates against their source `text` and return the runs of duplicate passages.

    Each run has a range of passage starts and a word range, trimmed to the first and last shingles
    found in the source.
    """
    encoded = pc.dictionary_encode(chunk["text"])
    source_idx = encoded.indices.to_numpy()
    sources = shingles(encoded.dictionary, config.shingle_words)
    spans = _unpack_tokens(chunk)
    # Salt each token with its source index so it matches only within that source.
    source_tokens = RaggedArray(
        sources.values + sources.owners.astype(np.uint64), sources.bounds
    )
    span_tokens = RaggedArray(
        spans.values + source_idx[spans.owners].astype("u8"), spans.bounds
    )
    source_pos = find_first_indices(span_tokens.values, source_tokens.values)

    starts, hashes = config.passages(span_tokens)
    is_duplicate, needs_check = np.zeros((2, len(span_tokens.values)), bool)
    is_duplicate[starts] = (
        find_first_indices(hashes, config.passages(source_tokens)[1]) >= 0
    )
    unmatched_cumsum = _running_distinct_count(span_tokens, source_pos < 0)
    max_overlap = config.width - (
        unmatched_cumsum[starts + config.width] - unmatched_cumsum[starts]
    )
    needs_check[starts] = ~is_duplicate[starts] & (
        100 * max_overlap >= config.percent * config.width
    )

    # For passages with no exact match, each shared MinHash gives an alignment with the source.
    # Only the shingle's first occurrence is tried here; a later stage checks the others.
    window_values = unpack_binary(chunk["windows"], np.int32)
    windows = RaggedArray(
        window_values.values.reshape(-1, 3), window_values.bounds // 3
    )
    window_starts, window_ends, centres = (
        windows.values.T + span_tokens.bounds[windows.owners]
    )
    window_sources = source_idx[windows.owners]
    min_start = source_tokens.bounds[window_sources]
    max_start = source_tokens.bounds[window_sources + 1] - config.width
    sizes = (window_ends - window_starts) * (
        (source_pos[centres] >= 0) & (min_start <= max_start)
    )
    starts = concat_ranges(window_starts, sizes)
    window_idx = np.repeat(np.arange(len(sizes)), sizes)
    starts, window_idx = starts[needs_check[starts]], window_idx[needs_check[starts]]
    source_starts = (starts + (source_pos[centres] - centres)[window_idx]).clip(
        min_start[window_idx], max_start[window_idx]
    )
    is_duplicate[
        _filter_similar_starts(
            span_tokens.values, starts, source_tokens.values, source_starts, config
        )
    ] = True

    run_starts, run_ends = _find_runs(is_duplicate)
    rows = span_tokens.owners_at(run_starts)
    matched_pos = np.flatnonzero(source_pos >= 0)
    last_shingles = matched_pos[
        np.searchsorted(matched_pos, run_ends + config.width - 1) - 1
    ]
    text_offsets = chunk["at"].to_numpy()[rows] - span_tokens.bounds[rows]
    return {
        "row": rows,
        "first_start": text_offsets + run_starts,
        "end_start": text_offsets + run_ends,
        "first_word": text_offsets
        + matched_pos[np.searchsorted(matched_pos, run_starts)],
        "end_word": text_offsets + last_shingles + config.shingle_words,
    }


def find_unverified_spans(chunk: pa.RecordBatch, config: PassageMatchConfig) -> dict:
    """Return the spans of `proposed` passages not covered by any `verified` run."""
    tokens = _unpack_tokens(chunk)
    runs = chunk["verified"]
    text_offsets = chunk["at"].to_numpy() - tokens.bounds[:-1]
    rows = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0))
    run_starts, run_ends = (
        (endpoint.to_numpy() - text_offsets[rows]).clip(
            tokens.bounds[rows], tokens.bounds[rows + 1]
        )
        for endpoint in runs.flatten().flatten()
    )
    is_unverified = np.zeros(len(tokens.values), bool)
    is_unverified[_passage_starts(tokens, config.width)] = raw_bytes(
        chunk["proposed"]
    ).values
    is_unverified &= _coverage_depth(run_starts, run_ends, len(is_unverified)) == 0
    spans = _extract_spans(tokens, *_find_runs(is_unverified), config.width)
    return spans | {"at": spans["at"] + chunk["at"].to_numpy()[spans["row"]]}


def listed_shingles(chunk: pa.RecordBatch) -> tuple[RaggedArray, dict]:
    return _unpack_tokens(chunk), {}


def sought_shingles(chunk: pa.RecordBatch) -> tuple[RaggedArray, dict]:
    """Return the spans' shingles, each with the id of the document that looks it up."""
    tokens = _unpack_tokens(chunk)
    return tokens, {"latest": np.repeat(chunk["doc_id"].to_numpy(), tokens.sizes)}


def extract_source_shingles(
    chunk: pa.RecordBatch, config: PassageMatchConfig
) -> tuple[RaggedArray, dict]:
    """Return the spans' shingles, each with its document id and smallest enclosing passage size."""
    tokens = _unpack_tokens(chunk)
    width = config.width
    ids = np.repeat(chunk["doc_id"].to_numpy(), tokens.sizes)
    starts = _passage_starts(tokens, width)
    sizes = np.full(len(ids) + width - 1, width, np.int32)
    sizes[starts + width - 1] = _passage_sizes(tokens.values, width)[starts]
    min_sizes = sliding_minima(sizes, width)
    return tokens, {
        "since": ids,
        "holders": np.ones(len(ids), np.int32),
        "smallest": min_sizes,
    }


def compute_passage_cores(
    chunk: pa.RecordBatch, config: PassageMatchConfig, earlier_only: bool
) -> list[dict]:
    """Compute each candidate passage's `core`: its distinct `known` shingles, rarest first.

    Each known shingle is packed as (position, lowest document id, frequency, size of the smallest
    passage that could share it). A match requires an overlap of at least `needed` core shingles.
    If `earlier_only` is set, only shingles that occur in an earlier document are counted.
    """
    tokens = _unpack_tokens(chunk)
    width = config.width
    hit_values = unpack_binary(chunk["known"].flatten(), np.int64)
    rows = np.repeat(np.arange(len(chunk)), chunk["known"].value_lengths())
    rows, hits = np.repeat(rows, hit_values.sizes // 4), hit_values.values.reshape(
        -1, 4
    )
    selected = (
        hits[:, 1] < chunk["doc_id"].to_numpy()[rows] if earlier_only else slice(None)
    )
    positions, _, frequencies, min_sizes = hits[selected].T
    positions = positions + tokens.bounds[rows[selected]]
    sorted_shingles = tokens.values[positions][
        np.lexsort((tokens.values[positions], frequencies))
    ]
    ranks = np.full(len(tokens.values), len(positions))
    other_sizes = np.full(len(tokens.values), width)
    ranks[positions], other_sizes[positions] = (
        find_first_indices(tokens.values[positions], sorted_shingles),
        min_sizes,
    )
    known_pos = np.flatnonzero(ranks < len(positions))
    known_cumsum = sizes_to_bounds(ranks < len(positions))

    def build_batch(
        starts: np.ndarray, sizes: np.ndarray, min_overlap: np.ndarray
    ) -> dict:
        sorted_ranks = np.sort(sliding_window_view(ranks, width)[starts], axis=1)
        in_core = (sorted_ranks < len(positions)) & (
            np.diff(sorted_ranks, axis=1, prepend=-1) > 0
        )
        core = sorted_shingles[sorted_ranks[in_core]].view(np.int64)
        bounds = sizes_to_bounds(in_core.sum(axis=1))
        rows = tokens.owners_at(starts)
        text_offsets = chunk["at"].to_numpy()[rows] - tokens.bounds[rows]
        return {
            "row": rows,
            "first": text_offsets + known_pos[known_cumsum[starts]],
            "last": text_offsets + known_pos[known_cumsum[starts + width] - 1],
            "size": sizes,
            "needed": min_overlap,
            "core": to_list_array(core, bounds),
            "bitmap": np.bitwise_xor.reduceat(1 << (core & 63), bounds[:-1]),
        }

    starts = _passage_starts(tokens, width)
    percent = config.percent
    sizes = _passage_sizes(tokens.values, width)[starts]
    combined_sizes = sizes + sliding_minima(other_sizes, width)[starts]
    min_overlap = np.maximum(
        -(-percent * sizes // 100), -(-percent * combined_sizes // (100 + percent))
    ).clip(1)
    can_match = known_cumsum[starts + width] - known_cumsum[starts] >= min_overlap
    passages = np.array([starts, sizes, min_overlap])[:, can_match]
    batch_offsets = range(0, passages.shape[1], PAIRS_PER_BATCH)
    return [
        build_batch(*passages[:, offset : offset + PAIRS_PER_BATCH])
        for offset in batch_offsets
    ]


def _passage_starts(spans: RaggedArray, width: int) -> np.ndarray:
    return concat_ranges(spans.bounds[:-1], spans.sizes - width + 1)


def _passage_sizes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in the window of length `width` starting at each position."""
    order = np.argsort(tokens, kind="stable")
    prev_pos, next_pos = order[:-1], order[1:]
    is_repeat = (tokens[prev_pos] == tokens[next_pos]) & (next_pos - prev_pos < width)
    return width - _coverage_depth(
        (next_pos[is_repeat] - width + 1).clip(0), prev_pos[is_repeat] + 1, len(tokens)
    )


def _extract_spans(
    tokens: RaggedArray, starts: np.ndarray, ends: np.ndarray, width: int
) -> dict:
    """Return the row, text offset and packed tokens for each range of passage starts."""
    rows = tokens.owners_at(starts)
    sizes = ends - starts + width - 1
    packed_tokens = pack_binary(
        tokens.values[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)
    )
    return {"row": rows, "at": starts - tokens.bounds[rows], "stretch": packed_tokens}


def _filter_similar_starts(
    tokens: np.ndarray,
    starts: np.ndarray,
    source_tokens: np.ndarray,
    source_starts: np.ndarray,
    config: PassageMatchConfig,
) -> np.ndarray:
    """Return the starts of passages that meet the Jaccard threshold with their source passage."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        rows = np.sort(rows, axis=1)
        return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)

    pairs = pc.unique(starts * len(source_tokens) + source_starts).to_numpy()
    matches = [starts[:0]]
    for offset in range(0, len(pairs), PAIRS_PER_BATCH):
        starts, source_starts = np.divmod(
            pairs[offset : offset + PAIRS_PER_BATCH], len(source_tokens)
        )
        passages = sliding_window_view(tokens, config.width)[starts]
        source_passages = sliding_window_view(source_tokens, config.width)[
            source_starts
        ]
        union = count_distinct(np.hstack([passages, source_passages]))
        overlap = count_distinct(passages) + count_distinct(source_passages) - union
        matches.append(starts[100 * overlap >= config.percent * union])
    return np.concatenate(matches)


def _running_distinct_count(tokens: RaggedArray, mask: np.ndarray) -> np.ndarray:
    """Return a cumulative count of the tokens selected by `mask`, ignoring repeats within a row."""
    positions = np.flatnonzero(mask)
    values = tokens.values[positions] + (tokens.owners_at(positions) << 32).view(
        np.uint64
    )
    is_first = np.zeros(len(mask), bool)
    is_first[positions[find_first_indices(values, values)]] = True
    return sizes_to_bounds(is_first)


def _coverage_depth(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the intervals covering each position."""
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=size + 1) for endpoints in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size]


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end positions of each run of True values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _unpack_tokens(chunk: pa.RecordBatch) -> RaggedArray:
    return unpack_binary(chunk["stretch"], np.uint64)
