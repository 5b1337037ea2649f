"""Vectorized SuperMinHash signatures (Ertl, 2017) for batches of sets.

Each element draws its own random permutation of the signature slots and generates a candidate
value between `j` and `j + 1` for the slot at rank `j`. Each slot keeps its minimum candidate. An
element can have a low rank in only a few slots, so the slots sample a set more evenly than
independent hashes would, and the fraction of matching slots estimates Jaccard similarity with
lower variance.
"""

import numpy as np

from traitmill.llm.words import RaggedArray, rehash, window_hashes

EMPTY = np.iinfo(np.uint64).max


def compute_signatures(sets: RaggedArray, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` values for each set of hashes.

    Each value stores the rank in its upper 32 bits and the fractional part in its lower 32 bits.
    Permutations are generated one rank at a time for all elements at once. A set exits early once
    all its slots are filled, because a later rank cannot produce a smaller value.
    """
    signatures = np.full((len(sets.sizes), num_slots), EMPTY)
    elements, set_ids = sets.values, sets.owners
    identity_permutation = np.arange(num_slots, dtype=np.min_scalar_type(num_slots))
    for rank in range(num_slots):
        random_bits = rehash(elements, rank)
        swap_indices = (rank + ((random_bits >> 32) * (num_slots - rank) >> 32)).view(
            np.int64
        )
        if rank == 0:
            slots = swap_indices
        else:
            if rank == 1:
                # Large sets have already finished, so permutations are only allocated for small ones.
                row_offsets = np.arange(len(elements)) * num_slots
                permutations = np.tile(identity_permutation, len(elements))
                permutations[row_offsets + slots] = 0
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        candidates = random_bits & 0xFFFFFFFF | np.uint64(rank << 32)
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slots, candidates)

        has_empty_slot = np.zeros(len(signatures), bool)
        active_sets = set_ids[np.flatnonzero(np.diff(set_ids, prepend=-1))]
        has_empty_slot[active_sets] = (
            signatures[active_sets].max(axis=1, initial=0) == EMPTY
        )
        remaining = np.flatnonzero(has_empty_slot[set_ids])
        if not len(remaining):
            break
        elements = elements[remaining]
        set_ids = set_ids[remaining]
        slots = slots[remaining]
        if rank:
            row_offsets = row_offsets[remaining]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute `num_bands` LSH keys per signature, each from a band's index and slot values."""
    num_signatures, num_slots = signatures.shape
    rows_per_band = num_slots // num_bands
    bands = RaggedArray(
        rehash(signatures.reshape(-1), 0),
        np.arange(num_signatures * num_bands + 1) * rows_per_band,
    )
    keys = window_hashes(bands, rows_per_band).values.reshape(num_signatures, num_bands)
    return (keys + np.arange(num_bands, dtype=np.uint64)).view(np.int64)
