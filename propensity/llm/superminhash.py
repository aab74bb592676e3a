"""Vectorized SuperMinHash signatures (Ertl, 2017) for batches of sets."""

from __future__ import annotations

import numpy as np

from propensity.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64

_EMPTY_SLOT = np.uint64(2**64 - 1)
_HALF_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(2**32 - 1)


def compute_signatures(sets: RaggedArray, n_slots: int, seed: int = 0) -> np.ndarray:
    """Compute a signature of `n_slots` values per set.

    Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element generates its own permutation of the slots and gives the slot at rank ``j`` the
    candidate value ``j`` plus a random fraction; each slot keeps the minimum. An element therefore
    has low values in only a few slots, which gives lower variance than independent hashes.

    Step ``j`` of the Fisher-Yates shuffle is vectorized across all elements. A set terminates early
    once it has no empty slot, since later candidates are all larger. The rank is stored in the
    upper 32 bits of each value.
    """
    signatures = np.full((sets.n_rows, n_slots), _EMPTY_SLOT, np.uint64)
    salts = (
        np.arange(1, n_slots + 1, dtype=np.uint64) + np.uint64(seed * n_slots % 2**64)
    ) * GOLDEN_GAMMA
    sizes = sets.sizes
    active_rows = np.flatnonzero(sizes)
    elements = sets.values
    row_offsets = sets.owners * n_slots
    permutations = perm_offsets = np.empty(0, int)
    for rank in range(n_slots):
        hashes = mix64(elements + salts[rank])
        slot = rank + (
            (hashes >> _HALF_BITS) * np.uint64(n_slots - rank) >> _HALF_BITS
        ).view(np.int64)
        if rank:
            swap_idx = perm_offsets + slot
            slot, permutations[swap_idx] = (
                permutations[swap_idx],
                permutations[perm_offsets + rank],
            )
        np.minimum.at(
            signatures.ravel(),
            row_offsets + slot,
            hashes & _LOW_32_MASK | np.uint64(rank << 32),
        )

        has_empty_slot = signatures[active_rows].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.any():
            break
        active_mask = np.repeat(has_empty_slot, sizes[active_rows])
        elements = elements[active_mask]
        row_offsets = row_offsets[active_mask]
        active_rows = active_rows[has_empty_slot]
        if rank:
            perm_offsets = perm_offsets[active_mask]
        else:
            # Large sets finish in one step, so allocate permutations only for elements of small sets.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
            )
            perm_offsets = np.arange(len(elements)) * n_slots
            permutations[perm_offsets + slot[active_mask]] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> RaggedArray:
    """Hash each signature's `n_bands` equal-sized LSH bands. Keys of different bands never match."""
    n_rows, n_slots = signatures.shape
    banded = signatures.reshape(n_rows, n_bands, n_slots // n_bands)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, row])
    return RaggedArray(keys.ravel(), np.arange(n_rows + 1) * n_bands)
