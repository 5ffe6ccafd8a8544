"""NumPy helpers for hashing and for ragged arrays, stored as a flat array plus group offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = values + GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Combine each hash with a non-negative integer into an order-sensitive hash."""
    return mix64(
        hashes * GOLDEN_GAMMA + np.asarray(other).astype(np.uint64, copy=False)
    )


def hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to floats in ``[0, 1)``."""
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in ``[0, 2**bits)``."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def batch_by_cost(costs: np.ndarray, budget: int) -> list[slice]:
    """Return consecutive slices that each cost less than ``budget``, excluding their last item."""
    starts = np.flatnonzero(np.diff(group_offsets(costs)[:-1] // budget, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(costs)])]


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(group_ids: np.ndarray, n_groups: int, values) -> pa.ListArray:
    """Build an Arrow array with one list per group. Inputs must be sorted by group ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)), values
    )
