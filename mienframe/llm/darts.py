"""DartMinHash (Christiani, 2020): signatures that estimate weighted Jaccard similarity.

Each element has a (weight, rank) plane containing points ("darts") drawn from a Poisson process
seeded by the element's hash. A dart hits a set if it falls within the set's weight for that
element. Each dart is assigned to one signature coordinate, which keeps the minimum-rank dart. Two
sets match in a coordinate with probability ``sum(min(weights)) / sum(max(weights))``.

Only low-rank darts can be a minimum, so only those are generated. A set of n elements takes about
``n + k log k`` steps for k coordinates, compared with ``n * k`` for other weighted MinHash schemes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from mienframe.llm.arrays import (
    combine_hashes,
    mix64,
    group_indices,
    concat_ranges,
    hash_to_uniform,
)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element index, rank, hash) arrays for darts within each element's weight and rank limit.

    Regions double in width along the weight axis and in height along the rank axis. Each region is
    a grid of unit-area cells, and each cell holds a Poisson-distributed number of darts.
    """
    for weight_level in count():
        width = 1 << weight_level
        active = np.flatnonzero(weights > width - 1)
        if not len(active):
            return
        for rank_level in count():
            height = 1 << rank_level
            active = active[rank_limits[active] > height - 1]
            if not len(active):
                break
            # Each element's overlap with the region, measured in columns and rows of cells.
            columns = np.minimum(
                (weights[active] - (width - 1)) * (height / width), height
            )
            rows = np.minimum(
                (rank_limits[active] - (height - 1)) * (width / height), width
            )
            n_columns = np.ceil(columns).astype(np.int64)
            n_cells = n_columns * np.ceil(rows).astype(np.int64)
            source_idx = group_indices(n_cells)
            row, column = np.divmod(concat_ranges(0, n_cells), n_columns[source_idx])
            region_hashes = combine_hashes(
                elements[active], weight_level << 8 | rank_level
            )
            cell_hashes = combine_hashes(region_hashes[source_idx], row << 32 | column)

            n_darts = np.searchsorted(_POISSON_CDF, hash_to_uniform(cell_hashes))
            cell = group_indices(n_darts)
            darts = combine_hashes(cell_hashes[cell], concat_ranges(0, n_darts))
            source_idx = source_idx[cell]
            x = column[cell] + hash_to_uniform(mix64(darts))
            y = row[cell] + hash_to_uniform(darts)
            hits = np.flatnonzero((x < columns[source_idx]) & (y < rows[source_idx]))
            yield active[source_idx[hits]], height - 1 + y[hits] * (
                height / width
            ), darts[hits]


def dart_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    set_ids: np.ndarray,
    n_sets: int,
    size: int,
) -> np.ndarray:
    """Return an ``n_sets`` by ``size`` matrix of the minimum dart rank in each coordinate.

    Set ``set_ids[i]`` contains the 64-bit hash ``elements[i]`` with positive weight ``weights[i]``.
    Sets with an unfilled coordinate are retried with double the rank limit, so the result does not
    depend on the initial limit. Empty sets have infinite ranks.
    """
    min_ranks = np.full((n_sets, size), np.inf)
    rank_limits = (
        size * (math.log(size) + 3) / np.bincount(set_ids, weights, n_sets)[set_ids]
    )
    while len(elements):
        for element_idx, ranks, darts in _generate_darts(
            elements, weights, rank_limits
        ):
            coordinates = (hash_to_uniform(combine_hashes(darts, 1)) * size).astype(
                np.int64
            )
            np.minimum.at(
                min_ranks.ravel(), set_ids[element_idx] * size + coordinates, ranks
            )
        needs_retry = np.isinf(min_ranks).any(axis=1)[set_ids]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        set_ids = set_ids[needs_retry]
        rank_limits = 2 * rank_limits[needs_retry]
    return min_ranks


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeded by band index so different bands don't collide."""
    n_sets, size = signatures.shape
    bands = signatures.view(np.uint64).reshape(n_sets, n_bands, size // n_bands)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(size // n_bands):
        keys = combine_hashes(keys, bands[:, :, row])
    return keys.view(np.int64)
