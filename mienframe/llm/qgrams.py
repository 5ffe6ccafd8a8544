"""Approximate substring matching using q-gram filtering and banded alignment.

An edit changes at most q of a passage's q-grams. By the q-gram lemma, a passage of length m that
occurs with k edits shares at least ``m - q + 1 - k*q`` q-grams with the text, on k + 1 adjacent
diagonals (text position minus pattern position). Counting shared q-grams in a sliding window over
overlapping diagonal bands therefore finds every occurrence, wherever it starts in its pattern. Only
the few regions that meet this bound, and the corresponding bound for shorter grams, are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from mienframe.llm.arrays import (
    GOLDEN_GAMMA,
    batch_by_cost,
    group_offsets,
    group_indices,
    concat_ranges,
    hash_to_bucket,
)

_MAX_HITS = 1 << 18
_MAX_CELLS = 1 << 15
# Number of q-grams per region when a long match is split into overlapping alignment regions.
_REGION_GRAMS = 1 << 11
_MAX_FILTER_BITS = 24
_SHORT_Q = 3


def _hash_qgrams(characters: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram starting at each position by repeatedly doubling the hashed width."""
    hashes, width = characters * GOLDEN_GAMMA, 1
    while width < q:
        step = min(width, q - width)
        width += step
        hashes = (
            hashes[:-step] * np.uint64(pow(int(GOLDEN_GAMMA), width, 1 << 64))
            + hashes[step:]
        )
    return hashes


class QGramIndex:
    """Inverted q-gram index over non-overlapping patterns ``characters[start:start + length]``.

    A passage is any substring of a pattern with at least ``min_length`` characters. A shorter
    pattern is a single passage, as is every pattern by default. A passage's edit budget is
    ``error_rate`` times its length, capped so that the lemma guarantees at least one shared q-gram.
    Every pattern must have at least ``q`` characters.
    """

    def __init__(
        self,
        characters: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        q: int,
        error_rate: float,
        min_length: int | None = None,
    ):
        self.characters = characters
        self.starts = starts
        self.lengths = lengths
        self.q = q
        self._error_rate = error_rate
        self._shortest = np.minimum(lengths, min_length or lengths)
        # If a longer passage matches within the error rate, so does one of its halves.
        max_lengths = np.minimum(lengths, 2 * self._shortest - 1)
        self.budgets = self._budget(max_lengths)
        self._window, self._edits = int(max_lengths.max(initial=q)), int(
            self.budgets.max(initial=0)
        )
        sizes = np.arange(self._window, q - 1, -1)
        min_shared = np.minimum.accumulate(sizes - q + 1 - self._budget(sizes) * q)
        self._needed = min_shared[self._window - self._shortest]
        # Bands are two strides wide, so the diagonals of any match within budget fit in one band.
        self._stride = max(self._edits, 1)
        # An alignment deviates from the diagonal of any of its q-grams by at most its edit count.
        self._width = self._stride + 2 * self._edits

        patterns = group_indices(lengths - q + 1)
        offsets = concat_ranges(starts, lengths - q + 1)
        grams = _hash_qgrams(characters, q)[offsets]
        self._bits = min(len(grams).bit_length() + 5, _MAX_FILTER_BITS)
        # Hash collisions only increase the counts, so they cannot cause false negatives.
        buckets = hash_to_bucket(grams, self._bits)
        order = np.argsort(buckets)
        self._patterns = patterns[order].astype("i4")
        self._offsets = offsets[order].astype("i4")
        self._homes, self._sizes = np.unique(buckets, return_counts=True)
        self._short_q = min(q, _SHORT_Q)
        self._grams = self._short_grams(characters)

    def _budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self._error_rate + 1e-9).astype(int), lengths // self.q - 1
        )

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occupancy flag and posting list id per hash bucket, and each list's start offset."""
        occupied = np.zeros(1 << self._bits, bool)
        list_ids = np.zeros(1 << self._bits, "i4")
        occupied[self._homes], list_ids[self._homes] = True, np.arange(len(self._homes))
        return occupied, list_ids, group_offsets(self._sizes)

    def _anchors(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index entries and text positions of q-grams starting a window that meets the bound."""
        occupied, list_ids, list_starts = self._table
        buckets = hash_to_bucket(_hash_qgrams(text, self.q), self._bits)
        positions = np.flatnonzero(occupied[buckets])
        hit_list_ids = list_ids[buckets[positions]]
        sizes = self._sizes[hit_list_ids]
        overlap = self._window + self._edits
        for batch in batch_by_cost(sizes, _MAX_HITS):
            # Overlap batches by the maximum match length so that no match is split between them.
            batch = slice(
                batch.start, np.searchsorted(positions, positions[batch][-1] + overlap)
            )
            entries = concat_ranges(list_starts[hit_list_ids[batch]], sizes[batch])
            text_pos = np.repeat(positions[batch], sizes[batch])
            offsets = self._offsets[entries]
            keys = ((text_pos - offsets) // self._stride << 32) + offsets
            # Each q-gram belongs to two bands: the one starting at its stride and the previous one.
            keys = np.concatenate([keys, keys - (1 << 32)])
            order = np.argsort(keys)
            keys, hits = keys[order], order % len(entries)
            last = (
                np.arange(len(hits)) + self._needed[self._patterns[entries]][hits] - 1
            )
            in_window = keys.take(last, mode="clip") - keys <= self._window - self.q
            anchors = hits[in_window & (last < len(hits))]
            yield entries[anchors], text_pos[anchors]

    def _regions(
        self, entries: np.ndarray, at: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return regions around anchors: part, pattern, minimum diagonal, first and last offset."""
        patterns = self._patterns[entries]
        offsets = self._offsets[entries]
        parts = np.searchsorted(bounds[1:-1], at, side="right")
        min_diag = (at - offsets) // self._stride * self._stride - self._edits
        keys = np.stack([parts, patterns, min_diag, offsets // _REGION_GRAMS])
        order = np.lexsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[:, order], prepend=-1).any(axis=0))
        parts, patterns, min_diag, _ = keys[:, order[group_starts]]
        first = (
            np.minimum.reduceat(offsets[order], group_starts) + self.q - self._window
        )
        last = np.maximum.reduceat(offsets[order], group_starts) + self._window
        limits = self.starts[patterns], self.starts[patterns] + self.lengths[patterns]
        return np.stack(
            [parts, patterns, min_diag, first.clip(*limits), last.clip(*limits)]
        )

    def _short_grams(self, characters: np.ndarray) -> np.ndarray:
        return hash_to_bucket(_hash_qgrams(characters, self._short_q), 16).astype("u2")

    def _may_match(self, text_grams: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Return a mask of regions with a passage that also meets the bound for short grams.

        A single long shared word can satisfy the q-gram bound, but not the short-gram bound.
        """
        _, patterns, min_diag, first, last = regions
        sizes = last - first + self._width
        pattern_grams = self._grams.take(concat_ranges(first, sizes), mode="clip")[
            : -self._width
        ]
        band_grams = text_grams.take(
            concat_ranges(first + min_diag, sizes), mode="clip"
        )
        unmatched = np.ones(len(pattern_grams), bool)
        for diagonal in range(self._width):
            unmatched &= (
                pattern_grams != band_grams[diagonal : diagonal + len(pattern_grams)]
            )
        # Running count of unmatched grams in excess of what the error rate allows.
        allowed_rate = self._short_q * self._error_rate + 1e-6
        excess = np.append(0, np.cumsum(unmatched - allowed_rate))
        max_starts = concat_ranges(
            group_offsets(sizes)[:-1] + self._short_q - self._shortest[patterns], sizes
        )
        prefix_max = np.maximum.accumulate(excess).take(
            max_starts[: len(pattern_grams)], mode="clip"
        )
        ends = np.flatnonzero(
            excess[1:] - prefix_max <= allowed_rate * (self._short_q - 1)
        )
        return np.diff(np.searchsorted(ends, group_offsets(sizes))) > 0

    def _align(
        self, text: np.ndarray, bounds: np.ndarray, regions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the matching passage with the fewest edits that ends at each region offset.

        The dynamic programming table has one cell per diagonal and offset, and is updated in full
        for each additional edit. Each cell stores the earliest cell it can be reached from with
        that many edits, which resolves all starts and lengths at once. Text outside a region's part
        never matches.
        """
        first, last = regions[3:]
        offsets = concat_ranges(first, last - first + 1)
        parts, patterns, min_diag, first = np.repeat(
            regions[:4], last - first + 1, axis=1
        )
        band = np.arange(self._width)[:, None]
        region_starts = np.flatnonzero(offsets == first)
        band_start = offsets + min_diag
        low = bounds[parts]
        high = bounds[parts + 1]
        text_pos = band_start - 1 + band
        mismatch = text.take(text_pos, mode="clip") != self.characters[offsets - 1]
        mismatch |= (text_pos < low) | (text_pos >= high)
        mismatch[:, region_starts] = True
        # Matching characters cost nothing, so each cell inherits from the most recent mismatch.
        last_mismatch = np.maximum.accumulate(
            np.arange(text_pos.size) * mismatch.ravel()
        ).reshape(text_pos.shape)

        cell_ids = np.arange(len(offsets), dtype="i4") * self._width + band.astype("i4")
        origins = cell_ids.copy()
        min_lengths = self._shortest[patterns]
        unmatched = np.ones(len(offsets), bool)
        for edits in range(self._edits + 1):
            cells = origins.take(last_mismatch)
            start_indices, diagonals = np.divmod(cells.min(axis=0), self._width)
            lengths = np.arange(len(offsets)) - start_indices
            hits = np.flatnonzero(unmatched & (lengths >= min_lengths))
            if len(hits := hits[self._budget(lengths[hits]) >= edits]):
                unmatched[hits] = False
                start = np.maximum(
                    band_start[start_indices[hits]] + diagonals[hits], low[hits]
                )
                end = np.minimum(
                    band_start[hits] + cells[:, hits].argmin(axis=0), high[hits]
                )
                n_edits = np.full(len(hits), edits)
                yield np.column_stack(
                    [parts[hits], patterns[hits], n_edits, start, end]
                )
            origins[:, 1:] = cells[:, :-1]
            np.minimum(origins[:-1, 1:], cells[1:, :-1], out=origins[:-1, 1:])
            np.minimum(origins[1:], cells[:-1], out=origins[1:])
            origins[:, region_starts] = cell_ids[:, region_starts]

    def search(self, text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return (part, pattern, edits, start, end) rows for the passages found in ``text``.

        ``bounds`` splits ``text`` into parts, and no match crosses a part boundary.
        """
        matches = [np.zeros((0, 5), np.int64)]
        text_grams = self._short_grams(text)
        for entries, text_pos in self._anchors(text):
            regions = self._regions(entries, text_pos, bounds)
            is_candidate = np.zeros(regions.shape[1], bool)
            for batch in batch_by_cost(
                regions[4] - regions[3] + self._width, _MAX_CELLS
            ):
                is_candidate[batch] = self._may_match(text_grams, regions[:, batch])
            regions = regions[:, is_candidate]
            for batch in batch_by_cost(
                (regions[4] - regions[3] + 1) * self._width, _MAX_CELLS
            ):
                matches.extend(self._align(text, bounds, regions[:, batch]))
        rows = np.concatenate(matches)
        rows = rows[np.lexsort(rows.T[::-1])]
        return rows[np.diff(rows, axis=0, prepend=-1).any(axis=1)]
