"""Vectorized word splitting and hashing, with helpers to run batch text functions as Arrow UDFs."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mienframe.functions.expressions import ColumnOrName
from mienframe.llm.arrays import (
    batch_by_cost,
    group_offsets,
    combine_hashes,
    mix64,
    group_indices,
    concat_ranges,
)
from mienframe.session import ship_package

CHUNK_BYTES = 1 << 18
# Added to each text's length to limit the number of rows per chunk when texts are short.
_ROW_OVERHEAD_BYTES = 512
_HASH_BASE = 0xD6E8FEB86659FD93


def or_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def map_texts(
    func: Callable[..., pa.Array], return_type: str, *text_cols: ColumnOrName
) -> Column:
    """Apply ``func`` to chunks of rows in an Arrow UDF, passing one list of strings per column.

    Texts are never split. Working memory scales with the longest text, not Spark's batch size.
    """
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns):
        costs = (
            sum(pc.binary_length(column).to_numpy() for column in columns)
            + _ROW_OVERHEAD_BYTES
        )
        results = [
            func(*(column[chunk].to_pylist() for column in columns)).cast(arrow_type)
            for chunk in batch_by_cost(costs, CHUNK_BYTES)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return arrow_udf(apply, spark_type)(*map(or_empty, text_cols))


def chunk_texts(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """Split a list of texts into chunks using the same size budget as :func:`map_texts`."""
    costs = np.array([len(text) + _ROW_OVERHEAD_BYTES for text in texts], np.int64)
    return (texts[chunk] for chunk in batch_by_cost(costs, CHUNK_BYTES))


@cache
def ascii_folding() -> np.ndarray:
    """Return a code point lookup table that lowercases A-Z and maps non-alphanumeric ASCII to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:128] = [
        ord(char.lower()) if char.isalnum() else 0 for char in map(chr, range(128))
    ]
    return table


@cache
def unicode_folding() -> np.ndarray:
    """Return a code point lookup table that lowercases word characters and maps separators to 0.

    Word characters are Unicode letters, marks and numbers.
    """
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    # Higher Unicode planes contain ideographs, which have no case.
    table[:0x20000] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(0x20000))
    ]
    return table


@lru_cache(maxsize=2)
def _hash_base_powers(n_chunks: int) -> tuple[np.ndarray, np.ndarray]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(
        np.full(n_chunks * 2 * CHUNK_BYTES, base, np.uint64).cumprod() for base in bases
    )


class SpanHasher:
    """Hashes any span of a sequence in constant time using polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _hash_base_powers(len(values) // (2 * CHUNK_BYTES) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self._sums[end] - self._sums[start]) * self._inverses[start])


class Words:
    """The words in a batch of texts, stored as spans over a single array of code points.

    ``raw`` holds the concatenated texts, each surrounded by newlines, and ``folded`` is ``raw``
    normalized by ``folding``. Word i spans ``start[i]:end[i]`` and belongs to text ``owner[i]``.
    Text t starts at offset ``origin[t]`` and has ``counts[t]`` words, starting at word index
    ``bounds[t]``.
    """

    def __init__(
        self, texts: Sequence[str], folding: Callable[[], np.ndarray] = unicode_folding
    ):
        self.n_texts = len(texts)
        self.raw = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.folded = folding().take(self.raw)
        self.origin = 1 + group_offsets([len(text) + 1 for text in texts])
        word_boundaries = np.flatnonzero(np.diff(self.folded != 0)) + 1
        self.start = word_boundaries[::2].copy()
        self.end = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.start, self.origin)
        self.counts = np.diff(self.bounds)
        self.owner = group_indices(self.counts)

    @cached_property
    def hash_spans(self) -> SpanHasher:
        return SpanHasher(self.folded)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.start, self.end)

    @cached_property
    def follows(self) -> np.ndarray:
        """Boolean mask of words that have a preceding word in the same text."""
        return np.diff(self.owner, prepend=-1) == 0

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owner, word_values, self.n_texts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offsets into them.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        n_shingles = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(self.bounds[:-1], n_shingles)
        widths = np.repeat(np.minimum(self.counts, width), n_shingles)
        return combine_hashes(
            SpanHasher(self.hashes)(starts, starts + widths), widths
        ), group_offsets(n_shingles)
