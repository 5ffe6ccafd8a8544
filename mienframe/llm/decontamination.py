"""Detect benchmark contamination in documents using approximate substring matching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    size,
    sort_array,
    xxhash64,
)

from mienframe.functions.expressions import unique_column_name
from mienframe.llm.arrays import (
    group_offsets,
    to_list_array,
    group_indices,
    concat_ranges,
    to_struct_array,
)
from mienframe.llm.qgrams import QGramIndex
from mienframe.llm.texts import Words, map_texts
from mienframe.operators.joins import lookup_join, store
from mienframe.storage import materialize

LEAKS_SCHEMA = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for leak detection.

    Texts are lowercased and word separators are collapsed to one space before comparison. A passage
    is any substring of an item with at least ``passage_chars`` characters. A shorter item is a
    single passage, and items below ``min_chars`` are skipped as too generic. A passage has leaked
    if a document contains it within an edit distance of ``error_rate`` times its length.
    """

    passage_chars: int = 60
    min_chars: int = 24
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars
            or self.passage_chars < 2
        ):
            raise ValueError("Expected 1 <= q <= min_chars <= passage_chars.")
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError(
                "The error rate must be below 1 / q, or no q-gram need survive."
            )


class _NormalizedTexts:
    """Concatenated texts with one space after each word, plus a mapping to the original offsets."""

    def __init__(self, texts: Sequence[str]):
        self._words = words = Words(texts)
        keep_mask = words.folded != 0
        keep_mask[words.end] = True
        self.characters = np.maximum(words.folded[keep_mask], ord(" "))
        self._word_starts = group_offsets(words.end - words.start + 1)
        self.bounds = self._word_starts[words.bounds]

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Map normalized positions to original text offsets. Spaces map to the preceding word."""
        words = self._words
        word_idx = np.searchsorted(self._word_starts, positions, side="right") - 1
        raw_positions = words.start[word_idx] + positions - self._word_starts[word_idx]
        return (
            np.minimum(raw_positions, words.end[word_idx] - 1)
            - words.origin[words.owner[word_idx]]
        )


class _LeakFinder:
    """Searches texts for leaks from one block of benchmark items."""

    def __init__(self, items: Sequence[Row], config: MatchConfig):
        texts = _NormalizedTexts([item.text for item in items])
        lengths = np.diff(texts.bounds) - 1
        item_idx = np.flatnonzero(lengths >= config.min_chars)
        self._item = item_idx
        self._item_ids = pa.array([row.item_id for row in items], pa.int64())
        self._index = QGramIndex(
            texts.characters,
            texts.bounds[item_idx],
            lengths[item_idx],
            config.q,
            config.error_rate,
            config.passage_chars,
        )

    def __call__(self, texts: Sequence[str]) -> pa.Array:
        normalized = _NormalizedTexts(texts)
        matches = self._index.search(normalized.characters, normalized.bounds)
        text_idx, passage_idx, edits, start, end = matches.T
        # Merge overlapping matches into one leak. A per-item offset prevents merging across items.
        item_idx = self._item[passage_idx]
        item_offset = item_idx * (len(normalized.characters) + 1)
        order = np.argsort(start + item_offset)
        running_max_end = np.maximum.accumulate((end + item_offset)[order])
        first = np.flatnonzero(
            (start + item_offset)[order] >= np.append(0, running_max_end)[:-1]
        )
        end = np.maximum.reduceat(end[order], first)
        edits = np.minimum.reduceat(edits[order], first)
        text_idx = text_idx[order][first]
        item_idx = item_idx[order][first]
        start = start[order][first]

        leaks = to_struct_array(
            item_id=self._item_ids.take(item_idx),
            start=normalized.offsets(start),
            end=normalized.offsets(end - 1) + 1,
            edits=edits,
        )
        start_order = np.argsort(start)
        return to_list_array(text_idx[start_order], len(texts), leaks.take(start_order))


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield deduplicated items in blocks that exceed ``block_chars`` by at most one item."""
    items = store(benchmark.select("item_id", "text").dropna(subset="text").distinct())
    block, n_chars = [], 0
    for item in items.rows.repartition(
        items.n_bytes // block_chars + 1
    ).toLocalIterator():
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
        block.append(item)
        n_chars += len(item.text)
    yield block


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 1 << 20,
    name: str = "leaks",
) -> DataFrame:
    """Add a ``LEAKS_SCHEMA`` column of ``benchmark`` (item_id, text) leaks to ``docs`` (doc_id, text, ...).

    A leak is a text span that matches passages of one item; ``edits`` is the minimum edit distance
    among those matches. A span may include a few adjacent characters, counted as edits. Leaks are
    sorted by item and start offset. The benchmark is indexed in blocks of bounded size, and each
    block requires one full scan of the documents.

    Null texts never match on either side. Each row is matched on its own text, even if its id is
    null or duplicated. Duplicate items count once, and an existing ``name`` column is replaced.
    """
    join_key = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(join_key, xxhash64("doc_id", "text"))
    leak_dfs = []
    for block in _blocks(benchmark, block_chars):
        leaks = map_texts(_LeakFinder(block, config), LEAKS_SCHEMA, "text")
        leak_dfs.append(
            materialize(keyed_df.select(join_key, explode(leaks).alias("leak")))
        )
    leaks_by_doc = reduce(DataFrame.union, leak_dfs).groupBy(join_key)
    leaks_by_doc = leaks_by_doc.agg(sort_array(collect_set("leak")).alias(name))
    joined_df = lookup_join(
        keyed_df.drop(name), leaks_by_doc, [join_key], join_key, "left"
    )
    return joined_df.withColumn(name, coalesce(name, array().cast(LEAKS_SCHEMA))).drop(
        join_key
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark leaks, unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        with_leaks(docs, benchmark, config, name=leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )
