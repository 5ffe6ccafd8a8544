"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from mienframe.functions.expressions import ColumnOrName, as_column, let
from mienframe.llm.expressions import prefix_scan, sliding_reduce

# Tokenize into words, or into single characters for scripts written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"\S"

_POSITION_MASK = (1 << 31) - 1


def _combine_rolling_hashes(left: Column, right: Column, n: int) -> Column:
    """Extend the cyclic polynomial hash ``left`` by ``n`` tokens whose hash is ``right``."""
    rotated = shiftleft(left, n).bitwiseOR(shiftrightunsigned(left, 64 - n))
    return rotated.bitwiseXOR(coalesce(right, lit(0)))


@dataclass(frozen=True)
class Winnowing:
    """Hash every ``k`` consecutive tokens, and keep the minimum of every ``window`` hashes.

    Two texts that share ``guarantee`` consecutive tokens share a hash from that passage. Shared
    passages shorter than ``k`` are not detected. ``token`` is a regular expression; case and
    characters between tokens are ignored.
    """

    k: int = 5
    window: int = 4
    token: str = WORD_PATTERN

    def __post_init__(self):
        if not (1 <= self.k <= 64 and self.window >= 1):
            raise ValueError("k must be from 1 to 64, and the window at least 1.")

    @property
    def guarantee(self) -> int:
        return self.k + self.window - 1

    def gram_hashes(self, text: ColumnOrName) -> Column:
        """Return the rolling hash of each k-gram. Fewer than ``k`` tokens are padded to one k-gram.

        Text without tokens is treated as a single token, and null as an empty string.
        """
        full_text = coalesce(text, lit(""))
        tokens = let(
            regexp_extract_all(lower(full_text), lit(self.token), 0),
            lambda matches: when(size(matches) > 0, matches).otherwise(
                array(full_text)
            ),
        )
        return sliding_reduce(
            transform(tokens, lambda token: xxhash64(token)),
            self.k,
            _combine_rolling_hashes,
        )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return ``struct<positions, hashes>`` for the selected k-grams, in text order.

        The result is never empty. Positions are zero-based token offsets. Hashes are compared by
        their upper 33 bits, and ties go to the rightmost minimum.
        """

        def winnow(hashes: Column) -> Column:
            # Store the inverted position in the low bits so that the minimum also breaks ties.
            keys = transform(hashes, lambda gram, i: gram.bitwiseOR(_POSITION_MASK) - i)
            minima = sliding_reduce(
                keys, self.window, lambda left, right, _: least(left, right)
            )
            positions = transform(
                let(minima, _drop_consecutive_duplicates),
                lambda key: (_POSITION_MASK - key.bitwiseAND(_POSITION_MASK)).cast(
                    "int"
                ),
            )
            return let(
                positions,
                lambda selected: struct(
                    selected.alias("positions"),
                    transform(selected, lambda i: hashes[i]).alias("hashes"),
                ),
            )

        return let(self.gram_hashes(text), winnow)


def _drop_consecutive_duplicates(items: Column) -> Column:
    return F.filter(items, lambda item, i: ~item.eqNullSafe(get(items, i - 1)))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1."""
    hashes_a = as_column(left)["hashes"]
    hashes_b = as_column(right)["hashes"]
    return size(array_intersect(hashes_a, hashes_b)) / size(
        array_union(hashes_a, hashes_b)
    )


def shared_positions(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the sorted token positions in ``fingerprint`` whose hash is also in ``other``."""
    fp = as_column(fingerprint)

    def make_entry(gram: Column, position: Column) -> Column:
        return struct(gram.alias("gram"), position.alias("position"))

    # Position -1 sorts each hash from `other` just before the matching hashes from `fingerprint`.
    merged = sort_array(
        concat(
            zip_with(fp["hashes"], fp["positions"], make_entry),
            transform(
                as_column(other)["hashes"], lambda gram: make_entry(gram, lit(-1))
            ),
        )
    )

    def find_matching_positions(entries: Column) -> Column:
        other_hashes = prefix_scan(
            transform(entries, lambda e: when(e.position < 0, e.gram)), greatest
        )
        matches = zip_with(
            entries, other_hashes, lambda e, gram: when(e.gram == gram, e.position)
        )
        return sort_array(F.filter(matches, lambda position: position >= 0))

    return let(merged, find_matching_positions)


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs with hexadecimal hashes."""
    fp = as_column(fingerprint)
    pairs = zip_with(
        fp["positions"],
        fp["hashes"],
        lambda pos, gram: concat(pos, lit(":"), F.hex(gram)),
    )
    return array_join(pairs, ",")
