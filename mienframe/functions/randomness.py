"""Deterministic random values derived from a seed, a salt and the row key.

``rand(seed)`` varies with partitioning and task retries. Hashing the key avoids this, so splits,
samples and augmentations are reproducible on any cluster. Use a different salt for each purpose
to get independent values for the same row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from mienframe.functions.expressions import ColumnOrName


def random_key(seed: int | Column, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit integer, usable as a random sort key."""
    return xxhash64(lit(seed).cast("bigint"), lit(salt), *keys)


def seeded_uniform(seed: int | Column, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return shiftrightunsigned(random_key(seed, salt, *keys), 11) / float(2**53)


def seeded_index(
    size: int | Column, seed: int, salt: str, *keys: ColumnOrName
) -> Column:
    """Return a uniformly distributed integer in ``[0, size)``."""
    return pmod(random_key(seed, salt, *keys), lit(size))
