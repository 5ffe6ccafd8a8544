"""Per-epoch training samplers and stratified sampling."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    row_number,
    sequence,
)

from mienframe.defaults import SEED
from mienframe.functions.expressions import integer_divide
from mienframe.functions.randomness import random_key, seeded_index
from mienframe.operators.classes import class_counts
from mienframe.operators.joins import lookup_join, materialize_and_cache
from mienframe.operators.ranking import find_keys_at_ranks, with_random_row_number
from mienframe.operators.sizing import task_count

# Maximum expected draws per join key per epoch before a row is replicated across more keys.
DRAWS_PER_SLOT = 64


class BalancedSampler:
    """Sample ``n_rows`` rows per epoch with replacement, giving all classes equal probability.

    Sampling by inverse class frequency is equivalent to uniformly choosing a class and then a row
    within it. Rows are therefore assigned numbered slots per class and equi-joined to the draws.
    Rows of rare classes are replicated across several slots to avoid join skew.

    ``pool`` is partitioned and sorted for that join. Once it is cached, each epoch shuffles only
    its draws.
    """

    def __init__(self, rows: DataFrame, id_column: str = "row_id", seed: int = SEED):
        draws_per_row = avg("n").over(Window.partitionBy()) / col("n")
        self._classes = materialize_and_cache(
            class_counts(rows).select(
                "label",
                col("n").alias("_size"),
                ceil(draws_per_row / DRAWS_PER_SLOT).alias("_copies"),
                (row_number().over(Window.orderBy("label")) - 1).alias("_class"),
            )
        )
        self.n_classes, n_rows = self._classes.agg(count("*"), F.sum("_size")).first()
        self.n_rows = n_rows or 0
        self._seed, self._tasks = seed, task_count(rows.sparkSession, self.n_rows)

        key = random_key(seed, "slot", id_column)
        ranked = with_random_row_number(rows, key, id_column, ["label"], "_rank")
        first_slot = col("_rank") * col("_copies")
        self.pool = (
            lookup_join(
                ranked, self._classes, ["label"], salt_by=id_column, counts="_size"
            )
            .withColumn(
                "_slot", explode(sequence(first_slot, first_slot + col("_copies") - 1))
            )
            .select(*rows.columns, "_slot")
            .repartition(self._tasks, "label", "_slot")
            .sortWithinPartitions("label", "_slot")
        )

    def draw(self, first_epoch: int, last_epoch: int | None = None) -> DataFrame:
        """Sample rows for one epoch or an inclusive range, adding ``epoch`` and ``draw_id``."""
        n_epochs = 1 if last_epoch is None else last_epoch - first_epoch + 1
        draws = self.pool.sparkSession.range(
            0, n_epochs * self.n_rows, 1, self._tasks
        ).select(
            (first_epoch + integer_divide("id", self.n_rows))
            .cast("int")
            .alias("epoch"),
            (col("id") % self.n_rows).alias("draw_id"),
        )
        keys = ("epoch", "draw_id")
        class_index = seeded_index(self.n_classes, self._seed, "class", *keys)
        draws_with_class = draws.withColumn("_class", class_index)
        slot = seeded_index(col("_size") * col("_copies"), self._seed, "row", *keys)
        return (
            lookup_join(draws_with_class, self._classes, ["_class"], salt_by="draw_id")
            .select(*keys, "label", slot.alias("_slot"))
            .repartition(self._tasks, "label", "_slot")
            .join(self.pool.hint("merge"), ["label", "_slot"])
            .drop("_slot")
        )


class ShuffleSampler:
    """Sample every row of ``pool`` exactly once per epoch, in a new random order each time."""

    def __init__(self, rows: DataFrame, id_column: str = "row_id", seed: int = SEED):
        self.pool = rows
        self._id_column = id_column
        self._seed = seed

    @cached_property
    def n_rows(self) -> int:
        return self.pool.count()

    def draw(self, first_epoch: int, last_epoch: int | None = None) -> DataFrame:
        """Return rows for one ``epoch`` or an inclusive range, with positions in ``draw_id``."""
        epochs = sequence(lit(first_epoch), lit(last_epoch or first_epoch))
        replicated = self.pool.withColumn("epoch", explode(epochs))
        key = random_key(self._seed, "shuffle", "epoch", self._id_column)
        return with_random_row_number(
            replicated, key, self._id_column, ["epoch"], "draw_id"
        )


Sampler = BalancedSampler | ShuffleSampler
SAMPLERS = {"balanced": BalancedSampler, "shuffle": ShuffleSampler}


def stratified_sample(
    rows: DataFrame,
    downsample_factor: int,
    id_column: str = "row_id",
    seed: int = SEED,
    population: DataFrame | None = None,
) -> DataFrame:
    """Sample exactly ``ceil(class size / downsample_factor)`` rows per class, without replacement.

    If only some rows are eligible, pass their IDs and labels as ``population``. Sample sizes are
    then exact within that population, and the caller only needs to reapply its expensive
    eligibility filter to the returned rows.
    """
    key = random_key(seed, "sample", id_column)

    def get_cutoff_ranks(counts: DataFrame) -> DataFrame:
        return counts.select(
            "label", integer_divide(col("n") - 1, downsample_factor).alias("_last")
        )

    thresholds = find_keys_at_ranks(
        rows if population is None else population, key, ["label"], get_cutoff_ranks
    )
    joined = lookup_join(rows, thresholds, ["label"], salt_by=id_column)
    return joined.filter(key <= col("_last")).drop("_last")
