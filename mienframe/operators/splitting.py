"""Split labelled rows into train, validation and test sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from mienframe.defaults import SEED, SPLIT_FRACTIONS
from mienframe.functions.expressions import integer_divide
from mienframe.functions.randomness import random_key, seeded_uniform
from mienframe.operators.classes import inverse_frequency
from mienframe.operators.joins import lookup_join
from mienframe.operators.ranking import find_keys_at_ranks, with_random_row_number

SplitRatios = tuple[float, float, float]


def _validate_ratios(shares: SplitRatios) -> None:
    if len(shares) != 3 or min(shares) <= 0 or abs(sum(shares) - 1) > 1e-9:
        raise ValueError(
            f"Expected three positive shares that add up to 1, not {shares}."
        )


def _allocate_class_quotas(
    class_counts: DataFrame,
    size: str,
    quota_column: str,
    fraction: float,
    by: Sequence[str],
) -> DataFrame:
    """Add ``quota_column``, allocating ``fraction`` of all rows in proportion to class ``size``.

    Uses the largest remainder method with the overall target rounded down. Each class gets the
    floor of its exact quota, and leftover rows go to the largest remainders, lower label first.
    """
    dataset_window = Window.partitionBy(*by)
    total = F.sum(size).over(dataset_window)
    totals_df = class_counts.withColumns(
        {
            "_total": greatest(total, lit(1)),
            "_wanted": total - ceil(total * (1.0 - fraction)),
        }
    )
    # Multiply as decimals: at ten billion rows, the product overflows a 64-bit integer.
    product = col(size).cast("decimal(19,0)") * col("_wanted").cast("decimal(18,0)")
    floored_df = totals_df.withColumns(
        {
            "_floor": integer_divide(product, col("_total")),
            "_rest": product % col("_total"),
        }
    )
    n_unallocated = col("_wanted") - F.sum("_floor").over(dataset_window)
    remainder_rank = row_number().over(dataset_window.orderBy(desc("_rest"), "label"))
    quota = col("_floor") + (remainder_rank <= n_unallocated).cast("int")
    return floored_df.select(*class_counts.columns, quota.alias(quota_column))


def compute_split_quotas(
    class_counts: DataFrame,
    by: Sequence[str] = (),
    shares: SplitRatios = SPLIT_FRACTIONS,
) -> DataFrame:
    """Add ``n_train``, ``n_held``, ``n_val`` and ``n_test`` to a table of class counts ``n``.

    Rows are first split into train and holdout, then the holdout into validation and test.
    """
    _validate_ratios(shares)
    train, val, test = shares
    train_quotas = _allocate_class_quotas(class_counts, "n", "n_train", train, by)
    holdout_quotas = train_quotas.withColumn("n_held", col("n") - col("n_train"))
    val_quotas = _allocate_class_quotas(
        holdout_quotas, "n_held", "n_val", val / (val + test), by
    )
    return val_quotas.withColumn("n_test", col("n_held") - col("n_val"))


def is_too_small_to_stratify() -> Column:
    """Return an aggregate expression that is true if a dataset cannot be stratified.

    Apply it to the output of :func:`compute_split_quotas`. A dataset is too small if, at either
    split stage, a class has a single row or a resulting subset has fewer rows than classes.
    """

    def is_stage_too_small(size: str, quota: str, remainder: str) -> Column:
        n_classes = count_if(col(size) > 0)
        return bool_or(col(size) == 1) | (
            least(F.sum(quota), F.sum(remainder)) < n_classes
        )

    return is_stage_too_small("n", "n_train", "n_held") | is_stage_too_small(
        "n_held", "n_val", "n_test"
    )


def stratified_split(
    df: DataFrame,
    id_column: str = "row_id",
    by: Sequence[str] = (),
    shares: SplitRatios = SPLIT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add a randomly assigned ``split`` column that meets each class's exact quotas.

    IDs must be unique within a dataset, and labels must not be null. Full rows are not shuffled:
    only ID and label are scanned to find each class's split boundaries on a random sort key.
    """
    sort_key = random_key(seed, "split", *by, id_column)
    class_keys = [*by, "label"]

    def compute_start_ranks(class_counts: DataFrame) -> DataFrame:
        return compute_split_quotas(class_counts, by, shares).select(
            *class_keys,
            col("n_train").alias("_val_from"),
            (col("n_train") + col("n_val")).alias("_test_from"),
        )

    split = (
        when(sort_key >= col("_test_from"), "test")
        .when(sort_key >= col("_val_from"), "val")
        .otherwise("train")
    )
    boundaries_df = find_keys_at_ranks(df, sort_key, class_keys, compute_start_ranks)
    joined_df = lookup_join(
        df, boundaries_df, class_keys, salt_by=id_column, how="left"
    )
    return joined_df.withColumn("split", split).drop("_val_from", "_test_from")


def shuffle_splits(
    df: DataFrame, id_column: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add ``pos``, each row's position in a random ordering of its split."""
    return with_random_row_number(
        df, random_key(seed, "split order", id_column), id_column, ["split"]
    )


def hash_split(
    df: DataFrame,
    id_column: str = "row_id",
    shares: SplitRatios = SPLIT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` by hashing the ID. Ratios are approximate, but assignments are stable."""
    _validate_ratios(shares)
    uniform = seeded_uniform(seed, "stable split", id_column)
    split = when(uniform < shares[0], "train").when(
        uniform < shares[0] + shares[1], "val"
    )
    return df.withColumn("split", split.otherwise("test"))


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding or overwriting ``split`` with each one's name."""
    tagged_dfs = (df.withColumn("split", lit(name)) for name, df in splits.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def split_class_report(df: DataFrame) -> DataFrame:
    """Return the row count, average ``mean_pixel`` and training weight per split and class."""
    split_stats = df.groupBy("label", "split").agg(
        count("*").alias("n"), avg("mean_pixel").alias("mean_pixel")
    )
    class_stats = split_stats.groupBy("label").agg(
        F.sum(when(col("split") == "train", col("n"))).alias("n_train"),
        collect_list(struct("split", "n", "mean_pixel")).alias("splits"),
    )
    weighted_df = class_stats.withColumn("weight", inverse_frequency("n_train"))
    return weighted_df.select("label", "weight", inline("splits"))
