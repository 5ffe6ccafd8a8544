"""Class counts, weights, names and manifests for tables with an integer ``label`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from mienframe.defaults import BATCH_SIZE, CLASS_NAMES, SPLITS
from mienframe.functions.expressions import integer_divide
from mienframe.functions.labels import class_name
from mienframe.operators.joins import lookup_join, materialize_and_cache


def class_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows per label as ``n``."""
    return rows.groupBy(*by, "label").agg(count("*").alias("n"))


def class_list(rows: DataFrame) -> DataFrame:
    """Return the distinct labels in ascending order."""
    return rows.select("label").distinct().orderBy("label")


def attach_class_names(
    rows: DataFrame, names: Mapping[int, str] = CLASS_NAMES, **columns: str
) -> DataFrame:
    """Add a name column for each class column, e.g. ``true_name="label", pred_name="pred"``."""
    return rows.withColumns(
        {alias: class_name(source, names) for alias, source in columns.items()}
    )


def inverse_frequency(count_column: str) -> Column:
    """Return ``1/count`` normalized to mean 1, or null for a zero count. Expects a row per class."""
    inverse = try_divide(lit(1.0), count_column)
    return inverse / avg(inverse).over(Window.partitionBy())


def class_weights(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Return each class's row count ``n`` and the inverse-frequency ``weight`` that balances it.

    With ``dense``, missing class ids from 0 up to the largest label are included with weight 1.
    """
    weights = class_counts(rows).withColumn("weight", inverse_frequency("n"))
    if not dense:
        return weights
    weights = materialize_and_cache(weights)
    max_label = weights.agg(F.max("label")).first()[0] or 0
    ids = rows.sparkSession.range(max(max_label, 0)).select(
        col("id").cast("int").alias("label")
    )
    return weights.join(ids, "label", "full").fillna({"n": 0, "weight": 1.0})


def attach_weights(rows: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Add each row's class ``weight`` and its weighted sampling probability, ``draw_chance``."""
    total_weight = F.sum(col("n") * col("weight")).over(Window.partitionBy())
    weights = class_weights(rows).withColumn(
        "draw_chance", col("weight") / total_weight
    )
    lookup = weights.withColumnRenamed("n", "_size")
    return lookup_join(rows, lookup, ["label"], salt_by=id_column, counts="_size").drop(
        "_size"
    )


def class_distribution(rows: DataFrame, split: str = "split") -> DataFrame:
    """Return each class's row count and share per split, plus an ``all`` split over every row."""
    valid_split = when(col(split).isin(*SPLITS), col(split))
    counts = class_counts(rows.withColumn("split", valid_split), ["split"])
    return (
        counts.withColumn("split", explode(array_compact(array("split", lit("all")))))
        .groupBy("split", "label")
        .agg(F.sum("n").alias("n"))
        .withColumn("split_size", F.sum("n").over(Window.partitionBy("split")))
        .withColumn("share", col("n") / col("split_size"))
    )


def split_counts(
    rows: DataFrame, by: Sequence[str] = (), split: str = "split"
) -> DataFrame:
    """Count each label's rows per split as ``n_train``, ``n_val`` and ``n_test``."""
    counts = [count_if(col(split) == name).alias(f"n_{name}") for name in SPLITS]
    return rows.groupBy(*by, "label").agg(*counts)


def dataset_meta(
    rows: DataFrame,
    by: Sequence[str] = (),
    split: str = "split",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return each dataset's training class count, split sizes and training batch count.

    Rows with a null label are not counted, but their dataset is still listed.
    """
    counts = split_counts(
        rows.withColumn("split", when(isnotnull("label"), col(split))), by
    )
    meta = counts.groupBy(*by).agg(
        count_if(col("n_train") > 0).alias("num_classes"),
        *(coalesce(F.sum(f"n_{name}"), lit(0)).alias(f"{name}_len") for name in SPLITS),
    )
    n_batches = integer_divide(col("train_len") + batch_size - 1, batch_size)
    return meta.withColumn("train_batches", n_batches)


def class_manifests(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each dataset's sorted ``classes`` and an identity ``class_to_index`` map."""
    classes = rows.groupBy(*by).agg(sort_array(collect_set("label")).alias("classes"))
    identity_map = map_from_arrays(col("classes").cast("array<string>"), "classes")
    return classes.withColumn("class_to_index", identity_map)


def manifest_json() -> Column:
    """Serialize a row of :func:`class_manifests` as compact JSON."""
    return to_json(struct("classes", "class_to_index"))
