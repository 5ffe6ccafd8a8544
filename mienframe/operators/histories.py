"""Analyze training histories: one row per completed run, with a per-epoch array for each metric.

Epochs are 1-based. Null, NaN and infinite elements count as epochs with a missing value.
A run's arrays are stored in a single row, so most operators here need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from mienframe.functions.expressions import evaluate_once
from mienframe.functions.scores import finite_or_null, is_finite
from mienframe.operators.joins import lookup_join
from mienframe.operators.ranking import with_range_bucket, with_running_sums

METRIC_COLUMNS = ("train_loss", "train_acc", "val_loss", "val_acc")


def _key_columns(histories: DataFrame) -> list[str]:
    return [name for name in histories.columns if name not in METRIC_COLUMNS]


def _nullify_non_finite(metric: str) -> Column:
    return transform(coalesce(metric, array()), lambda value: finite_or_null(value))


def _best_accuracy(accuracies: Column) -> Column:
    return greatest(array_max(accuracies), lit(0.0))


def explode_history(histories: DataFrame) -> DataFrame:
    """Return one row per run and ``epoch``, up to the length of the run's longest metric array."""
    zipped = arrays_zip(
        *(_nullify_non_finite(metric).alias(metric) for metric in METRIC_COLUMNS)
    )
    exploded = histories.select(
        *_key_columns(histories), posexplode(zipped).alias("place", "items")
    )
    return exploded.select(
        *_key_columns(histories), (col("place") + 1).alias("epoch"), "items.*"
    )


def aggregate_history(epochs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect per-epoch training rows into arrays; the inverse of :func:`explode_history`."""
    metrics_by_epoch = map_from_entries(
        collect_list(struct("epoch", struct(*METRIC_COLUMNS)))
    )
    runs = epochs.groupBy(*by).agg(
        metrics_by_epoch.alias("items"), F.max("epoch").alias("last")
    )
    ordered = transform(
        sequence(lit(1), "last"), lambda epoch: try_element_at("items", epoch)
    )
    return runs.select(
        *by, *(ordered[metric].alias(metric) for metric in METRIC_COLUMNS)
    )


def best_epochs(histories: DataFrame) -> DataFrame:
    """Return the epochs whose validation accuracy exceeds 0 and that of all earlier epochs.

    ``kept`` flags the last such epoch in each run.
    """

    def append_if_improved(acc: Column, epoch: Column) -> Column:
        previous_best = coalesce(try_element_at(acc, lit(-1))["val_acc"], lit(0.0))
        candidate = epoch.withField("previous_best", previous_best)
        is_improvement = epoch["val_acc"] > previous_best
        return when(is_improvement, array_append(acc, candidate)).otherwise(acc)

    epochs = transform(
        _nullify_non_finite("val_acc"),
        lambda value, index: struct((index + 1).alias("epoch"), value.alias("val_acc")),
    )
    empty_array = array().cast(
        "array<struct<epoch:int,val_acc:double,previous_best:double>>"
    )
    runs = histories.withColumn(
        "records", evaluate_once(aggregate(epochs, empty_array, append_if_improved))
    )
    exploded = runs.withColumn("last", size("records") - 1).select(
        *_key_columns(histories), "last", posexplode("records").alias("place", "record")
    )
    is_best = (col("place") == col("last")).alias("kept")
    return exploded.select(*_key_columns(histories), "record.*", is_best)


def simulate_early_stopping(histories: DataFrame, stop_accuracy: float) -> DataFrame:
    """Compare each full run with stopping at the first epoch that reaches ``stop_accuracy``."""
    accuracies = _nullify_non_finite("val_acc")
    position = array_position(
        transform(accuracies, lambda value: value >= stop_accuracy), True
    )
    stop_epoch = when(position > 0, position.cast("int"))
    epochs_completed = coalesce(stop_epoch, size(accuracies))
    return histories.select(
        *_key_columns(histories),
        size(accuracies).alias("n_epochs"),
        stop_epoch.alias("stop_epoch"),
        epochs_completed.alias("epochs_kept"),
        _best_accuracy(F.slice(accuracies, 1, epochs_completed)).alias("best_kept"),
        _best_accuracy(accuracies).alias("best_overall"),
    )


def learning_curves(histories: DataFrame) -> DataFrame:
    """Unpivot finite metric values into ``phase``, ``metric``, ``epoch`` and ``metric_value``."""
    key_columns = _key_columns(histories)
    points = histories.unpivot(
        key_columns, list(METRIC_COLUMNS), "series", "items"
    ).select(*key_columns, "series", posexplode("items").alias("place", "metric_value"))
    return points.filter(is_finite("metric_value")).select(
        *key_columns,
        substring_index("series", "_", 1).alias("phase"),
        substring_index("series", "_", -1).alias("metric"),
        (col("place") + 1).alias("epoch"),
        "metric_value",
    )


def rank_runs(histories: DataFrame) -> DataFrame:
    """Return each run's best validation accuracy, best epoch and rank; ties share a ``place``."""
    accuracies = _nullify_non_finite("val_acc")
    best_accuracy = when(array_max(accuracies) > 0, array_max(accuracies))
    runs = histories.select(
        "run_id",
        array_position(accuracies, best_accuracy).cast("int").alias("best_epoch"),
        best_accuracy.alias("best_val_acc"),
    )
    accuracy_counts = (
        runs.filter(isnotnull("best_val_acc")).groupBy("best_val_acc").count()
    )
    ranks = with_running_sums(
        with_range_bucket(accuracy_counts, "best_val_acc", "band"),
        {"as_good": col("count")},
        by=(),
        bucket=-col("band"),
        order=[desc("best_val_acc")],
    ).select("best_val_acc", (col("as_good") - col("count") + 1).alias("place"))
    return lookup_join(runs, ranks, ["best_val_acc"], salt_by="run_id", how="left")
