"""Training progress metrics computed from logs with one record per mini-batch.

Records may be duplicated, late or missing. A batch is complete if its loss is finite and its
``n_correct`` is not null. Metrics include only complete batches, weighted by batch size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from mienframe.functions.expressions import integer_divide
from mienframe.functions.scores import is_finite, safe_mean, percentage
from mienframe.operators.ranking import with_running_sums

_BATCH_KEYS = ["run_id", "epoch", "phase", "batch_index"]
_EPOCH_KEYS = ["run_id", "epoch"]
_REPORTS_PER_BUCKET = 4096


def deduplicate_batches(logs: DataFrame) -> DataFrame:
    """Return one row per batch with ``rows``, ``loss`` and ``correct`` sums, null if incomplete."""
    is_complete = is_finite("mean_loss") & isnotnull("n_correct")
    sums = {
        "rows": col("n_rows"),
        "loss": col("mean_loss") * col("n_rows"),
        "correct": col("n_correct"),
    }
    sum_cols = [when(is_complete, value).alias(name) for name, value in sums.items()]
    return logs.select(*_BATCH_KEYS, *sum_cols).dropDuplicates(_BATCH_KEYS)


def running_metrics(logs: DataFrame, interval: int = 50) -> DataFrame:
    """Report running training loss and accuracy within each epoch, every ``interval`` batches."""
    batches = deduplicate_batches(logs.filter(col("phase") == "train")).filter(
        isnotnull("rows")
    )
    # Pre-aggregate by report: each batch first counts towards the report at or after its index.
    index = col("batch_index")
    report_index = integer_divide(index, interval) + (index % interval > 0).cast("int")
    report_totals = batches.groupBy(*_EPOCH_KEYS, report_index.alias("report")).agg(
        F.max(when(index % interval == 0, index)).alias("batch_index"),
        *(F.sum(name).alias(name) for name in ("rows", "loss", "correct")),
    )
    sum_cols = {f"{name}_seen": col(name) for name in ("rows", "loss", "correct")}
    bucket = integer_divide("report", _REPORTS_PER_BUCKET)
    running_totals = with_running_sums(
        report_totals, sum_cols, _EPOCH_KEYS, bucket, ["report"]
    )
    return running_totals.filter(isnotnull("batch_index")).select(
        *_EPOCH_KEYS,
        "batch_index",
        "rows_seen",
        safe_mean("loss_seen", "rows_seen").alias("avg_loss"),
        percentage("correct_seen", "rows_seen").alias("avg_acc"),
    )


def _phase_metrics(phase: str) -> list[Column]:
    n_rows, total_loss, n_correct = (
        coalesce(F.sum(when(col("phase") == phase, col(name))), lit(0))
        for name in ("rows", "loss", "correct")
    )
    return [
        n_rows.alias(f"{phase}_rows"),
        safe_mean(total_loss, n_rows).alias(f"{phase}_loss"),
        percentage(n_correct, n_rows).alias(f"{phase}_acc"),
    ]


def epoch_metrics(logs: DataFrame) -> DataFrame:
    """Compute train and validation row counts, loss and accuracy per epoch. Supports streaming."""
    return (
        deduplicate_batches(logs)
        .groupBy(*_EPOCH_KEYS)
        .agg(
            *_phase_metrics("train"),
            *_phase_metrics("val"),
            count_if(isnull("rows")).alias("n_skipped"),
            count("*").alias("n_batches"),
        )
    )


def run_progress(epochs: DataFrame, stop_accuracy: float) -> DataFrame:
    """Summarize :func:`epoch_metrics` per run: progress, best epoch and early stopping epoch."""
    accuracy = col("val_acc")
    best = F.min(when(accuracy > 0, struct(-accuracy, "epoch")))
    return epochs.groupBy("run_id").agg(
        F.sum("n_batches").alias("n_batches"),
        F.max("epoch").alias("last_epoch"),
        F.max(accuracy).alias("best_val_acc"),
        best["epoch"].alias("best_epoch"),
        F.min(when(accuracy >= stop_accuracy, col("epoch"))).alias("stop_epoch"),
    )
