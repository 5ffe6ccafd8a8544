"""Classification metrics, aggregated from the per-row output of :func:`evaluate_predictions`.

``by`` lists the grouping columns, such as a run ID. If empty, metrics cover the whole DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from mienframe.defaults import N_CLASSES
from mienframe.functions import scores
from mienframe.operators.validation import is_valid_class

# Approximate quantiles have a relative rank error of 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Add ``pred``, ``confidence``, ``loss`` and ``correct`` from ``logits`` and ``label``.

    All four are null if the logits are not finite or the label is outside their class range.
    """
    is_valid = scores.is_gradable("logits", "label")
    result_columns = {
        "pred": scores.top_class("logits"),
        "confidence": scores.confidence("logits"),
        "loss": scores.cross_entropy("logits", "label"),
    }
    predictions = scored.withColumns(
        {name: when(is_valid, column) for name, column in result_columns.items()}
    )
    return predictions.withColumn("correct", col("pred") == col("label"))


def _accuracy_aggregates() -> list[Column]:
    n_rows = count("correct")
    n_correct = count_if("correct")
    return [
        n_rows.alias("n_rows"),
        (count("*") - n_rows).alias("n_skipped"),
        n_correct.alias("n_correct"),
        scores.percentage(n_correct, n_rows).alias("accuracy"),
    ]


def _mean_loss() -> Column:
    return coalesce(avg("loss"), lit(0.0)).alias("loss")


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute top-1 accuracy as a percentage and count the rows that could not be evaluated."""
    return predictions.groupBy(*by).agg(*_accuracy_aggregates())


def cross_entropy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean loss, or 0 if there are no valid rows."""
    return predictions.groupBy(*by).agg(count("loss").alias("n_rows"), _mean_loss())


def evaluate(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and mean loss in a single pass."""
    return predictions.groupBy(*by).agg(*_accuracy_aggregates(), _mean_loss())


def _in_class_range(n_classes: int) -> Column:
    return is_valid_class("label", n_classes) & is_valid_class("pred", n_classes)


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), n_classes: int | None = N_CLASSES
) -> DataFrame:
    """Return non-zero confusion matrix cells for the first ``n_classes``, or all if ``None``."""
    is_included = isnotnull("pred") if n_classes is None else _in_class_range(n_classes)
    return (
        predictions.filter(is_included)
        .groupBy(*by, "label", "pred")
        .agg(count("*").alias("n"))
    )


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = (), n_classes: int = N_CLASSES
) -> DataFrame:
    """Return one row per group and true ``label``, with ``counts`` indexed by predicted class.

    Every group gets a dense matrix, even if all of its counts are zero.
    """
    cell_index = when(
        _in_class_range(n_classes), col("label") * n_classes + col("pred")
    )
    nonzero_cells = collect_list(when(isnotnull("cell"), struct("cell", "count")))
    matrices = (
        predictions.groupBy(*by, cell_index.alias("cell"))
        .count()
        .groupBy(*by)
        .agg(map_from_entries(nonzero_cells).alias("cells"))
    )

    def get_cell_count(pred: Column) -> Column:
        return coalesce(
            try_element_at("cells", col("label") * n_classes + pred), lit(0)
        )

    classes = sequence(lit(0), lit(n_classes - 1))
    matrix_rows = matrices.withColumn("label", explode(classes))
    return matrix_rows.select(
        *by, "label", transform(classes, get_cell_count).alias("counts")
    )


def class_recall_precision(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each class's recall and precision percentages and most common misclassification."""
    # Each cell counts once for its true class and once for its predicted class.
    cells_by_class = confusion_counts(predictions, by, None).select(
        "*", posexplode(array("label", "pred")).alias("side", "class_id")
    )
    is_true_class = col("side") == 0
    is_correct = col("label") == col("pred")

    def sum_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    n_true = sum_if(is_true_class)
    n_pred = sum_if(~is_true_class)
    scaled_tp = 100.0 * sum_if(is_true_class & is_correct)
    most_common_error = F.min(
        when(is_true_class & ~is_correct, struct(-col("n"), "pred"))
    )
    return cells_by_class.groupBy(*by, "class_id").agg(
        n_true.alias("n_true"),
        n_pred.alias("n_pred"),
        try_divide(scaled_tp, n_true).alias("recall_pct"),
        try_divide(scaled_tp, n_pred).alias("precision_pct"),
        most_common_error["pred"].alias("mistaken_for"),
    )


def _top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group. Spark pushes the group limit below the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def sample_predictions(
    predictions: DataFrame, order: str, by: Sequence[str] = (), limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` valid predictions per group, with a 0-based ``sample_no``."""
    samples = _top_n_per_group(
        predictions.filter(isnotnull("pred")), by, [order], limit
    )
    return samples.withColumn("sample_no", col("place") - 1).drop("place")


def worst_predictions(
    predictions: DataFrame, order: str, by: Sequence[str] = (), limit: int = 5
) -> DataFrame:
    """Return each group's highest-loss misclassified rows, with a 1-based rank in ``place``.

    Losses are compared after rounding to six decimal places, and ties are broken by ``order``.
    """
    misclassified = predictions.filter(col("pred") != col("label"))
    return _top_n_per_group(
        misclassified, by, [F.round("loss", 6).desc(), order], limit
    )


def confidence_quantiles(
    predictions: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute approximate confidence quantiles separately for correct and incorrect predictions."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("confidence", fractions, QUANTILE_ACCURACY)
    columns = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    groups = predictions.filter(isnotnull("correct")).groupBy(*by, "correct")
    return groups.agg(count("*").alias("n"), *columns)
