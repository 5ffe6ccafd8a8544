"""Predictions and test metrics computed from the logits stored by previous runs.

The input may contain duplicate scores. Each query selects only the columns it needs before
deduplicating, to minimize shuffle size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from mienframe.defaults import CLASS_NAMES
from mienframe.functions import captions, scores
from mienframe.operators import metrics
from mienframe.operators.scoring import predict
from mienframe.queries.project import with_class_names
from mienframe.sources.tables import read_table

_RUN_KEYS = ["run_id"]
_SCORE_KEYS = ["run_id", "row_index"]


def _read_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    finite_df = read_table(spark, data_dir, "sample_scores").filter(
        scores.all_finite("logits")
    )
    return predict(finite_df).select(*_SCORE_KEYS, *columns).distinct()


def read_evaluated_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the deduplicated score keys and ``columns`` from ``metrics.evaluate_predictions``."""
    evaluated_df = metrics.evaluate_predictions(
        read_table(spark, data_dir, "sample_scores")
    )
    return evaluated_df.select(*_SCORE_KEYS, *columns).distinct()


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class probabilities for each score."""
    probabilities = posexplode(scores.softmax("logits")).alias(
        "class_id", "probability"
    )
    return _read_predictions(spark, data_dir, "logits").select(
        *_SCORE_KEYS, probabilities
    )


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class, class name and confidence for each score."""
    df = with_class_names(
        _read_predictions(spark, data_dir, "pred", "confidence"),
        data_dir,
        pred_name="pred",
    )
    return df.select(*_SCORE_KEYS, "pred", "pred_name", "confidence")


def caption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the captions and report line for each prediction."""
    df = _read_predictions(spark, data_dir, "label", "pred", "confidence")
    return with_class_names(df, data_dir, true_name="label", pred_name="pred").select(
        *_SCORE_KEYS,
        captions.format_image_caption("pred_name", "confidence").alias("image_caption"),
        captions.format_row_caption("true_name", "pred_name", "confidence").alias(
            "row_caption"
        ),
        captions.format_report_line("pred", "pred_name", "confidence").alias(
            "report_line"
        ),
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-1 accuracy of each run."""
    return metrics.accuracy(
        read_evaluated_scores(spark, data_dir, "correct"), _RUN_KEYS
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean test loss of each run."""
    return metrics.cross_entropy(
        read_evaluated_scores(spark, data_dir, "loss"), _RUN_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's confusion matrix, with true classes as rows and predictions as columns."""
    matrix_df = metrics.confusion_matrix(
        read_evaluated_scores(spark, data_dir, "label", "pred"), _RUN_KEYS
    )
    count_columns = [
        col("counts")[label].alias(name) for label, name in CLASS_NAMES.items()
    ]
    with_names_df = with_class_names(matrix_df, data_dir, true_name="label")
    return with_names_df.select("run_id", "label", "true_name", *count_columns)


def class_recall_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, precision and the most common misclassification per run and class."""
    metrics_df = metrics.class_recall_precision(
        read_evaluated_scores(spark, data_dir, "label", "pred"), _RUN_KEYS
    )
    metric_columns = "n_true", "n_pred", "recall_pct", "precision_pct", "mistaken_for"
    with_names_df = with_class_names(metrics_df, data_dir, class_name="class_id")
    return with_names_df.select("run_id", "class_id", "class_name", *metric_columns)


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five test predictions of each run."""
    evaluated_df = read_evaluated_scores(spark, data_dir, "label", "pred", "confidence")
    samples_df = metrics.sample_predictions(evaluated_df, "row_index", _RUN_KEYS)
    with_names_df = with_class_names(
        samples_df, data_dir, true_name="label", pred_name="pred"
    )
    return with_names_df.select(
        "run_id", "sample_no", "row_index", "true_name", "pred_name", "confidence"
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five misclassifications with the highest loss in each run."""
    evaluated_df = read_evaluated_scores(spark, data_dir, "label", "pred", "loss")
    worst_df = metrics.worst_predictions(evaluated_df, "row_index", _RUN_KEYS)
    with_names_df = with_class_names(
        worst_df, data_dir, true_name="label", pred_name="pred"
    )
    return with_names_df.select(
        "run_id", "place", "row_index", "true_name", "pred_name", "loss"
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's confidence quantiles for correct and incorrect predictions."""
    evaluated_df = read_evaluated_scores(spark, data_dir, "correct", "confidence")
    return metrics.confidence_quantiles(evaluated_df, _RUN_KEYS)
