"""Evaluate saved models."""

from __future__ import annotations

from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, encode, lit, posexplode, struct, when

from mienframe import storage
from mienframe.defaults import N_CLASSES
from mienframe.functions.expressions import evaluate_once
from mienframe.functions.pixels import decode_pixels
from mienframe.models.head import Head
from mienframe.operators import metrics
from mienframe.operators.charts import render_curve_charts
from mienframe.operators.classes import attach_class_names
from mienframe.operators.gradients import Probe, measure
from mienframe.operators.histories import aggregate_history, learning_curves
from mienframe.operators.scoring import image_logits
from mienframe.operators.sizing import create_local_dataframe, repartition_small_scan
from mienframe.operators.validation import with_labels
from mienframe.sources.checkpoints import SavedModel, checkpoint_validation_error
from mienframe.sources.csv import read_labelled_csv
from mienframe.sources.files import write_files
from mienframe.sources.histories import read_history

HEADS_PER_PASS = 1000


class Evaluation(NamedTuple):
    """Output tables of :func:`evaluate_model`, each written to a directory of the same name."""

    scores: DataFrame
    metrics: DataFrame
    confusion: DataFrame
    samples: DataFrame
    curves: DataFrame


def evaluate_model(
    spark: SparkSession,
    test_csv: str,
    model: SavedModel,
    output_dir: str,
    history_path: str | None = None,
) -> Evaluation:
    """Score a test CSV once and report loss, accuracy, confusion matrix and the first predictions.

    Rows with an unknown class or an invalid image are counted in ``n_skipped``. Learning curves
    are built from ``history_path``, which defaults to the run history in ``output_dir``, and are
    also plotted in ``charts``. If there is no history, the curves are empty.
    """
    storage.require_path(spark, test_csv, "Test CSV")
    network = model.load(spark)

    def write_output(df: DataFrame, name: str) -> DataFrame:
        return storage.write_table(df, f"{output_dir}/{name}")

    def with_class_names(df: DataFrame) -> DataFrame:
        return attach_class_names(
            df, model.class_names, true_name="label", pred_name="pred"
        )

    test_df = with_labels(
        repartition_small_scan(read_labelled_csv(spark, test_csv), "_order")
    )
    logits = evaluate_once(
        image_logits(decode_pixels("pixels"), network, model.image_size)
    )
    logits_df = test_df.select("_order", "label", logits.alias("logits"))
    scores_df = write_output(metrics.evaluate_predictions(logits_df), "scores")

    confusion_df = metrics.confusion_matrix(
        scores_df, n_classes=model.n_classes
    ).select("label", posexplode("counts").alias("pred", "n"))
    samples_df = with_class_names(metrics.sample_predictions(scores_df, "_order"))
    history_df = read_history(spark, history_path or f"{output_dir}/history.parquet")
    evaluation = Evaluation(
        scores_df,
        write_output(metrics.evaluate(scores_df), "metrics"),
        write_output(with_class_names(confusion_df), "confusion"),
        write_output(
            samples_df.select("sample_no", "true_name", "pred_name", "confidence"),
            "samples",
        ),
        write_output(learning_curves(aggregate_history(history_df)), "curves"),
    )
    charts_df = render_curve_charts(evaluation.curves).select(
        concat("metric", lit(".svg")).alias("file_name"),
        encode("svg", "UTF-8").alias("content"),
    )
    write_files(charts_df, f"{output_dir}/charts")
    return evaluation


def validate_checkpoints(
    val_df: DataFrame,
    checkpoints_df: DataFrame,
    n_features: int,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Evaluate all valid checkpoints, batching multiple heads per scan, and flag the best.

    The best checkpoint has the highest nonzero accuracy; ties are broken by ascending name.
    """
    is_valid = checkpoint_validation_error(n_classes, n_features).isNull()
    parameters = when(is_valid, struct("weights", "bias"))
    heads_df = checkpoints_df.select("checkpoint_name", parameters)
    checkpoint_names, results = [], {}
    for batch in batched(heads_df.toLocalIterator(), HEADS_PER_PASS):
        probes = {name: Probe(Head.of(*head)) for name, head in batch if head}
        results |= zip(probes, measure(val_df, list(probes.values())))
        checkpoint_names += [name for name, _ in batch]
    best_name = max(
        sorted(results), key=lambda name: results[name].n_correct, default=None
    )

    def build_result_row(name: str) -> tuple:
        if name not in results:
            return name, False, None, None, None, False
        totals = results[name]
        is_best = name == best_name and totals.n_correct > 0
        return name, True, totals.n_rows, totals.loss, totals.accuracy, is_best

    schema = """checkpoint_name string, sound boolean, n_rows bigint, val_loss double,
        val_acc double, is_best boolean"""
    return create_local_dataframe(
        val_df.sparkSession, map(build_result_row, checkpoint_names), schema
    )
