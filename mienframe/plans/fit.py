"""Train classifier heads on DataFrames of ``label`` and precomputed ``features``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from mienframe.defaults import LEARNING_RATE, N_CLASSES, WEIGHT_DECAY
from mienframe.functions.arrow import pack_floats
from mienframe.models.adamw import AdamW
from mienframe.models.head import Head
from mienframe.operators.batching import step_for_position
from mienframe.operators.classes import class_weights
from mienframe.operators.gradients import Probe, Totals, measure
from mienframe.operators.joins import lookup_join, materialize_and_cache
from mienframe.operators.ranking import with_ordered_row_number
from mienframe.operators.sampling import SAMPLERS
from mienframe.operators.sizing import (
    cached,
    collect_small,
    create_local_dataframe,
    task_count,
)
from mienframe.plans.runs import Run, Settings
from mienframe.storage import materialize

# Bias for classes with no training rows: finite, but low enough that they are never predicted.
ABSENT_CLASS_BIAS = -1000.0


def _build_sampling_schedule(
    labels_df: DataFrame, run: Run, id_column: str, output_column: str
) -> DataFrame:
    """Build a per-row map from global training step to the number of times the row is sampled.

    All epochs are sampled up front from IDs and labels to avoid shuffling features every epoch.
    """
    settings = run.settings
    sampler = SAMPLERS[settings.sampler](labels_df, id_column, settings.seed)
    step_in_epoch = run.divide_epoch(sampler.n_rows)
    global_step = ((col("epoch") - 1) * run.steps_per_epoch + step_in_epoch).alias(
        "step"
    )
    sample_counts = (
        sampler.draw(1, settings.epochs).groupBy(id_column, global_step).count()
    )
    entries = collect_list(struct("step", "count"))
    return sample_counts.groupBy(id_column).agg(
        map_from_entries(entries).alias(output_column)
    )


def _build_training_table(
    train_df: DataFrame,
    val_df: DataFrame,
    schedule_columns: dict[Run, str],
    id_column: str,
) -> DataFrame:
    """Union both splits with an ``is_train`` flag and a column for each sampling schedule."""
    df = train_df.select(id_column, "label", "features", lit(True).alias("is_train"))
    if schedule_columns:
        labels_df = materialize(train_df.select(id_column, "label"))
        for run, name in schedule_columns.items():
            df = df.join(
                _build_sampling_schedule(labels_df, run, id_column, name),
                id_column,
                "left",
            )
    holdout_df = val_df.select("label", "features", lit(False).alias("is_train"))
    df = df.drop(id_column).unionByName(holdout_df, allowMissingColumns=True)
    if dict(df.dtypes)["features"] == "array<float>":
        df = df.withColumn("features", pack_floats("features"))
    # Materialize so sampling is not replanned on each pass or recomputed after executor loss.
    return materialize(df) if schedule_columns else df


def fit_heads(
    train_df: DataFrame,
    val_df: DataFrame,
    runs: Sequence[Run],
    id_column: str = "sample_id",
) -> None:
    """Train each run's head independently until the run finishes.

    All runs share each scan of the cached features. End-of-epoch validation also shares a scan
    with the next training step, since both use the same weights.
    """
    schedule_columns = {
        run: f"schedule_{i}" for i, run in enumerate(runs) if run.settings.sampler
    }
    df = _build_training_table(train_df, val_df, schedule_columns, id_column)
    is_train = col("is_train")
    is_val = ~col("is_train")

    def get_next_batch_weights(run: Run) -> Column:
        step = len(run.history) * run.steps_per_epoch + run.step
        return (
            try_element_at(schedule_columns[run], lit(step))
            if run in schedule_columns
            else is_train
        )

    with cached(df):
        while active_runs := [run for run in runs if not run.finished]:
            runs_to_validate = [run for run in active_runs if run.awaits_validation]
            val_probes = [Probe(run.model, is_val) for run in runs_to_validate]
            train_probes = [
                Probe(run.model, get_next_batch_weights(run), gradient=True)
                for run in active_runs
            ]
            totals = measure(df, val_probes + train_probes)
            for run, val_totals in zip(runs_to_validate, totals):
                run.end_epoch(val_totals)
            for run, batch_totals in zip(active_runs, totals[len(runs_to_validate) :]):
                if not run.finished:
                    run.learn(batch_totals)


def fit_head(
    train_df: DataFrame,
    val_df: DataFrame,
    initial_head: Head,
    output_dir: str,
    settings: Settings = Settings(),
    resumable: bool = False,
    id_column: str = "sample_id",
) -> Run:
    """Train one head, saving its best checkpoint and training history to ``output_dir``."""
    run = Run(train_df.sparkSession, output_dir, initial_head, settings, resumable)
    fit_heads(train_df, val_df, [run], id_column)
    return run


def sweep_learning_rates(
    train_df: DataFrame,
    val_df: DataFrame,
    test_df: DataFrame,
    initial_head: Head,
    learning_rates: Sequence[float],
    output_dir: str,
    settings: Settings = Settings(),
    id_column: str = "sample_id",
) -> DataFrame:
    """Train one head per learning rate in ``output_dir/trial-<n>`` and test its best epoch."""
    spark = train_df.sparkSession
    runs = [
        Run(
            spark,
            f"{output_dir}/trial-{trial}",
            initial_head,
            replace(settings, rate=rate),
        )
        for trial, rate in enumerate(learning_rates, 1)
    ]
    fit_heads(train_df, val_df, runs, id_column)
    test_totals = measure(test_df, [Probe(run.best_model) for run in runs])

    def get_trial_metrics(run: Run, totals: Totals) -> tuple:
        best = run.best_epoch
        metrics = best.epoch, best.val_acc, totals.loss, totals.accuracy
        return metrics if best.saved else (None,) * len(metrics)

    trials = [
        (trial, run.settings.rate, len(run.history), *get_trial_metrics(run, totals))
        for trial, (run, totals) in enumerate(zip(runs, test_totals), 1)
    ]
    schema = """trial int, rate double, epochs_run int, best_epoch int, best_val_acc double,
        test_loss double, test_acc double"""
    return create_local_dataframe(spark, trials, schema)


def _assign_equal_batches(df: DataFrame, n_steps: int, id_column: str) -> DataFrame:
    n_rows = df.count()
    numbered_df = with_ordered_row_number(df, id_column).coalesce(
        task_count(df.sparkSession, n_rows)
    )
    return numbered_df.select(
        "label", "features", step_for_position("pos", n_rows, n_steps).alias("step")
    )


def train_epoch(
    train_df: DataFrame,
    initial_head: Head,
    n_steps: int,
    learning_rate: float = LEARNING_RATE,
    weight_decay: float = WEIGHT_DECAY,
    id_column: str = "sample_id",
) -> tuple[Head, DataFrame]:
    """Train for one epoch with a fresh optimizer, using equal-sized batches in ID order.

    Returns the updated head and one row per batch: its size, the running loss and accuracy (each
    batch is scored before its update), and ``moved``, the L2 distance from the initial parameters.
    """
    head = initial_head
    optimizer = AdamW(learning_rate, weight_decay)
    running_totals = Totals()
    report = []
    with (
        cached(train_df.select(id_column, "label", "features")) as df,
        cached(_assign_equal_batches(df, n_steps, id_column)) as batched_df,
    ):
        for step in range(n_steps):
            (batch_totals,) = measure(
                batched_df, [Probe(head, col("step") == step, gradient=True)]
            )
            if batch_totals.n_rows:
                running_totals += batch_totals
                head = head.with_parameters(
                    optimizer.update(head.parameters, batch_totals.gradient)
                )
                distance = float(
                    np.linalg.norm(head.parameters - initial_head.parameters)
                )
                report.append(
                    (
                        step,
                        batch_totals.n_rows,
                        running_totals.loss,
                        running_totals.accuracy,
                        distance,
                    )
                )
    schema = "batch_id int, n_rows bigint, running_loss double, running_acc double, moved double"
    return head, create_local_dataframe(train_df.sparkSession, report, schema)


def fit_balanced_head(
    train_df: DataFrame,
    n_features: int,
    n_classes: int = N_CLASSES,
    reg_param: float = 0.01,
    id_column: str = "sample_id",
) -> Head:
    """Fit a class-balanced head to convergence using MLlib logistic regression.

    Weighting rows by inverse class frequency gives the expected loss under balanced sampling.
    ``reg_param`` is the L2 regularization strength, which is small by default.
    """
    weights_df = materialize_and_cache(class_weights(train_df))
    observed_labels = sorted(
        row.label for row in collect_small(weights_df, "classes", n_classes)
    )
    head = Head.zeros(n_classes, n_features)
    head.bias[np.setdiff1d(range(n_classes), observed_labels)] = ABSENT_CLASS_BIAS
    if len(observed_labels) < 2:
        return head
    weighted_df = lookup_join(
        train_df, weights_df, ["label"], salt_by=id_column, counts="n"
    ).select(
        (array_position(lit(observed_labels), col("label")) - 1)
        .cast("double")
        .alias("label"),
        array_to_vector(col("features")).alias("features"),
        "weight",
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=reg_param
    )
    model = estimator.fit(weighted_df)
    head.weights[observed_labels] = model.coefficientMatrix.toArray()
    head.bias[observed_labels] = model.interceptVector.toArray()
    return head
