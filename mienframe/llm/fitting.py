"""Draw a bounded sample of labelled texts and fit small models to it."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, octet_length, xxhash64

from mienframe.session import ship_package
from mienframe.storage import materialize


@dataclass(frozen=True)
class TrainingSample:
    """Texts with targets in [0, 1] and sample weights (mean 1) that restore class proportions."""

    texts: list[str]
    targets: np.ndarray
    weights: np.ndarray


def key_and_size(text_col: str) -> tuple[Column, Column]:
    """Return the hash key and byte size columns that :func:`fit_on_sample` uses for sampling."""
    return xxhash64(text_col).alias("key"), octet_length(text_col).alias("n_bytes")


def _select_sample(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> dict[int, tuple[float, float]]:
    """Draw a stratified sample and map each sampled key to its target and sample weight."""
    distinct_df = materialize(
        labelled_df.dropna()
        .groupBy("key", "n_bytes")
        .agg(avg("target").alias("target"))
    )
    is_positive = col("target") >= 0.5
    sample_by_key = {}
    for label, class_size in distinct_df.groupBy(is_positive).count().collect():
        remaining_bytes, sampled_rows = max_bytes // 2, []
        # Keys are uniformly distributed, so prefilter to those that can be among the smallest.
        is_candidate = col("key") / 2.0**64 + 0.5 <= (max_rows + 100) / class_size
        for row in (
            distinct_df.filter((is_positive == label) & is_candidate)
            .orderBy("key")
            .take(max_rows // 2)
        ):
            if row.n_bytes <= remaining_bytes:
                remaining_bytes -= row.n_bytes
                sampled_rows.append(row)
        sample_by_key |= {
            row.key: (row.target, class_size / len(sampled_rows))
            for row in sampled_rows
        }
    return sample_by_key


def fit_on_sample[Model](
    fit: Callable[[TrainingSample], Model],
    labelled_df: DataFrame,
    texts_df: DataFrame,
    max_rows: int,
    max_bytes: int,
) -> Model:
    """Apply ``fit`` to a deterministic sample of distinct, untruncated texts within both limits.

    ``labelled_df`` has each text's :func:`key_and_size` columns and ``target``; ``texts_df`` has a
    ``text`` column. ``max_rows`` and ``max_bytes`` are split evenly between targets below 0.5 and
    the rest. Duplicates count once, with their mean target. Only the sampled texts are shuffled,
    to a single task that returns just the model to the driver.
    """
    sample_by_key = _select_sample(labelled_df, max_rows, max_bytes)
    if not sample_by_key:
        return fit(TrainingSample([], np.zeros(0), np.zeros(0)))
    ship_package(texts_df.sparkSession)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row["key"], row["text"]) for batch in batches for row in batch.to_pylist()
        )
        targets, weights = np.array([sample_by_key[key] for key, _ in rows]).T
        model = fit(
            TrainingSample(
                [text for _, text in rows], targets, weights / weights.mean()
            )
        )
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    keyed_df = texts_df.select(*key_and_size("text"), "text")
    sample_df = (
        keyed_df.filter(f"key IN ({', '.join(map(str, sample_by_key))})")
        .distinct()
        .repartition(1)
    )
    (model_row,) = sample_df.mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(model_row.model)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int
) -> np.ndarray:
    """Minimize an objective with resilient propagation (Rprop), starting from zero weights.

    Each weight has its own step size, so rare and frequent features converge at similar rates and
    there is no learning rate to tune.
    """
    weights = np.zeros(size)
    step_sizes = np.full(size, 0.1)
    prev_direction = np.zeros(size)
    for _ in range(steps):
        direction = np.sign(gradient(weights))
        sign_product = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.3, 0.5], 1),
            2,
        )
        prev_direction = np.where(sign_product < 0, 0, direction)
        weights -= prev_direction * step_sizes
    return weights


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | float = 1.0,
    ridge: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on a few dense features and return (coefficients, intercept)."""
    design_matrix = np.column_stack([features, np.ones(len(features))])

    def gradient(params):
        return (
            design_matrix.T @ (weights * (sigmoid(design_matrix @ params) - targets))
            + ridge * params
        )

    params = minimize(gradient, design_matrix.shape[1], steps=300)
    return params[:-1], float(params[-1])
