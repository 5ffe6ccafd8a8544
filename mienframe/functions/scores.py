"""Compute probabilities, predictions and losses from arrays of logits, in double precision.

Each row's maximum logit is subtracted before exponentiation to avoid overflow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    exp,
    get,
    greatest,
    lit,
    ln,
    size,
    transform,
    when,
    zip_with,
)

from mienframe.functions.expressions import ColumnOrName, as_column, let


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: ColumnOrName) -> Column:
    return when(F.abs(value) < math.inf, as_column(value))


def all_finite(values: ColumnOrName) -> Column:
    """Return whether an array is non-empty and all its elements are finite."""
    # With a null element and no match, array_contains returns null, which is coalesced to false.
    has_no_nan = ~array_contains(values, lit(math.nan).cast("float"))
    is_bounded = (array_max(values) < math.inf) & (array_min(values) > -math.inf)
    return coalesce(has_no_nan & is_bounded, lit(False))


def is_gradable(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Return whether the logits are finite and the label is a valid class index."""
    in_range = as_column(label).between(0, size(logits) - 1)
    return coalesce(all_finite(logits) & in_range, lit(False))


def _max_logit(logits: ColumnOrName) -> Column:
    return array_max(logits).cast("double")


def _shifted_exp(logits: ColumnOrName) -> Column:
    return let(
        _max_logit(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to class probabilities."""

    def normalize(values: Column) -> Column:
        return let(
            _array_sum(values), lambda total: transform(values, lambda x: x / total)
        )

    return let(_shifted_exp(logits), normalize)


def top_class(logits: ColumnOrName) -> Column:
    """Return the argmax of the logits, breaking ties by the lowest class index."""
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def confidence(logits: ColumnOrName) -> Column:
    """Return the highest class probability as a percentage."""
    return 100 * (1 / _array_sum(_shifted_exp(logits)))


def cross_entropy(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the per-row cross-entropy loss, or null if the label is not a valid class index."""
    return ln(_array_sum(_shifted_exp(logits))) + (
        _max_logit(logits) - get(logits, as_column(label))
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / max(total, 1)``, treating a null ``part`` as 0."""
    return safe_mean(100.0 * as_column(part), total)


def safe_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / max(count, 1)``, treating a null ``total`` as 0."""
    return coalesce(total, lit(0.0)) / greatest(count, lit(1))


def linear_logits(head: ColumnOrName, features: ColumnOrName) -> Column:
    """Compute logits from a linear ``head`` column holding ``[*weights, bias]`` for each class."""

    def compute_logit(parameters: Column) -> Column:
        terms = zip_with(
            parameters, features, lambda weight, x: weight * coalesce(x, lit(1))
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    return transform(head, compute_logit)
