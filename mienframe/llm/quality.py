"""A weakly supervised text quality classifier that needs no ground-truth labels.

Heuristic labelling functions vote on every document and a label model aggregates their votes. Its
posteriors train a linear model on hashed features, which also covers texts where they all abstain.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from mienframe.functions.expressions import ColumnOrName
from mienframe.llm.arrays import (
    group_offsets,
    combine_hashes,
    hash_to_bucket,
    to_struct_array,
)
from mienframe.llm.fitting import (
    TrainingSample,
    fit_on_sample,
    key_and_size,
    minimize,
    sigmoid,
)
from mienframe.llm.texts import SpanHasher, Words, chunk_texts, map_texts, or_empty
from mienframe.llm.weak_labels import LabelModel, vote
from mienframe.storage import materialize

METRICS_SCHEMA = """struct<words: bigint, word_length: double, short_words: double, capitals: double,
    numbers: double, symbols: double, sentence_ends: double, echoes: double, repeats: double>"""

_FEATURE_BITS = 18
_SENTENCE_ENDS = [ord(mark) for mark in ".?!。？！।"]


def _repeats_previous_word(words: Words) -> np.ndarray:
    return (words.hashes == np.roll(words.hashes, 1)) & words.follows


def _is_capital(words: Words, positions: np.ndarray) -> np.ndarray:
    return words.raw[positions] != words.folded[positions]


def _is_number(words: Words) -> np.ndarray:
    return words.raw[words.start] - np.uint32(ord("0")) < 10


def _compute_batch_metrics(texts: Sequence[str]) -> pa.Array:
    words = Words(texts)
    lengths = words.end - words.start
    n_words = np.maximum(words.counts, 1)
    symbol_positions = np.flatnonzero((words.folded == 0) & (words.raw > ord(" ")))
    ends_sentence = np.isin(words.raw[words.end], _SENTENCE_ENDS)
    ends_sentence &= words.raw[words.end] != words.raw.take(words.end + 1, mode="clip")
    trigrams, offsets = words.shingles(3)
    repeats = [
        np.count_nonzero(np.diff(np.sort(trigrams[a:b])) == 0)
        for a, b in pairwise(offsets)
    ]
    return to_struct_array(
        words=words.counts,
        word_length=words.total(lengths) / n_words,
        short_words=words.total(lengths <= 3) / n_words,
        capitals=words.total(_is_capital(words, words.end - 1)) / n_words,
        numbers=words.total(_is_number(words)) / n_words,
        symbols=np.diff(np.searchsorted(symbol_positions, words.origin)) / n_words,
        sentence_ends=words.total(ends_sentence) / n_words,
        echoes=words.total(_repeats_previous_word(words)) / n_words,
        repeats=repeats / n_words,
    )


def compute_text_metrics(text: ColumnOrName) -> Column:
    """Return a ``METRICS_SCHEMA`` struct of the word count and metrics normalized by it.

    ``echoes`` is the rate of consecutive duplicate words and ``repeats`` is the rate of duplicate
    word trigrams. All fields are 0 for a null text.
    """
    return map_texts(_compute_batch_metrics, METRICS_SCHEMA, text)


def prose_labellers(m: Column) -> dict[str, Column]:
    """Return heuristic votes on whether the metrics ``m`` indicate prose in an alphabetic script.

    Low-quality text usually has one defect and looks normal otherwise, so one abnormal metric is
    enough for a negative vote, while a positive vote requires several normal ones.
    """
    is_long = m.words >= 12
    is_varied = m.echoes + m.repeats < 0.4
    has_few_symbols = m.symbols < 0.6
    return {
        "symbols": vote(
            is_varied & m.symbols.between(0.05, 0.3), (m.symbols - 0.8) * m.words > 2
        ),
        "sentences": vote(
            is_varied & (m.sentence_ends > 0.3 * m.symbols),
            is_long & (m.sentence_ends <= 0.1 * m.symbols),
        ),
        "lettering": vote(
            m.capitals + m.numbers + m.symbols + m.echoes < 0.25,
            (m.words == 0) | (m.capitals > 0.7) | (m.numbers > 0.6),
        ),
        "function_words": vote(
            is_varied & has_few_symbols & m.short_words.between(0.25, 0.6),
            is_long & (m.short_words < 0.1),
        ),
        "word_length": vote(
            is_varied & has_few_symbols & m.word_length.between(3.5, 6),
            is_long & ~m.word_length.between(2.5, 9),
        ),
        "repetition": vote(
            is_long & has_few_symbols & (m.repeats < 0.02), m.repeats > 0.6
        ),
        "stuffing": vote(
            is_long & has_few_symbols & is_varied & (m.echoes < 0.02),
            is_long & (m.echoes > 0.3),
        ),
    }


class _SparseMatrix(NamedTuple):
    """A COO feature matrix with row (text) indices ``owners`` and column indices ``places``."""

    n_texts: int
    owners: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def chances(self, weights: np.ndarray) -> np.ndarray:
        weighted_sums = np.bincount(
            self.owners, weights[self.places] * self.values, self.n_texts
        )
        return sigmoid(weighted_sums + weights[-1])


def _extract_features(texts: Sequence[str]) -> _SparseMatrix:
    """Return the square root of each hashed feature's per-word frequency.

    Each word yields three features: the word, its shape, and the separator that follows it.
    """
    words = Words(texts)
    next_starts = np.append(words.start, len(words.raw))[1:]
    separator_hashes = SpanHasher(words.raw)(
        words.end, np.minimum(next_starts, words.origin[words.owner + 1])
    )
    case_flags = _is_capital(words, words.start), _is_capital(words, words.end - 1)
    shapes = np.minimum(words.end - words.start, 15)
    for flag in (*case_flags, _is_number(words), _repeats_previous_word(words)):
        shapes = 2 * shapes + flag
    flat_indices = [
        (words.owner << _FEATURE_BITS)
        | hash_to_bucket(combine_hashes(hashes, feature_type), _FEATURE_BITS)
        for feature_type, hashes in enumerate(
            [words.hashes, shapes.astype(np.uint64), separator_hashes]
        )
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, cols = np.divmod(flat_indices, 1 << _FEATURE_BITS)
    values = np.sqrt(counts / np.maximum(words.counts, 1)[rows])
    return _SparseMatrix(
        len(texts), rows.astype("i4"), cols.astype("i4"), values.astype("f4")
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear model weights (bias last) and the label model that produced the training targets."""

    weights: np.ndarray
    teacher: LabelModel

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is high quality; 0 if it is null or has no words."""
        return map_texts(self._score, "double", text)

    def _score(self, texts: Sequence[str]) -> pa.Array:
        matrix = _extract_features(texts)
        has_words = np.bincount(matrix.owners, minlength=len(texts)) > 0
        return pa.array(has_words * matrix.chances(self.weights))


def _fit_scorer(sample: TrainingSample, ridge: float) -> np.ndarray:
    """Fit a logistic regression using the sample's posteriors as soft labels."""
    matrices = list(map(_extract_features, chunk_texts(sample.texts)))
    row_slices = [
        slice(*bounds)
        for bounds in pairwise(group_offsets([matrix.n_texts for matrix in matrices]))
    ]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        gradient = ridge * weights
        for matrix, rows in zip(matrices, row_slices, strict=True):
            errors = (matrix.chances(weights) - sample.targets[rows]) * sample.weights[
                rows
            ]
            np.add.at(gradient, matrix.places, errors[matrix.owners] * matrix.values)
            gradient[-1] += errors.sum()
        return gradient

    return minimize(compute_gradient, (1 << _FEATURE_BITS) + 1, steps=50)


def fit(
    docs: DataFrame,
    labellers: Callable[[Column], Mapping[str, Column]] = prose_labellers,
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    ridge: float = 0.3,
) -> QualityModel:
    """Train a quality model using only the ``text`` column of ``docs``.

    Labelling function accuracies are estimated from the votes on all rows. The linear model is
    trained on a sample of distinct, untruncated texts capped at ``max_rows`` and ``max_bytes``.
    A model trained on an empty table returns 0.5 for every text that contains words.
    """
    texts_df = docs.select(or_empty("text").alias("text"))
    metrics_df = texts_df.select(
        *key_and_size("text"), compute_text_metrics("text").alias("measures")
    )
    votes = struct(
        *(vote_col.alias(name) for name, vote_col in labellers(col("measures")).items())
    )
    votes_df = materialize(metrics_df.select("key", "n_bytes", votes.alias("votes")))
    label_model = LabelModel.fit(votes_df.select("votes.*"))
    labelled_df = votes_df.select(
        "key", "n_bytes", label_model.posterior(col("votes")).alias("target")
    )
    weights = fit_on_sample(
        partial(_fit_scorer, ridge=ridge), labelled_df, texts_df, max_rows, max_bytes
    )
    return QualityModel(weights, label_model)
