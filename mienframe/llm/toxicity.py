"""Toxic span detection and document scoring with a word-level conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, xxhash64

from mienframe.functions.expressions import ColumnOrName
from mienframe.llm.arrays import (
    group_offsets,
    combine_hashes,
    to_list_array,
    hash_to_bucket,
    to_struct_array,
)
from mienframe.llm.crf import FEATURE_BITS, ChainCrf, TokenSequences
from mienframe.llm.fitting import (
    TrainingSample,
    fit_logistic,
    fit_on_sample,
    key_and_size,
    sigmoid,
)
from mienframe.llm.texts import Words, chunk_texts, map_texts, or_empty

PREDICTION_SCHEMA = """struct<score: double, toxic_words: double,
    spans: array<struct<start: bigint, end: bigint, probability: double>>>"""

_PREFIX_LENGTHS = (4, 5, 6, 7)
_SUFFIX_LENGTHS = (4,)
# Minimum toxic-to-clean frequency ratio for a word or prefix to count as a toxicity cue.
_MIN_CUE_RATIO = 12
# Cap each text's contribution to a count so that no single text can create a cue.
_MAX_COUNT_PER_TEXT = 3
# Probabilities up to this threshold are zeroed, or they would add up to false positives in long texts.
_NOISE = 0.05


def _extract_word_features(words: Words, word_indices: np.ndarray) -> np.ndarray:
    """Return one column of feature hashes per selected word.

    The rows are two context features for its neighbours, then the word, its prefixes and suffixes.
    """
    start = words.start[word_indices]
    end = words.end[word_indices]
    spans = [(start, end)] * 3
    spans += [(start, np.minimum(start + length, end)) for length in _PREFIX_LENGTHS]
    spans += [(np.maximum(end - length, start), end) for length in _SUFFIX_LENGTHS]
    return np.stack(
        [
            combine_hashes(words.hash_spans(*span), feature_type)
            for feature_type, span in enumerate(spans)
        ]
    )


def _summarize_marginals(
    marginals: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's expected toxic word count and its document-level scoring features."""
    counts = np.diff(offsets)
    expected_toxic = np.zeros(len(offsets) - 1)
    expected_toxic[counts > 0] = np.add.reduceat(
        marginals * (marginals > _NOISE), offsets[:-1][counts > 0]
    )
    toxic_percent = 100 * expected_toxic / np.maximum(counts, 1)
    return expected_toxic, np.log1p(np.column_stack([expected_toxic, toxic_percent]))


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and a logistic regression on the expected count and percentage of toxic words."""

    tagger: ChainCrf
    slopes: np.ndarray
    intercept: float

    def judge(self, text: ColumnOrName) -> Column:
        """Return a ``PREDICTION_SCHEMA`` struct: score (0-1), expected toxic word count and spans.

        A span is a run of words that each have a toxicity probability above 0.5, and it reports
        their maximum probability. A null text or one without words has no spans and scores below
        0.5, like any text in which no toxicity is detected.
        """
        return map_texts(self._judge, PREDICTION_SCHEMA, text)

    def _judge(self, texts: Sequence[str]) -> pa.Array:
        words = Words(texts)
        word_indices = np.arange(len(words.start))
        features = hash_to_bucket(
            _extract_word_features(words, word_indices), FEATURE_BITS
        )
        marginals = self.tagger.marginals(
            TokenSequences(features, word_indices, words.follows)
        )
        expected_toxic, doc_features = _summarize_marginals(marginals, words.bounds)

        is_toxic = marginals > 0.5
        continues_span = is_toxic & np.roll(is_toxic, 1) & words.follows
        first_words = np.flatnonzero(is_toxic & ~continues_span)
        last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
        text_offsets = words.origin[words.owner[first_words]]
        spans = to_struct_array(
            start=words.start[first_words] - text_offsets,
            end=words.end[last_words] - text_offsets,
            probability=np.maximum.reduceat(marginals, first_words),
        )
        return to_struct_array(
            score=sigmoid(doc_features @ self.slopes + self.intercept),
            toxic_words=expected_toxic,
            spans=to_list_array(words.owner[first_words], len(texts), spans),
        )


def _is_overrepresented(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Flag features that are far more frequent in toxic texts and pass a likelihood-ratio test."""
    observed = np.stack([toxic_counts, clean_counts])
    class_totals = observed.sum(axis=1, keepdims=True) + 1
    expected = np.maximum(observed.sum(axis=0), 1) * class_totals / class_totals.sum()
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    toxic_rate, clean_rate = observed / class_totals
    is_frequent = (toxic_rate >= _MIN_CUE_RATIO * clean_rate) & (
        toxic_counts > _MAX_COUNT_PER_TEXT
    )
    return is_frequent & (log_likelihood_ratio > np.log1p(len(log_likelihood_ratio)))


class _Corpus:
    """Training texts as sequences of vocabulary ids, with feature hashes for each distinct word."""

    def __init__(self, texts: Sequence[str]):
        vocab = {}
        word_features = []
        word_ids = []
        counts = []
        follows = []
        for words in map(Words, [[], *chunk_texts(texts)]):
            hashes, first_indices, inverse = np.unique(
                words.hashes, return_index=True, return_inverse=True
            )
            prev_vocab_size = len(vocab)
            vocab_ids = np.array(
                [vocab.setdefault(key, len(vocab)) for key in hashes.tolist()], "i4"
            )
            word_features.append(
                _extract_word_features(
                    words, first_indices[vocab_ids >= prev_vocab_size]
                )
            )
            word_ids.append(vocab_ids[inverse])
            counts.append(words.counts)
            follows.append(words.follows)
        self.spelling = np.concatenate(word_features, axis=1)
        self.bounds = group_offsets(np.concatenate(counts))
        features = hash_to_bucket(self.spelling, FEATURE_BITS).astype("i4")
        self.chains = TokenSequences(
            features, np.concatenate(word_ids), np.concatenate(follows)
        )

    def fit(
        self, tags: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray | float
    ) -> ToxicityModel:
        tagger = ChainCrf.fit(self.chains, tags)
        doc_features = _summarize_marginals(tagger.marginals(self.chains), self.bounds)[
            1
        ]
        slopes, intercept = fit_logistic(doc_features, is_toxic, weights)
        # Clamp the coefficients so a text without toxic words is never flagged, even with class imbalance.
        return ToxicityModel(
            tagger, np.maximum(slopes, 0) * tags.any(), min(intercept, -1.0)
        )

    def cue_tags(self, is_toxic: np.ndarray) -> np.ndarray:
        """Derive word-level tags from document-level labels.

        A cue is a word or prefix that is overrepresented in toxic documents. A second pass searches
        only the toxic documents with no first-pass cue, to find rarer cues such as those of an
        underrepresented language. A word is tagged if it matches a cue and is in a toxic document.
        """
        cue_ids, n_cues = (
            np.zeros((1 + len(_PREFIX_LENGTHS), self.spelling.shape[1]), "i4"),
            0,
        )
        for cue_row, hashes in zip(cue_ids, self.spelling[2:]):
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            cue_row[:], n_cues = n_cues + inverse, n_cues + len(unique_hashes)
        sequences = [
            self.chains.types[start:end] for start, end in pairwise(self.bounds)
        ]

        def count_cues(subset: Iterable[np.ndarray]) -> np.ndarray:
            totals = np.zeros(n_cues)
            for word_ids in subset:
                unique_ids, counts = np.unique(cue_ids[:, word_ids], return_counts=True)
                totals[unique_ids] += np.minimum(counts, _MAX_COUNT_PER_TEXT)
            return totals

        clean_counts = count_cues(compress(sequences, ~is_toxic))
        has_cue = np.zeros(cue_ids.shape[1], bool)
        for _ in range(2):
            unmatched = (
                word_ids
                for word_ids in compress(sequences, is_toxic)
                if not has_cue[word_ids].any()
            )
            has_cue |= _is_overrepresented(count_cues(unmatched), clean_counts)[
                cue_ids
            ].any(axis=0)
        return has_cue[self.chains.types] & np.repeat(is_toxic, np.diff(self.bounds))


def _is_first_occurrence(texts: Sequence[str]) -> np.ndarray:
    """Mask out near duplicates of earlier texts, whose shared words would be mistaken for cues."""
    seen_hashes, is_first = set(), []
    for words in map(Words, chunk_texts(texts)):
        shingles, offsets = words.shingles(5)
        for start, end in pairwise(offsets):
            sketch = set(np.sort(shingles[start:end])[:16].tolist())
            is_first.append(2 * len(sketch & seen_hashes) <= len(sketch))
            seen_hashes |= sketch
    return np.array(is_first, bool)


def _fit_sample(sample: TrainingSample) -> ToxicityModel:
    is_first = _is_first_occurrence(sample.texts)
    corpus = _Corpus(list(compress(sample.texts, is_first)))
    is_toxic = sample.targets[is_first] >= 0.5
    return corpus.fit(corpus.cue_tags(is_toxic), is_toxic, sample.weights[is_first])


def fit_from_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 16 << 20
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text) and document ``labels`` (doc_id, toxic 0 or 1).

    Word-level tags are first derived from the document labels. Training uses a sample of
    untruncated texts capped at ``max_rows`` and ``max_bytes``. Null ids and labels are ignored,
    and texts are deduplicated. If either class is missing, the model flags nothing as toxic.
    """
    texts_df = docs.select("doc_id", or_empty("text").alias("text"))
    keys_df = texts_df.select("doc_id", *key_and_size("text")).distinct()
    targets_df = labels.select(
        "doc_id", col("toxic").cast("double").alias("target")
    ).distinct()
    return fit_on_sample(
        _fit_sample, keys_df.join(targets_df, "doc_id"), texts_df, max_rows, max_bytes
    )


def fit_from_tokens(sentences: DataFrame, max_rows: int = 50_000) -> ToxicityModel:
    """Train a model on ``sentences`` with array columns ``tokens`` and ``tags`` (1 means toxic).

    Training uses at most ``max_rows`` rows. Null tokens are skipped and missing tags default to 0.
    """
    annotated_df = sentences.select(
        arrays_zip("tokens", "tags").alias("pairs")
    ).dropna()
    rows = annotated_df.orderBy(xxhash64("pairs")).take(max_rows)
    tokens = [[token or "" for token, _ in row.pairs] for row in rows]
    tags = [np.array([bool(tag) for _, tag in row.pairs], bool) for row in rows]
    word_tags = [
        np.repeat(row_tags, Words(row_tokens).counts)
        for row_tags, row_tokens in zip(tags, tokens, strict=True)
    ]
    corpus = _Corpus([" ".join(row_tokens) for row_tokens in tokens])
    is_toxic = np.array([row_tags.any() for row_tags in tags], bool)
    return corpus.fit(np.concatenate([np.zeros(0, bool), *word_tags]), is_toxic, 1.0)
