"""Aggregate votes from noisy labellers without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, exp, lit, signum, when

from mienframe.llm.fitting import sigmoid

# With three outcomes per labeller, this caps the distinct vote patterns at about half a million.
MAX_LABELLERS = 12
# Prior on labeller accuracy, as pseudo-counts: four correct votes out of five.
_PRIOR_RIGHT, _PRIOR_VOTES = 4, 5


def vote(is_good: Column, is_bad: Column) -> Column:
    """Return -1 if ``is_bad``, else 1 if ``is_good``, otherwise 0 (abstain)."""
    return when(is_bad, -1).when(is_good, 1).otherwise(0)


def _log_odds(probability):
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good row, and each labeller's accuracy when not abstaining."""

    good_share: float
    accuracies: Mapping[str, float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is good, given a struct of votes (null = abstain)."""
        logit = lit(float(_log_odds(self.good_share)))
        for name, accuracy in self.accuracies.items():
            logit += signum(coalesce(votes[name], lit(0))) * float(_log_odds(accuracy))
        return 1 / (1 + exp(-logit))

    @classmethod
    def fit(cls, votes: DataFrame, max_steps: int = 500) -> LabelModel:
        """Fit by expectation-maximisation on all rows of a table with one column per labeller.

        Labeller errors are assumed to be independent, so accuracies can be estimated from
        agreement on overlapping votes. EM only needs the count of each vote pattern, which is
        aggregated in Spark.
        """
        names = votes.columns
        if len(names) > MAX_LABELLERS:
            raise ValueError(f"Expected at most {MAX_LABELLERS} labellers.")
        counts_df = votes.groupBy(
            *(signum(coalesce(name, lit(0))) for name in names)
        ).count()
        pattern_counts = np.array(counts_df.collect(), float).reshape(
            -1, len(names) + 1
        )
        patterns = pattern_counts[:, :-1]
        counts = pattern_counts[:, -1]

        good_share = 0.5
        accuracies = np.full(len(names), _PRIOR_RIGHT / _PRIOR_VOTES)
        for _ in range(max_steps):
            n_good = counts * sigmoid(
                _log_odds(good_share) + patterns @ _log_odds(accuracies)
            )
            n_correct = n_good @ (patterns > 0) + (counts - n_good) @ (patterns < 0)
            prev_accuracies = accuracies
            accuracies = (n_correct + _PRIOR_RIGHT) / (
                counts @ (patterns != 0) + _PRIOR_VOTES
            )
            good_share = (n_good.sum() + 1) / (counts.sum() + 2)
            if math.dist(accuracies, prev_accuracies) < 1e-9:
                break
        return cls(
            float(good_share), dict(zip(names, accuracies.tolist(), strict=True))
        )
