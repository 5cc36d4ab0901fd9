"""Unsupervised match weights for record linkage.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969). Each field's agreement
rate among non-matches (u-probability) is derived from its value frequencies. Its agreement rate
among true matches (m-probability) and the match rate are estimated by expectation maximisation.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.operators.similarity import MAX_EDITS
from coursemill.operators.stack import union_with_labels

_FIT_ITERATIONS = 500

# Prior probabilities for smoothing, and their weight as a pseudo-count of pairs.
_PRIOR_AGREEMENT = 0.9
_PRIOR_MATCH_SHARE = 0.5
_PRIOR_PAIRS = 2


def compute_chance_agreement(
    left_df: DataFrame, right_df: DataFrame
) -> dict[str, float]:
    """Estimate, per text column, the probability that random non-null values of each side agree."""
    fields = left_df.columns
    combined_df = union_with_labels({"ours": left_df, "theirs": right_df}, "side")
    rates_df = (
        combined_df.unpivot("side", fields, "field", "value")
        .dropna()
        .groupBy("field", "value")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(side)
                for side in ("ours", "theirs")
            )
        )
        .groupBy("field")
        .agg(
            F.expr("(sum(1d * ours * theirs) + 1) / (1d * sum(ours) * sum(theirs) + 2)")
        )
    )
    return dict.fromkeys(fields, 0.5) | dict(rates_df.collect())


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter parameters: match rate per name distance, and m/u-probabilities per field."""

    match_share: list[float]
    agree_if_match: dict[str, float]
    agree_by_chance: dict[str, float]

    @classmethod
    def fit(
        cls, candidates_df: DataFrame, agree_by_chance: dict[str, float]
    ) -> MatchModel:
        """Fit on the name ``distance`` and an agreement flag per field (null for missing values).

        Spark sums the ``pairs`` counts by comparison pattern. Each column has three possible
        values, so there are few patterns, and only their totals are collected. The fit is
        constrained so that field agreement or a smaller name distance never lowers the weight.
        """
        fields = list(agree_by_chance)
        patterns = candidates_df.groupBy("distance", *fields).sum("pairs").collect()
        matrix = np.array(sorted(patterns, key=repr), dtype=float).reshape(
            -1, len(fields) + 2
        )
        distance_mask = matrix[:, :1] == np.arange(MAX_EDITS + 1)
        agrees = matrix[:, 1:-1] == 1
        disagrees = matrix[:, 1:-1] == 0
        pairs = matrix[:, -1]

        def compute_likelihood(rates: np.ndarray) -> np.ndarray:
            return np.exp(agrees @ np.log(rates) + disagrees @ np.log1p(-rates))

        def smooth_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + prior * _PRIOR_PAIRS) / (trials + _PRIOR_PAIRS)

        u_probs = np.array(list(agree_by_chance.values()))
        matches = pairs * _PRIOR_MATCH_SHARE
        for _ in range(_FIT_ITERATIONS):
            match_rates = smooth_rate(
                matches @ distance_mask, pairs @ distance_mask, _PRIOR_MATCH_SHARE
            )
            match_rates = np.minimum.accumulate(match_rates)
            raw_m_probs = smooth_rate(
                matches @ agrees, matches @ (agrees | disagrees), _PRIOR_AGREEMENT
            )
            m_probs = np.maximum(raw_m_probs, u_probs)
            priors = distance_mask @ match_rates
            odds = (
                priors
                * compute_likelihood(m_probs)
                / ((1 - priors) * compute_likelihood(u_probs))
            )
            matches = pairs * odds / (1 + odds)
        return cls(
            match_rates.tolist(), dict(zip(fields, m_probs.tolist())), agree_by_chance
        )

    def weight(self) -> Column:
        """Return a candidate pair's match weight: the log2 odds of a match, given its columns."""
        prior_weights = [log2(rate / (1 - rate)) for rate in self.match_share]
        weight = F.get(F.lit(prior_weights), "distance")
        for field, m_prob in self.agree_if_match.items():
            u_prob = self.agree_by_chance[field]
            weight += (
                F.when(F.col(field), log2(m_prob / u_prob))
                .when(~F.col(field), log2((1 - m_prob) / (1 - u_prob)))
                .otherwise(0.0)
            )
        return weight
