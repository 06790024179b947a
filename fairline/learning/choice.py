"""Conditional logit model for predicting one of a few outcomes from per-outcome features.

An outcome's probability is proportional to ``exp(weights . features)``, with weights shared across
outcomes. MLlib's logistic regression fits separate weights per outcome and regularizes them towards
zero. Prices are already good forecasts, so this model uses very few weights and regularizes them
towards the values that leave the prices unchanged.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_ITERATIONS = 100

# Fitting stops after a step that changes no weight by more than this.
CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Feature:
    """A feature's SQL expression for each outcome (0 by default), and the prior on its weight.

    The prior is a normal distribution with mean ``expected`` and standard deviation ``leeway``.
    """

    values: Mapping[str, str]
    expected: float = 0.0
    leeway: float = 10.0

    def of(self, outcome: str) -> str:
        """Return the feature's SQL expression for ``outcome``."""
        return f"({self.values.get(outcome, '0')})"


@dataclass(frozen=True)
class ChoiceModel:
    """Conditional logit model defined by its outcomes, features and one weight per feature."""

    outcomes: Sequence[str]
    features: Sequence[Feature]
    weights: Sequence[float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a probability column, ``<outcome>_chance``, for each outcome. They sum to 1."""
        weighted_features = list(zip(self.weights, self.features, strict=True))
        score_cols = [f"{outcome}_score" for outcome in self.outcomes]
        score_exprs = (
            " + ".join(f"{w:.17e} * {f.of(o)}" for w, f in weighted_features)
            for o in self.outcomes
        )
        softmax_exprs = (
            f"1 / ({' + '.join(f'exp({score_col} - {o}_score)' for score_col in score_cols)}) AS {o}_chance"
            for o in self.outcomes
        )
        scored_df = df.withColumns(
            dict(zip(score_cols, map(expr, score_exprs), strict=True))
        )
        return scored_df.selectExpr("*", *softmax_exprs).drop(*score_cols)


def fit_choice_model(
    train_df: DataFrame,
    label_col: str,
    outcomes: Sequence[str],
    features: Sequence[Feature],
) -> ChoiceModel:
    """Fit maximum a posteriori weights by Newton's method. ``label_col`` is the observed outcome.

    Each iteration runs one aggregation over ``train_df`` and collects only a few sums.
    """
    prior_mean = np.array([feature.expected for feature in features])
    prior_precision = np.diag([feature.leeway**-2 for feature in features])
    weights = prior_mean
    step = np.zeros(len(features))
    best_log_posterior = -np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = weights + step
        log_likelihood, gradient, neg_hessian = _compute_log_likelihood(
            ChoiceModel(outcomes, features, candidate), train_df, label_col
        )
        penalty_gradient = prior_precision @ (candidate - prior_mean)
        log_posterior = log_likelihood - penalty_gradient @ (candidate - prior_mean) / 2
        if log_posterior < best_log_posterior:
            step = step / 2
        else:
            weights = candidate
            best_log_posterior = log_posterior
            step = np.linalg.solve(
                neg_hessian + prior_precision, gradient - penalty_gradient
            )
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return ChoiceModel(outcomes, features, (weights + step).tolist())
    raise ArithmeticError(f"the weights did not settle in {MAX_ITERATIONS} passes")


def _compute_log_likelihood(
    model: ChoiceModel, train_df: DataFrame, label_col: str
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and its negative Hessian."""

    def observed_sql(values: Sequence[str]) -> str:
        cases = (
            f"WHEN '{o}' THEN {v}" for o, v in zip(model.outcomes, values, strict=True)
        )
        return f"CASE {label_col} {' '.join(cases)} END"

    def expectation_sql(*factors: Feature) -> str:
        terms = (
            " * ".join([f"{o}_chance", *(f.of(o) for f in factors)])
            for o in model.outcomes
        )
        return f"({' + '.join(terms)})"

    features = model.features
    terms = [
        f"ln(greatest({observed_sql([f'{o}_chance' for o in model.outcomes])}, 1e-300))",
        *(
            f"{observed_sql([f.of(o) for o in model.outcomes])} - {expectation_sql(f)}"
            for f in features
        ),
        *(
            f"{expectation_sql(f, g)} - {expectation_sql(f)} * {expectation_sql(g)}"
            for f in features
            for g in features
        ),
    ]
    totals_df = model.transform(train_df).selectExpr(
        *(f"coalesce(sum({t}), 0)" for t in terms)
    )
    log_likelihood, *derivatives = totals_df.first()
    num_features = len(features)
    return (
        log_likelihood,
        np.array(derivatives[:num_features]),
        np.reshape(derivatives[num_features:], (num_features, num_features)),
    )
