"""Adjusted odds ratios: each factor's association with a positive screening, controlling for the others."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import collect_summary, create_summary_df
from screenmart.operators.cleaning import drop_missing
from screenmart.operators.rates import count_outcomes
from screenmart.screening import OUTCOME, VALID_AGE_RANGE

TERMS = {
    "intercept": "1",
    "age_decades": "(age - 30) / 10",
    "female": "gender <=> 'f'",
    "self_reported": "respondent <=> 'Self'",
    "family_history": "family_history IS TRUE",
    "born_with_jaundice": "born_with_jaundice IS TRUE",
    "used_app_before": "used_app_before IS TRUE",
}

# Cleaned ages are integers and the other terms are binary, so the cell count is bounded regardless of input size.
_MAX_CELLS = (VALID_AGE_RANGE[1] - VALID_AGE_RANGE[0] + 1) * 2 ** (len(TERMS) - 2)
_MAX_STEPS = 500
# Newton's method converges quadratically, so the remaining error is about the square of this step size.
_TOLERANCE = 1e-8


def _fit_ridge_logistic(
    features: np.ndarray, totals: np.ndarray, positives: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit with Newton's method, capping each cell's log odds step at 1 to avoid overshooting on separable data."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (positives - totals * probs) - penalty * coefficients
        hessian = (
            features.T * (totals * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / np.abs(features @ step).max(initial=1.0)
        if np.abs(step).max() < _TOLERANCE:
            return coefficients
    raise ArithmeticError(f"The odds ratios did not converge in {_MAX_STEPS} steps")


def adjusted_odds_ratios(silver: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate odds ratios by logistic regression on the rows that have an age and an outcome.

    Unlike in Spark ML, the ridge penalty also applies to the intercept, which keeps all ratios finite on any input.
    """
    terms = [
        F.expr(expression).cast("double").alias(name)
        for name, expression in TERMS.items()
    ]
    cells = sorted(
        collect_summary(
            count_outcomes(drop_missing(silver, ["age", OUTCOME]), terms, OUTCOME),
            _MAX_CELLS,
        )
    )
    table = np.array(cells, dtype=float).reshape(len(cells), len(TERMS) + 2)
    coefficients = _fit_ridge_logistic(
        table[:, :-2], table[:, -2], table[:, -1], penalty
    )
    n = sum(cell.total for cell in cells)
    ratios = [(term, ratio, n) for term, ratio in zip(TERMS, np.exp(coefficients))]
    return create_summary_df(
        silver.sparkSession, ratios, "term string, odds_ratio double, n bigint"
    )
