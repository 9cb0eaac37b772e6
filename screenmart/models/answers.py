"""Rasch and latent class models of the ten answers, fitted from response pattern counts alone."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from screenmart.execution import collect_summary, create_summary_df
from screenmart.screening import ANSWERS, ITEM_NUMBERS
from screenmart.statistics.questionnaire import fully_answered

_NUM_ITEMS = len(ANSWERS)
_MAX_NEWTON_STEPS = 200
# Newton's method converges quadratically, so the remaining error is about the square of this step size.
_TOLERANCE = 1e-8


def _count_patterns(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    pattern_counts = collect_summary(
        fully_answered(df).groupBy(*ANSWERS).count(), 2**_NUM_ITEMS
    )
    table = np.array(sorted(pattern_counts), dtype=np.int64).reshape(
        len(pattern_counts), _NUM_ITEMS + 1
    )
    return table[:, :-1], table[:, -1]


def _items_are_comparable(patterns: np.ndarray) -> bool:
    """Check Fischer's (1981) condition for a unique estimate: the yes-to-no item graph is strongly connected."""
    adjacency = (patterns.T @ (1 - patterns) > 0) | np.eye(_NUM_ITEMS, dtype=bool)
    return bool(np.linalg.matrix_power(adjacency, _NUM_ITEMS).all())


def _fit_easiness(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate item easiness with Newton's method, maximizing the likelihood conditional on total scores."""
    possible = np.array(list(product((0, 1), repeat=_NUM_ITEMS)))
    score_groups = [
        (possible[possible.sum(1) == n], counts[patterns.sum(1) == n].sum())
        for n in range(1, _NUM_ITEMS)
    ]
    log_easiness = np.zeros(_NUM_ITEMS)
    for _ in range(_MAX_NEWTON_STEPS):
        # Only differences between items are identifiable; the constant matrix imposes a sum-to-zero constraint.
        gradient = (counts @ patterns).astype(float)
        hessian = np.ones((_NUM_ITEMS, _NUM_ITEMS))
        for group_patterns, n_rows in score_groups:
            weights = np.exp(group_patterns @ log_easiness)
            gradient -= n_rows * np.average(group_patterns, axis=0, weights=weights)
            hessian += n_rows * np.cov(group_patterns.T, aweights=weights, bias=True)
        step = np.linalg.solve(hessian, gradient)
        step -= step.mean()
        log_easiness += step / np.abs(step).max(initial=1.0)
        if np.abs(step).max() < _TOLERANCE:
            return np.exp(log_easiness)
    raise ArithmeticError(
        f"The item difficulties did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def item_difficulty(silver: DataFrame) -> DataFrame:
    """Estimate each item's easiness in the Rasch model by conditional maximum likelihood (Andersen 1970).

    The ten estimates have a product of 1, and are null if no unique solution exists. All-yes and all-no responses
    carry no information about the items and are excluded.
    """
    patterns, counts = _count_patterns(silver)
    is_informative = patterns.any(axis=1) & ~patterns.all(axis=1)
    patterns, counts = patterns[is_informative], counts[is_informative]
    easiness = (
        _fit_easiness(patterns, counts)
        if _items_are_comparable(patterns)
        else [None] * _NUM_ITEMS
    )
    rows = [
        (item, counts.sum(), n_yes, value)
        for item, n_yes, value in zip(ITEM_NUMBERS, counts @ patterns, easiness)
    ]
    return create_summary_df(
        silver.sparkSession,
        rows,
        "item_no int, n bigint, n_yes bigint, easiness double",
    )


def _fit_latent_classes(
    patterns: np.ndarray,
    counts: np.ndarray,
    start: tuple[float, ...],
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Run expectation-maximization. Return one row per class: its share, then each item's probability of a yes."""
    params = np.array(
        [[1 / len(start), *[probability] * _NUM_ITEMS] for probability in start]
    )
    for _ in range(max_passes):
        shares = params[:, :1]
        probabilities = params[:, np.newaxis, 1:]
        joint = shares * np.where(patterns == 1, probabilities, 1 - probabilities).prod(
            axis=2
        )
        expected_counts = counts * (joint / joint.sum(axis=0))
        class_sizes = expected_counts.sum(axis=1, keepdims=True)
        updated = np.divide(
            expected_counts @ patterns,
            class_sizes,
            out=params[:, 1:].copy(),
            where=class_sizes > 0,
        )
        previous = params
        params = np.hstack([class_sizes / counts.sum(), updated.clip(0, 1)])
        if np.abs(params - previous).max() <= tolerance:
            break
    return params


def answer_classes(
    silver: DataFrame,
    start: tuple[float, ...] = (0.3, 0.7),
    tolerance: float = 1e-8,
    max_passes: int = 1_000,
) -> DataFrame:
    """Fit a latent class model of respondents, assuming answers are independent within each class.

    ``start`` has one entry per class: the initial probability of a yes for all of its items.
    """
    patterns, counts = _count_patterns(silver)
    class_params = (
        _fit_latent_classes(patterns, counts, start, tolerance, max_passes)
        if counts.size
        else []
    )
    rows = [
        (class_no, item_no, share, probability)
        for class_no, (share, *probabilities) in enumerate(class_params, start=1)
        for item_no, probability in zip(ITEM_NUMBERS, probabilities)
    ]
    return create_summary_df(
        silver.sparkSession,
        rows,
        "class_no int, item_no int, class_share double, chance_yes double",
    )
