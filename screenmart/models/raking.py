"""Raking weights that calibrate the self-selected screenings to population margins (Deming and Stephan 1940)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from screenmart.execution import collect_summary, create_summary_df
from screenmart.functions.reshape import unpivot_columns
from screenmart.operators.rates import rollup_counts
from screenmart.plans.questions import Screenings, outcome_counts

MARGINS = ("age_band", "gender", "region_name")

# Cells are combinations of census categories, so their count doesn't grow with the number of screenings.
_MAX_CELLS = 1_000_000


def _fit_weights(cells: Sequence[Row], tolerance: float, max_passes: int) -> np.ndarray:
    totals = np.array([cell.total for cell in cells], dtype=float)
    margins = []
    for factor in MARGINS:
        _, first_indices, codes = np.unique(
            [cell[factor] for cell in cells], return_index=True, return_inverse=True
        )
        population = np.array(
            [cells[index][f"{factor}_adults"] for index in first_indices], dtype=float
        )
        margins.append((codes, population / population.sum() * totals.sum()))

    weights = np.ones(len(cells))
    for _ in range(max_passes):
        for codes, targets in margins:
            weights *= (targets / np.bincount(codes, weights * totals))[codes]
        errors = [
            np.abs(np.bincount(codes, weights * totals) / targets - 1).max()
            for codes, targets in margins
        ]
        if max(errors) <= tolerance:
            break
    return weights


def raking_weights(
    screenings: Screenings,
    countries: DataFrame,
    census: DataFrame,
    tolerance: float = 1e-8,
    max_passes: int = 100,
) -> DataFrame:
    """Compute the per-screening weight for each combination of age band, gender and region.

    Screenings are included only if all three categories have adults in the census. Targets are normalized per
    factor, so the factors' census totals need not match, and the weights sum to the number of included screenings.
    """
    with_region = outcome_counts(screenings, ["age_band", "gender", "country"]).join(
        countries, "country"
    )
    counts = rollup_counts(with_region, MARGINS)
    for factor in MARGINS:
        population = census.filter((F.col("factor") == factor) & (F.col("adults") > 0))
        counts = counts.join(
            population.select("category", "adults").toDF(factor, f"{factor}_adults"),
            factor,
        )
    cells = sorted(collect_summary(counts, _MAX_CELLS))
    weights = _fit_weights(cells, tolerance, max_passes) if cells else []
    return create_summary_df(
        counts.sparkSession,
        [
            (*(cell[name] for name in (*MARGINS, "total", "positives")), weight)
            for cell, weight in zip(cells, weights)
        ],
        "age_band string, gender string, region_name string, total bigint, positives bigint, weight double",
    )


def weighted_rates(weights: DataFrame) -> DataFrame:
    """Compute the positive rate with and without ``raking_weights``, per category and ``overall``.

    ``effective_n`` is the effective sample size: the number of unweighted screenings with equal precision (Kish 1965).
    """
    categories = unpivot_columns(["overall", *MARGINS], "factor", "category")
    cells = weights.withColumn("overall", F.lit("everyone")).select("*", categories)
    total, positives, weight = map(F.col, ("total", "positives", "weight"))
    return cells.groupBy("factor", "category").agg(
        F.sum(total).alias("total"),
        (F.sum(positives) / F.sum(total)).alias("rate"),
        (F.sum(weight * positives) / F.sum(weight * total)).alias("weighted_rate"),
        (F.sum(weight * total) ** 2 / F.sum(weight**2 * total)).alias("effective_n"),
    )
