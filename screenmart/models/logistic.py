"""Ridge logistic regression in Spark ML, over rows with ``positives`` and ``negatives`` counts.

Categorical columns may have any cardinality. Each value is target-encoded as a smoothed log odds ratio (its
effect) stored in a lookup table, so each categorical column enters the regression as a single feature.

The model is fitted by iteratively reweighted least squares (IRLS). This takes only a few passes and converges
closely enough to the unique optimum that reruns give the same probabilities regardless of partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.functions.numbers import sum_or_zero
from screenmart.functions.reshape import explode_records
from screenmart.operators.joins import lookup_many

# Pseudo-count added to each category value at the overall positive rate, to shrink the effects of rare values.
_PRIOR_ROWS = 30
# L2 penalty on the summed loss. It keeps the coefficients small when there are few rows.
_L2_PENALTY = 4.0
_ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class Features:
    """SQL expressions for the numeric features, which must never be null, and the categorical column names."""

    numbers: Mapping[str, str]
    categories: Sequence[str]


@dataclass(frozen=True)
class Model:
    """Fitted coefficients keyed by SQL expression, and a lookup table of the ``effect`` of each category ``value``."""

    coefficients: Mapping[str, float]
    categories: Sequence[str]
    effects: DataFrame


def _normalize_category(category: str) -> Column:
    """Lowercase a categorical column and strip non-letters, so formatting differences are ignored."""
    return F.regexp_replace(F.lower(category), r"\P{L}", "")


def _effects(
    outcomes: DataFrame, categories: Sequence[str], base_rate: float
) -> DataFrame:
    values = explode_records(
        {"category": name, "value": _normalize_category(name)} for name in categories
    )
    odds = (F.sum("positives") + _PRIOR_ROWS * base_rate) / (
        F.sum("negatives") + _PRIOR_ROWS * (1 - base_rate)
    )
    effect = (F.log(odds) - math.log(base_rate / (1 - base_rate))).alias("effect")
    return (
        outcomes.select(values, "positives", "negatives")
        .groupBy("category", "value")
        .agg(effect)
    )


def _with_effects(
    df: DataFrame, categories: Sequence[str], effects: DataFrame
) -> DataFrame:
    """Add ``<category>_effect`` for each categorical column, defaulting to 0 for values unseen in training."""
    lookups = []
    for name in categories:
        category_effects = effects.filter(F.col("category") == name).drop("category")
        lookups.append(
            (
                category_effects.toDF(f"{name}_value", f"{name}_effect"),
                [f"{name}_value"],
            )
        )
    joined = lookup_many(
        df.withColumns(
            {f"{name}_value": _normalize_category(name) for name in categories}
        ),
        lookups,
    )
    return joined.fillna(0.0, [f"{name}_effect" for name in categories])


def train(outcomes: DataFrame, features: Features) -> tuple[Model, float]:
    """Fit a model to checkpointed rows, and return it with their positive rate. Scoring needs the same columns.

    A pseudo-count of 0.5 is added to each class so that the fit is finite even on single-class data.
    """
    positives, negatives = outcomes.agg(
        sum_or_zero("positives") + 0.5, sum_or_zero("negatives") + 0.5
    ).first()
    n = positives + negatives
    effects = checkpoint_df(_effects(outcomes, features.categories, positives / n))
    terms = {
        **features.numbers,
        **{f"{name}_effect": f"{name}_effect" for name in features.categories},
    }

    prior = outcomes.sparkSession.sql("SELECT 0.5D AS positives, 0.5D AS negatives")
    encoded = _with_effects(
        outcomes.unionByName(prior, allowMissingColumns=True),
        features.categories,
        effects,
    )
    weighted = encoded.withColumn(
        "weight", F.col("positives") + F.col("negatives")
    ).filter("weight > 0")
    grouped = weighted.groupBy(
        [F.expr(term).alias(name) for name, term in terms.items()]
    )
    examples = checkpoint_df(
        grouped.agg(
            (F.sum("positives") / F.sum("weight")).alias("label"),
            F.sum("weight").alias("weight"),
        )
    )

    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_L2_PENALTY / n
    )
    fitted = estimator.fit(
        VectorAssembler(inputCols=list(terms), outputCol="features").transform(examples)
    )
    coefficients = {
        "1": fitted.intercept,
        **dict(zip(terms.values(), fitted.coefficients.toArray().tolist())),
    }
    return Model(coefficients, features.categories, effects), positives / n


def score(model: Model, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability``, clipped to lie strictly between 0 and 1."""
    log_odds = sum(
        F.expr(term) * coefficient for term, coefficient in model.coefficients.items()
    )
    eps = 10.0**-_ROUNDING_DIGITS
    probability = F.greatest(
        F.lit(eps),
        F.least(F.lit(1 - eps), F.round(1 / (1 + F.exp(-log_odds)), _ROUNDING_DIGITS)),
    )
    return _with_effects(df, model.categories, model.effects).select(
        *df.columns, probability.alias("probability")
    )
