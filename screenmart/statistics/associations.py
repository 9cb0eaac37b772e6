"""Associations between profile attributes and positive screenings. None of these measures implies causation."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.functions.numbers import exact, sum_or_zero, wilson_interval
from screenmart.functions.reshape import unpivot_columns, explode_records
from screenmart.operators.joins import join_summary
from screenmart.operators.rates import rollup_counts, with_zero_count_row
from screenmart.operators.subgroups import (
    find_frequent_subgroups,
    format_conditions,
    nullify_rare_values,
)
from screenmart.plans.questions import Screenings, outcome_counts
from screenmart.screening import FACTORS

EXPOSURES = ("family_history", "born_with_jaundice", "used_app_before")


def _with_base_rate(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``base_rate``: the positive rate overall, or per group if ``group_cols`` is given."""
    counts_df = checkpoint_df(counts_df)
    base_rates_df = rollup_counts(counts_df, group_cols).select(
        *group_cols, F.try_divide("positives", "total").alias("base_rate")
    )
    return join_summary(counts_df, base_rates_df, group_cols)


def rate_intervals(
    screenings: Screenings, key: str = "country", z: float = 1.96
) -> DataFrame:
    """Compute each group's positive rate and Wilson interval, and compare the interval with the overall rate."""
    low, high = wilson_interval(F.col("positives"), F.col("total"), z)
    verdict = (
        F.when(low > F.col("base_rate"), "above")
        .when(high < F.col("base_rate"), "below")
        .otherwise("unclear")
    )
    metrics = {
        "rate": F.try_divide("positives", "total"),
        "rate_low": low,
        "rate_high": high,
        "verdict": verdict,
    }
    return (
        _with_base_rate(outcome_counts(screenings, [key]))
        .withColumns(metrics)
        .drop("base_rate")
    )


def factor_association(
    screenings: Screenings, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each factor and a positive outcome."""
    profiles_df = with_zero_count_row(outcome_counts(screenings, factors))
    levels_df = rollup_counts(
        profiles_df.select("*", unpivot_columns(factors, "factor", "level")),
        ["factor", "level"],
    )
    total, rate = F.col("total"), F.col("base_rate")
    # With a binary outcome, the chi-square contributions of a level's two cells simplify to this single term.
    term = F.try_divide(
        (F.col("positives") - total * rate) ** 2, total * rate * (1 - rate)
    )
    n_levels, n = F.count_if(total > 0), F.sum(total)
    chi_square = F.sum(term) * (n_levels > 1).cast("int")
    return (
        _with_base_rate(levels_df)
        .groupBy("factor")
        .agg(n_levels.alias("n_levels"), n.alias("n"), chi_square.alias("chi_square"))
        .withColumn("cramers_v", F.sqrt(F.try_divide("chi_square", "n")))
    )


def risk_ratios(
    screenings: Screenings,
    exposures: Sequence[str] = EXPOSURES,
    strata: Sequence[str] = ("age_band", "gender", "country"),
) -> DataFrame:
    """Compute the crude and stratum-adjusted Mantel-Haenszel (1959) risk ratios for each binary exposure."""
    counts_df = with_zero_count_row(outcome_counts(screenings, [*strata, *exposures]))
    counts_df = counts_df.select(
        "*",
        explode_records({"factor": name, "has_it": F.col(name)} for name in exposures),
    )

    def sum_by_exposure(is_exposed: bool, count_col: str) -> Column:
        return sum_or_zero(F.when(F.col("has_it") == is_exposed, F.col(count_col)))

    contingency_df = counts_df.groupBy("factor", *strata).agg(
        sum_by_exposure(True, "total").alias("exposed"),
        sum_by_exposure(False, "total").alias("unexposed"),
        sum_by_exposure(True, "positives").alias("exposed_positives"),
        sum_by_exposure(False, "positives").alias("unexposed_positives"),
    )

    def compute_risk(group: str) -> Column:
        return F.try_divide(F.sum(f"{group}_positives"), F.sum(group))

    def sum_weighted_risks(group: str, other_group: str) -> Column:
        return F.sum(
            F.col(f"{group}_positives")
            * F.try_divide(other_group, F.col(group) + F.col(other_group))
        )

    adjusted_ratio = F.try_divide(
        sum_weighted_risks("exposed", "unexposed"),
        sum_weighted_risks("unexposed", "exposed"),
    )
    return contingency_df.groupBy("factor").agg(
        F.sum("exposed").alias("exposed"),
        F.sum("unexposed").alias("unexposed"),
        F.try_divide(compute_risk("exposed"), compute_risk("unexposed")).alias(
            "crude_ratio"
        ),
        adjusted_ratio.alias("adjusted_ratio"),
    )


def standardized_rates(
    screenings: Screenings,
    key: str = "country",
    strata: Sequence[str] = ("age_band", "gender", "family_history"),
) -> DataFrame:
    """Compute each group's ratio of observed to expected positives by indirect standardization over ``strata``."""
    counts_df = _with_base_rate(outcome_counts(screenings, [key, *strata]), strata)
    totals_df = counts_df.groupBy(key).agg(
        F.sum("total").alias("total"),
        F.sum("positives").alias("positives"),
        F.sum(F.col("total") * F.col("base_rate")).alias("expected"),
    )
    return totals_df.withColumn("ratio", F.try_divide("positives", "expected"))


def positive_subgroups(
    screenings: Screenings,
    min_support: float = 0.005,
    min_lift: float = 1.5,
    max_conditions: int = 3,
) -> DataFrame:
    """Find frequent subgroups whose positive rate is at least ``min_lift`` times the overall rate.

    The support and lift thresholds are compared as exact fractions, so a subgroup exactly at a threshold is kept.
    """
    profiles_df = checkpoint_df(outcome_counts(screenings, FACTORS))
    total_rows, total_positives = rollup_counts(profiles_df, []).first()
    support = Fraction(str(min_support))
    lift = Fraction(str(min_lift))
    min_count = math.ceil(support * total_rows)
    subgroups_df = find_frequent_subgroups(
        nullify_rare_values(profiles_df, FACTORS, min_count),
        FACTORS,
        min_count,
        max_conditions,
    )
    observed = exact("positives") * total_rows
    expected = exact("total") * total_positives
    return subgroups_df.filter(
        (expected > 0) & (observed * lift.denominator >= expected * lift.numerator)
    ).select(
        format_conditions(FACTORS).alias("conditions"),
        "n_conditions",
        "total",
        "positives",
        F.try_divide(observed.cast("double"), expected.cast("double")).alias("lift"),
    )
