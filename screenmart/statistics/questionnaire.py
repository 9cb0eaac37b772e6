"""Psychometric statistics for the ten questionnaire items and the reported score."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.functions.numbers import correlation, exact, percentage, sum_or_zero
from screenmart.operators.joins import join_summary
from screenmart.operators.ordering import range_partition_and_sort
from screenmart.operators.rates import (
    rollup_counts,
    count_outcomes,
    with_zero_count_row,
)
from screenmart.screening import ANSWERS, ITEM_NUMBERS, OUTCOME


def fully_answered(silver_df: DataFrame) -> DataFrame:
    """Filter to rows where every answer is 0 or 1."""
    return silver_df.filter(" AND ".join(f"{answer} IN (0, 1)" for answer in ANSWERS))


def score_distribution(silver_df: DataFrame) -> DataFrame:
    """Count reported outcomes per reported score, with the cumulative percentage at or below each score."""
    counts_df = silver_df.groupBy("score").agg(
        F.count("*").alias("total"),
        F.count_if(OUTCOME).alias("positives"),
        F.count_if(~F.col(OUTCOME)).alias("negatives"),
        F.count_if(F.isnull(OUTCOME)).alias("no_outcome"),
    )
    scored_count = F.when(F.isnotnull("score"), F.col("total"))
    ordered = range_partition_and_sort(counts_df, ["score"])
    cumulative_df = join_summary(
        ordered.sum_before({"below": scored_count}).rows,
        ordered.rows.agg(F.sum(scored_count).alias("scored")),
    )
    cumulative_pct = percentage(F.col("below") + scored_count, "scored", digits=None)
    return cumulative_df.select(
        *counts_df.columns, cumulative_pct.alias("pct_at_or_below")
    )


def item_statistics(silver_df: DataFrame) -> DataFrame:
    """Compute each item's endorsement rate, overall and by outcome, and its item-rest correlation."""
    patterns_df = with_zero_count_row(
        count_outcomes(
            fully_answered(silver_df), [*ANSWERS, "item_sum", OUTCOME], OUTCOME
        )
    )
    items_df = patterns_df.select(
        "*", F.posexplode(F.array(*ANSWERS)).alias("index", "answer")
    )
    answer = F.col("answer")
    row_count = F.col("total")

    def compute_endorsement_rate(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, answer * row_count)),
            F.sum(F.when(condition, row_count)),
        )

    return items_df.groupBy((F.col("index") + 1).alias("item_no")).agg(
        F.sum(row_count).alias("n"),
        compute_endorsement_rate(F.lit(True)).alias("share_yes"),
        compute_endorsement_rate(F.col(OUTCOME)).alias("share_yes_positive"),
        compute_endorsement_rate(~F.col(OUTCOME)).alias("share_yes_negative"),
        correlation(answer, F.col("item_sum") - answer, row_count).alias(
            "rest_correlation"
        ),
    )


def item_correlations(silver_df: DataFrame) -> DataFrame:
    """Compute pairwise item correlations, each over the rows where both answers are 0 or 1."""
    valid_answers = [
        F.when(F.col(answer).isin(0, 1), F.col(answer)).alias(answer)
        for answer in ANSWERS
    ]
    patterns_df = with_zero_count_row(count_outcomes(silver_df, valid_answers, OUTCOME))
    item_pairs = ", ".join(
        f"struct({a}, {b})" for a, b in combinations(ITEM_NUMBERS, 2)
    )
    pairs_df = patterns_df.selectExpr(
        "*", f"inline(array({item_pairs})) AS (item_a, item_b)"
    )
    answer_a, answer_b = (
        F.element_at(F.array(*ANSWERS), F.col(item)) for item in ("item_a", "item_b")
    )
    contingency_df = rollup_counts(
        pairs_df, ["item_a", "item_b", answer_a.alias("x"), answer_b.alias("y")]
    )
    x, y = F.col("x"), F.col("y")
    row_count = F.when(x.isNotNull() & y.isNotNull(), F.col("total"))
    return contingency_df.groupBy("item_a", "item_b").agg(
        sum_or_zero(row_count).alias("n"),
        sum_or_zero(row_count * x * y).alias("both_yes"),
        correlation(x, y, row_count).alias("correlation"),
    )


def scale_reliability(silver_df: DataFrame, key: str = "country") -> DataFrame:
    """Compute Cronbach's (1951) alpha per group to measure the scale's internal consistency."""
    sums_df = (
        fully_answered(silver_df)
        .groupBy(key)
        .agg(
            F.count("*").alias("n"),
            F.sum("item_sum").alias("points"),
            F.sum(F.col("item_sum") * F.col("item_sum")).alias("squares"),
            *[F.sum(answer).alias(answer) for answer in ANSWERS],
        )
    )
    n, n_items = exact("n"), len(ANSWERS)
    # Both variances are scaled by n^2 to keep them integers; the factor cancels in their ratio.
    item_variances = sum(exact(answer) * (n - F.col(answer)) for answer in ANSWERS)
    total_variance = n * F.col("squares") - exact("points") * F.col("points")
    alpha = (
        n_items
        / (n_items - 1)
        * (
            1
            - F.try_divide(item_variances.cast("double"), total_variance.cast("double"))
        )
    )
    return sums_df.select(
        key, "n", F.try_divide("points", "n").alias("mean_sum"), alpha.alias("alpha")
    )
