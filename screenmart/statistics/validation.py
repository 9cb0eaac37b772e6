"""Screening validation metrics: test-retest reliability and accuracy against clinical diagnoses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.functions.dates import MICROS_PER_DAY, micros_between
from screenmart.functions.numbers import bucketize, correlation, sum_or_zero
from screenmart.operators.cleaning import drop_missing
from screenmart.operators.history import pair_with_previous
from screenmart.operators.rates import count_outcomes, with_zero_count_row
from screenmart.plans.follow_up import SUBMISSION_ORDER
from screenmart.screening import OUTCOME, SCORES

GAP_EDGES = (MICROS_PER_DAY, 30 * MICROS_PER_DAY)
GAP_BANDS = ("under_1_day", "under_30_days", "longer")


def retest_agreement(submissions: DataFrame) -> DataFrame:
    """Summarize outcome and score changes between each person's consecutive tests, grouped by time gap."""
    value_cols = ["taken_at", "score", OUTCOME]
    tests = drop_missing(submissions, ["person_id", *value_cols]).select(
        "person_id", "submission_id", *value_cols
    )
    pairs = pair_with_previous(tests, ["person_id"], SUBMISSION_ORDER, value_cols)
    transitions = pairs.groupBy(
        bucketize(
            micros_between("previous.taken_at", "taken_at"), GAP_EDGES, GAP_BANDS, None
        ).alias("gap_band"),
        F.col("previous.score").cast("long").alias("earlier"),
        F.col("score").cast("long").alias("later"),
        (F.col(OUTCOME).cast("int") - F.col(f"previous.{OUTCOME}").cast("int")).alias(
            "turn"
        ),
    ).count()
    earlier_score, later_score, outcome_change, count = map(
        F.col, ("earlier", "later", "turn", "count")
    )
    return transitions.groupBy("gap_band").agg(
        F.sum(count).alias("n_pairs"),
        sum_or_zero(F.when(outcome_change > 0, count)).alias("became_positive"),
        sum_or_zero(F.when(outcome_change < 0, count)).alias("became_negative"),
        (F.sum((later_score - earlier_score) * count) / F.sum(count)).alias(
            "mean_score_change"
        ),
        correlation(earlier_score, later_score, count).alias("score_correlation"),
    )


def cutoff_accuracy(links: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy metrics for each cutoff from ``assessment_links`` rows.

    A score at or above the cutoff is a positive prediction.
    """
    labelled = links.filter(F.isnotnull("confirmed") & F.col("score").isin(*SCORES))
    score_counts = with_zero_count_row(count_outcomes(labelled, ["score"], "confirmed"))
    with_cutoffs = score_counts.withColumn("cutoff", F.explode(F.lit(list(SCORES))))
    flagged = F.col("score") >= F.col("cutoff")
    confirmed = F.col("positives")
    unconfirmed = F.col("total") - confirmed
    confusion_matrix = with_cutoffs.groupBy("cutoff").agg(
        sum_or_zero(F.when(flagged, confirmed)).alias("true_positives"),
        sum_or_zero(F.when(flagged, unconfirmed)).alias("false_positives"),
        sum_or_zero(F.when(~flagged, confirmed)).alias("false_negatives"),
        sum_or_zero(F.when(~flagged, unconfirmed)).alias("true_negatives"),
    )

    def fraction_correct(correct_col: str, incorrect_col: str) -> Column:
        return F.try_divide(correct_col, F.col(correct_col) + F.col(incorrect_col))

    return confusion_matrix.withColumns(
        {
            "sensitivity": fraction_correct("true_positives", "false_negatives"),
            "specificity": fraction_correct("true_negatives", "false_positives"),
            "predictive_value": fraction_correct("true_positives", "false_positives"),
        }
    )
