"""Statistical queries on outcomes, questionnaire items and screening validity."""

from pyspark.sql import DataFrame, SparkSession

from screenmart.queries.base import clean_screenings, current_submissions
from screenmart.queries.submissions import assessment_links
from screenmart.statistics import associations, questionnaire, validation


def country_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's positive rate with a confidence interval."""
    return associations.rate_intervals(clean_screenings(spark, data_dir), "country")


def factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between each profile factor and a positive screening."""
    return associations.factor_association(clean_screenings(spark, data_dir))


def risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and adjusted risk ratios for the binary factors."""
    return associations.risk_ratios(clean_screenings(spark, data_dir))


def standardized_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's observed positives with the number expected from its case mix."""
    return associations.standardized_rates(clean_screenings(spark, data_dir), "country")


def positive_subgroups(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, min_lift: float = 1.5
) -> DataFrame:
    """Find subgroups defined by up to three attributes that have an elevated positive rate."""
    return associations.positive_subgroups(
        clean_screenings(spark, data_dir), min_share, min_lift
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reported scores and outcomes, with percentile norms."""
    return questionnaire.score_distribution(clean_screenings(spark, data_dir))


def item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's endorsement rate and its consistency with the other items."""
    return questionnaire.item_statistics(clean_screenings(spark, data_dir))


def item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between questionnaire items."""
    return questionnaire.item_correlations(clean_screenings(spark, data_dir))


def scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cronbach's alpha for the ten items by country."""
    return questionnaire.scale_reliability(clean_screenings(spark, data_dir), "country")


def retest_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure test-retest agreement of outcomes and scores."""
    return validation.retest_agreement(current_submissions(spark, data_dir))


def cutoff_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensitivity and specificity against clinical diagnoses at each score cutoff."""
    return validation.cutoff_accuracy(assessment_links(spark, data_dir))
