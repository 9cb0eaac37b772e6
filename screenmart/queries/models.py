"""Queries that fit models and return their results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from screenmart.models import answers, classifiers, odds, raking, rules
from screenmart.queries.base import TRAINING_END, clean_screenings, current_submissions
from screenmart.sources.inputs import read_input
from screenmart.sources.warehouse import Warehouse


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match the screenings to the census margins for age band, gender and region."""
    countries_df = read_input(spark, data_dir, "countries")
    census_df = read_input(spark, data_dir, "census_margins")
    return raking.raking_weights(
        clean_screenings(spark, data_dir), countries_df, census_df
    )


def weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive rates before and after raking, and the precision of the weighted estimates."""
    return raking.weighted_rates(raking_weights(spark, data_dir))


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's odds ratio, adjusted for the other factors."""
    return odds.adjusted_odds_ratios(clean_screenings(spark, data_dir))


def item_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item easiness for the ten questions on a common scale."""
    return answers.item_difficulty(clean_screenings(spark, data_dir))


def answer_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two latent classes of respondents using only their answers."""
    return answers.answer_classes(clean_screenings(spark, data_dir))


def profile_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability of a positive screening for each profile in the holdout period."""
    return classifiers.profile_classifier(
        Warehouse.scratch(spark), clean_screenings(spark, data_dir), cutoff
    ).scored


def diagnosis_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability of a confirmed diagnosis for each assessment in the holdout period."""
    submissions_df = current_submissions(spark, data_dir)
    assessments_df = read_input(spark, data_dir, "assessments")
    return classifiers.diagnosis_classifier(
        Warehouse.scratch(spark), submissions_df, assessments_df, cutoff
    ).scored


def referral_rules(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Fit a short list of profile rules with referral tiers and evaluate each on the holdout period."""
    return rules.referral_rules(clean_screenings(spark, data_dir), cutoff)
