"""Queries on app submissions: current state, history, trends and follow-up assessments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from screenmart.plans import follow_up, submissions, trends
from screenmart.queries.base import (
    BACKFILL_END,
    OBSERVATION_END,
    current_submissions,
    split_at,
)
from screenmart.sources.inputs import read_input
from screenmart.sources.warehouse import Warehouse


def submissions_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_END
) -> DataFrame:
    """Upsert messages as a backfill followed by an incremental batch, and return the current submissions."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in split_at(
        read_input(spark, data_dir, "submissions"), "received_at", cutoff
    ):
        submissions.merge_messages(warehouse, batch_df)
    return submissions.read_submissions(warehouse)


def submissions_snapshot_diff(
    spark: SparkSession, data_dir: str, since: datetime = BACKFILL_END
) -> DataFrame:
    """Return the submissions added, removed or revised since the given timestamp."""
    return submissions.snapshot_diff(read_input(spark, data_dir, "submissions"), since)


def person_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the history of each person's country of residence."""
    return submissions.publish_country_history(
        Warehouse.scratch(spark), current_submissions(spark, data_dir)
    )


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quartiles of message delivery delay, with exact outlier counts."""
    return submissions.delivery_delays(read_input(spark, data_dir, "submissions"))


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of forms, stratified by age band and outcome."""
    return submissions.review_sample(current_submissions(spark, data_dir), size, seed)


def date_dimension_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return it with daily submission counts."""
    return trends.daily_trend(
        Warehouse.scratch(spark), current_submissions(spark, data_dir)
    )


def rolling_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's positive rate over a rolling 28-day window."""
    return trends.rolling_country_rates(current_submissions(spark, data_dir))


def approx_monthly_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct counts of people screened per country."""
    return trends.monthly_people(current_submissions(spark, data_dir))


def assessment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each clinical assessment to the person's latest prior screening."""
    return follow_up.assessment_links(
        current_submissions(spark, data_dir), read_input(spark, data_dir, "assessments")
    )


def referral_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the people in each country who screened positive and are awaiting assessment."""
    return follow_up.referral_priority(
        current_submissions(spark, data_dir), read_input(spark, data_dir, "assessments")
    )


def assessment_waits(
    spark: SparkSession, data_dir: str, cutoff: datetime = OBSERVATION_END
) -> DataFrame:
    """Compute wait times from first positive screening to assessment, including people still waiting."""
    submissions_df = current_submissions(spark, data_dir)
    assessments_df = read_input(spark, data_dir, "assessments")
    return follow_up.assessment_waits(submissions_df, assessments_df, cutoff)
