"""Screening follow-up analyses: linked clinical assessments, referral waiting lists and wait times."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.functions.dates import MICROS_PER_DAY, timestamp_or_now, micros_between
from screenmart.functions.text import parse_boolean
from screenmart.operators.cleaning import drop_missing
from screenmart.operators.history import asof_join, get_latest_records
from screenmart.operators.joins import lookup
from screenmart.operators.ordering import first_per_group, add_row_number
from screenmart.screening import OUTCOME

SUBMISSION_ORDER = ("taken_at", "submission_id")


def assessment_links(
    submissions_df: DataFrame,
    assessments_df: DataFrame,
    cols: Sequence[str] = ("score", OUTCOME),
) -> DataFrame:
    """Return every assessment with ``cols`` from the person's latest screening at or before it, if any (as-of join)."""
    confirmed = parse_boolean("diagnosis").alias("confirmed")
    visits_df = assessments_df.select(
        "assessment_id", "person_id", "assessed_at", confirmed
    )
    screenings_df = submissions_df.select("person_id", *SUBMISSION_ORDER, *cols)
    joined_df = asof_join(
        visits_df,
        screenings_df,
        "person_id",
        ("assessed_at", "assessment_id"),
        SUBMISSION_ORDER,
    )
    return joined_df.drop("person_id", "taken_at")


def referral_priority(
    submissions_df: DataFrame, assessments_df: DataFrame
) -> DataFrame:
    """Build each country's waiting list of people whose latest screening is positive, with no assessment since.

    People with a family history rank first; ties are broken by highest age, then longest wait.
    """
    latest_df = get_latest_records(
        drop_missing(submissions_df, ["person_id", "taken_at"]),
        ["person_id"],
        SUBMISSION_ORDER,
    )
    last_visits_df = assessments_df.groupBy("person_id").agg(
        F.max("assessed_at").alias("last_visit")
    )
    waitlist_df = (
        latest_df.filter(OUTCOME)
        .join(last_visits_df, "person_id", "left")
        .filter("last_visit IS NULL OR last_visit < taken_at")
        .select(
            "person_id", "submission_id", "taken_at", "country", "family_history", "age"
        )
    )
    sort_cols = [
        F.expr("family_history IS NOT TRUE"),
        F.desc_nulls_last("age"),
        "taken_at",
        "person_id",
    ]
    return add_row_number(waitlist_df, sort_cols, "position", by=["country"]).select(
        *waitlist_df.columns, "position"
    )


def assessment_waits(
    submissions_df: DataFrame, assessments_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute Kaplan-Meier curves of whole days from first positive screening to assessment, by family history.

    People not assessed before the cutoff are right-censored at that time. Counts are aggregated per group and day
    first, so window partition size is bounded by the number of days.
    """
    cutoff_ts = timestamp_or_now(cutoff)
    positive_df = drop_missing(submissions_df, ["person_id"]).filter(
        F.col(OUTCOME) & (F.col("taken_at") < cutoff_ts)
    )
    first_positive_df = first_per_group(positive_df, ["person_id"], SUBMISSION_ORDER)
    starts_df = checkpoint_df(
        first_positive_df.select("person_id", "taken_at", "family_history")
    )

    visits_df = assessments_df.filter(F.col("assessed_at") < cutoff_ts).select(
        "person_id", "assessed_at"
    )
    follow_ups_df = lookup(
        visits_df, starts_df.drop("family_history"), ["person_id"]
    ).filter("assessed_at >= taken_at")
    ends_df = follow_ups_df.groupBy("person_id").agg(
        F.min("assessed_at").alias("ended_at")
    )
    waits_df = starts_df.join(ends_df, "person_id", "left")
    wait_days = F.call_function(
        "div",
        micros_between("taken_at", F.coalesce("ended_at", cutoff_ts)),
        F.lit(MICROS_PER_DAY),
    )
    daily_counts_df = waits_df.groupBy(
        "family_history", wait_days.cast("int").alias("wait_days")
    ).agg(
        F.count("ended_at").alias("n_assessed"),
        F.count_if(F.isnull("ended_at")).alias("n_censored"),
    )

    window = Window.partitionBy("family_history")
    at_risk = F.sum(F.col("n_assessed") + F.col("n_censored")).over(
        window.orderBy(F.desc("wait_days"))
    )
    curves_df = daily_counts_df.select(
        "family_history",
        "wait_days",
        at_risk.alias("at_risk"),
        "n_assessed",
        "n_censored",
    )
    survival_probability = F.product(1 - F.col("n_assessed") / F.col("at_risk")).over(
        window.orderBy("wait_days")
    )
    return curves_df.withColumn("still_waiting", survival_probability)
