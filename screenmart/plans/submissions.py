"""Screening app submissions, received as change messages that can include duplicates, revisions and withdrawals.

The current state of a submission is its message with the highest revision, with ties broken by highest message ID.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.functions.dates import (
    MICROS_PER_SECOND,
    timestamp_or_now,
    micros_between,
    utc_month,
)
from screenmart.operators.cleaning import drop_missing
from screenmart.operators.history import (
    diff_snapshots,
    get_latest_records,
    build_scd2_history,
)
from screenmart.operators.joins import filter_by_keys
from screenmart.operators.outliers import approx_box_stats
from screenmart.operators.sampling import stratified_sample
from screenmart.plans.incremental import upsert
from screenmart.screening import (
    CHECK_COLUMNS,
    CLEAN_COLUMNS,
    OUTCOME,
    clean_forms,
    with_age_band,
)
from screenmart.sources.warehouse import Warehouse

SUBMISSIONS = "silver.submissions"
COUNTRY_HISTORY = "gold.dim_person_country"

VERSION_COLUMNS = ("revision", "message_id")
CONTENT_COLUMNS = ("person_id", "taken_at", *CLEAN_COLUMNS)
CURRENT_COLUMNS = ("submission_id", "revision", *CONTENT_COLUMNS, *CHECK_COLUMNS)

_NOT_WITHDRAWN_SQL = "withdrawn IS NOT TRUE"


def is_not_withdrawn() -> Column:
    """Return a predicate matching messages that are not withdrawals. A null ``withdrawn`` is treated as false."""
    return F.expr(_NOT_WITHDRAWN_SQL)


def current_submissions(messages: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each non-withdrawn submission. Malformed ages become null."""
    active_df = get_latest_records(messages, ["submission_id"], VERSION_COLUMNS).filter(
        is_not_withdrawn()
    )
    return clean_forms(active_df).select(*CURRENT_COLUMNS)


def merge_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Merge inserts, updates and deletes into the submissions table, tolerating out-of-order and duplicate messages.

    A withdrawal replaces the form with a versioned tombstone, so a late-arriving older message cannot restore it.
    Tombstones are filtered out when the table is read through the catalog.
    """
    form = F.when(is_not_withdrawn(), F.struct(*CONTENT_COLUMNS, *CHECK_COLUMNS)).alias(
        "form"
    )
    updates_df = clean_forms(messages).select(
        "submission_id", *VERSION_COLUMNS, "withdrawn", form
    )
    release = warehouse.open(SUBMISSIONS)
    if upsert(
        release,
        release.group,
        updates_df.select("*", "form.*").drop("form"),
        "submission_id",
        VERSION_COLUMNS,
    ):
        release.commit(shown={release.group: _NOT_WITHDRAWN_SQL})
    release.register()


def read_submissions(warehouse: Warehouse) -> DataFrame:
    """Read the current submissions written by ``merge_messages``, excluding tombstones."""
    return (
        warehouse.read_table(SUBMISSIONS)
        .filter(is_not_withdrawn())
        .select(*CURRENT_COLUMNS)
    )


def snapshot_diff(messages: DataFrame, since: datetime) -> DataFrame:
    """Return the submissions added, removed or revised by messages received at or after ``since``.

    Earlier messages are filtered to the affected submission IDs to avoid shuffling unchanged history.
    """
    is_recent = F.col("received_at") >= timestamp_or_now(since)
    recent_df = messages.filter(is_recent)
    affected_ids_df = checkpoint_df(recent_df.select("submission_id").distinct())
    history_df = filter_by_keys(messages.filter(~is_recent), affected_ids_df)
    old_df = current_submissions(history_df)
    new_df = current_submissions(history_df.unionByName(recent_df))
    return diff_snapshots(old_df, new_df, "submission_id", CONTENT_COLUMNS).select(
        "submission_id",
        "change_type",
        "changed_columns",
        F.col(f"old.{OUTCOME}").alias("old_positive"),
        F.col(f"new.{OUTCOME}").alias("new_positive"),
    )


def country_history(submissions_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each person's country of residence, with no gaps or overlaps."""
    valid_df = drop_missing(submissions_df, ["person_id", "taken_at", "country"])
    history_df = build_scd2_history(
        valid_df, "person_id", "country", time="taken_at", tie_break="submission_id"
    )
    return history_df.withColumnRenamed("n_rows", "n_submissions")


def publish_country_history(
    warehouse: Warehouse, submissions_df: DataFrame
) -> DataFrame:
    """Overwrite the country history table with the result of ``country_history`` and return it."""
    return warehouse.write_table(COUNTRY_HISTORY, country_history(submissions_df))


def delivery_delays(messages: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the delay from form completion to receipt, in seconds, by month received."""
    deduped_df = (
        drop_missing(messages, ["taken_at"])
        .select("message_id", "taken_at", "received_at")
        .distinct()
    )
    delay_seconds = micros_between("taken_at", "received_at") / MICROS_PER_SECOND
    delays_df = deduped_df.select(
        utc_month("received_at").alias("month_start"), delay_seconds.alias("delay")
    )
    return approx_box_stats(delays_df, "delay", by=["month_start"])


def review_sample(
    submissions_df: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample for manual review, with the same size for each age band and outcome, however rare."""
    strata = ["age_band", OUTCOME]
    forms_df = with_age_band(submissions_df).select("submission_id", *strata)
    return stratified_sample(forms_df, "submission_id", strata, size, seed)
