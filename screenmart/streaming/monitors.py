"""Streaming metrics computed from the app's messages.

Duplicates and corrections can arrive arbitrarily late and must still be handled, so no watermark could bound a
state store. Streaming ``dropDuplicates`` would also shuffle all duplicates of a message to one task. Instead,
each monitor appends the records it has counted to a narrow state table partitioned by id range, and reads only
the partitions that cover the current batch's ids.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenmart.execution import checkpoint_df
from screenmart.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from screenmart.functions.text import parse_boolean
from screenmart.operators.cleaning import deduplicate, drop_missing
from screenmart.operators.history import get_latest_records, find_upserts
from screenmart.operators.joins import filter_by_unskewed_keys
from screenmart.operators.rates import count_outcomes, with_rate
from screenmart.plans.submissions import VERSION_COLUMNS, is_not_withdrawn
from screenmart.screening import OUTCOME, clean_forms, with_age_band
from screenmart.sources.partitions import (
    repartition_for_write,
    id_range,
    collect_partition_labels,
)
from screenmart.sources.warehouse import Release, Warehouse
from screenmart.streaming.sinks import start_merging

DAILY_RATES = "live.daily_rates"
QUARANTINED_MESSAGES = "set_aside_messages"
CURRENT_RATES = "live.current_rates"
COUNTED_VERSIONS = "current_rates_versions"
QUALITY_ALERTS = "live.quality_alerts"


def _read_state(
    release: Release, state_table: str, batch: DataFrame, key: str
) -> DataFrame:
    """Read the state table partitions that cover the ids in a checkpointed batch."""
    return release.read_or_empty(
        state_table, batch, collect_partition_labels(batch, id_range(key))
    )


def _append_state(
    release: Release, state_table: str, entries: DataFrame, key: str
) -> None:
    release.append(
        state_table, repartition_for_write(entries, id_range(key)), id_range(key)
    )


def _deduplicate_batch(release: Release, batch: DataFrame) -> DataFrame:
    """Deduplicate messages within the batch and against earlier batches, and record the new ids as seen."""
    state_table = f"{release.group}_seen"
    new_messages = checkpoint_df(deduplicate(batch))
    if state_table in release.tables:
        seen_ids = filter_by_unskewed_keys(
            _read_state(release, state_table, new_messages, "message_id"),
            new_messages,
            "message_id",
        )
        new_messages = checkpoint_df(
            new_messages.join(seen_ids, "message_id", "left_anti")
        )
    _append_state(release, state_table, new_messages.select("message_id"), "message_id")
    return new_messages


def _conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def _merge_stored_counts(
    release: Release, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to the release group's stored counts, summing every non-key column by key."""
    stored = release.read_or_empty(release.group, deltas).select(deltas.columns)
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
    return stored.unionByName(deltas).groupBy(*keys).agg(*sums)


def start_daily_rates(
    warehouse: Warehouse,
    messages: DataFrame,
    every: str | None = None,
    late_hours: int = 168,
) -> StreamingQuery:
    """Count first-revision screenings by UTC test date. Late and undated messages go to a quarantine table.

    Lateness depends on a message's ``taken_at`` and ``received_at``, not on its position in the stream.
    """
    is_late = micros_between("taken_at", "received_at") > late_hours * MICROS_PER_HOUR
    quarantine_reason = F.when(F.isnull("taken_at"), "undated").when(is_late, "late")
    counts = _conditional_counts(
        {
            "total": ~is_late,
            "positives": ~is_late & parse_boolean("class_asd"),
            "n_late": is_late,
        }
    )

    def merge_batch(release: Release, batch: DataFrame) -> None:
        new_messages = _deduplicate_batch(release, batch)
        release.append(
            QUARANTINED_MESSAGES,
            drop_missing(
                new_messages.withColumn("set_aside", quarantine_reason), ["set_aside"]
            ),
        )
        daily_counts = (
            drop_missing(new_messages, ["taken_at"])
            .groupBy(utc_date("taken_at").alias("calendar_date"))
            .agg(*counts)
        )
        rates = with_rate(
            _merge_stored_counts(release, daily_counts, ["calendar_date"])
        )
        release.replace(
            release.group,
            rates.select(
                "calendar_date", "total", "positives", "pct_positive", "n_late"
            ),
        )

    first_revisions = messages.filter((F.col("revision") == 1) & is_not_withdrawn())
    return start_merging(first_revisions, warehouse, DAILY_RATES, merge_batch, every)


def start_current_rates(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the positive rate by age band and gender, retracting counts on corrections and withdrawals."""
    group_cols = ["age_band", "gender"]

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        return get_latest_records(versions, ["submission_id"], VERSION_COLUMNS)

    def merge_batch(release: Release, batch: DataFrame) -> None:
        incoming = checkpoint_df(get_latest_versions(batch))
        stored = _read_state(release, COUNTED_VERSIONS, incoming, "submission_id")
        upserts = checkpoint_df(
            find_upserts(stored, incoming, "submission_id", VERSION_COLUMNS)
        )
        _append_state(
            release, COUNTED_VERSIONS, upserts.select("new.*"), "submission_id"
        )
        old_counts, new_counts = (
            count_outcomes(
                upserts.select(side).filter(is_not_withdrawn()), group_cols, OUTCOME
            )
            for side in ("old.*", "new.*")
        )
        deltas = new_counts.unionByName(
            old_counts.withColumns(
                {name: -F.col(name) for name in ("total", "positives")}
            )
        )
        release.replace(
            release.group,
            with_rate(
                _merge_stored_counts(release, deltas, group_cols).filter("total > 0")
            ),
        )

    versions = with_age_band(clean_forms(messages)).select(
        "submission_id", *VERSION_COLUMNS, "withdrawn", *group_cols, OUTCOME
    )
    return start_merging(
        versions,
        warehouse,
        CURRENT_RATES,
        merge_batch,
        every,
        tidy={COUNTED_VERSIONS: get_latest_versions},
    )


def start_quality_alerts(
    warehouse: Warehouse,
    messages: DataFrame,
    every: str | None = None,
    max_faulty_share: float = 0.1,
) -> StreamingQuery:
    """Count invalid forms per sliding window and alert when their share exceeds ``max_faulty_share``.

    Windows last seven days and start at each UTC midnight.
    """
    missing_age = F.isnull("age")
    score_mismatch = F.col("score_mismatch")
    error_counts = _conditional_counts(
        {
            "no_age": missing_age,
            "score_mismatches": score_mismatch,
            "n_faulty": missing_age | score_mismatch,
        }
    )
    window_start = F.window("received_at", "7 days", "1 day")["start"]
    alert = F.try_divide("n_faulty", "n_messages") > max_faulty_share

    def merge_batch(release: Release, batch: DataFrame) -> None:
        windowed = _deduplicate_batch(release, batch).withColumn(
            "window_start", window_start
        )
        window_counts = windowed.groupBy("window_start").agg(
            F.count("*").alias("n_messages"), *error_counts
        )
        release.replace(
            release.group,
            _merge_stored_counts(release, window_counts, ["window_start"]).withColumn(
                "alert", alert
            ),
        )

    forms = clean_forms(messages.filter(is_not_withdrawn())).select(
        "message_id", "received_at", "age", "score_mismatch"
    )
    return start_merging(forms, warehouse, QUALITY_ALERTS, merge_batch, every)
