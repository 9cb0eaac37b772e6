"""Streams process each message exactly once, even if they crash before or after publishing a batch."""

import os
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from screenmart.operators.star import flatten
from screenmart.sources.inputs import stream_input
from screenmart.sources.warehouse import Release
from screenmart.streaming import monitors
from tests.made_up import make_message, moment, write_table
from tests.measuring import rows_moved

BEFORE_PUBLISHING = "commit"
AFTER_PUBLISHING = "register"


@pytest.fixture
def feed(spark, warehouse, tmp_path, monkeypatch):
    """Return a helper that lands rows and runs a stream over them, crashing once at `crash_at` first if it is set."""
    file_numbers = count()

    def crash(*_, **__):
        raise InterruptedError("crash")

    def ingest_batch(start_query, table, rows, crash_at=None):
        write_table(tmp_path / "landing" / f"{next(file_numbers)}.parquet", table, rows)
        stream_df = stream_input(spark, str(tmp_path / "landing"), table)
        if crash_at:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crash"
            ):
                patch.setattr(Release, crash_at, crash)
                start_query(warehouse, stream_df).awaitTermination()
        start_query(warehouse, stream_df).awaitTermination()

    return ingest_batch


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record the column names of every DataFrame checkpointed during the test."""
    column_names = set()
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df, *args, **kwargs):
        column_names.update(df.columns)
        return original_checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return column_names


@pytest.mark.parametrize(
    "start",
    [
        monitors.start_daily_rates,
        monitors.start_current_rates,
        monitors.start_quality_alerts,
    ],
)
def test_skips_ledger_entries_between_old_duplicate_and_new_message(spark, feed, start):
    feed(
        start,
        "submissions",
        [make_message(key, key) for key in (0, *range(2**20, 2**20 + 5_000))],
    )
    with rows_moved(spark) as metrics:
        feed(start, "submissions", [make_message(0, 0), make_message(2**21, 2**21)])
    assert metrics["shuffled"] < 100 and 0 < metrics["read"] < 100


def test_daily_rates_quarantine_late_and_undated_messages(warehouse, feed):
    on_time = make_message(1, 1, class_asd="Y", received_at=moment(7))
    late = make_message(2, 2, received_at=moment(7.0001))
    feed(monitors.start_daily_rates, "submissions", [on_time, late], AFTER_PUBLISHING)
    uncounted = [
        on_time,
        late,
        make_message(3, 1, revision=2),
        make_message(4, 4, withdrawn=True),
        make_message(5, 5, taken_at=None),
    ]
    very_late = make_message(6, 6, withdrawn=None, taken_at=moment(-365))
    feed(
        monitors.start_daily_rates,
        "submissions",
        [*uncounted, very_late, make_message(7, 7)],
        BEFORE_PUBLISHING,
    )
    release = warehouse.open(monitors.DAILY_RATES)
    assert sorted(release.read().collect()) == [
        (date(2024, 1, 2), 0, 0, None, 1),
        (date(2025, 1, 1), 2, 1, 50.0, 1),
    ]
    quarantined_df = release.read(monitors.QUARANTINED_MESSAGES).select(
        "message_id", "set_aside"
    )
    assert sorted(quarantined_df.collect()) == [
        (2, "late"),
        (5, "undated"),
        (6, "late"),
    ]


def test_current_rates_retract_revised_and_withdrawn_submissions(warehouse, feed):
    def read_rates():
        return sorted(warehouse.read_table(monitors.CURRENT_RATES).collect())

    feed(
        monitors.start_current_rates,
        "submissions",
        [make_message(1, 1, age="20"), make_message(2, 2, class_asd="YES")],
    )
    assert read_rates() == [("18-24", "f", 1, 0, 0.0), ("25-34", "f", 1, 1, 100.0)]
    changes = [
        make_message(3, 1, revision=3),
        make_message(4, 2, revision=2, withdrawn=True),
    ]
    stale_revision = make_message(5, 1, revision=2, age="60")
    feed(
        monitors.start_current_rates,
        "submissions",
        [*changes, stale_revision],
        AFTER_PUBLISHING,
    )
    assert read_rates() == [("25-34", "f", 1, 0, 0.0)]


def test_quality_alerts_fire_only_above_threshold(warehouse, feed):
    invalid_message = make_message(0, 0, age="thirty", result=4, received_at=moment(1))
    feed(
        monitors.start_quality_alerts,
        "submissions",
        [invalid_message],
        AFTER_PUBLISHING,
    )
    feed(
        monitors.start_quality_alerts,
        "submissions",
        [invalid_message, *(make_message(key, key) for key in range(1, 10))],
    )
    windows = [
        row[1:]
        for row in sorted(warehouse.read_table(monitors.QUALITY_ALERTS).collect())
    ]
    assert windows == [
        (9, 0, 0, 0, False),
        *[(10, 1, 1, 1, False)] * 6,
        (1, 1, 1, 1, True),
    ]
