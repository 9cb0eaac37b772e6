"""Jobs that hold full rows in memory limit the rows per task, however small the input files are on disk."""

import pyarrow.parquet as pq
import pytest

from screenmart.execution import ROWS_PER_TASK_CONF, get_shuffle_partitions, small_tasks
from screenmart.queries.definitions import load_sql_definition
from screenmart.queries.layers import fact_ordered_keys
from screenmart.screening import LOAD_COLUMNS
from screenmart.sources.inputs import input_path
from tests.comparing import assert_matches_sql
from tests.made_up import make_screening, make_varied_screenings, write_tables
from tests.measuring import rows_moved

TASK_ROWS = 2_500


@pytest.fixture
def narrow(spark):
    """Return a session that by default scans a small table in one task and shuffles it into two partitions."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF, TASK_ROWS)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # By default AQE coalesces partitions under 1 MB, which exceeds the total size of these tables.
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    # Skewed synthetic screenings: a fifth are identical, some appear twice, and two are null except for load columns.
    rows = make_varied_screenings(24_000)
    null_row = dict.fromkeys(make_screening()) | {
        name: make_screening()[name] for name in LOAD_COLUMNS
    }
    rows += rows[:100] + [make_screening()] * 6_000 + [null_row] * 2
    return write_tables(tmp_path_factory.mktemp("crowded"), {"screening_raw": rows})


def test_small_tasks_never_reduces_shuffle_partitions_and_restores_conf_on_failure(
    narrow,
):
    original_conf = narrow.conf.getAll
    for n_rows, expected_partitions in (
        (0, 2),
        (TASK_ROWS, 2),
        (1_000 * TASK_ROWS, 1_000),
    ):
        with pytest.raises(InterruptedError), small_tasks(narrow, n_rows):
            assert get_shuffle_partitions(narrow) == expected_partitions
            raise InterruptedError
        assert narrow.conf.getAll == original_conf


def test_fact_ordered_keys_limits_rows_per_task(narrow, crowded_tables, tmp_path):
    arrow_table = pq.read_table(input_path(crowded_tables, "screening_raw"))
    pq.write_table(
        arrow_table, input_path(str(tmp_path), "screening_raw"), row_group_size=1_000
    )
    with rows_moved(narrow) as metrics:
        keyed_df = fact_ordered_keys(narrow, str(tmp_path))
    assert (
        0 < metrics["most_sent"] < 2 * TASK_ROWS
        and 0 < metrics["most_received"] < 2 * TASK_ROWS
    )
    assert_matches_sql(
        keyed_df, load_sql_definition("fact_ordered_keys"), str(tmp_path)
    )
