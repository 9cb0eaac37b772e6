"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from screenmart.operators.sampling import stratified_sample
from screenmart.queries import quality, submissions
from screenmart.queries.definitions import expand_includes, load_sql_definition
from screenmart.screening import RAW_COLUMNS
from tests.comparing import row_multiset, run_duckdb


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    raw_columns = (
        run_duckdb("FROM screening_raw", tables).select(RAW_COLUMNS).to_pydict()
    )
    values = {
        name: [value for value in column if value is not None]
        for name, column in raw_columns.items()
    }
    values["*"] = list(zip(*raw_columns.values()))
    profile = quality.approx_distinct_profile(spark, tables).collect()
    assert [(row.column_name, row.n_values) for row in profile] == [
        (name, len(col)) for name, col in values.items()
    ]
    for row in profile:
        exact_distinct = len(set(values[row.column_name]))
        assert abs(row.approx_distinct - exact_distinct) <= 0.05 * exact_distinct


def test_approx_monthly_people_counts_are_within_tolerance(spark, tables):
    person_ids = defaultdict(list)
    for row in run_duckdb(
        load_sql_definition("dated_submissions") + " AND person_id IS NOT NULL", tables
    ).to_pylist():
        person_ids[row["country"], row["calendar_date"].replace(day=1)].append(
            row["person_id"]
        )
    estimates = submissions.approx_monthly_people(spark, tables).collect()
    assert {row[:2]: row.n_submissions for row in estimates} == {
        key: len(ids) for key, ids in person_ids.items()
    }
    cumulative_ids = defaultdict(set)
    for row in sorted(estimates, key=lambda row: row.month_start):
        cumulative_ids[row.country].update(person_ids[row[:2]])
        assert row.approx_people == pytest.approx(
            len(set(person_ids[row[:2]])), rel=0.05
        )
        assert row.approx_people_to_date == pytest.approx(
            len(cumulative_ids[row.country]), rel=0.05
        )


def test_delay_quartiles_are_within_rank_error_and_outlier_counts_are_exact(
    spark, tables
):
    delays = defaultdict(list)
    for row in run_duckdb(
        "SELECT DISTINCT * FROM submissions WHERE taken_at IS NOT NULL", tables
    ).to_pylist():
        delays[row["received_at"].date().replace(day=1)].append(
            (row["received_at"] - row["taken_at"]).total_seconds()
        )
    box_stats = submissions.approx_box_stats(spark, tables).collect()
    assert {stats.month_start: stats.n for stats in box_stats} == {
        month: len(values) for month, values in delays.items()
    }
    for stats in box_stats:
        values, iqr_margin = np.array(delays[stats.month_start]), 1.5 * (
            stats.q3 - stats.q1
        )
        for probability, quartile in (
            (0.25, stats.q1),
            (0.5, stats.median),
            (0.75, stats.q3),
        ):
            assert (values < quartile).sum() <= (probability + 0.001) * stats.n + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * stats.n - 1
        assert (
            stats.n_outliers
            == (
                (values < stats.q1 - iqr_margin) | (values > stats.q3 + iqr_margin)
            ).sum()
        )


def test_sample_has_expected_stratum_sizes_and_is_unbiased(spark, tables):
    strata = defaultdict(list)
    query = expand_includes(
        "WITH people AS {{submissions_upsert}} FROM {{banded_people}} ORDER BY submission_id"
    )
    for row in run_duckdb(query, tables).to_pylist():
        strata[row["age_band"], row["is_positive"]].append(row["submission_id"])
    sample = submissions.review_sample(spark, tables).collect()
    assert len(set(sample)) == len(sample)
    assert Counter(row[1:] for row in sample) == {
        (*key, len(ids)): min(50, len(ids)) for key, ids in strata.items()
    }
    centered_ranks = [
        (strata[row[1:3]].index(row.submission_id) + 0.5) / row.group_size - 0.5
        for row in sample
    ]
    assert abs(sum(centered_ranks)) <= 1.5 * math.sqrt(len(centered_ranks))


def test_sample_depends_on_the_seed_but_not_on_the_partitioning(spark):
    def collect_sample(num_partitions, seed):
        df = spark.range(500, numPartitions=num_partitions).selectExpr(
            "id", "id < 9 AS rare"
        )
        return row_multiset(stratified_sample(df, "id", ["rare"], size=10, seed=seed))

    assert (
        collect_sample(1, seed=4)
        == collect_sample(7, seed=4)
        != collect_sample(7, seed=5)
    )
