"""Tests for box plot statistics, checked against NumPy."""

import numpy as np
import pytest

from screenmart.execution import create_summary_df
from screenmart.operators.outliers import (
    LOW_CARDINALITY_THRESHOLD,
    box_outliers,
    box_stats,
)

SCHEMA = "kind string, value double"
BOTH_METHODS = pytest.mark.parametrize(
    "few_values", [LOW_CARDINALITY_THRESHOLD, -1], ids=["in one task", "by rank"]
)


def expected_box_stats(values):
    values = np.array(values)
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    lower_fence = q1 - 1.5 * (q3 - q1)
    upper_fence = q3 + 1.5 * (q3 - q1)
    inliers = values[(values >= lower_fence) & (values <= upper_fence)]
    return (
        len(values),
        q1,
        median,
        q3,
        lower_fence,
        upper_fence,
        min(q1, *inliers),
        max(q3, *inliers),
        len(values) - len(inliers),
    )


@BOTH_METHODS
def test_box_stats_match_numpy_per_group_and_overall(strained, few_values):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.standard_cauchy(602).tolist(),
        None: [0.1] * 300 + [7.0, -2.0],
        "single": [4.0],
        "whisker inside the box": [0.0, 100.0, 100.0, 100.0],
    }
    ignored_rows = [
        (kind, value) for kind in ("single", "none") for value in (None, np.nan, np.inf)
    ]
    df = create_summary_df(
        strained,
        [(kind, value) for kind in groups for value in groups[kind]] + ignored_rows,
        SCHEMA,
    )
    group_stats = {
        kind: stats
        for kind, *stats in box_stats(
            df, "value", ["kind"], few_values=few_values
        ).collect()
    }
    assert group_stats == {
        kind: pytest.approx(expected_box_stats(values))
        for kind, values in groups.items()
    }
    all_values = [value for values in groups.values() for value in values]
    assert box_stats(df, "value", few_values=few_values).first() == pytest.approx(
        expected_box_stats(all_values)
    )


@BOTH_METHODS
def test_all_null_column_returns_zero_counts_and_null_stats(spark, few_values):
    df = create_summary_df(spark, [("a", None)], SCHEMA)
    assert box_stats(df, "value", few_values=few_values).collect() == [
        (0, *[None] * 7, 0)
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [-1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 7.5, np.nan, None]
    assert box_outliers(
        create_summary_df(spark, zip(values), "value double"), "value"
    ).collect() == [(7.5,)]
