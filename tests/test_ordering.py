"""Tests for row numbering and running aggregates against plain Python, with groups spanning many partitions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df
from screenmart.operators.ordering import (
    first_per_group,
    range_partition_and_sort,
    add_row_number,
    add_row_id,
    sort_by_measure,
    top_k,
)

SCHEMA = "team string, step int, amount int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    teams = ["big"] * 12 + [None, None, "", "a", "b", "\U0001f3dd", "\uffee"]
    amounts = [None] * 30 + [1, 5]
    return [
        (rng.choice(teams), step, rng.choice(amounts))
        for step in rng.sample(range(999), 400)
    ]


def group_sorted_rows(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_running_aggregates_carry_across_partitions(request, session, rows):
    ordered = range_partition_and_sort(
        create_summary_df(request.getfixturevalue(session), rows, SCHEMA),
        ["step"],
        by=["team"],
    )
    result_df = (
        ordered.numbered("n")
        .sum_before({"sum": F.col("amount")})
        .last_before("last", F.col("amount"))
        .rows
    )
    expected = set()
    for group in group_sorted_rows(rows):
        for index, row in enumerate(group):
            preceding = [amount for _, _, amount in group[:index] if amount is not None]
            expected.add(
                (*row, index + 1, sum(preceding), preceding[-1] if preceding else None)
            )
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_skewed_group_is_spread_across_partitions(strained, rows):
    ordered = range_partition_and_sort(
        create_summary_df(strained, rows, SCHEMA), ["step"], by=["team"]
    )
    partition_sizes = [
        end - start
        for start, end in zip(ordered.starts, [*ordered.starts[1:], len(rows)])
    ]
    assert max(partition_sizes) < 0.3 * len(rows)


def test_row_numbers_use_code_point_order_with_nulls_first_after_repartition(
    strained, rows
):
    df = create_summary_df(strained, rows, SCHEMA).repartition(7)
    expected = [
        (key, *row)
        for key, row in enumerate(
            (row for group in group_sorted_rows(rows) for row in group), start=11
        )
    ]
    assert (
        sorted(add_row_number(df, ["team", "step"], "key", start=11).collect())
        == expected
    )


def test_add_row_number_handles_empty_input_and_fewer_rows_than_partitions(
    strained, rows
):
    df = create_summary_df(strained, rows[:2], SCHEMA)
    assert (
        add_row_number(df.filter("step < 0"), ["step"], "key", by=["team"]).collect()
        == []
    )
    assert sorted(row.key for row in add_row_number(df, ["step"], "key").collect()) == [
        1,
        2,
    ]


def test_unordered_row_ids_are_unique_for_duplicate_rows(spark):
    assert (
        add_row_id(spark.range(100, numPartitions=4).select(F.lit(1)), "key")
        .distinct()
        .count()
        == 100
    )


def test_ties_are_broken_by_key_with_nulls_first(strained):
    counts_df = create_summary_df(
        strained,
        [("b", 2), (None, 2), ("z", 9), ("a", 2), ("c", 1)],
        "name string, n int",
    )
    expected = [(1, "z", 9), (2, None, 2), (3, "a", 2), (4, "b", 2), (5, "c", 1)]
    assert sort_by_measure(counts_df, "n", ties=["name"]).collect() == expected
    assert top_k(counts_df, "n", 3, ties=["name"]).collect() == expected[:3]


@pytest.mark.parametrize("n", [2, 1_500])
def test_first_per_group_returns_first_n_rows(strained, n):
    df = strained.range(4_000).withColumn("parity", F.col("id") % 2)
    assert sorted(
        row.id for row in first_per_group(df, ["parity"], ["id"], n).collect()
    ) == list(range(2 * n))
