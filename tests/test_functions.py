"""Tests for column expressions."""

import csv
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df
from screenmart.functions.dates import to_date_key, utc_date, utc_month
from screenmart.functions.names import as_safe_name, safe_name
from screenmart.functions.numbers import (
    correlation,
    percentage,
    rounded_quotient,
    row_hash,
    wilson_interval,
)
from screenmart.functions.text import split_csv_line, try_parse


def evaluate(spark, texts, expression):
    return [
        row[0]
        for row in create_summary_df(spark, zip(texts), "text string")
        .select(expression)
        .collect()
    ]


def test_quotients_use_exact_half_up_rounding(spark):
    pairs = [(a, b) for a in range(-45, 46) for b in (0, 1, 8, 16, 40, 400)] + [
        (10**17 - 1, 2 * 10**18)
    ]
    df = create_summary_df(spark, pairs, "a bigint, b bigint")
    result_df = df.select(rounded_quotient("a", "b", 2), percentage("a", "b"))

    def divide_half_up(a, b, step):
        return (
            float((Decimal(a) / b).quantize(Decimal(step), ROUND_HALF_UP))
            if b
            else None
        )

    assert result_df.collect() == [
        (divide_half_up(a, b, "0.01"), divide_half_up(100 * a, b, "0.1"))
        for a, b in pairs
    ]


def test_only_plain_ascii_numbers_are_parsed(spark):
    texts = [
        "+07",
        "-1",
        "2147483648",
        "2.",
        ".5e1",
        "1\n",
        "\t1",
        "１",
        "NaN",
        "1d",
        "0x1p3",
        "",
        None,
    ]
    assert (
        evaluate(spark, texts, try_parse(F.col("text"), "int")) == [7, -1] + [None] * 11
    )
    assert (
        evaluate(spark, texts, try_parse(F.col("text"), "double"))
        == [7, -1, 2**31, 2, 5] + [None] * 8
    )


def test_split_csv_line_matches_standard_library(spark):
    lines = [
        "a,,b,",
        ",",
        '"a,b","",c',
        '"say ""hi"", twice",x',
        "'a,b'",
        '""""',
        '"' + 'x, ""' * 20_000 + '",end',
    ]
    assert evaluate(spark, lines, split_csv_line(F.col("text"))) == list(
        csv.reader(lines)
    )


def test_name_sanitization_matches_between_python_and_spark(spark):
    names = ["Class/ASD", " A1 SCORE", "Minutes (taken)", "__x__y", "Größe", "?"]
    expected = ["class_asd", "a1_score", "minutes_taken", "x_y", "gr_e", ""]
    assert [safe_name(name) for name in names] == expected
    assert evaluate(spark, names, as_safe_name(F.col("text"))) == expected


def test_dates_use_utc_regardless_of_session_time_zone(strained):
    df = create_summary_df(strained, [(-1,), (0,), (86_399_999_999,)], "micros bigint")
    timestamp = F.timestamp_micros("micros")
    assert df.select(
        to_date_key(utc_date(timestamp)), utc_month(timestamp)
    ).collect() == [
        (19691231, date(1969, 12, 1)),
        (19700101, date(1970, 1, 1)),
        (19700101, date(1970, 1, 1)),
    ]


def test_wilson_interval_matches_published_bounds(spark):
    counts_df = create_summary_df(
        spark, [(81, 263), (0, 20), (29, 29)], "hits bigint, n bigint"
    )
    typical, no_successes, all_successes = counts_df.select(
        *wilson_interval(F.col("hits"), F.col("n"))
    ).collect()
    assert typical == pytest.approx((0.2553, 0.3662), abs=1e-4)
    assert (no_successes[0], all_successes[1]) == (0, 1)


def test_correlation_stays_exact_for_trillions_of_observations(spark):
    counts_df = create_summary_df(
        spark, [(0, 0, 3), (0, 1, 1), (1, 0, 1), (1, 1, 3)], "x int, y int, n bigint"
    )
    x = F.col("x")
    y = F.col("y")
    weight = F.col("n") * 10**13
    assert counts_df.agg(
        correlation(x, y, weight), correlation(x, F.lit(7), weight)
    ).first() == (0.5, None)


def test_row_hash_distinguishes_null_positions(spark):
    df = create_summary_df(
        spark,
        [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)],
        "x string, y string",
    )
    assert df.select(row_hash([F.col("x"), F.col("y")])).distinct().count() == 5
