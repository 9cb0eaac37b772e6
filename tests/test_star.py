"""Tests for lookup joins and for building and flattening star schemas."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df
from screenmart.operators.joins import fits_broadcast, lookup, find_new_rows
from screenmart.operators.rates import avg_by_group
from screenmart.operators.star import (
    Dimension,
    StarSpec,
    validate_keys,
    flatten,
    key_faults,
    to_star,
)
from screenmart.plans.questions import analysis_report, outcome_counts
from screenmart.queries.base import clean_screenings
from screenmart.screening import CLEAN_COLUMNS, STAR
from tests.comparing import row_multiset

COLOUR = Dimension("dim_colour", "colour_id", ["colour"])
SALES = StarSpec("fact_sale", "sale_id", ["price"], [COLOUR])


@pytest.fixture(scope="module")
def sales(spark):
    return create_summary_df(
        spark,
        [("red", 3), (None, 1), ("blue", 2), ("red", 1)],
        "colour string, price int",
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_lookup_matches_nulls_and_keeps_every_row(request, session):
    spark = request.getfixturevalue(session)
    keys = [None] * 50 + [9] * 40 + [1, 2, 2, 8]
    lookup_df = create_summary_df(
        spark,
        [(None, "null"), (1, "one"), (2, "two"), (3, "three")],
        "key int, word string",
    )
    joined_df = lookup(
        create_summary_df(spark, zip(keys), "key int"), lookup_df, ["key"], hot_keys=2
    )
    assert row_multiset(joined_df) == {
        (None, "null"): 50,
        (9, None): 40,
        (1, "one"): 1,
        (2, "two"): 2,
        (8, None): 1,
    }


def test_broadcast_check_uses_uncompressed_text_size(spark):
    assert fits_broadcast(spark.range(1_000).withColumn("text", F.lit("x" * 100)))
    assert not fits_broadcast(
        spark.range(1_000).withColumn("text", F.lit("x" * 100_000))
    )
    assert not fits_broadcast(
        spark.range(1_000).withColumn("texts", F.array(F.lit("x" * 100_000)))
    )


def test_find_new_rows_deduplicates_and_is_null_safe(sales):
    assert row_multiset(
        find_new_rows(
            sales.select("colour"), sales.filter("price = 2 OR colour IS NULL")
        )
    ) == {("red",): 1}


def test_star_schema_preserves_clean_rows_and_query_results(spark, awkward_tables):
    clean_df = clean_screenings(spark, awkward_tables)
    star = to_star(clean_df, STAR)
    assert row_multiset(flatten(star).select(*CLEAN_COLUMNS)) == row_multiset(
        clean_df.select(*CLEAN_COLUMNS)
    )
    assert row_multiset(analysis_report(star)) == row_multiset(
        analysis_report(clean_df)
    )
    group_keys = ["score", "age_band", "country"]
    assert row_multiset(outcome_counts(star, group_keys)) == row_multiset(
        outcome_counts(clean_df, group_keys)
    )


def test_reproducible_fact_keys_are_independent_of_partitioning(sales):
    expected = [(1, 1, 1), (2, 2, 2), (3, 3, 1), (4, 3, 3)]
    for df in (sales, sales.repartition(3)):
        assert sorted(to_star(df, SALES, reproducible=True).fact.collect()) == expected


def test_detects_duplicate_keys_and_orphaned_facts(sales):
    star = to_star(sales, SALES)
    validate_keys(star)
    blue_df = star.dimensions["dim_colour"].filter("colour = 'blue'")
    invalid_star = replace(star, dimensions={"dim_colour": blue_df.union(blue_df)})
    assert key_faults(invalid_star).collect() == [("dim_colour", 2, 1, 3)]
    with pytest.raises(ValueError, match="dim_colour"):
        validate_keys(invalid_star)


def test_avg_by_group_handles_integer_fractional_and_null_measures(spark):
    measures_df = spark.range(40).selectExpr(
        "int(id < 23) AS whole", "id / 8 AS part", "int(NULL) AS none"
    )
    assert [
        avg_by_group(measures_df, [], name).first()[0] for name in measures_df.columns
    ] == [0.58, 2.44, None]
