"""Row packing preserves every value and keeps distinct rows distinct. The malformed text is synthetic."""

from itertools import product

import pytest

from screenmart.execution import create_summary_df
from screenmart.operators.row_packing import RowPacking
from tests.comparing import row_multiset

NUMBERS = [None, -(2**31), -3, -2, -1, 0, 253, 254, 2**24 - 3, 2**24 - 2, 2**31 - 1]
TEXTS = [None, "", "é", "\x1e", "\x1f", "é\x1f", "\x1fé"]


def assert_round_trip(df, **options):
    packing = RowPacking(df.schema, **options)
    assert row_multiset(
        packing.unpack(packing.pack(df.union(df)).distinct())
    ) == row_multiset(df)


@pytest.mark.parametrize("options", [{}, {"ids": ["a.b"], "keep": ["right"]}])
def test_round_trip_preserves_boundary_and_out_of_range_values(spark, options):
    rows = product(NUMBERS, [None, True, False], TEXTS, TEXTS, [None, 0.5])
    schema = "`a.b` int, flag boolean, `x``y` string, right string, share double"
    assert_round_trip(create_summary_df(spark, rows, schema), **options)


def test_integers_packed_into_multiple_words_do_not_collide(strained):
    rows = [
        [number if i == position else 7 for i in range(17)]
        for position in range(17)
        for number in NUMBERS
    ]
    assert_round_trip(
        create_summary_df(strained, rows, ", ".join(f"n{i} int" for i in range(17)))
    )


@pytest.mark.parametrize("value", ["id", "id = 0", "string(id)"])
def test_round_trip_with_single_column(spark, value):
    assert_round_trip(spark.range(2).selectExpr(f"{value} AS value"))


def test_round_trip_preserves_invalid_utf8_bytes(spark):
    binary_df = create_summary_df(
        spark,
        product([b"\xff", b"\xfe", b"\xe2", b"\x82\xac"], repeat=2),
        "a binary, b binary",
    )
    string_df = binary_df.selectExpr("string(a) AS a", "string(b) AS b")
    packing = RowPacking(string_df.schema)
    assert row_multiset(
        packing.unpack(packing.pack(string_df).distinct()).selectExpr(
            "binary(a)", "binary(b)"
        )
    ) == row_multiset(binary_df)
