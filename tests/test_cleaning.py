"""Tests for the cleaning steps and the order in which they apply. The malformed text is synthetic."""

import pytest
from pyspark.errors import PySparkException

from screenmart.execution import create_summary_df
from screenmart.operators import cleaning, profiling
from screenmart.plans.silver import to_silver
from screenmart.screening import clean_forms, with_age_band
from tests.comparing import row_multiset
from tests.made_up import make_df, make_screening


def clean_column_values(spark, raw_name, clean_name, values):
    raw_df = make_df(
        spark,
        "screening_raw",
        [make_screening(**{raw_name: value}) for value in values],
    )
    return [row[clean_name] for row in with_age_band(clean_forms(raw_df)).collect()]


@pytest.mark.parametrize(
    ("raw_name", "clean_name", "expected"),
    [
        (
            "relation",
            "respondent",
            {"?": None, " ? ": None, "'?'": "?", "\t?": "\t?", "": ""},
        ),
        (
            "contry_of_res",
            "country",
            {
                "'Oz '": "Oz",
                " 'Oz'": "'Oz",
                "''Oz''": "'Oz'",
                "'": "",
                "Oz'\n": "Oz'\n",
            },
        ),
        (
            "ethnicity",
            "ethnicity",
            {"others": "Others", "'OTHERS'": "Others", "hill": "hill"},
        ),
        ("gender", "gender", {" F ": "f", "É": "é", "M\xa0": "m\xa0"}),
        (
            "jundice",
            "born_with_jaundice",
            {"YES": True, "1": True, "n": False, " yes": None, "true": None},
        ),
        (
            "age",
            "age",
            {"14": None, "15": 15, " +030 ": 30, "100": 100, "101": None, "25.0": None},
        ),
        (
            "age",
            "age_band",
            {
                "15": "18-24",
                "24": "18-24",
                "25": "25-34",
                "55": "55+",
                "383": "Não informado",
            },
        ),
        ("a3_score", "score_mismatch", {0: False, 1: True, None: None}),
    ],
)
def test_cleans_column_values(spark, raw_name, clean_name, expected):
    assert clean_column_values(spark, raw_name, clean_name, expected) == list(
        expected.values()
    )


@pytest.mark.parametrize("age", ["25.0", "", "25\t", "2147483648"])
def test_strict_cleaning_fails_on_a_malformed_age_even_without_ansi_mode(strained, age):
    with pytest.raises(PySparkException, match="Malformed int in column age"):
        to_silver(
            make_df(strained, "screening_raw", [make_screening(age=age)]), strict=True
        ).collect()


def test_deduplicates_within_each_batch_after_cleaning(spark):
    rows = [
        make_screening(gender="f"),
        make_screening(gender="'F'"),
        make_screening(day=1),
        make_screening(file="?"),
    ]
    assert row_multiset(
        to_silver(make_df(spark, "screening_raw", rows)).select("source_file")
    ) == {("a.csv",): 2, ("?",): 1}


def test_item_sum_is_null_on_overflow(spark):
    raw_df = make_df(
        spark, "screening_raw", [make_screening(a1_score=2**31 - 1, a2_score=1)]
    )
    assert to_silver(raw_df).first().item_sum is None


def test_extreme_answers_are_summed_and_flagged_exactly(spark):
    raw_df = make_df(
        spark,
        "screening_raw",
        [make_screening(a1_score=2**31 - 1, a2_score=1, a3_score=n) for n in (-1, 0)],
    )
    assert clean_forms(raw_df).select("item_sum", "score_mismatch").collect() == [
        (2**31 - 1, True),
        (None, True),
    ]


def test_rules_support_inferred_types_and_special_column_names(spark):
    raw_df = create_summary_df(
        spark,
        [(30, 1, "\\n.a\\"), (7, 0, "n'a")],
        "`a.b` int, `count` int, `x``/y` string",
    )
    spec = cleaning.CleaningSpec(
        marked=["a.b", "x`/y"],
        types={"a.b": "int"},
        ranges={"a.b": (10, 99)},
        booleans=["count"],
        sentinels=["n'a"],
    )
    clean_df = cleaning.strip_quotes(
        to_silver(raw_df, spec, strict=True), ["x`/y"], quote="\\"
    )
    assert row_multiset(clean_df) == {(30, True, "n.a"): 1, (None, False, None): 1}
    assert cleaning.drop_missing(clean_df, ["a.b"]).count() == 1
    assert profiling.duplicate_groups(
        clean_df.union(clean_df), exclude=["a.b"]
    ).columns == ["count", "x`/y", "n_copies"]
    assert row_multiset(profiling.completeness(clean_df)) == {
        ("a.b", 1, 50): 1,
        ("count", 0, 0): 1,
        ("x`/y", 1, 50): 1,
    }


def test_rejects_colliding_or_unknown_column_names(spark):
    df = spark.sql("SELECT 1 AS `Class/ASD`, 2 AS Class_ASD")
    assert cleaning.sanitize_names(df.drop("Class_ASD")).columns == ["class_asd"]
    with pytest.raises(ValueError, match="Class/ASD"):
        cleaning.sanitize_names(df)
    with pytest.raises(ValueError, match="jaundice"):
        cleaning.rename_columns(df, {"jaundice": "born_with_jaundice"})
