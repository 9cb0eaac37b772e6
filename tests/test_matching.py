"""Tests for fuzzy matching and duplicate group detection, checked against brute-force comparison."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df
from screenmart.functions.numbers import row_hash
from screenmart.operators import matching


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_segment_join_finds_closest_match_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)

    def generate_words(n):
        return sorted(
            {
                "".join(rng.choices("abcAé\U0001f3dd", k=rng.randrange(10)))
                for _ in range(n)
            }
        )

    names = generate_words(25)
    spellings = generate_words(500)
    spellings_df, reference_df = (
        create_summary_df(spark, zip(words), "word string")
        for words in (spellings, names)
    )
    matches_df = matching.suggest_spelling(
        spellings_df, "word", reference_df, max_distance
    )
    expected = []
    for word in spellings:
        distance, name = min(
            (edit_distance(word.lower(), name.lower()), name) for name in names
        )
        expected.append(
            (word, name, distance) if distance <= max_distance else (word, None, None)
        )
    assert sorted(matches_df.collect()) == expected


def test_find_duplicate_groups_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        matching,
        "row_hash",
        lambda values, seed: row_hash(values, seed) if seed else F.lit(0),
    )
    groups = {1: "aab", 2: "abb", 3: "baa", 4: "abc", 5: "bba", 6: "aba"}
    df = create_summary_df(
        spark,
        [(group_id, text) for group_id in groups for text in groups[group_id]],
        "no int, text string",
    )
    duplicates_df = matching.find_duplicate_groups(df, ["no"], ["text"])
    assert {row.no: row.original.no for row in duplicates_df.collect()} == {
        3: 1,
        5: 2,
        6: 1,
    }
