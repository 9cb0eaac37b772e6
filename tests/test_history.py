"""Tests for history operators on small, hand-checkable inputs, in a session that splits them into many partitions."""

from screenmart.execution import create_summary_df
from screenmart.operators.history import (
    asof_join,
    diff_snapshots,
    pair_with_previous,
    find_upserts,
    build_scd2_history,
)


def test_asof_join_takes_the_latest_row_at_or_before_and_never_matches_nulls(strained):
    visits = [
        (1, "a", 4),
        (2, "a", 5),
        (3, "a", 99),
        (4, "a", None),
        (5, None, 9),
        (6, "b", 9),
    ]
    tests = [
        (10, "a", 5),
        (11, "a", 5),
        (12, "a", 7),
        (13, "a", None),
        (14, None, 1),
        (15, "c", 1),
    ]
    joined_df = asof_join(
        create_summary_df(strained, visits, "visit int, who string, at int"),
        create_summary_df(strained, tests, "test int, who string, taken int"),
        "who",
        left_order=("at", "visit"),
        right_order=("taken", "test"),
    )
    assert dict(joined_df.select("visit", "test").collect()) == {
        1: None,
        2: 11,
        3: 12,
        4: None,
        5: None,
        6: None,
    }


def test_scd2_creates_new_version_when_value_reverts(strained):
    observations = [(1, "x"), (2, "x"), (3, None), (3, "x"), (4, "x"), (5, "x")]
    rows = [
        ("a", seq, timestamp, place)
        for seq, (timestamp, place) in enumerate(observations)
    ] + [("b", 9, 1, "x")]
    df = create_summary_df(strained, rows, "who string, no int, at int, place string")
    assert sorted(
        build_scd2_history(df, "who", "place", time="at", tie_break="no").collect()
    ) == [
        ("a", 1, "x", 1, 3, 2),
        ("a", 2, None, 3, 3, 1),
        ("a", 3, "x", 3, None, 3),
        ("b", 1, "x", 1, None, 1),
    ]


def test_pair_with_previous_respects_groups_and_preserves_nulls(strained):
    rows = [("a", 1, 7), ("a", 2, None), ("a", 3, 8), ("b", 4, 9)]
    pairs_df = pair_with_previous(
        create_summary_df(strained, rows, "who string, at int, n int"),
        ["who"],
        ["at"],
        ["n"],
    )
    assert dict(pairs_df.select("at", "previous.n").collect()) == {2: 7, 3: None}


def test_find_upserts_returns_only_new_keys_and_higher_versions(strained):
    existing_df = create_summary_df(
        strained, [(1, 1), (1, 2), (2, 5), (3, 1), (5, 1)], "id int, version int"
    )
    incoming_df = create_summary_df(
        strained, [(1, 3), (2, 4), (3, 1), (4, 1)], "id int, version int"
    )
    upserts_df = find_upserts(existing_df, incoming_df, "id", ["version"])
    assert sorted(upserts_df.select("id", "old.version", "new.version").collect()) == [
        (1, 2, 3),
        (4, None, 1),
    ]


def test_diff_snapshots_uses_null_safe_equality(strained):
    old_df = create_summary_df(
        strained,
        [(1, None, None), (2, "x", None), (3, None, None)],
        "id int, b string, a int",
    )
    new_df = create_summary_df(
        strained,
        [(1, None, None), (2, "X", 0), (4, None, None)],
        "id int, b string, a int",
    )
    assert sorted(
        diff_snapshots(old_df, new_df, "id", ["b", "a"]).drop("old", "new").collect()
    ) == [
        (2, "revised", "a,b"),
        (3, "removed", None),
        (4, "added", None),
    ]
