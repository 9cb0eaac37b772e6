"""Tests that sharded suffix array deduplication removes the same bytes as brute-force window counting."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenmart.llm import queries
from screenmart.llm.anchors import split_segments
from screenmart.llm.arrays import lengths_to_offsets
from screenmart.llm.substring_dedup import remove_repeated_passages
from screenmart.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.comparing import row_multiset
from tests.llm.made_up import Doc, generate_text, table

RUNS = st.lists(
    st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"ab" * 9, b"b" * 20, b"cba"]),
    min_size=1,
).map(b"".join)


def brute_force(docs, window):
    """Yield each document's ID, size, removed spans and remaining bytes by counting every window."""
    texts = [(doc.text or "").encode() for doc in docs]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for doc, text in zip(docs, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc.doc_id, len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


def assert_matches_brute_force(result_df, docs, window):
    rows = result_df.collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in rows
    )
    assert actual == Counter(brute_force(docs, window))
    assert all(row.text == row.kept_bytes.decode(errors="replace") for row in rows)


def make_segments(texts, window, gram):
    return split_segments(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        window,
        gram,
    )


@settings(deadline=None, max_examples=300)
@given(RUNS | st.binary(min_size=1))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[prev:], text[start:]]))
        for prev, start in zip(expected, expected[1:])
    ]
    assert build_lcp_array(np.frombuffer(text, np.uint8), suffixes).tolist() == [
        0,
        *expected_lcp,
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(RUNS.map(lambda text: text.ljust(12, b"c")), min_size=1, max_size=3),
    st.integers(1, 12),
)
def test_duplicate_windows_share_a_repeated_anchor(texts, gram):
    anchors_by_window, anchor_counts = {}, Counter()
    for text_index, offset, length, anchor, periodic in zip(
        *make_segments(texts, 12, gram)
    ):
        anchor_counts[anchor] += 1 + periodic
        assert length < 24
        for start in range(offset, offset + length - 11):
            anchors_by_window.setdefault(
                texts[text_index][start : start + 12], []
            ).append(anchor)
    assert sum(map(len, anchors_by_window.values())) == sum(
        len(text) - 11 for text in texts
    )
    assert all(
        len(set(ids)) == 1 and anchor_counts[ids[0]] >= min(len(ids), 2)
        for ids in anchors_by_window.values()
    )


def test_segment_overlap_is_bounded_for_prose():
    text = generate_text(0, 20_000).encode()
    assert make_segments([text], 400, 80).length.sum() < 4 * len(text)


def test_suffix_array_dedup_query_matches_brute_force(spark, small_tables, sample_docs):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(sample_docs, 400)
    )
    assert row_multiset(queries.suffix_array_dedup(spark, small_tables)) == expected


def test_handles_edge_case_rows_and_duplicates_near_window_size(strained, odd_docs):
    short, exact, halved = (
        generate_text(name, 200)[:size]
        for name, size in (("short", 399), ("exact", 400), ("halved", 600))
    )
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{exact}é",
        f"7{exact}è",
        halved,
        halved[:300],
        halved[300:],
    ]
    docs = [
        *odd_docs,
        *(
            Doc(n, text)
            for n, text in enumerate([*texts, "y" * 400, "z" * 401], start=200)
        ),
    ]
    assert_matches_brute_force(
        remove_repeated_passages(table(strained, docs), shard_bytes=12_000), docs, 400
    )


@pytest.mark.parametrize("window", [1, 60])
def test_deduplicates_boilerplate_exceeding_one_shard(spark, window):
    rng = random.Random(0)
    boilerplate = generate_text("boilerplate", 30)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 70)))

    docs = [
        Doc(
            n,
            generate_noise()
            + boilerplate[: rng.choice([30, 58, 100])]
            + generate_noise(),
        )
        for n in range(150)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(table(spark, docs), window, shard_bytes=1_000),
        docs,
        window,
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
