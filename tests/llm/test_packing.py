"""Tests that sequence packing places every token exactly once, without gaps and with little padding."""

import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from screenmart.llm import queries
from screenmart.llm.packing import first_fit, pack_documents, explode_packed_pieces
from tests.llm.made_up import Doc, table


def assert_valid_packing(pieces, docs, encode, capacity):
    """Validate the packed pieces and return the token count of each sequence."""
    expected = Counter()
    for doc in docs:
        ids = np.array(encode(doc.text), "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            expected[doc.doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    assert Counter(piece[:5] for piece in pieces) == expected
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= capacity
    return token_counts


@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    remaining_capacity = [20] * len(lengths)
    expected = []
    for length in lengths:
        expected.append(
            next(
                index for index, free in enumerate(remaining_capacity) if free >= length
            )
        )
        remaining_capacity[expected[-1]] -= length
    assert first_fit(lengths, 20) == expected


def test_query_uses_at_most_one_extra_sequence(
    spark, small_tables, sample_docs, ids_of
):
    token_counts = assert_valid_packing(
        queries.sequence_packing(spark, small_tables).collect(),
        sample_docs,
        ids_of,
        4096,
    )
    assert len(token_counts) < token_counts.total() / 4096 + 2


def test_edge_case_packing_is_independent_of_row_order(
    spark, odd_table, odd_docs, tokenizer, ids_of
):
    def pack_and_collect(docs):
        return explode_packed_pieces(
            pack_documents(docs.coalesce(1), tokenizer, 300, group_bytes=40_000)
        ).collect()

    pieces = pack_and_collect(odd_table)
    assert (
        len(
            {
                sequence_id >> 32
                for sequence_id in assert_valid_packing(pieces, odd_docs, ids_of, 300)
            }
        )
        > 3
    )
    assert Counter(pieces) == Counter(pack_and_collect(table(spark, odd_docs[::-1])))


def test_pads_sequences_unless_length_is_power_of_two(spark, tokenizer, ids_of):
    docs = [Doc(1, "a " * 7), Doc(2, "b " * 6)]
    sequences = sorted(
        pack_documents(table(spark, docs), tokenizer, 10, pad_id=9).collect()
    )
    assert [row.n_tokens for row in sequences] == [8, 7]
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert ids == [ids_of(docs[0].text), [*ids_of(docs[1].text), 9, 9, 9]]


def test_distributes_duplicate_rows_across_groups(spark, tokenizer):
    sequences = pack_documents(
        table(spark, [Doc(1, "word " * 20)] * 600), tokenizer, 64, group_bytes=10_000
    )
    group_counts = Counter(
        piece.sequence_id >> 32 for piece in explode_packed_pieces(sequences).collect()
    )
    assert group_counts.total() == 600 and max(group_counts.values()) < 120


def test_empty_input(no_docs, tokenizer):
    assert explode_packed_pieces(pack_documents(no_docs, tokenizer, 16)).collect() == []
