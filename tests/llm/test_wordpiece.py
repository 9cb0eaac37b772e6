"""Tests that the WordPiece automaton's token counts match greedy longest-match tokenization."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from screenmart.llm import queries
from screenmart.llm.tokenizing import get_tokenizer_path
from screenmart.llm.wordpiece import PieceCounter, count_tokens, read_vocabulary
from tests.comparing import row_multiset
from tests.llm.made_up import split_words


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))


def greedy_count(word, vocabulary, max_piece_length=20):
    count = start = 0
    while start < len(word):
        prefixes = (
            word[start : start + length] for length in range(max_piece_length, 0, -1)
        )
        if start:
            piece = next((p for p in prefixes if f"##{p}" in vocabulary), None)
        else:
            piece = next(
                (
                    p
                    for p in prefixes
                    if p in vocabulary and (p[:2] != "##" or p == "##")
                ),
                None,
            )
        if piece is None:
            return 0
        count, start = count + 1, start + len(piece)
    return count


@settings(max_examples=500)
@given(
    st.sets(st.from_regex("(##)?[ab]{1,4}", fullmatch=True)),
    st.lists(st.text("ab", min_size=1), max_size=8),
)
def test_count_word_matches_greedy_count_for_any_vocabulary(pieces, words):
    assert list(map(PieceCounter(pieces).count_word, words)) == [
        greedy_count(word, pieces) for word in words
    ]


def test_failure_transition_can_emit_multiple_pieces(tmp_path):
    (tmp_path / "pieces.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    counter = PieceCounter(read_vocabulary(str(tmp_path / "pieces.txt")))
    assert [
        counter.count_word(word) for word in ("abcdz", "abcdx", "abcdy", "abcd", "b")
    ] == [4, 1, 3, 0, 0]


def test_token_counts_query_matches_tokenizers_library(
    spark, small_tables, sample_docs, vocabulary
):
    model = WordPiece(
        {piece: n for n, piece in enumerate(["[UNK]", *vocabulary])},
        max_input_chars_per_word=10**6,
    )
    expected = {
        doc.doc_id: sum(len(model.tokenize(word)) for word in split_words(doc.text))
        for doc in sample_docs
    }
    assert (
        dict(
            queries.token_counts(spark, small_tables)
            .select("doc_id", "n_tokens")
            .collect()
        )
        == expected
    )


def test_count_tokens_handles_edge_case_rows(odd_table, odd_docs, vocabulary):
    expected, pieces = Counter(), set(vocabulary)
    for doc in odd_docs:
        counts = [greedy_count(word, pieces) for word in split_words(doc.text)]
        expected[
            doc.doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)
        ] += 1
    assert row_multiset(count_tokens(odd_table, vocabulary)) == expected


def test_empty_input_returns_no_rows(no_docs):
    assert count_tokens(no_docs, []).collect() == []
