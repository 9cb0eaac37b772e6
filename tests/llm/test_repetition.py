"""Tests that rolling-hash repetition metrics match a brute-force comparison of all n-grams and lines."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from screenmart.llm import queries
from screenmart.llm.repetition import repetition_measures, apply_repetition_rules
from tests.comparing import row_multiset
from tests.llm.made_up import Doc, generate_text, table, split_words

LENGTHS = (5, 7, 10)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    line_chars = [
        sum(len(line.strip(" \t\r\v\f")) for line in line_group)
        for line_group in (duplicate_lines, lines)
    ]
    measures = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": line_chars[0] / max(line_chars[1], 1),
    }
    for n in LENGTHS:
        ngram_starts = {}
        for start in range(len(words) - n + 1):
            ngram_starts.setdefault(tuple(words[start : start + n]), []).append(start)
        repeats = [starts for starts in ngram_starts.values() if len(starts) > 1]
        duplicate_positions = {
            start + offset
            for starts in repeats
            for start in starts[1:]
            for offset in range(n)
        }
        measures[f"dup_{n}gram_share"] = sum(
            len(words[i]) for i in duplicate_positions
        ) / max(measures["word_chars"], 1)
        if n == 5:
            measures["n_repeat_words"] = len(
                duplicate_positions
                | {starts[0] + offset for starts in repeats for offset in range(n)}
            )
    return measures


def assert_matches_brute_force(result, docs):
    expected = Counter()
    for doc in docs:
        measures = brute_force(doc.text or "")
        failed = (
            measures["n_words"] < 10
            or 100 * measures["n_repeat_words"] > 20 * measures["n_words"]
        )
        expected[doc.doc_id, failed, *measures.values()] += 1
    assert (
        row_multiset(result.select("doc_id", "base_failed", *brute_force("")))
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é#\n", "b\t", "\n", " \r\n"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_batch_measures_match_brute_force(texts):
    measures = repetition_measures(pa.array(texts), LENGTHS)
    assert [dict(zip(measures, values)) for values in zip(*measures.values())] == list(
        map(brute_force, texts)
    )


def test_query_matches_brute_force(spark, small_tables, sample_docs):
    assert_matches_brute_force(queries.quality_rules(spark, small_tables), sample_docs)


def test_edge_case_rows_match_brute_force(odd_table, odd_docs):
    assert_matches_brute_force(apply_repetition_rules(odd_table), odd_docs)


def test_character_coverage_detects_repetition_missed_by_word_counts(spark):
    clean = generate_text(0, 200)
    long_words = " ".join(letter * 60 for letter in "abcde")
    at_threshold = "a b c d e " * 2 + " ".join(f"word{n}" for n in range(40))
    texts = [
        clean,
        at_threshold,
        f"{long_words} {clean} {long_words}",
        clean + f"\n{'=' * 300}" * 3,
        "too short",
        None,
    ]
    results = sorted(
        apply_repetition_rules(
            table(spark, [Doc(*fields) for fields in enumerate(texts)])
        ).collect()
    )
    assert [row.base_failed for row in results] == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert [row.kept for row in results] == [True, True, False, False, False, False]


def test_empty_input(no_docs):
    assert apply_repetition_rules(no_docs).collect() == []
