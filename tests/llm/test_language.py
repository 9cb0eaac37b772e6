"""Tests for training language filters on labelled documents and identifying languages from text alone."""

import random
import string
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from screenmart.llm import queries
from screenmart.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_filters,
)
from screenmart.sources.inputs import read_input
from tests.llm.made_up import SYLLABLES, Doc, generate_text, table


@pytest.fixture(scope="module")
def filters(odd_table):
    return train_language_filters(odd_table)


def test_held_out_accuracy(spark, medium_tables):
    labels = read_input(spark, medium_tables, "documents").select("doc_id", "lang")
    rows = queries.language_id(spark, medium_tables).join(labels, "doc_id").collect()
    assert len(rows) == labels.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99


def test_only_texts_without_letters_are_undetermined(odd_table, odd_docs, filters):
    rows = identify_languages(odd_table.select("doc_id", "text"), filters).collect()
    assert len(rows) == len(odd_docs)
    assert {
        (row.doc_id, row.score) for row in rows if row.lang_pred not in SYLLABLES
    } == {(n, 0) for n in (1, 2, 3, 5)}


def test_rejects_unknown_languages_regardless_of_label(spark, filters):
    known_language_docs = [
        Doc(n, generate_text("new", 30, lang), None) for n, lang in enumerate(SYLLABLES)
    ]
    docs = table(
        spark, [*known_language_docs, Doc(7, "αυτό είναι κάτι άλλο"), Doc(8, None)]
    )
    filtered = filter_known_languages(docs, filters)
    assert filtered.dtypes == docs.dtypes
    assert sorted(
        row[:2] for row in identify_languages(filtered, filters).collect()
    ) == list(enumerate(SYLLABLES))


def test_corrects_for_false_positives_of_saturated_filter(filters):
    noise = (np.random.default_rng(0).random(filters.planes.shape) < 0.9).astype(
        np.uint8
    )
    saturated = replace(filters, planes=filters.planes | noise)
    unknown_words = " ".join(
        "".join(random.Random(n).choices("αβγδεζηθικλμνξοπρστυφχψω", k=3))
        for n in range(300)
    )
    text = pa.array([f"{generate_text(0, 400, filters.languages[1])} {unknown_words}"])
    assert saturated.identify(text)["lang_pred"].to_pylist() == [filters.languages[0]]
    corrected = replace(saturated, false_positive_rates=np.array([0.9**3, 0, 0]))
    assert corrected.identify(text)["lang_pred"].to_pylist() == [filters.languages[1]]


def test_supports_more_than_eight_languages(spark):
    docs = [
        Doc(n, f"{letter * 6} {letter * 2}", letter)
        for n, letter in enumerate(string.ascii_lowercase[:19])
    ]
    predictions = identify_languages(
        table(spark, docs), train_language_filters(table(spark, docs))
    )
    assert sorted(predictions.collect()) == [
        (doc.doc_id, doc.lang, 1.0) for doc in docs
    ]


def test_empty_input(spark, no_docs):
    empty_filters = train_language_filters(no_docs)
    assert identify_languages(no_docs, empty_filters).collect() == []
    assert identify_languages(
        table(spark, [Doc(1, "word")]), empty_filters
    ).collect() == [(1, "und", 0.0)]
