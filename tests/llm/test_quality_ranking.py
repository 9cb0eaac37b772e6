"""Tests for pairwise quality ranking and the quantile-based rejection threshold."""

import zlib

import numpy as np
import pytest

from screenmart.execution import create_summary_df
from screenmart.llm import queries
from screenmart.llm.quality_ranking import (
    Ranker,
    fit_bradley_terry,
    train_ranker,
    score_quality,
    extract_text_features,
)
from screenmart.sources.inputs import read_input
from tests.llm.made_up import Doc, generate_text, table

SPAM_IDS = range(500, 520)


def labels(spark, rows):
    return create_summary_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def features(strained, odd_docs):
    # Simulate spam by corrupting generated text.
    spam = [
        Doc(n, generate_text(n, n - 480).upper().replace(" ", "$$$ ")) for n in SPAM_IDS
    ]
    return extract_text_features(table(strained, [*odd_docs, *spam]))


@pytest.fixture(scope="module")
def ranker(strained, features):
    invalid_labels = [(None, 0), (100, None), (999, 0), (4, 0), (4, 1), (5, 7)]
    label_rows = [
        *((n, 1) for n in range(100, 124)),
        *((n, 0) for n in SPAM_IDS[:12]),
        (500, 0),
        *invalid_labels,
    ]
    return train_ranker(features, labels(strained, label_rows), max_labelled=30)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 40_000, 3))
    left_wins = ((left - right) @ true_weights > rng.logistic(size=len(left)))[:, None]
    weights = fit_bradley_terry(
        np.where(left_wins, left, right), np.where(left_wins, right, left), penalty=1e-6
    )
    assert weights == pytest.approx(true_weights, abs=0.06)


def test_held_out_accuracy(spark, medium_tables):
    scores = queries.quality_classifier(spark, medium_tables)
    rows = scores.join(
        read_input(spark, medium_tables, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_input(spark, medium_tables, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in rows
                if row.held_out and row.quality is not None
            ]
        )
        >= 0.97
    )


def test_scores_edge_case_rows_and_rejects_unlabelled_spam(features, ranker, odd_docs):
    rows = score_quality(features, ranker).collect()
    assert len(rows) == len(odd_docs) + len(SPAM_IDS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.predicted for row in rows if row.doc_id in SPAM_IDS} == {0}
    assert {row.predicted for row in rows if row.doc_id in (6, 8, 9, 10, None)} == {1}


def test_rejects_configured_share(features, ranker):
    rows = score_quality(features, ranker, reject_share=0.25).collect()
    assert sum(row.predicted == 0 for row in rows) == len(rows) / 4


def test_all_documents_pass_without_preference_pairs(strained, features):
    ranker = train_ranker(features, labels(strained, [(100, 1), (101, 1)]))
    assert ranker == Ranker()
    assert {
        row.predicted
        for row in score_quality(
            features, ranker, reject_share=0.5, pass_score=0.3
        ).collect()
    } == {1}


def test_empty_input(spark, no_docs):
    features = extract_text_features(no_docs)
    assert (
        score_quality(features, train_ranker(features, labels(spark, []))).collect()
        == []
    )
