"""Tests that source mixing meets its targets, interleaves sources and is deterministic."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from screenmart.execution import create_summary_df
from screenmart.llm import queries
from screenmart.llm.mixing import mix_sources
from tests.llm.made_up import Doc, table, split_words


def expected_targets(docs):
    """Return source sizes and targets, capping each target at twice the source size and redistributing the excess."""
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets, budget = {}, 1.5 * sizes.total()
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(allocations[source], 2 * sizes[source])
            budget -= targets[source]
            del weights[source]
    return sizes, targets


def assert_follows_targets(report, docs):
    sizes, targets = expected_targets(docs)
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (d.doc_id, len(split_words(d.text))) for d in docs
    )
    by_source = defaultdict(list)
    max_doc_size = max(row.size for row in report)
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[row.source].append(row)
    for source, rows in by_source.items():
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max_doc_size
        assert not {0, 2} <= {row.taken // row.size for row in rows if row.size}
    assert 0 <= 1.5 * sizes.total() - sum(row.taken for row in report) < max_doc_size


def test_query_meets_source_targets(spark, small_tables, sample_docs):
    assert_follows_targets(
        queries.source_mix(spark, small_tables).collect(), sample_docs
    )


def test_edge_case_mix_is_independent_of_row_order_and_partitioning(
    spark, odd_table, odd_docs
):
    report = queries.build_training_mix(odd_table).report().collect()
    assert_follows_targets(report, odd_docs)
    mixed = queries.build_training_mix(table(spark, odd_docs[::-1])).documents(
        ordered=False
    )
    assert mixed.dtypes == odd_table.dtypes
    expected_counts = Counter(
        (row.doc_id, row.size)
        for row in report
        if row.size
        for _ in range(row.taken // row.size)
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed.collect())
        == expected_counts
    )


def test_interleaves_by_weight_and_excludes_unweighted_sources(strained):
    docs = table(
        strained, [Doc(n, "two words", source="abc"[n % 3]) for n in range(120)]
    )
    weights = create_summary_df(
        strained,
        [("a", 3.0), ("b", 1.0), ("absent", 5.0)],
        "source string, weight double",
    )
    mixed = (
        mix_sources(docs, weights, budget_share=0.4, max_passes=1).documents().collect()
    )
    assert "".join(row.source for row in mixed) == "aaab" * 12
    assert [row.doc_id for row in mixed] != sorted(row.doc_id for row in mixed)


def test_empty_input(no_docs):
    assert queries.build_training_mix(no_docs).report().isEmpty()
