"""Tests for exact deduplication with the digest index, within and across batches."""

import hashlib
import re
from collections import Counter

import pytest

from screenmart.llm import queries
from screenmart.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.comparing import assert_matches_sql, row_multiset
from tests.llm.made_up import Doc, ascii_lower, table
from tests.test_plans import explain_plan


def expected_dedup_results(docs):
    for doc in docs:
        ids = [
            other.doc_id
            for other in docs
            if ascii_lower(other.text) == ascii_lower(doc.text)
        ]
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(ascii_lower(doc.text).encode()).hexdigest()
        yield doc.doc_id, keep_id, len(ids), doc.doc_id == keep_id, digest


def test_query_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.exact_dedup(spark, small_tables), queries.EXACT_DEDUP_SQL, small_tables
    )


def test_flags_and_drops_duplicates_in_edge_case_rows(odd_table, odd_docs):
    index = DigestIndex.for_one_corpus(odd_table)
    expected = list(expected_dedup_results(odd_docs))
    assert row_multiset(index.add(odd_table).drop("key")) == Counter(expected)
    deduplicated = drop_exact_duplicates(odd_table, index)
    assert deduplicated.dtypes == odd_table.dtypes
    assert row_multiset(deduplicated.select(*Doc._fields)) == {
        doc: 1 for doc, result in zip(odd_docs, expected) if result[3]
    }


def test_reopened_index_deduplicates_against_earlier_batches(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    original_index = DigestIndex(spark, path, buckets=3)
    original_index.add(table(spark, [Doc(1, "old"), Doc(2, "Old")]))
    spark.sql(f"DROP TABLE {original_index.table}")

    index = DigestIndex(spark, path, buckets=99)
    for _ in range(2):
        results = index.add(table(spark, [Doc(7, "OLD"), Doc(8, "new"), Doc(9, "new")]))
        assert sorted(row[:4] for row in results.collect()) == [
            (7, 2, 1, False),
            (8, 9, 2, False),
            (9, 9, 2, True),
        ]
        assert row_multiset(index.entries().select("keep_id")) == {(2,): 1, (9,): 1}

    plan = explain_plan(
        index.unseen(spark.range(9).selectExpr("unhex(hex(id)) AS digest"))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert (index.buckets, plan.count("Exchange")) == (3, 1)


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path / "daily"), buckets=2)
    for day in range(2):
        index.add(
            table(spark, [Doc(100 * day + n, f"text {day} {n}") for n in range(30)])
        )
    for _ in range(2):
        compacted = index.compacted(str(tmp_path / "compact"), buckets)
        assert (
            len(index.entries().inputFiles()),
            len(compacted.entries().inputFiles()),
        ) == (4, buckets or 2)
    assert sorted(compacted.entries().collect()) == sorted(index.entries().collect())
    deduplicated = drop_exact_duplicates(
        table(spark, [Doc(900, "TEXT 0 3"), Doc(901, "new")]), compacted
    )
    assert [row.doc_id for row in deduplicated.collect()] == [901]


def test_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs, DigestIndex.for_one_corpus(no_docs)).isEmpty()
