"""Data skew tests: duplicates of one row (same id and text) can dominate the corpus without landing in one task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df
from screenmart.llm import packing, quality_ranking, queries, token_files
from screenmart.llm.exact_dedup import DigestIndex
from screenmart.llm.simhash import cluster_by_simhash
from screenmart.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import Doc, generate_text, table

COPIES = 300
REPEATED_DOC = Doc(7, generate_text("repeated", 90))
QUOTING_DOC = Doc(8, f"<{REPEATED_DOC.text}>")
OTHER_DOCS = [Doc(100 + n, generate_text(n, 60)) for n in range(40)]
DOCS = [*[REPEATED_DOC] * COPIES, QUOTING_DOC, *OTHER_DOCS]


@pytest.fixture(scope="module")
def lopsided(strained):
    return table(strained, DOCS)


def collect_and_assert_no_skew(result):
    """Collect the result, asserting that each partition holds fewer than half of the repeated document's rows."""
    rows = result.withColumn("task", F.spark_partition_id()).collect()
    partition_counts = Counter(
        row.task for row in rows if row.doc_id == REPEATED_DOC.doc_id
    )
    assert 2 * max(partition_counts.values()) < partition_counts.total()
    return rows


def test_exact_dedup_avoids_skew(lopsided):
    rows = collect_and_assert_no_skew(
        DigestIndex.for_one_corpus(lopsided).add(lopsided)
    )
    assert Counter(row.group_size for row in rows) == {
        COPIES: COPIES,
        1: len(DOCS) - COPIES,
    }


def test_simhash_clustering_avoids_skew(lopsided):
    rows = collect_and_assert_no_skew(cluster_by_simhash(lopsided))
    assert [row.component_id for row in rows if row.doc_id == REPEATED_DOC.doc_id] == [
        REPEATED_DOC.doc_id
    ] * COPIES


def test_mixing_avoids_skew(lopsided):
    mix = queries.build_training_mix(lopsided)
    expected_counts = Counter(
        row.doc_id
        for row in mix.report().collect()
        for _ in range(row.taken // row.size)
    )
    assert (
        Counter(
            row.doc_id
            for row in collect_and_assert_no_skew(mix.documents(ordered=False))
        )
        == expected_counts
    )


def test_substring_dedup_avoids_skew(lopsided):
    actual_counts = Counter(
        (row.doc_id, row.text)
        for row in collect_and_assert_no_skew(remove_repeated_passages(lopsided))
    )
    assert actual_counts == {
        (REPEATED_DOC.doc_id, ""): COPIES,
        (QUOTING_DOC.doc_id, "<>"): 1,
    } | {doc[:2]: 1 for doc in OTHER_DOCS}


def test_token_files_distribute_duplicates_across_slices(
    strained, lopsided, tokenizer, ids_of, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(lopsided, tokenizer, output_dir)
    slice_counts = Counter()
    for block in (
        strained.read.parquet(f"{output_dir}/blocks")
        .select("slice", "doc_ids")
        .collect()
    ):
        slice_counts[block.slice] += block.doc_ids.count(REPEATED_DOC.doc_id)
    assert max(slice_counts.values()) < 0.75 * COPIES

    read_back = (
        token_files.read_token_files(strained, output_dir)
        .orderBy("start")
        .select("doc_id", "n_tokens")
    )
    assert read_back.collect() == [(doc.doc_id, len(ids_of(doc.text))) for doc in DOCS]


def test_packing_distributes_duplicates_from_different_partitions(
    strained, tokenizer, ids_of
):
    one_doc_per_partition = strained.range(0, 20, 1, 20).select(
        F.lit(7).alias("doc_id"), F.lit(REPEATED_DOC.text).alias("text")
    )
    sequences = packing.pack_documents(
        one_doc_per_partition, tokenizer, 1 << 15, group_bytes=1_000
    ).collect()
    assert sum(sequence.n_tokens for sequence in sequences) == 20 * len(
        ids_of(REPEATED_DOC.text)
    )
    assert max(len(sequence.pieces) for sequence in sequences) < 10


def test_ranker_training_counts_duplicate_rows_once(strained, lopsided):
    label_rows = [
        (REPEATED_DOC.doc_id, 1),
        *((doc.doc_id, doc.doc_id % 2) for doc in OTHER_DOCS),
    ]
    labels = create_summary_df(strained, label_rows, "doc_id bigint, quality int")
    with_duplicates, without_duplicates = (
        quality_ranking.train_ranker(
            quality_ranking.extract_text_features(docs),
            labels,
            max_labelled=50,
            n_pairs=500,
        )
        for docs in (lopsided, table(strained, [REPEATED_DOC, *OTHER_DOCS]))
    )
    assert with_duplicates.weights and with_duplicates == without_duplicates
