"""Integration tests that each corpus pipeline stage passes its output to the next."""

from collections import Counter

import pytest

import corpus_pipeline
from screenmart.llm.corpus import checkpoint_to_parquet
from tests.llm.made_up import Doc, generate_text, table
from tests.llm.test_packing import assert_valid_packing


def test_stage_outputs_for_edge_case_rows(spark, odd_docs, ids_of):
    original = generate_text("original", 4_000)
    extra_docs = [
        Doc(20, original),
        Doc(21, f"{original} ther"),
        Doc(22, "αυτό είναι κάτι άλλο", lang=None),
    ]
    docs = input_df = table(spark, [*odd_docs, *extra_docs])
    ids = {"input": Counter(doc.doc_id for doc in [*odd_docs, *extra_docs])}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = checkpoint_to_parquet(stage(spark, docs, ""), name)
        assert docs.dtypes == input_df.dtypes
        ids[name] = Counter(row.doc_id for row in docs.collect())

    assert ids["input"] - ids["language_id"] == Counter([1, 2, 3, 5, 22])
    assert ids["language_id"] - ids["exact_dedup"] == Counter([6, None, 9, 9])
    assert 21 not in ids["simhash_dedup"] and set(
        ids["exact_dedup"] - ids["simhash_dedup"]
    ) <= {8, 21}
    assert (
        ids["simhash_dedup"]
        != ids["source_mix"]
        <= ids["simhash_dedup"] + ids["simhash_dedup"]
    )
    assert_valid_packing(pack(spark, docs, "").collect(), docs.collect(), ids_of, 4096)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies]
)
def test_dedup_keeps_one_document_per_group_with_duplicate_or_null_ids(spark, stage):
    originals = [
        Doc(doc_id, generate_text(n, 60).lower())
        for n, doc_id in enumerate([7, 7, None, None])
    ]
    docs = [*originals, *(doc._replace(text=doc.text.title()) for doc in originals)]
    result, reversed_input_result = (
        stage(spark, table(spark, rows), "").select("doc_id", "text").collect()
        for rows in (docs, docs[::-1])
    )
    assert Counter((row.doc_id, row.text.lower()) for row in result) == Counter(
        doc[:2] for doc in originals
    )
    assert Counter(reversed_input_result) == Counter(result)


def test_end_to_end_retains_most_documents_and_fills_sequences(
    spark, small_tables, sample_docs
):
    pieces = corpus_pipeline.run(spark, small_tables).collect()
    assert len({piece.doc_id for piece in pieces}) > 0.8 * len(sample_docs)
    assert sum(piece.length for piece in pieces) > 0.95 * 4096 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
