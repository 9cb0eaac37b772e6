"""Tests that token files round-trip the tokenizer's IDs in order and that corruption is detected."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from screenmart.llm import queries
from screenmart.llm.rans import FrequencyTable
from screenmart.llm.token_files import read_token_files, write_token_files
from screenmart.llm.tokenizing import (
    ID_TYPE,
    Encoder,
    load_tokenizer,
    get_tokenizer_path,
)

SPACES_AND_ACCENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\u0301",
    "\u030c",
    "\x00" * 12,
]
FRAGMENTS = st.sampled_from(
    [
        *SPACES_AND_ACCENTS,
        *"'s 'LL Σ İ J ab . ,! 12 <|endoftext|> <|EndOfText|>".split(),
    ]
)


@pytest.fixture(scope="module")
def folder(odd_table, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "corpus"
    write_token_files(odd_table, tokenizer, str(path), block_bytes=2_000)
    return path


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_ids(tokenizer, ids_of, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_byte_tokenizer_preserves_whitespace_and_supports_large_ids(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "two  spaces\n\n and lines "
    ids, _ = load_tokenizer(spark, path, end_id=70_000).encode(pa.array([text, ""]))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        70_000,
        70_000,
    ]
    with pytest.raises(ValueError, match="not a tokenizer of uncased words"):
        load_tokenizer(spark, path, end_id=0, uncased_words=True)


@pytest.mark.parametrize("memory_slots", [7, 10_000])
def test_word_cache_handles_collisions_and_oversized_entries(ids_of, memory_slots):
    encoder = Encoder(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8"),
        ID_TYPE,
        memory_slots,
    )
    text = " ".join(char * length for char in "a7é" for length in range(1, 30))
    for _ in range(2):
        assert encoder.word_by_word(pa.array([text]))[0].tolist() == ids_of(text)[:-1]


@pytest.mark.parametrize("count", [1, 511, 512, 513, 100_000])
@pytest.mark.parametrize("alphabet", [1, 2, 5_000])
def test_rans_is_lossless_and_near_entropy_bound(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    table = FrequencyTable.from_counts(counts)
    checkpoint, words = table.encode(symbols)
    assert table.decode(checkpoint, words, count).tolist() == symbols.tolist()
    assert 32 * len(words) <= 1.01 * -np.log2(counts[symbols] / count).sum()


def test_rans_rejects_corrupt_streams_and_unknown_symbols():
    symbols = np.random.default_rng(0).integers(0, 50, 3_000)
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=51))
    checkpoint, words = table.encode(symbols)
    for corrupt_words in (words[:-1], words[::-1], np.append(words, words[:1])):
        with pytest.raises(ValueError, match="damaged"):
            table.decode(checkpoint, corrupt_words, len(symbols))
    with pytest.raises(ValueError, match="no frequency"):
        table.encode(np.array([50]))


def test_token_output_query_matches_reference(spark, small_tables, sample_docs, ids_of):
    expected, start = [], 0
    for doc in sorted(sample_docs):
        ids = np.array(ids_of(doc.text), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_output(spark, small_tables).collect()) == expected


def test_edge_case_rows_round_trip_in_order_across_blocks_and_files(
    spark, folder, odd_docs, ids_of
):
    rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter((doc.doc_id, *ids_of(doc.text)) for doc in odd_docs)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        doc.doc_id for doc in odd_docs if doc.doc_id
    )
    files = sorted(folder.glob("blocks/*/*.parquet"))
    starts = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(starts) > 10 and starts == sorted(starts)


def test_read_fails_on_missing_completion_marker_or_checksum_mismatch(
    spark, folder, tmp_path
):
    spark.read.parquet(f"{folder}/frequencies").write.parquet(f"{tmp_path}/frequencies")
    blocks_df = spark.read.parquet(f"{folder}/blocks")
    blocks_df.withColumn("crc32", blocks_df.crc32 + 1).write.parquet(
        f"{tmp_path}/blocks"
    )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    (tmp_path / "_COMPLETE").touch()
    with pytest.raises(PythonException, match="wrong checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips_and_overwrite_is_rejected(
    spark, no_docs, tokenizer, tmp_path
):
    write_token_files(no_docs, tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(no_docs, tokenizer, str(tmp_path))
