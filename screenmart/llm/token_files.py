"""Read and write compressed token id files, sorted by ``doc_id``.

A token directory holds two Parquet tables, so Spark's readers and writers handle retries and file system support:

- ``frequencies``: the entropy coder's frequency table, computed over the whole corpus and shared by all blocks.
- ``blocks``: independently encoded blocks of whole documents. Each stores its ``start`` offset in the corpus, its
  document ids and lengths, the coder's ``checkpoint`` and ``words``, and the CRC-32 of its token ids. Blocks decode
  independently, so decoding has the same parallelism as the scan. Sorting the files by path gives the corpus order.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df
from screenmart.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from screenmart.llm.corpus import (
    LARGE_ROW_PARQUET_OPTIONS,
    document_id,
    document_text,
    checkpoint_to_parquet,
)
from screenmart.llm.rans import FrequencyTable
from screenmart.llm.tasks import Columns, map_chunks
from screenmart.llm.tokenizing import ID_TYPE, DocumentTokenizer
from screenmart.sources.folders import Folder

_DOCUMENT_FIELDS = "doc_ids array<bigint>, lengths array<bigint>"
_RAW_BLOCK_SCHEMA = (
    f"slice int, offset bigint, n_tokens bigint, {_DOCUMENT_FIELDS}, ids binary"
)
_ENCODED_BLOCK_SCHEMA = f"start bigint, n_tokens bigint, {_DOCUMENT_FIELDS}, checkpoint binary, words binary, crc32 bigint"
_FREQUENCY_SCHEMA = "token_id int, frequency bigint"
_COMPLETION_MARKER = "_COMPLETE"
_COUNT_CHUNK_BYTES = 8 << 20


class _BlockBuilder:
    """Tokenizes each chunk of sorted documents into a block, tracking the running token offset within the task."""

    def __init__(self, tokenizer: DocumentTokenizer) -> None:
        self._tokenizer = tokenizer
        self._offset = 0

    def __call__(self, docs: pa.RecordBatch) -> Columns:
        token_ids, doc_offsets = self._tokenizer.encode(docs["text"])
        block_offset, self._offset = self._offset, self._offset + len(token_ids)
        return {
            "slice": docs["slice"][:1],
            "offset": [block_offset],
            "n_tokens": [len(token_ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": [np.diff(doc_offsets)],
            "ids": [token_ids.tobytes()],
        }


def _build_frequency_table(
    raw_blocks: DataFrame, tokenizer: DocumentTokenizer
) -> FrequencyTable:
    """Count token frequencies across the corpus. The data collected to the driver is bounded by the vocabulary size."""

    def count_tokens(blocks: pa.RecordBatch) -> Columns:
        counts = np.bincount(
            flatten_bytes(blocks["ids"])[0].view(tokenizer.compact_type)
        )
        return {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_chunks(
        raw_blocks.select("ids"),
        count_tokens,
        "token_id bigint, n bigint",
        "ids",
        _COUNT_CHUNK_BYTES,
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(tokenizer.n_ids, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return FrequencyTable.from_counts(counts)


def _compute_partition_offsets(raw_blocks: DataFrame) -> np.ndarray:
    """Return the starting token offset of each range partition. Collects one count per partition to the driver."""
    token_counts = dict(raw_blocks.groupBy("slice").agg(F.sum("n_tokens")).collect())
    return lengths_to_offsets(
        np.array(
            [
                token_counts.get(index, 0)
                for index in range(max(token_counts, default=0) + 1)
            ]
        )
    )


def _encode_blocks(
    blocks: pa.RecordBatch, table: Broadcast, starts: Broadcast, id_type: np.dtype
) -> Columns:
    token_blocks = [
        np.frombuffer(block.as_buffer(), id_type) for block in blocks["ids"]
    ]
    encoded_blocks = [table.value.encode(block) for block in token_blocks]
    return {
        name: blocks[name] for name in ("slice", "n_tokens", "doc_ids", "lengths")
    } | {
        "start": starts.value[blocks["slice"].to_numpy()] + blocks["offset"].to_numpy(),
        "checkpoint": [checkpoint.tobytes() for checkpoint, _ in encoded_blocks],
        "words": [words.tobytes() for _, words in encoded_blocks],
        "crc32": [zlib.crc32(block.astype(ID_TYPE)) for block in token_blocks],
    }


def _decode_blocks(blocks: pa.RecordBatch, table: Broadcast) -> Columns:
    starts, token_arrays = [], []
    for block in blocks.to_pylist():
        checkpoint = np.frombuffer(block["checkpoint"], "<u8")
        words = np.frombuffer(block["words"], "<u4")
        doc_offsets = lengths_to_offsets(np.array(block["lengths"]))
        token_ids = table.value.decode(checkpoint, words, int(doc_offsets[-1]))
        if zlib.crc32(token_ids) != block["crc32"]:
            raise ValueError(
                f"The block is damaged: wrong checksum for the ids from {block['start']} on"
            )
        starts.append(block["start"] + doc_offsets[:-1])
        token_arrays.append(to_binary_array(token_ids, doc_offsets))
    return {
        "doc_id": blocks["doc_ids"].flatten(),
        "start": np.concatenate(starts),
        "n_tokens": blocks["lengths"].flatten(),
        "ids": pa.concat_arrays(token_arrays),
    }


def write_token_files(
    docs: DataFrame, tokenizer: DocumentTokenizer, path: str, block_bytes: int = 2 << 20
) -> None:
    """Tokenize documents and write them to a new directory, in blocks covering about ``block_bytes`` of text each.

    Null or empty text is encoded as just the end token. Null ids sort first, and rows with the same id are ordered by
    a hash of their text. Duplicate rows are preserved. Documents are never split, so a long one enlarges its block.
    """
    # Use the input partition id as the last sort key so duplicate rows can spread across range partitions.
    spark = docs.sparkSession
    sort_keys = ["doc_id", F.xxhash64("text"), "reader"]
    texts = docs.select(
        document_id(), document_text(), F.spark_partition_id().alias("reader")
    )
    sorted_docs = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned = sorted_docs.select(
        "doc_id", "text", F.spark_partition_id().alias("slice")
    )
    raw_blocks = checkpoint_to_parquet(
        map_chunks(
            partitioned,
            _BlockBuilder(tokenizer),
            _RAW_BLOCK_SCHEMA,
            "text",
            block_bytes,
        ),
        "token-blocks",
    )

    table = _build_frequency_table(raw_blocks, tokenizer)
    broadcast = spark.sparkContext.broadcast
    frequencies = create_summary_df(
        spark, enumerate(table.frequencies.tolist()), _FREQUENCY_SCHEMA
    )
    frequencies.coalesce(1).write.parquet(f"{path}/frequencies")
    partition_offsets = broadcast(_compute_partition_offsets(raw_blocks))
    encode_fn = partial(
        _encode_blocks,
        table=broadcast(table),
        starts=partition_offsets,
        id_type=tokenizer.compact_type,
    )
    blocks = map_chunks(
        raw_blocks, encode_fn, f"slice int, {_ENCODED_BLOCK_SCHEMA}", "ids"
    )
    sorted_blocks = blocks.withColumn(
        "slice", F.format_string("%06d", "slice")
    ).sortWithinPartitions("slice", "start")
    sorted_blocks.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
        f"{path}/blocks", partitionBy="slice", compression="none"
    )
    Folder(spark, path).create_text(_COMPLETION_MARKER, "")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and token ``ids``.

    Token ids are packed as little-endian 32-bit integers. Raises an error if the completion marker is missing or a
    block fails its integrity checks.
    """
    if not Folder(spark, path).has(_COMPLETION_MARKER):
        raise FileNotFoundError(f"{path} is not a complete token folder")
    frequencies = (
        spark.read.schema(_FREQUENCY_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("token_id")
    )
    table = spark.sparkContext.broadcast(
        FrequencyTable(frequencies["frequency"].to_numpy().astype(np.uint64))
    )
    blocks = spark.read.schema(_ENCODED_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_chunks(blocks, partial(_decode_blocks, table=table), schema, "words")
