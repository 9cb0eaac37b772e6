"""Pack documents into training sequences using first-fit decreasing bin packing within independent random groups."""

import math
import zlib
from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
    segment_sums,
)
from screenmart.llm.corpus import (
    MAX_DUPLICATES_PER_TASK,
    repartition_evenly,
    document_id,
    document_key,
    document_text,
)
from screenmart.llm.tasks import Columns, map_chunks, map_groups
from screenmart.llm.tokenizing import ID_TYPE, DocumentTokenizer

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens")
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, copy bigint, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_SEQUENCE_BITS = 32
_ENCODE_CHUNK_BYTES = 2 << 20


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length, in order, to the first bin with enough free space and return the bin indices.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    lookups and updates both take logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space, bins = [capacity] * (2 * n_leaves), []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


class _DocumentSplitter:
    """Tokenize documents and split those longer than a sequence into full-length pieces and a remainder.

    Duplicate rows are numbered within each task. The number acts as a salt that spreads them across groups.
    """

    def __init__(self, tokenizer: DocumentTokenizer, capacity: int) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._seen: Counter[tuple[int | None, int]] = Counter()

    def _copy_number(self, doc_id: int | None, ids: np.ndarray) -> int:
        key = (doc_id, zlib.crc32(ids))
        self._seen[key] += 1
        return self._seen[key]

    def __call__(self, docs: pa.RecordBatch) -> Columns:
        ids, bounds = self._tokenizer.encode(docs["text"])
        copy_numbers = np.fromiter(
            map(
                self._copy_number,
                docs["doc_id"].to_pylist(),
                np.split(ids, bounds[1:-1]),
            ),
            np.int64,
        )
        doc_tokens = np.diff(bounds)
        piece_counts = -(-doc_tokens // self._capacity)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        starts = ranges(np.zeros_like(piece_counts), piece_counts) * self._capacity
        piece_bounds = np.append(bounds[doc_indices] + starts, len(ids))
        return {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_tokens[doc_indices],
            "copy": copy_numbers[doc_indices],
            "ids": to_binary_array(ids, piece_bounds),
        }


def _pack_group(
    pieces: pa.RecordBatch, capacity: int, pad_id: int, id_type: np.dtype
) -> Columns:
    pieces = pieces.sort_by([("length", "descending"), ("lot", "ascending")])
    bins = np.array(first_fit(pieces["length"].to_pylist(), capacity))
    pieces = pieces.take(np.argsort(bins, kind="stable"))
    piece_bounds = lengths_to_offsets(np.bincount(bins))

    lengths = pieces["length"].to_numpy()
    n_tokens = segment_sums(lengths, piece_bounds)
    token_offsets = lengths_to_offsets(lengths)
    offsets = token_offsets[:-1] - np.repeat(
        token_offsets[piece_bounds[:-1]], np.diff(piece_bounds)
    )
    layout = (
        pieces.select(_PIECE_FIELDS)
        .append_column("offset", pa.array(offsets))
        .to_struct_array()
    )

    sequence_bounds = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    ids = np.full(sequence_bounds[-1], pad_id, ID_TYPE)
    unpadded_sequences = np.split(
        flatten_bytes(pieces["ids"])[0].view(id_type), np.cumsum(n_tokens)[:-1]
    )
    for start, sequence in zip(sequence_bounds, unpadded_sequences):
        ids[start : start + len(sequence)] = sequence
    return {
        "sequence_id": (pieces["group"][0].as_py() << _SEQUENCE_BITS)
        + np.arange(len(n_tokens)),
        "n_tokens": n_tokens,
        "ids": to_binary_array(ids, sequence_bounds),
        "pieces": pa.ListArray.from_arrays(piece_bounds, layout),
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    sequence_length: int,
    pad_id: int = 0,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    ``ids`` holds the token ids as little-endian 32-bit integers, and ``n_tokens`` counts the non-padding tokens.
    ``pieces`` records each piece's document, ``start`` in that document, ``length`` and ``offset`` in the sequence.
    Only documents longer than a sequence are split. Sequences are padded to ``sequence_length`` unless their length
    is already a power of two. Sequence ids are unique but not consecutive.

    Pieces are hash-partitioned into groups of about ``group_bytes`` of text, which bounds task memory regardless of
    source or length skew. Token ids are shuffled only once, and texts are never shuffled. A null or empty text encodes
    to just the end token. Duplicate rows are all packed. The seed determines the order of equal-length pieces.
    """
    texts = docs.select(document_id(), document_text())
    # Add a per-row memory overhead so that empty texts also count toward the group size.
    sizes = texts.select(document_key(), (F.octet_length("text") + 64).alias("size"))
    key_stats = sizes.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    total_bytes, max_duplicates = (
        value or 1 for value in key_stats.agg(F.sum("size"), F.max("copies")).first()
    )

    pieces = map_chunks(
        texts,
        _DocumentSplitter(tokenizer, sequence_length),
        _PIECE_SCHEMA,
        "text",
        _ENCODE_CHUNK_BYTES,
    )
    # Copy numbers restart at 1 in each task, so a row duplicated across many tasks needs an extra salt to avoid skew.
    salt = [F.spark_partition_id()] if max_duplicates > MAX_DUPLICATES_PER_TASK else []
    hashed = pieces.withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id", "copy", "start", "ids", *salt)
    ).drop("copy")
    grouped = repartition_evenly(
        hashed, "group", F.col("lot"), math.ceil(total_bytes / group_bytes)
    )
    pack = partial(
        _pack_group,
        capacity=sequence_length,
        pad_id=pad_id,
        id_type=tokenizer.compact_type,
    )
    return map_groups(grouped, "group", pack, _SEQUENCE_SCHEMA)


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its token ``ids`` sliced from the sequence and their CRC-32."""
    ids = F.substring(
        "ids",
        F.col("offset") * ID_TYPE.itemsize + 1,
        F.col("length") * ID_TYPE.itemsize,
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", ids
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
