"""Exact substring deduplication across a corpus using sharded suffix arrays.

A corpus-wide suffix array does not fit in one task. Texts are instead split into segments so that identical windows
share an anchor (see ``anchors``), then partitioned by anchor into small shards, each with its own suffix array.
Hashes are only used for partitioning, so no matches are lost across shards. Segments with a unique anchor cannot
contain a duplicate and are never shuffled.

Very common boilerplate produces hot anchors whose segments exceed the shard size. Identical segments under a hot
anchor are marked as duplicates directly. One copy of each distinct segment is then split again with longer, more
selective n-grams, up to the full window size.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.llm import arrays
from screenmart.llm.anchors import split_segments
from screenmart.llm.corpus import (
    repartition_evenly,
    document_key,
    document_text,
    has_hot_key,
    salted_join,
    checkpoint_to_parquet,
)
from screenmart.llm.suffix_array import find_repeat_starts
from screenmart.llm.tasks import Columns, map_chunks, map_groups

_KEY_FIELD = "key struct<doc_id: bigint, content: bigint>"
# A passage holds ``bytes`` of document ``key`` from byte offset ``origin``. A split locates a segment in a passage.
_SPLIT_SCHEMA = (
    f"{_KEY_FIELD}, origin int, start int, length int, anchor bigint, periodic boolean"
)
_SEGMENT_SCHEMA = (
    f"{_KEY_FIELD}, origin int, bytes binary, anchor bigint, crowded boolean"
)
_SPAN_SCHEMA = f"{_KEY_FIELD}, start int, end int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
# This byte never occurs in valid UTF-8, so no text window can match across it.
_SEPARATOR = 0xFF
_HASH_CHUNK_BYTES = 1 << 16


def _find_splits(passages: pa.RecordBatch, window: int, gram: int) -> Columns:
    splits = split_segments(*arrays.flatten_bytes(passages["bytes"]), window, gram)
    return splits._asdict() | {
        name: passages[name].take(splits.text) for name in ("key", "origin")
    }


def _extract_segments(passages: pa.RecordBatch) -> Columns:
    data, offsets = arrays.flatten_bytes(passages["bytes"])
    splits = passages["cuts"].flatten()
    passage_indices = pc.list_parent_indices(passages["cuts"]).to_numpy()
    starts = splits.field("start").to_numpy()
    lengths = splits.field("length").to_numpy()
    buffer = data.tobytes()
    buffer_starts = offsets[passage_indices] + starts
    return {
        "key": passages["key"].take(passage_indices),
        "origin": passages["origin"].to_numpy()[passage_indices] + starts,
        "bytes": [
            buffer[start:end]
            for start, end in zip(
                buffer_starts.tolist(), (buffer_starts + lengths).tolist()
            )
        ],
        "anchor": splits.field("anchor"),
        "crowded": splits.field("crowded"),
    }


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)


def _search_shard(segments: pa.RecordBatch, window: int) -> Columns:
    """Find the duplicate spans in one shard. Segments are deduplicated before the suffix array is built."""
    segment_ids, unique_segments = arrays.numbered(segments["bytes"])
    data, offsets = arrays.flatten_bytes(unique_segments)
    text = np.insert(data, offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    in_duplicate_segment = np.repeat(np.bincount(segment_ids) > 1, np.diff(offsets))
    in_bounds = np.arange(len(text)) + window < np.repeat(offsets[1:], np.diff(offsets))
    window_starts = np.flatnonzero(
        (find_repeat_starts(text, window) | in_duplicate_segment) & in_bounds
    )
    starts, ends = _merge_spans(window_starts, window_starts + window)

    span_offsets = np.searchsorted(starts, offsets)
    counts = np.diff(span_offsets)[segment_ids]
    span_indices = arrays.ranges(span_offsets[segment_ids], counts)
    row_indices = np.repeat(np.arange(len(segment_ids)), counts)
    shift = (segments["origin"].to_numpy() - offsets[segment_ids])[row_indices]
    return {
        "key": segments["key"].take(row_indices),
        "start": starts[span_indices] + shift,
        "end": ends[span_indices] + shift,
    }


def _search_shards(segments: DataFrame, n_shards: int, window: int) -> DataFrame:
    sharded = repartition_evenly(
        segments, "shard", F.xxhash64("anchor"), max(n_shards, 1)
    ).drop("anchor", "crowded")
    return map_groups(
        sharded, "shard", partial(_search_shard, window=window), _SPAN_SCHEMA
    )


def _find_candidate_segments(
    passages: DataFrame, window: int, gram: int, shard_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the segments with a repeated anchor, their total bytes excluding hot anchors, and the hot anchor count."""
    split_fn = partial(_find_splits, window=window, gram=gram)
    splits = checkpoint_to_parquet(
        map_chunks(passages, split_fn, _SPLIT_SCHEMA, "bytes", _HASH_CHUNK_BYTES),
        "cuts",
    )
    occurrences = F.sum(1 + F.col("periodic").cast("int"))
    anchor_stats = splits.groupBy("anchor").agg(
        occurrences.alias("uses"), F.sum("length").alias("size")
    )
    repeated_anchors = checkpoint_to_parquet(
        anchor_stats.filter(F.col("uses") > 1).drop("uses"), "anchors"
    )
    is_hot = F.col("size") > shard_bytes
    n_bytes, n_hot_anchors = repeated_anchors.agg(
        F.zeroifnull(F.sum(F.when(~is_hot, F.col("size")))), F.count_if(is_hot)
    ).first()

    split_struct = F.struct("start", "length", "anchor", is_hot.alias("crowded"))
    candidates = salted_join(splits, repeated_anchors, "anchor", spread_by="key")
    splits_by_passage = candidates.groupBy("key", "origin").agg(
        F.sort_array(F.collect_set(split_struct)).alias("cuts")
    )
    segments = map_chunks(
        passages.join(splits_by_passage, ["key", "origin"]),
        _extract_segments,
        _SEGMENT_SCHEMA,
        "bytes",
    )
    return checkpoint_to_parquet(segments, "segments"), n_bytes, n_hot_anchors


def _find_duplicate_spans(
    passages: DataFrame, window: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans whose union covers exactly the repeated windows."""
    for gram in sorted({math.ceil(window / 5), window - window // 20, window}):
        segments, n_bytes, n_hot_anchors = _find_candidate_segments(
            passages, window, gram, shard_bytes
        )
        yield _search_shards(
            segments.filter(~F.col("crowded")), math.ceil(n_bytes / shard_bytes), window
        )
        if not n_hot_anchors:
            return
        hot_segments = segments.filter("crowded").withColumn(
            "digest", F.unhex(F.sha2("bytes", 256))
        )
        first = F.min(F.struct("key", "origin", "bytes", "anchor")).alias("first")
        deduped = checkpoint_to_parquet(
            hot_segments.groupBy("digest").agg(first, F.count("*").alias("copies")),
            "segment-kinds",
        )
        end = F.col("origin") + F.length("bytes")
        spans = hot_segments.select(
            "digest",
            F.struct("key", F.col("origin").alias("start"), end.alias("end")).alias(
                "at"
            ),
        )
        yield salted_join(
            spans, deduped.filter(F.col("copies") > 1).select("digest"), "digest", "at"
        ).select("at.*")
        passages = deduped.select("first.key", "first.origin", "first.bytes")
    # Anchors now hash the full window, so each one rarely has more than one distinct segment left.
    yield _search_shards(deduped.select("first.*"), n_hot_anchors, window)


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    data, offsets = arrays.flatten_bytes(docs["bytes"])
    spans = docs["spans"].flatten()
    doc_idx = pc.list_parent_indices(docs["spans"]).to_numpy()
    # Pad the offsets by one byte per document so all spans can be merged in one pass without crossing documents.
    padded = offsets + np.arange(len(offsets))
    starts, ends = _merge_spans(
        spans.field("start").to_numpy() + padded[doc_idx],
        spans.field("end").to_numpy() + padded[doc_idx],
    )
    span_offsets = np.searchsorted(starts, padded)
    doc_idx = arrays.parent_indices(span_offsets)
    merged_spans = pa.StructArray.from_arrays(
        [starts - padded[doc_idx], ends - padded[doc_idx]], ["start", "end"]
    )
    remaining_bytes = np.delete(data, arrays.ranges(starts - doc_idx, ends - starts))
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(span_offsets, merged_spans),
        "kept_bytes": arrays.to_binary_array(
            remaining_bytes,
            offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        ),
    }


def _assign_text_keys(docs: DataFrame) -> DataFrame:
    """Return each row's text as ``bytes``, with a join ``key`` that avoids skew.

    If duplicate rows create a hot key, every row gets a unique id. These ids are only stable once checkpointed.
    """
    texts = docs.select(document_key(), document_text().cast("binary").alias("bytes"))
    if not has_hot_key(texts):
        return texts
    return checkpoint_to_parquet(
        texts.withColumn(
            "key", F.col("key").withField("content", F.monotonically_increasing_id())
        ),
        "texts",
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Each output row has ``n_bytes``, the merged ``spans`` that were removed (end-exclusive), and ``kept_bytes``. A span
    boundary can split a multi-byte character; ``text`` is the remaining text with such fragments replaced by U+FFFD.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Duplicate
    rows match each other. Texts shorter than ``min_bytes``, including null and empty ones, are left unchanged.
    ``shard_bytes`` is the target input size of each suffix array and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte")
    texts = _assign_text_keys(docs)
    passages = texts.filter(F.length("bytes") >= min_bytes).withColumn(
        "origin", F.lit(0)
    )
    spans = reduce(
        DataFrame.unionByName, _find_duplicate_spans(passages, min_bytes, shard_bytes)
    )
    spans_by_doc = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    docs_with_spans = texts.join(spans_by_doc, "key", "left").select(
        "key.doc_id", "bytes", "spans"
    )
    deduped_docs = map_chunks(docs_with_spans, _remove_spans, _RESULT_SCHEMA, "bytes")
    return deduped_docs.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
