"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs in at
most one bit. That segment matches either exactly or with one bit masked, so an equi-join on those signatures finds
every similar pair (Zhang et al. 2013). Only distinct fingerprints are indexed, so exact duplicates add no join cost.
"""

import json
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    ranges,
    split_words,
)
from screenmart.llm.components import find_component_roots
from screenmart.llm.corpus import (
    document_key,
    filter_documents,
    checkpoint_with_row_ids,
    salted_join,
)
from screenmart.llm.tasks import apply_text_udf

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 3
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the per-document offsets into those hashes."""
    words, word_offsets = split_words(pc.ascii_lower(texts.cast(pa.string())))
    data, byte_offsets = flatten_bytes(pc.binary_join_element_wise(words, "", " "))
    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = ranges(word_offsets[:-1], n_shingles)
    slices = map(
        slice,
        byte_offsets[starts].tolist(),
        (byte_offsets[starts + np.repeat(widths, n_shingles)] - 1).tolist(),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(data.tobytes().__getitem__, slices),
        repeat(HASH_SEED),
    )
    return np.fromiter(hashes, "<u8", len(starts)), lengths_to_offsets(n_shingles)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    """Compute SimHash fingerprints by strict majority vote on each bit, counting votes with per-byte histograms."""
    hashes, offsets = _hash_shingles(texts, shingle_words)
    histogram_offsets = parent_indices(offsets) * 256
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _explode_masks(masks: list[int]) -> Column:
    """Explode into one row per bit mask. JSON encoding keeps even a long list to one literal in the query plan."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.explode(F.from_json(F.lit(json.dumps(signed_masks)), "array<bigint>"))


def _explode_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and ``segment`` bit mask, with the masked fingerprint in ``bits``."""
    count = max_distance // 2 + 1
    masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            FINGERPRINT_BITS * i // count for i in range(count + 1)
        )
    ]
    segments = fingerprints.select(
        "fingerprint", _explode_masks(masks).alias("segment")
    )
    return segments.withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("segment"))
    )


def _build_signatures(
    segments: DataFrame, masked_value: int, output_col: str
) -> DataFrame:
    """Build an exact signature for each segment, plus one wildcard variant per bit equal to ``masked_value``.

    Masking zeros on one side of the join and ones on the other makes equal segments match once instead of once per
    wildcard. Signatures are hashed to a single join key, since the Hamming distance check filters out false positives.
    """
    wildcard = F.col("wildcard")
    maskable_bits = (
        F.col("bits") if masked_value else F.col("bits").bitwiseXOR(F.col("segment"))
    )
    variants = segments.withColumn(
        "wildcard", _explode_masks([0, *(1 << bit for bit in range(FINGERPRINT_BITS))])
    )
    signature = F.xxhash64("segment", wildcard, F.col("bits").bitwiseOR(wildcard))
    valid_variants = variants.filter(maskable_bits.bitwiseAND(wildcard) == wildcard)
    return valid_variants.select(
        signature.alias("signature"), F.col("fingerprint").alias(output_col)
    )


def _find_edges_by_index(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    segments = _explode_segments(fingerprints, max_distance)
    candidates = _build_signatures(segments, 0, "left").join(
        _build_signatures(segments, 1, "right").hint("merge"), "signature"
    )
    hamming_distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    return candidates.filter(hamming_distance.between(1, max_distance)).select(
        "left", "right"
    )


def _find_edges_by_probing(
    probes: DataFrame, fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Look up every value within ``max_distance`` bits of each probe. Cost per probe is independent of bucket size."""
    bit_sets = (
        bits
        for distance in range(1, max_distance + 1)
        for bits in combinations(range(FINGERPRINT_BITS), distance)
    )
    flip_mask = _explode_masks([sum(1 << bit for bit in bits) for bits in bit_sets])
    probe_masks = probes.select(
        F.col("fingerprint").alias("left"), flip_mask.alias("flip")
    )
    candidates = probe_masks.select(
        "left", F.col("left").bitwiseXOR(F.col("flip")).alias("right")
    )
    return candidates.join(
        fingerprints.select(F.col("fingerprint").alias("right")), "right", "left_semi"
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return every (``left``, ``right``) pair of distinct fingerprints within ``max_distance`` bits, at least once.

    Pairwise comparison within a bucket is quadratic, so fingerprints in buckets larger than ``max_bucket_size`` are
    excluded from the index and probe for their neighbours instead. This fallback does not miss any pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The bit distance must be between 0 and {MAX_DISTANCE}")
    segments = _explode_segments(fingerprints, max_distance).select(
        "fingerprint", F.struct("segment", "bits").alias("bucket")
    )
    hot_buckets = checkpoint_df(
        segments.groupBy("bucket").count().filter(F.col("count") > max_bucket_size)
    )
    if hot_buckets.isEmpty():
        return _find_edges_by_index(fingerprints, max_distance)
    probes = checkpoint_df(
        salted_join(segments, hot_buckets, "bucket", "fingerprint")
        .select("fingerprint")
        .distinct()
    )
    index_edges = _find_edges_by_index(
        fingerprints.join(probes, "fingerprint", "left_anti"), max_distance
    )
    return index_edges.unionByName(
        _find_edges_by_probing(probes, fingerprints, max_distance)
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components of similar SimHash fingerprints.

    Each row gets its hex ``fingerprint`` and a ``component_id``, the minimum document id in its cluster. ``kept``
    flags the document with that id; a null id is only chosen if the cluster has no other. ``root`` is the cluster's
    minimum fingerprint, which identifies it even when ids are not unique. Duplicate rows get identical results.

    Shingles are word n-grams, ASCII-lowercased and joined by single spaces. A text with fewer than ``shingle_words``
    words is a single shingle. Null or blank text has fingerprint zero and is clustered like any other. A tied vote
    produces a zero bit.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprint = apply_text_udf(
        docs.sparkSession, fingerprint_fn, "fingerprint bigint"
    )["fingerprint"]
    doc_fingerprints = checkpoint_with_row_ids(
        docs.select(document_key(), fingerprint.alias("fingerprint"))
    )
    nodes = checkpoint_df(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("least_id")
        )
    )

    roots = find_component_roots(
        find_similar_pairs(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    node_roots = checkpoint_df(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    labels = salted_join(
        node_roots, component_ids, "root", spread_by="fingerprint"
    ).select("fingerprint", "component_id", "root")
    return salted_join(doc_fingerprints, labels, "fingerprint", spread_by="row").select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        "component_id",
        F.col("key.doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "key",
        "root",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each ``cluster_by_simhash`` cluster. Ties keep a single row."""
    return filter_documents(
        docs, cluster_by_simhash(docs, shingle_words, max_distance), group="root"
    )
