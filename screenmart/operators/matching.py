"""Fuzzy string matching and duplicate group detection, with exact results and no all-pairs comparison."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.functions.names import column, columns
from screenmart.functions.numbers import exact, row_hash
from screenmart.functions.reshape import explode_records
from screenmart.operators.joins import lookup, join_summary


def _segment(
    text: str, length: Column, n_segments: int, shift: Column | int = 0
) -> Column:
    """Extract segment ``_segment_no`` from ``text``, using the bounds for a name of ``length``, offset by ``shift``."""
    start, end = (
        F.floor(length * (F.col("_segment_no") + edge) / n_segments).cast("int")
        for edge in (0, 1)
    )
    return F.substr(F.col(text), start + shift + 1, end - start).alias("_segment")


def suggest_spelling(
    df: DataFrame, col: str, names_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Add the closest name from a single-column table as ``suggestion``, with its case-insensitive edit ``distance``.

    ``df`` must have one row per spelling. Ties are broken lexicographically, and both columns are null if no name
    is within ``max_distance``.

    Each name is split into ``max_distance + 1`` segments. Any match contains at least one of them unchanged at a
    nearby offset (Li, Deng, Wang and Feng 2011), so an equi-join on segments finds every candidate.
    """
    k, n_segments = max_distance, max_distance + 1
    index_df = (
        names_df.toDF("suggestion")
        .select(
            "*",
            F.lower("suggestion").alias("_name"),
            explode_records({"_segment_no": i} for i in range(n_segments)),
        )
        .select(
            "*",
            F.length("_name").alias("_length"),
            _segment("_name", F.length("_name"), n_segments),
        )
    )

    # Segment i only needs to be probed at offsets with at most i edits before it and at most k - i after it.
    probe_specs = [
        {"_surplus": length_diff, "_segment_no": i, "_shift": shift}
        for length_diff in range(-k, k + 1)
        for i in range(n_segments)
        for shift in range(-i, i + 1)
        if abs(length_diff - shift) <= k - i
    ]
    probes_df = df.select(column(col), F.lower(column(col)).alias("_text")).select(
        "*", explode_records(probe_specs)
    )
    probes_df = probes_df.withColumn("_length", F.length("_text") - F.col("_surplus"))
    probes_df = probes_df.select(
        "*", _segment("_text", F.col("_length"), n_segments, F.col("_shift"))
    )

    candidates_df = probes_df.join(index_df, ["_length", "_segment_no", "_segment"])
    matches_df = candidates_df.withColumn(
        "distance", F.levenshtein("_text", "_name")
    ).filter(F.col("distance") <= k)
    best_match_df = matches_df.groupBy(column(col)).agg(
        F.min(F.struct("distance", "suggestion")).alias("_best")
    )
    return df.join(
        best_match_df.select(column(col), "_best.suggestion", "_best.distance"),
        col,
        "left",
    )


def find_duplicate_groups(
    df: DataFrame, by: Sequence[str], content_cols: Sequence[str]
) -> DataFrame:
    """Return groups that contain the same multiset of rows as an earlier group, with their size in ``n_rows``.

    Groups are ordered by their ``by`` columns, and the ``original`` struct identifies the first matching group.

    An order-independent digest identifies candidates, and only their rows are shuffled for verification. On a
    hash collision, the search is retried with a new seed.
    """
    for seed in count():
        digest = F.sum(exact(row_hash(columns(content_cols), seed))).alias("_digest")
        groups_df = checkpoint_df(
            df.groupBy(columns(by)).agg(F.count("*").alias("n_rows"), digest)
        )
        digests_df = groups_df.groupBy("n_rows", "_digest").agg(
            F.min(F.struct(columns(by))).alias("original"),
            F.count("*").alias("_members"),
        )
        is_candidate = F.col("_members") > 1
        candidates_df = checkpoint_df(
            join_summary(
                groups_df, digests_df.filter(is_candidate), ["n_rows", "_digest"]
            ).filter(is_candidate)
        )
        if _groups_have_equal_rows(
            lookup(df, candidates_df, by).filter(is_candidate), by, content_cols
        ):
            return candidates_df.filter(
                F.struct(columns(by)) != F.col("original")
            ).drop("_digest", "_members")


def _groups_have_equal_rows(
    df: DataFrame, by: Sequence[str], content_cols: Sequence[str]
) -> bool:
    """Check that each row occurs the same number of times in all groups with the same ``original``."""
    group_cols = ["original", "_members", *columns(content_cols)]
    counts_df = df.groupBy(*group_cols, *columns(by)).agg(F.count("*").alias("_copies"))
    counts_match = F.expr("count(*) = _members AND min(_copies) = max(_copies)").alias(
        "_agreed"
    )
    return (
        counts_df.groupBy(group_cols).agg(counts_match).filter("NOT _agreed").isEmpty()
    )
