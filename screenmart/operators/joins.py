"""Null-safe and skew-aware joins that spread hot keys across tasks."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from screenmart.execution import (
    map_concurrently,
    checkpoint_df,
    get_shuffle_partitions,
    create_summary_df,
)
from screenmart.functions.names import column, columns
from screenmart.functions.numbers import row_hash, sum_or_zero

# Session config key and default for the broadcast threshold, measured in bytes of memory.
BROADCAST_BYTES_CONF = "spark.screenmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# No key outside the N most frequent can account for more than 1/N of the rows.
MAX_HOT_KEYS = 10_000

_CELL_BYTES = 16
# Hot keys are detected by sampling. This only affects where rows are joined, not the join result.
_SAMPLE_FRACTION = 0.01
# Split hot keys into salt buckets this many times smaller than a task, to balance the load.
_SALTS_PER_TASK = 8


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. Supports self-joins."""
    aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    condition = [
        column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a stored or checkpointed table to check if it can be broadcast. Compressed file size is a poor proxy."""

    def estimate_variable_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, (StringType, BinaryType)):
            return sum_or_zero(F.octet_length(column(field.name)))
        if isinstance(field.dataType, AtomicType):
            return F.lit(0)
        return sum_or_zero(F.octet_length(F.to_json(F.struct(column(field.name)))))

    total_bytes = reduce(
        operator.add,
        map(estimate_variable_bytes, table.schema),
        F.count("*") * _CELL_BYTES * len(table.columns),
    )
    return table.agg(total_bytes).first()[0] <= _get_broadcast_threshold(table)


def _find_hot_keys(df: DataFrame, key_hash: Column, max_keys: int) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of salt buckets it needs."""
    counts_df = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("_key"))
        .rollup("_key")
        .count()
    )
    top_counts = dict(counts_df.orderBy(F.desc("count"), "_key").take(max_keys + 1))
    bucket_size = max(
        top_counts.pop(None, 0)
        / (_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)),
        1,
    )
    return {
        key: math.ceil(count / bucket_size)
        for key, count in top_counts.items()
        if count > bucket_size
    }


def _skew_aware_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    source_df: DataFrame,
    hot_keys: int,
) -> DataFrame:
    """Left join a table that is too large to broadcast, spreading the hot keys of ``source_df`` across tasks.

    Input that hasn't been joined yet is cheap to scan twice, so its hot keys use a broadcast join and skip the
    shuffle. Otherwise, or if even their lookup rows are too large to broadcast, hot keys are salted.
    """
    key_hash = row_hash(
        [column(name).cast(source_df.schema[name].dataType) for name in on]
    )
    if not (salt_counts := _find_hot_keys(source_df, key_hash, hot_keys)):
        return null_safe_join(df, table, on, "left")
    salt_counts_df = F.broadcast(
        create_summary_df(
            df.sparkSession, salt_counts.items(), "_key bigint, _parts bigint"
        )
    )
    left, right = (
        side.join(salt_counts_df, key_hash == F.col("_key"), "left").drop("_key")
        for side in (df, table)
    )

    if df is source_df and fits_broadcast(
        hot_lookup_df := right.filter("_parts IS NOT NULL").drop("_parts")
    ):
        hot_joined_df = null_safe_join(
            left.filter("_parts IS NOT NULL"), F.broadcast(hot_lookup_df), on, "left"
        )
        return hot_joined_df.unionByName(
            null_safe_join(left.filter("_parts IS NULL"), table, on, "left")
        ).drop("_parts")
    n_salts = F.coalesce("_parts", F.lit(1))
    content_hash = F.hash(*columns(df.columns)).cast("bigint")
    salted_df = left.withColumn(
        "_salt", F.pmod(content_hash + F.spark_partition_id(), n_salts)
    )
    replicated_df = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return null_safe_join(
        salted_df.drop("_parts"), replicated_df.drop("_parts"), [*on, "_salt"], "left"
    ).drop("_salt")


def lookup_many(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join several lookup tables, each paired with a join key that is unique in that table.

    Null keys match, and unmatched rows get nulls. Tables are scanned for size first, so store or checkpoint them.
    Tables within the broadcast threshold are broadcast. Larger ones are shuffled, with hot keys handled separately.
    """
    broadcast_flags = map_concurrently(
        df.sparkSession, fits_broadcast, [table for table, _ in lookups]
    )
    joined_df = df
    for (table, on), can_broadcast in zip(lookups, broadcast_flags):
        if can_broadcast:
            joined_df = null_safe_join(joined_df, F.broadcast(table), on, "left")
        else:
            joined_df = _skew_aware_lookup(joined_df, table, on, df, hot_keys)
    return joined_df


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Left join a single lookup table. See ``lookup_many``."""
    return lookup_many(df, [(table, on)], hot_keys)


def join_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join per-group aggregates back to each row. Without ``by``, the summary is a single global row.

    A window function would give the same result, but would shuffle each group into a single task.
    """
    if by:
        return lookup(df, checkpoint_df(summary_df), by)
    row = summary_df.first()
    return df.withColumns(
        {f.name: F.lit(row[f.name]).cast(f.dataType) for f in summary_df.schema}
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, listed: bool = True) -> DataFrame:
    """Semi join on all columns of ``keys_df`` using ``lookup``, or anti join if ``listed=False``."""
    flagged_df = lookup(df, keys_df.withColumn("_listed", F.lit(True)), keys_df.columns)
    return flagged_df.filter(
        F.isnotnull("_listed") if listed else F.isnull("_listed")
    ).drop("_listed")


def filter_by_unskewed_keys(
    table: DataFrame, filter_df: DataFrame, key: str, listed: bool = True
) -> DataFrame:
    """Filter like ``filter_by_keys``, but skip hot key detection. Intended for tables with few rows per key.

    ``filter_df`` must be checkpointed. If its keys can be broadcast, ``table`` is not shuffled.
    """
    keys_df = filter_df.select(column(key))
    return table.join(
        F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df,
        key,
        "left_semi" if listed else "left_anti",
    )


def find_duplicate_candidates(
    existing_df: DataFrame, df: DataFrame, n_rows: int
) -> DataFrame:
    """Filter ``existing_df`` to rows whose hash matches one of the ``n_rows`` rows in ``df``, without a shuffle.

    Returns ``existing_df`` unfiltered if there are too many hashes to broadcast.
    """
    if n_rows * _CELL_BYTES > _get_broadcast_threshold(df):
        return existing_df
    hash_col = row_hash(columns(df.columns)).alias("_hash")
    hashes_df = df.select(hash_col)
    return (
        existing_df.select("*", hash_col)
        .join(F.broadcast(hashes_df), "_hash", "left_semi")
        .drop("_hash")
    )


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``existing_df``. Unlike ``subtract``, this needs only one shuffle."""
    cols = columns(df.columns)
    flagged_df = df.withColumn("_known", F.lit(False)).unionByName(
        existing_df.select(*cols, F.lit(True).alias("_known"))
    )
    return (
        flagged_df.groupBy(cols)
        .agg(F.bool_or("_known").alias("_known"))
        .filter("NOT _known")
        .drop("_known")
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
