"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df, new_scratch_path, get_shuffle_partitions
from screenmart.functions.names import columns

# For rows up to several megabytes each. With Parquet's defaults, a task would buffer hundreds of them.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Skew threshold: above this many duplicates of a row, operators spread them across tasks at extra cost.
MAX_DUPLICATES_PER_TASK = 16
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key(*extra_cols: str) -> Column:
    """Build the key that joins a verdict back to its document, even if the ID is null or not unique."""
    return F.struct(
        document_id(),
        F.xxhash64(document_text(), *columns(extra_cols)).alias("content"),
    ).alias("key")


def checkpoint_with_row_ids(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame with a unique ID column ``row`` that distinguishes duplicate rows."""
    return checkpoint_df(df.withColumn("row", F.monotonically_increasing_id()))


def has_hot_key(df: DataFrame) -> bool:
    """Return whether any ``key`` has more than ``MAX_DUPLICATES_PER_TASK`` rows."""
    return (
        not df.groupBy("key")
        .count()
        .filter(F.col("count") > MAX_DUPLICATES_PER_TASK)
        .isEmpty()
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per ``key``, with the original columns in a ``document`` struct.

    Ties between documents with the same key are broken deterministically.
    """
    metadata_json = F.to_json(
        F.struct(*columns(name for name in docs.columns if name.lower() != "text"))
    )
    keyed_df = docs.select(
        key, F.struct("*").alias("document"), F.xxhash64(metadata_json).alias("tie")
    )
    ranked_df = keyed_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    )
    return ranked_df.filter(F.col("copy") == 1).select("key", "document")


def filter_documents(docs: DataFrame, verdicts: DataFrame, group: str) -> DataFrame:
    """Return one document per ``group`` value, from those whose ``key`` has a verdict with ``kept`` true.

    Verdicts are based on IDs, so different texts with the same or a null ID can tie. The smallest text hash breaks
    the tie.
    """
    min_hashes_df = (
        verdicts.filter("kept")
        .groupBy(group, "key.doc_id")
        .agg(F.min("key.content").alias("content"))
    )
    selected_keys_df = min_hashes_df.select(F.struct("doc_id", "content").alias("key"))
    return (
        deduplicate_by_key(docs, document_key())
        .join(selected_keys_df, "key")
        .select("document.*")
    )


def salted_join(
    df: DataFrame, table: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``table``, which must be unique on the join key ``on``.

    A salt hashed from ``spread_by`` distributes each key's rows across tasks. Rows of ``table`` are replicated only
    for the salts that occur with their key, so rare keys cost nothing extra. ``df`` is read twice.
    """
    n_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    replicated_df = salted_df.select(on, "_salt").distinct().join(table, on)
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")


def repartition_evenly(
    df: DataFrame, bucket_col: str, hash_expr: Column, n_buckets: int
) -> DataFrame:
    """Bucket rows by ``hash_expr`` and assign the buckets to partitions round-robin.

    Default hash partitioning would put several buckets in one partition and leave others empty.
    """
    bucketed_df = df.withColumn(
        bucket_col, F.pmod(hash_expr, F.lit(n_buckets)).cast("int")
    )
    return bucketed_df.repartitionById(
        min(n_buckets, get_shuffle_partitions(df.sparkSession)), F.col(bucket_col)
    )


def checkpoint_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint to compressed Parquet in the shared scratch directory. Like ``checkpoint_df``, but for large rows.

    Upstream shuffle files can be as large as the corpus, so Spark is configured to remove them immediately instead
    of waiting for their plan to be garbage-collected.
    """
    spark = df.sparkSession
    checkpoint_path = new_scratch_path(df.sparkSession, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            checkpoint_path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(checkpoint_path)
