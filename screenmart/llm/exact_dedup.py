"""Exact deduplication against a persistent index of text digests. No Python runs on the executors."""

import hashlib
import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.execution import new_scratch_path
from screenmart.llm.corpus import (
    document_key,
    document_text,
    filter_documents,
    checkpoint_with_row_ids,
    salted_join,
)
from screenmart.sources.folders import Folder

DIGESTS_PER_BUCKET = 2_000_000
_BUCKET_COUNT_FILE = "_bucket_count"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes. ASCII lowercasing is the only normalization."""
    return F.unhex(
        F.sha2(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), 256)
    )


class DigestIndex:
    """Persistent index mapping each text digest to the id of the document retained for it.

    The index is a Parquet table, bucketed and sorted by digest. Each new batch is repartitioned to match the buckets
    and sort-merge joined, so the index itself is never shuffled or rewritten. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 4096) -> None:
        """Open or create the index at ``path``. An existing index keeps its original bucket count."""
        folder = Folder(spark, path)
        if not folder.has(_BUCKET_COUNT_FILE):
            folder.create_text(_BUCKET_COUNT_FILE, str(buckets))
        self._spark = spark
        self.buckets = int(folder.read_text(_BUCKET_COUNT_FILE))
        self.table = f"default.digest_index_{hashlib.sha256(folder.path.encode()).hexdigest()[:16]}"
        location = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    @classmethod
    def for_one_corpus(cls, docs: DataFrame) -> "DigestIndex":
        """Create an empty index in the shared scratch directory, with a bucket count sized for ``docs``."""
        spark = docs.sparkSession
        buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(docs.count() / DIGESTS_PER_BUCKET),
        )
        return cls(spark, new_scratch_path(spark, "digest-index"), buckets)

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every indexed text."""
        self._spark.catalog.refreshTable(self.table)
        return self._spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return self._merge(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return one deduplication result per input row.

        ``keep_id`` identifies the document retained for the row's text: the one indexed by an earlier batch, or else
        the one with the largest id in this batch. Null ids rank lowest. ``group_size`` counts the batch's rows with
        that text, including duplicate rows, which all get the same result. Null and empty texts are treated as equal.
        The operation is idempotent: retrying a batch returns the same results and appends only missing entries.
        """
        digests = checkpoint_with_row_ids(
            docs.select(document_key(), text_digest(document_text()).alias("digest"))
        )
        groups = digests.groupBy("digest").agg(
            F.max("key.doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        self._append_unseen(groups)

        indexed_groups = self._merge(groups.drop("keep_id"), "inner")
        return salted_join(digests, indexed_groups, "digest", spread_by="row").select(
            "key.doc_id",
            "keep_id",
            "group_size",
            F.col("key.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "key",
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to ``path`` with one file per bucket. Pass ``buckets`` to rebucket an index that has grown.

        Every batch adds a file to each bucket, so an index updated daily needs periodic compaction. The original
        directory is left unchanged. Retrying after an interruption copies only missing entries.
        """
        compacted_index = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted_index._append_unseen(self.entries())
        return compacted_index

    def _append_unseen(self, entries: DataFrame) -> None:
        self.unseen(entries).select("digest", "keep_id").write.insertInto(self.table)

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Index and deduplicate the documents. If duplicates share the retained id, even a null id, only one is kept."""
    return filter_documents(docs, index.add(docs), group="text_sha256")
