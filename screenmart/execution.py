"""Spark execution helpers: checkpointing, task sizing, collecting small aggregates and running concurrent jobs."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session config key and default for the target number of rows per task. At about 300 bytes per 24-column row,
# the default uses 75 MB in a hash table or sort.
ROWS_PER_TASK_CONF = "spark.screenmart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_MAX_PARALLEL_JOBS = 8
_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_MIN_SHUFFLE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_RANGE_SAMPLE_SIZE_CONF = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
# Matches Spark's per-partition sample size for RDD sorts.
_MIN_RANGE_SAMPLE_SIZE = 20
# Config is session-wide, so only one job may override it at a time.
_SETTINGS_LOCK = threading.RLock()


def has_spark_context(spark: SparkSession) -> bool:
    """Return whether the session exposes a SparkContext and the RDD API. Spark Connect sessions do not."""
    return hasattr(spark, "sparkContext")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext if has_spark_context(spark) else None
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or (
        sc and sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not (sc and sc.master.startswith("local")):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="screenmart-")
    if sc and not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a file scan or checkpointed DataFrame."""
    return df.rdd.getNumPartitions()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of full-width rows a task should hold in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def _get_parallelism(spark: SparkSession) -> int:
    return (
        spark.sparkContext.defaultParallelism
        if has_spark_context(spark)
        else get_shuffle_partitions(spark)
    )


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def split_scan_by_rows(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that splits a scan of ``n_rows`` into partitions of about ``get_rows_per_task`` rows.

    Spark sizes splits by compressed bytes, a poor proxy for memory use. This only applies as far as the files are
    splittable, and never increases the split size.
    """
    n_splits = math.ceil(n_rows / get_rows_per_task(spark))
    if n_splits <= int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None) or _get_parallelism(spark)
    ):
        return nullcontext()
    return _override_conf(spark, {_MIN_SCAN_PARTITIONS_CONF: n_splits})


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Extend ``split_scan_by_rows`` to shuffles. Applies to jobs run in the context, without changing their plans.

    A ``repartition`` would shuffle all duplicates of a row into one task before any partial aggregation.
    """
    n_tasks = math.ceil(n_rows / get_rows_per_task(spark))
    n_partitions = get_shuffle_partitions(spark)
    min_partitions = int(
        spark.conf.get(_MIN_SHUFFLE_PARTITIONS_CONF, None) or _get_parallelism(spark)
    )
    sample_size = int(spark.conf.get(_RANGE_SAMPLE_SIZE_CONF))
    settings = {
        # The open cost acts as a lower bound on the split size.
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.shuffle.partitions": max(n_tasks, n_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            n_tasks, n_partitions
        ),
        _MIN_SHUFFLE_PARTITIONS_CONF: max(n_tasks, min_partitions),
        # Sorts collect a sample per partition to compute range bounds, so shrink it as the partition count grows.
        _RANGE_SAMPLE_SIZE_CONF: max(
            sample_size * n_partitions // max(n_tasks, n_partitions),
            min(sample_size, _MIN_RANGE_SAMPLE_SIZE),
        ),
    }
    shuffle_override = (
        _override_conf(spark, settings)
        if n_tasks > min(n_partitions, min_partitions)
        else nullcontext()
    )
    with split_scan_by_rows(spark, n_rows), shuffle_override:
        yield


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use fewer than half. Intended for expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 2 * partition_count(df) < parallelism else df


def collect_summary(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small aggregate to the driver, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected a summary of at most {max_rows} rows of {df.columns}"
        )
    return rows


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted parameters, via Arrow so Spark can read it without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
