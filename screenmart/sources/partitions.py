"""Partitioning for incrementally updated tables, so that each update touches only a bounded part of the table."""

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import get_rows_per_task, create_summary_df
from screenmart.functions.dates import to_date_key, utc_date, utc_month
from screenmart.functions.names import columns

TASK_COLUMN = "_task"

_ID_RANGE_BITS = 17


def id_range(key: str) -> Column:
    """Return a range partition label for a sequential ID, with 131,072 IDs per partition and no upper limit."""
    return F.shiftright(key, _ID_RANGE_BITS)


def ingestion_day() -> Column:
    """Return the UTC ingestion day as a partition label, for tables whose partitions are rewritten."""
    return to_date_key(utc_date("ingested_at"))


def ingestion_month() -> Column:
    """Return the UTC ingestion month as a partition label, for append-only tables."""
    return to_date_key(utc_month("ingested_at"))


def collect_partition_labels(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct partition labels of ``df``. Only one value per partition is sent to the driver."""
    return {label for (label,) in df.select(partition_expr).distinct().collect()}


def _assign_task_ranges(
    row_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each partition's label, first task ID and task count. Small partitions share a task and aren't split."""
    task_id, assigned_rows = -1, capacity
    for label, row_count in row_counts.items():
        if assigned_rows + row_count > capacity:
            task_id, assigned_rows = task_id + 1, 0
        n_tasks = math.ceil(row_count / capacity)
        yield label, task_id, n_tasks
        task_id = task_id + n_tasks - 1
        assigned_rows = assigned_rows + row_count


def repartition_for_write(
    df: DataFrame, partition_expr: Column, row_counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Colocate each partition's rows to avoid writing a file per task and partition. Large partitions are split.

    If per-partition ``row_counts`` are given, large partitions are split by row hash, so duplicates stay in the same
    task. The result then includes ``TASK_COLUMN``; while it is kept, Spark can deduplicate without another shuffle.
    """
    labelled_df = df.withColumn("_label", partition_expr)
    if not row_counts:
        return labelled_df.hint("rebalance", "_label").drop("_label")
    # Halve the capacity: a task holds two copies of its rows as they move from one hash table or sort to the next.
    task_ranges = list(
        _assign_task_ranges(
            row_counts, math.ceil(get_rows_per_task(df.sparkSession) / 2)
        )
    )
    # Safe to broadcast: there is one task range per partition, regardless of its row count.
    ranges_df = F.broadcast(
        create_summary_df(
            df.sparkSession, task_ranges, "_label bigint, _first int, _tasks int"
        )
    )
    task_id = F.col("_first") + F.pmod(F.hash(*columns(df.columns)), "_tasks")
    assigned_df = labelled_df.join(ranges_df, "_label", "left").select(
        *columns(df.columns), task_id.alias(TASK_COLUMN)
    )
    return assigned_df.repartitionById(
        max(start + n_tasks for _, start, n_tasks in task_ranges), F.col(TASK_COLUMN)
    )
