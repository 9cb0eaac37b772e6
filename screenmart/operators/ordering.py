"""Distributed sorting, row numbering and running aggregates for tables and groups of any size.

A window function shuffles each group, or the whole table if ungrouped, into a single task. This module instead
range-partitions on both the group and sort keys, splitting large groups into evenly sized partitions (slices). Each
slice is processed independently, and only one summary row per slice is carried over to subsequent slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenmart.execution import has_spark_context, partition_count, checkpoint_df
from screenmart.functions.names import column, columns
from screenmart.operators.joins import null_safe_join

Order = Sequence[str | Column]

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the high bits.
_INDEX_BITS = 33


def _literal_array_get(values: Sequence[int], index: str | Column) -> Column:
    return F.get(F.expr(f"array({', '.join(f'{value}L' for value in values)})"), index)


@dataclass(frozen=True)
class OrderedRows:
    """Checkpointed slices of rows ordered by group and sort keys. ``starts`` holds each slice's global row offset."""

    sliced: DataFrame
    by: Sequence[str]
    starts: Sequence[int]
    windowed: bool = False

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with any added columns, excluding the internal slice and index columns."""
        return self.sliced.drop("_slice", "_index")

    def numbered(self, output_col: str, start: int = 1) -> "OrderedRows":
        """Add consecutive row numbers within each group."""
        if self.by:
            counted_df = self.sum_before({"_before": F.lit(1)}).sliced
        else:
            counted_df = self.sliced.withColumn("_before", self._place())
        return replace(
            self,
            sliced=counted_df.withColumn(output_col, F.col("_before") + start).drop(
                "_before"
            ),
        )

    def sum_before(self, values: Mapping[str, Column]) -> "OrderedRows":
        """Add a running sum per group for each named expression, excluding the current row."""
        return self._aggregate_before(
            values,
            F.sum,
            lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
        )

    def last_before(self, output_col: str, value: Column) -> "OrderedRows":
        """Add the last non-null value from the preceding rows in the group."""
        indexed_value = F.when(
            value.isNotNull(), F.struct("_slice", "_index", value.alias("value"))
        )
        return self._aggregate_before(
            {output_col: indexed_value},
            F.max,
            lambda local, carry: F.coalesce(local, carry)["value"],
        )

    def _place(self) -> Column:
        return _literal_array_get(self.starts, "_slice") + F.col("_index")

    def _aggregate_before(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedRows":
        """Aggregate the preceding rows in each slice and combine the result with the carry-over from earlier slices."""
        slice_window = Window.partitionBy("_slice", *columns(self.by)).orderBy("_index")
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        # The window's default hash partitioning would assign several slices to one task and leave others empty.
        df = (
            self.sliced
            if self.windowed
            else self.sliced.repartitionById(len(self.starts), F.col("_slice"))
        )
        df = df.withColumns(
            {
                name: aggregate(value).over(preceding_window)
                for name, value in values.items()
            }
        )

        carry_cols = {
            f"_carried_{index}": value for index, value in enumerate(values.values())
        }
        if len(self.starts) == 1:
            df = df.withColumns(dict.fromkeys(carry_cols, F.lit(None)))
        else:
            # Safe to broadcast: there is at most one carry-over row per slice, regardless of table size.
            df = null_safe_join(
                df,
                F.broadcast(self._carry(carry_cols, aggregate)),
                ["_slice", *self.by],
                "left",
            )
        combined_cols = {
            name: combine(column(name), F.col(carry))
            for name, carry in zip(values, carry_cols)
        }
        return replace(
            self, sliced=df.withColumns(combined_cols).drop(*carry_cols), windowed=True
        )

    def _carry(
        self, values: Mapping[str, Column], aggregate: Callable[[Column], Column]
    ) -> DataFrame:
        """Compute the aggregates carried into each slice. Only a slice's last group can continue into the next."""
        group_cols = columns(self.by)
        is_slice_end = self._place() + 1 == _literal_array_get(
            self.starts, F.col("_slice") + 1
        )
        last_groups_df = self.sliced.filter(is_slice_end).select("_slice", *group_cols)
        last_group_rows_df = null_safe_join(
            self.sliced, F.broadcast(last_groups_df), ["_slice", *self.by], "left_semi"
        )
        totals_df = last_group_rows_df.groupBy("_slice", *group_cols).agg(
            *[aggregate(v).alias(name) for name, v in values.items()]
        )
        running_window = Window.partitionBy(group_cols).orderBy("_slice")
        running_aggs = [
            aggregate(F.col(name)).over(running_window).alias(name) for name in values
        ]
        return totals_df.select("_slice", *group_cols, *running_aggs).withColumn(
            "_slice", F.col("_slice") + 1
        )


def range_partition_and_sort(
    df: DataFrame, order_by: Order, by: Sequence[str] = ()
) -> OrderedRows:
    """Range-partition and sort rows into slices. ``order_by`` should break all ties, as tied rows share a slice.

    The result is checkpointed because range boundaries are sampled and would change on recomputation.
    """
    sort_cols = columns([*by, *order_by])
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = checkpoint_df(
        sorted_df.withColumn("_index", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_index", _INDEX_BITS).cast("int")
    # AQE coalesces a small table into one partition, so there is no need to count rows per partition.
    if has_spark_context(df.sparkSession) and partition_count(indexed_df) <= 1:
        return OrderedRows(
            indexed_df.withColumn("_slice", partition_id), tuple(by), starts=[0]
        )

    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    # Skip empty partitions so that slice IDs are consecutive.
    slice_ids = list(
        accumulate(
            (int(index in row_counts) for index in range(max(row_counts, default=0))),
            initial=0,
        )
    )
    offsets = list(
        accumulate((row_counts[index] for index in sorted(row_counts)[:-1]), initial=0)
    )
    position_cols = {
        "_slice": _literal_array_get(slice_ids, partition_id).cast("int"),
        "_index": F.col("_index") % 2**_INDEX_BITS,
    }
    return OrderedRows(indexed_df.withColumns(position_cols), tuple(by), offsets)


def add_row_number(
    df: DataFrame,
    order_by: Order,
    key: str,
    by: Sequence[str] = (),
    start: int = 1,
    key_type: str = "bigint",
) -> DataFrame:
    """Add a distributed ``row_number`` as the first column. Columns given by name sort ascending, nulls first."""
    numbered_df = range_partition_and_sort(df, order_by, by).numbered(key, start).rows
    return numbered_df.select(column(key).cast(key_type), *columns(df.columns))


def add_row_id(
    df: DataFrame, key: str, order_by: Order | None = None, start: int = 1
) -> DataFrame:
    """Add a unique 64-bit surrogate key to each row.

    With ``order_by``, keys are consecutive and deterministic across rebuilds. Without it, no shuffle is needed, but
    keys have gaps and are only stable once the rows are written.
    """
    if order_by:
        return add_row_number(df, order_by, key, start=start)
    return df.select((F.monotonically_increasing_id() + start).alias(key), "*")


def sort_by(df: DataFrame, sort_keys: Order, by: Sequence[str] = ()) -> DataFrame:
    """Sort a report and record the order in a ``position`` column that starts at 1 in each group."""
    numbered_df = add_row_number(df, sort_keys, "position", by, key_type="int")
    return numbered_df.orderBy(*columns(by), "position") if by else numbered_df


def sort_by_measure(
    df: DataFrame, measure: str, ties: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``sort_by`` on ``measure`` in descending order, using ``ties`` as tiebreakers."""
    return sort_by(df, [column(measure).desc(), *ties], by)


def top_k(df: DataFrame, measure: str, k: int, ties: Order) -> DataFrame:
    """Return the first ``k`` rows in ``sort_by_measure`` order. Each task emits its top ``k``, avoiding a full sort."""
    sort_cols = [column(measure).desc(), *columns(ties)]
    return (
        df.orderBy(sort_cols)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(sort_cols)).alias("position"), "*")
    )


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Up to the window group limit threshold, Spark limits each group to ``n`` rows per task before the shuffle, so
    large groups don't cause skew. Above the threshold, distributed row numbering is used instead.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = add_row_number(df, order_by, "_rank", by)
    else:
        ranked_df = df.withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy(columns(by)).orderBy(columns(order_by))
            ),
        )
    return ranked_df.filter(F.col("_rank") <= n).drop("_rank")
