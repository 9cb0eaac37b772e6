"""Data quality profiling for flat tables: completeness, consistency, uniqueness and accuracy."""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from screenmart.functions.names import column, columns
from screenmart.functions.numbers import (
    finite_or_null,
    percentage,
    row_hash,
    sum_or_zero,
)
from screenmart.functions.reshape import unpivot_columns, explode_records
from screenmart.functions.text import SENTINELS, is_sentinel
from screenmart.operators.cleaning import project, try_cast_columns
from screenmart.operators.joins import union_all
from screenmart.operators.ordering import sort_by
from screenmart.operators.row_packing import RowPacking

# HyperLogLog sketches of 2^14 registers: 8 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14


def _is_missing(field: StructField, sentinels: Sequence[str]) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, StringType):
        return value.isNull() | is_sentinel(field.name, sentinels)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        [
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
            for name, df in tables.items()
        ]
    )


def completeness(
    df: DataFrame, cols: Sequence[str] | None = None, sentinels: Sequence[str] = ()
) -> DataFrame:
    """Return the count and unrounded percentage of missing values (null, NaN or sentinel) in each column."""
    fields = [df.schema[name] for name in (df.columns if cols is None else cols)]
    missing_counts = [
        F.struct(F.lit(f.name), F.count_if(_is_missing(f, sentinels))) for f in fields
    ]
    summary_df = df.agg(
        F.count("*").alias("n_rows"), F.array(missing_counts).alias("counts")
    )
    per_column_df = summary_df.select(
        "n_rows", F.inline("counts").alias("column_name", "n_missing")
    )
    return per_column_df.withColumn(
        "pct_missing", percentage("n_missing", "n_rows", digits=None)
    ).drop("n_rows")


def raw_completeness(
    df: DataFrame, sentinels: Sequence[str] = SENTINELS, exclude: Sequence[str] = ()
) -> DataFrame:
    """Compute ``completeness`` for a raw table, treating sentinel values as missing."""
    return completeness(project(df, exclude=exclude), sentinels=sentinels)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return value frequencies per column, including nulls, as ``column_name``, ``value`` (string) and ``n_rows``."""
    return (
        df.select(unpivot_columns(cols))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def distinct_values(layers: Mapping[str, DataFrame], col: str) -> DataFrame:
    """Return a column's sorted distinct values and counts per layer, to reveal inconsistent spellings."""
    count_dfs = [
        df.groupBy(column(col)).agg(
            F.count("*").alias("n_rows"), F.lit(layer).alias("layer")
        )
        for layer, df in layers.items()
    ]
    return sort_by(union_all(count_dfs), [col], by=["layer"]).select(
        "layer", "position", column(col), "n_rows"
    )


def domain_violations(df: DataFrame, domains: Mapping[str, Collection]) -> DataFrame:
    """Return the values outside each column's domain, with their counts. Nulls are not violations."""
    violations = [
        F.when(~column(name).isin(*domain), column(name)).alias(name)
        for name, domain in domains.items()
    ]
    # Aggregate before unpivoting: nearly all rows have no violations and collapse into a single group.
    grouped_df = df.groupBy(violations).agg(F.count("*").alias("_rows"))
    unpivoted_df = grouped_df.select(
        unpivot_columns(list(domains), value="bad_value"), "_rows"
    ).dropna()
    return unpivoted_df.groupBy("column_name", "bad_value").agg(
        F.sum("_rows").alias("n_rows")
    )


def _copies(df: DataFrame) -> DataFrame:
    packing = RowPacking(df.schema)
    packed_df = packing.pack(df)
    return packing.unpack(
        packed_df.groupBy(columns(packed_df.columns)).agg(
            F.count("*").alias("_copies")
        ),
        "_copies",
    )


def duplicate_groups(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Return one row per duplicate group with its size as ``n_copies``, ignoring the ``exclude`` columns."""
    return (
        _copies(project(df, exclude=exclude))
        .filter("_copies > 1")
        .withColumnRenamed("_copies", "n_copies")
    )


def duplicate_group_count(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Count duplicate groups, as opposed to the rows that deduplication would remove."""
    return duplicate_groups(df, exclude).agg(F.count("*").alias("duplicate_groups"))


def dedup_audit(
    df: DataFrame, by: Sequence[str] = (), checks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count rows before and after deduplication, and the deduplicated rows matching each check, in one pass."""
    rows_before = sum_or_zero("_copies")
    rows_after = F.count("*")
    counts = [
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
    ]
    counts += [F.count_if(check).alias(name) for name, check in (checks or {}).items()]
    return _copies(df).groupBy(columns(by)).agg(*counts)


def numeric_profile(df: DataFrame, col: str) -> DataFrame:
    """Return the non-null count, minimum, maximum and mean of a numeric column."""
    value = column(col).cast("double")
    return df.agg(
        F.count(value).alias("n"),
        F.min(value).alias(f"min_{col}"),
        F.max(value).alias(f"max_{col}"),
        F.avg(value).alias(f"mean_{col}"),
    )


def raw_numeric_profile(df: DataFrame, col: str) -> DataFrame:
    """Compute ``numeric_profile`` for a string column, ignoring values that cannot be cast to double."""
    return numeric_profile(try_cast_columns(df, {col: "double"}), col)


def table_profile(df: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Profile each column: row, missing and exact distinct counts, plus the min, max and mean of finite numbers.

    All metrics are derived from value counts, computed by unpivoting the table in a single scan. The unpivoted rows
    have one value column per data type, so values are compared in their native type rather than as strings.
    """
    value_cols = {
        dtype: f"value_{index}"
        for index, dtype in enumerate(dict.fromkeys(f.dataType for f in df.schema))
    }
    nulls = {col: F.lit(None).cast(dtype) for dtype, col in value_cols.items()}
    unpivot_expr = explode_records(
        {
            "place": index,
            **nulls,
            value_cols[field.dataType]: F.when(
                ~_is_missing(field, sentinels), column(field.name)
            ),
        }
        for index, field in enumerate(df.schema)
    )
    counts_df = (
        df.select(unpivot_expr)
        .groupBy("place", *value_cols.values())
        .agg(F.count("*").alias("n"))
    )
    column_indices_df = df.sparkSession.range(
        len(df.columns), numPartitions=1
    ).selectExpr("int(id) AS place")

    n = F.col("n")
    is_present = reduce(operator.or_, map(F.isnotnull, value_cols.values()))
    finite_values = [
        finite_or_null(F.col(col))
        for dtype, col in value_cols.items()
        if isinstance(dtype, NumericType)
    ]
    numeric_value = F.coalesce(*finite_values, F.lit(None).cast("double"))
    column_name = F.get(F.lit(df.columns), "place").alias("column_name")
    return (
        counts_df.unionByName(column_indices_df, allowMissingColumns=True)
        .groupBy(column_name)
        .agg(
            sum_or_zero(n).alias("n_rows"),
            sum_or_zero(F.when(~is_present, n)).alias("n_missing"),
            F.count_if(is_present).alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            (
                F.sum(numeric_value * n) / F.sum(F.when(numeric_value.isNotNull(), n))
            ).alias("mean_value"),
        )
    )


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts for each column, and for whole rows under the name ``*``.

    Scans the table once and shuffles only HyperLogLog sketches. Values are hashed because sketches ignore empty strings.
    """
    hashes = {
        name: F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        for name in df.columns
    }
    hashes["*"] = row_hash(columns(df.columns))
    hashed_df = df.select(
        [
            hash_expr.alias(f"hash_{index}")
            for index, hash_expr in enumerate(hashes.values())
        ]
    )
    profiles = [
        F.struct(
            F.lit(name),
            F.count(hash_col),
            F.hll_sketch_estimate(F.hll_sketch_agg(hash_col, SKETCH_BITS)),
        )
        for name, hash_col in zip(hashes, hashed_df.columns)
    ]
    summary_df = hashed_df.agg(F.array(profiles).alias("profiles"))
    return summary_df.select(
        F.inline("profiles").alias("column_name", "n_values", "approx_distinct")
    )
