"""Rates and means per group.

Both are derived from additive counts and sums. A large table is pre-aggregated once, and joins, subtotals and
rollups then run on the much smaller result.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from screenmart.functions.names import column, columns
from screenmart.functions.numbers import percentage, rounded_quotient, sum_or_zero
from screenmart.functions.reshape import explode_records
from screenmart.operators.joins import union_all
from screenmart.operators.star import Star, join_dimension

Keys = Sequence[str | Column]

_SUM_COLUMNS = ("total", "positives", "measure_sum", "measure_count")


def _measure_aggregates(measure: str) -> list[Column]:
    return [
        F.sum(column(measure)).alias("measure_sum"),
        F.count(column(measure)).alias("measure_count"),
    ]


def count_outcomes(
    source: DataFrame | Star, keys: Keys, outcome: str, measure: str | None = None
) -> DataFrame:
    """Return the ``total`` and ``positives`` counts per group, plus the sum and count of an optional measure.

    Null outcomes count toward the total only, and null keys form their own groups. For a star schema, the fact table
    is pre-aggregated by dimension key, so the joins process one row per key instead of every fact row.
    """
    if isinstance(source, Star):
        dimensions = source.dimensions_with(keys)
        fact_cols = [key for key in keys if key in source.spec.measures]
        counts_df = count_outcomes(
            source.fact,
            [*fact_cols, *(dim.key for dim in dimensions)],
            outcome,
            measure,
        )
        for dim in dimensions:
            counts_df = join_dimension(counts_df, source.dimensions[dim.name], dim.key)
        return rollup_counts(counts_df, keys)
    aggregates = [
        F.count("*").alias("total"),
        F.count_if(column(outcome)).alias("positives"),
    ]
    return source.groupBy(columns(keys)).agg(
        *aggregates, *(_measure_aggregates(measure) if measure else [])
    )


def count_outcomes_by_groupings(
    source: DataFrame | Star,
    groupings: Mapping[str, Sequence[str]],
    outcome: str,
    measure: str,
) -> DataFrame:
    """Count outcomes for several groupings in one pass, keyed by ``grouping`` name and group ``values`` as strings.

    For a star schema, all keys of a grouping must belong to the same dimension.
    """

    def explode_groupings(names: Iterable[str]) -> Column:
        key_arrays = {
            name: F.array([key.cast("string") for key in columns(groupings[name])])
            for name in names
        }
        return explode_records(
            {"grouping": name, "values": key_array}
            for name, key_array in key_arrays.items()
        )

    value_cols = columns([outcome, measure])
    if not isinstance(source, Star):
        return count_outcomes(
            source.select(explode_groupings(groupings), *value_cols),
            ["grouping", "values"],
            outcome,
            measure,
        )

    keys, dim_dfs = [], []
    for index, dim in enumerate(source.spec.dimensions):
        if dim_groupings := [
            name for name in groupings if dim in source.dimensions_with(groupings[name])
        ]:
            keys.append({"dimension": F.lit(index), "key": column(dim.key)})
            dim_dfs.append(
                source.dimensions[dim.name]
                .withColumns(keys[-1])
                .select(*keys[-1], explode_groupings(dim_groupings))
            )
    counts_df = count_outcomes(
        source.fact.select(explode_records(keys), *value_cols),
        ["dimension", "key"],
        outcome,
        measure,
    )
    return rollup_counts(
        counts_df.join(union_all(dim_dfs), ["dimension", "key"]), ["grouping", "values"]
    )


def rollup_aggregates(counts_df: DataFrame, prefix: str = "") -> list[Column]:
    """Return sum expressions for the additive columns present in ``counts_df``."""
    return [
        sum_or_zero(name).alias(prefix + name)
        for name in _SUM_COLUMNS
        if name in counts_df.columns
    ]


def rollup_counts(counts_df: DataFrame, keys: Keys, prefix: str = "") -> DataFrame:
    """Roll up counts and sums to a coarser grain, prepending ``prefix`` to the aggregate column names."""
    return counts_df.groupBy(columns(keys)).agg(*rollup_aggregates(counts_df, prefix))


def with_zero_count_row(counts_df: DataFrame) -> DataFrame:
    """Append a zero-count row with null keys, so reports with fixed rows still produce them for empty input."""
    zero_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        [F.lit(0).alias(name) for name in _SUM_COLUMNS[:2]]
    )
    return counts_df.unionByName(zero_df, allowMissingColumns=True)


def with_rate(counts_df: DataFrame, digits: int = 1) -> DataFrame:
    """Add ``pct_positive``, rounded half up."""
    return counts_df.withColumn(
        "pct_positive", percentage("positives", "total", digits)
    )


def with_mean(counts_df: DataFrame, output_col: str, digits: int = 2) -> DataFrame:
    """Replace the measure's sum and count with its mean, rounded half up, or null if there are no values."""
    if isinstance(counts_df.schema["measure_sum"].dataType, IntegralType):
        mean = rounded_quotient("measure_sum", "measure_count", digits)
    else:
        mean = F.round(F.try_divide("measure_sum", "measure_count"), digits).cast(
            "double"
        )
    return counts_df.withColumn(output_col, mean).drop("measure_sum", "measure_count")


def rate_by(
    source: DataFrame | Star, keys: Keys, outcome: str, digits: int = 1
) -> DataFrame:
    """Return ``total``, ``positives`` and ``pct_positive`` for each group."""
    return with_rate(count_outcomes(source, keys, outcome), digits)


def avg_by_group(df: DataFrame, keys: Keys, measure: str, digits: int = 2) -> DataFrame:
    """Return the mean of the measure's non-null values for each group as ``avg_<measure>``."""
    return with_mean(
        df.groupBy(columns(keys)).agg(*_measure_aggregates(measure)),
        f"avg_{measure}",
        digits,
    )


def rate_cube(source: DataFrame | Star, keys: Sequence[str], outcome: str) -> DataFrame:
    """Compute ``rate_by`` for every subset of the keys. ``pooled`` is the grouping ID (first key in the highest bit)."""
    counts_df = count_outcomes(source, keys, outcome)
    cube_df = counts_df.cube(columns(keys)).agg(
        F.grouping_id().cast("int").alias("pooled"), *rollup_aggregates(counts_df)
    )
    return with_rate(cube_df.select("pooled", *columns(keys), "total", "positives"))
