"""Distributed box plot statistics and outlier detection.

Quartiles are interpolated linearly (Hyndman and Fan 1996, type 7), and fences lie ``k`` interquartile ranges
beyond Q1 and Q3 (Tukey 1977). Non-finite values are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from screenmart.execution import checkpoint_df
from screenmart.functions.names import column, columns
from screenmart.functions.numbers import finite_or_null, sum_or_zero
from screenmart.operators.cleaning import drop_missing
from screenmart.operators.joins import join_summary
from screenmart.operators.ordering import range_partition_and_sort

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Spark's exact percentile holds all distinct values in one task, so it is only used up to this cardinality.
LOW_CARDINALITY_THRESHOLD = 200_000

_FENCE_COLUMNS = ("lower_fence", "upper_fence")


def _select_finite_values(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    return drop_missing(
        df.select(*columns(by), finite_or_null(column(col)).alias("_value")), ["_value"]
    )


def _build_histogram(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    counts_df = checkpoint_df(
        df.groupBy(columns([*by, col])).agg(F.count("*").alias("_rows"))
    )
    return _select_finite_values(counts_df, col, [*by, "_rows"])


def _quartile_columns(quantiles: Column) -> list[Column]:
    return [quantiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def _quartiles_by_rank(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank values with a distributed running count, then interpolate each quartile between its adjacent ranks."""
    ranked_df = (
        range_partition_and_sort(histogram_df, ["_value"], by)
        .sum_before({"_below": F.col("_rows")})
        .rows
    )
    ranked_df = join_summary(
        ranked_df, histogram_df.groupBy(columns(by)).agg(F.sum("_rows").alias("_n")), by
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("_below"), F.expr("_below + _rows - 1")),
                F.col("_value"),
            )
        )

    def compute_quantile(probability: float) -> Column:
        rank = (F.col("_n") - 1) * probability
        low = get_value_at_rank(F.floor(rank))
        high = get_value_at_rank(F.ceil(rank))
        weight = F.max(rank - F.floor(rank))
        return F.when(low == high, low).otherwise((1 - weight) * low + weight * high)

    return ranked_df.groupBy(columns(by)).agg(
        *[
            compute_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ]
    )


def _compute_quartiles(
    histogram_df: DataFrame, by: Sequence[str], few_values: int
) -> DataFrame:
    if histogram_df.count() > few_values:
        return _quartiles_by_rank(histogram_df, by)
    quantiles = F.percentile("_value", list(QUARTILES.values()), F.col("_rows"))
    return histogram_df.groupBy(columns(by)).agg(*_quartile_columns(quantiles))


def _with_fences(quartiles_df: DataFrame, k: float) -> DataFrame:
    scaled_iqr = k * (F.col("q3") - F.col("q1"))
    return quartiles_df.withColumns(
        {
            "lower_fence": F.col("q1") - scaled_iqr,
            "upper_fence": F.col("q3") + scaled_iqr,
        }
    )


def _is_outlier() -> Column:
    return F.expr("_value NOT BETWEEN lower_fence AND upper_fence")


def box_stats(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    k: float = 1.5,
    few_values: int = LOW_CARDINALITY_THRESHOLD,
) -> DataFrame:
    """Compute exact quartiles, fences, whiskers and outlier counts, globally or per group with finite values.

    Each whisker extends to the most extreme value within its fence, but never ends inside the box.
    """
    histogram_df = _build_histogram(df, col, by)
    with_fences_df = join_summary(
        histogram_df,
        _with_fences(_compute_quartiles(histogram_df, by, few_values), k),
        by,
    )
    value = F.col("_value")
    return with_fences_df.groupBy(columns(by)).agg(
        sum_or_zero("_rows").alias("n"),
        *[F.max(name).alias(name) for name in (*QUARTILES, *_FENCE_COLUMNS)],
        F.least(F.min(F.when(value >= F.col("lower_fence"), value)), F.max("q1")).alias(
            "whisker_low"
        ),
        F.greatest(
            F.max(F.when(value <= F.col("upper_fence"), value)), F.max("q3")
        ).alias("whisker_high"),
        sum_or_zero(F.when(_is_outlier(), F.col("_rows"))).alias("n_outliers"),
    )


def box_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Return rows whose value lies strictly outside the fences computed over the whole table."""
    lower, upper = (
        _with_fences(
            _compute_quartiles(
                _build_histogram(df, col, ()), (), LOW_CARDINALITY_THRESHOLD
            ),
            k,
        )
        .select(*_FENCE_COLUMNS)
        .first()
    )
    value = (
        column(col)
        if isinstance(df.schema[col].dataType, IntegralType)
        else finite_or_null(column(col))
    )
    return df.filter(~value.between(F.lit(lower), F.lit(upper)))


def approx_box_stats(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    k: float = 1.5,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quartiles with a mergeable sketch and compute the exact count of values outside the resulting fences.

    Requires two scans and no sort. Each quartile's rank is off by at most ``rank_error`` times the group size.
    """
    values_df = _select_finite_values(df, col, by)
    approx_quantiles = F.percentile_approx(
        "_value", list(QUARTILES.values()), round(1 / rank_error)
    )
    quartiles_df = values_df.groupBy(columns(by)).agg(
        *_quartile_columns(approx_quantiles)
    )
    with_fences_df = join_summary(values_df, _with_fences(quartiles_df, k), by)
    return with_fences_df.groupBy(columns(by)).agg(
        F.count("*").alias("n"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.count_if(_is_outlier()).alias("n_outliers"),
    )
