"""Subgroup discovery: aggregate counts for every frequent conjunction of ``attribute=value`` conditions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.functions.names import column
from screenmart.functions.reshape import unpivot_columns
from screenmart.operators.rates import rollup_counts, rollup_aggregates

# Above this many frequent values, pruning with IN lists no longer saves work and is skipped.
_MAX_COMMON_VALUES = 10_000


def nullify_rare_values(
    counts_df: DataFrame, attributes: Sequence[str], min_total: int
) -> DataFrame:
    """Replace values too rare to be in any frequent subgroup with null, and re-aggregate the checkpointed counts.

    Row totals and frequent subgroups are unchanged, but the long tail of free-text misspellings no longer inflates
    the search space of ``find_frequent_subgroups``.
    """
    value_counts_df = rollup_counts(
        counts_df.select(unpivot_columns(attributes), "total"), ["column_name", "value"]
    )
    frequent_rows = (
        value_counts_df.dropna()
        .filter(F.col("total") >= min_total)
        .take(_MAX_COMMON_VALUES + 1)
    )
    if len(frequent_rows) > _MAX_COMMON_VALUES:
        return counts_df

    def nullify_if_rare(name: str) -> Column:
        frequent_values = [
            row.value for row in frequent_rows if row.column_name == name
        ]
        return F.when(
            column(name).cast("string").isin(frequent_values), column(name)
        ).alias(name)

    return rollup_counts(counts_df, [nullify_if_rare(name) for name in attributes])


def find_frequent_subgroups(
    counts_df: DataFrame, attributes: Sequence[str], min_total: int, max_conditions: int
) -> DataFrame:
    """Roll up counts grouped by all attributes into subgroups with at least ``min_total`` rows.

    Each condition matches an attribute to a non-null value. Unconstrained attributes are null in the result.
    """
    subset_masks = [
        sum(1 << index for index in subset)
        for size in range(1, max_conditions + 1)
        for subset in combinations(range(len(attributes)), size)
    ]
    non_null_mask = sum(
        column(name).isNotNull().cast("long") * (1 << index)
        for index, name in enumerate(attributes)
    )
    subset_mask = F.col("_choice")
    conditions = [
        F.when(subset_mask.bitwiseAND(1 << index) != 0, column(name)).alias(name)
        for index, name in enumerate(attributes)
    ]
    return (
        counts_df.withColumn("_known", non_null_mask)
        .withColumn("_choice", F.explode(F.lit(subset_masks)))
        .filter(subset_mask.bitwiseAND(F.col("_known")) == subset_mask)
        .groupBy(*conditions, F.bit_count(subset_mask).alias("n_conditions"))
        .agg(*rollup_aggregates(counts_df))
        .filter(F.col("total") >= min_total)
    )


def format_conditions(attributes: Sequence[str]) -> Column:
    """Format a subgroup's conditions as a string, such as ``family_history=true & gender=f``."""
    return F.concat_ws(
        " & ",
        *[
            F.concat(F.lit(f"{name}="), column(name).cast("string"))
            for name in attributes
        ],
    )
