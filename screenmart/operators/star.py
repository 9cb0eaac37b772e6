"""Star schema operators: split a wide table into a fact and dimensions with dense surrogate keys, and join them back.

Null is treated as a regular attribute value with its own dimension row and key, so no fact rows are dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import map_concurrently, checkpoint_df
from screenmart.functions.names import column, columns
from screenmart.functions.numbers import sum_or_zero
from screenmart.operators.cleaning import project
from screenmart.operators.joins import lookup_many, union_all, find_new_rows
from screenmart.operators.ordering import add_row_number, add_row_id


@dataclass(frozen=True)
class Dimension:
    """Dimension definition. Keys are ordered by ``order_by``, then by the other attributes; ``derive`` adds columns."""

    name: str
    key: str
    attributes: Sequence[str]
    order_by: Sequence[str] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None
    key_type: str = "bigint"


@dataclass(frozen=True)
class StarSpec:
    """Definition of a fact table, its measures and dimensions. ``key`` is generated if the source lacks that column."""

    fact: str
    key: str
    measures: Sequence[str]
    dimensions: Sequence[Dimension]


@dataclass(frozen=True)
class Star:
    """A fact table and its dimension tables keyed by name, all from the same build."""

    spec: StarSpec
    fact: DataFrame
    dimensions: Mapping[str, DataFrame]

    def dimensions_with(self, attributes: Sequence[str]) -> list[Dimension]:
        """Return the dimensions that contain any of the given attributes."""
        return [
            dim
            for dim in self.spec.dimensions
            if set(attributes) & set(self.dimensions[dim.name].columns)
        ]


def distinct_tuples(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of values in ``cols``."""
    return df.select(columns(cols)).distinct()


def distinct_tuples_per_set(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Compute ``distinct_tuples`` for several different column sets in one pass, to avoid recomputing a costly input."""
    all_cols = list(dict.fromkeys(name for cols in column_sets for name in cols))
    grouped = df.groupingSets(
        [columns(cols) for cols in column_sets], *columns(all_cols)
    )
    distinct_df = checkpoint_df(grouped.agg(F.grouping_id().alias("_left_out")))

    def select_grouping_set(cols: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(all_cols)) if name not in cols
        )
        return distinct_df.filter(F.col("_left_out") == grouping_id).select(
            columns(cols)
        )

    return [select_grouping_set(cols) for cols in column_sets]


def _assign_surrogate_keys(
    members_df: DataFrame, dimension: Dimension, start: int
) -> DataFrame:
    sort_cols = list(dict.fromkeys([*dimension.order_by, *dimension.attributes]))
    keyed_df = add_row_number(
        members_df, sort_cols, dimension.key, start=start, key_type=dimension.key_type
    )
    return dimension.derive(keyed_df) if dimension.derive else keyed_df


def build_dimension(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build one row per attribute combination, with surrogate keys 1 to N independent of input order and partitioning."""
    return _assign_surrogate_keys(
        distinct_tuples(df, dimension.attributes), dimension, start=1
    )


def get_new_dimension_rows(
    df: DataFrame, dimension: Dimension, existing_df: DataFrame | None
) -> DataFrame:
    """Return the members in ``df`` missing from the existing dimension, with keys continuing after its maximum key."""
    if existing_df is None:
        return build_dimension(df, dimension)
    max_key = existing_df.agg(F.max(column(dimension.key))).first()[0] or 0
    return _assign_surrogate_keys(
        find_new_rows(df.select(columns(dimension.attributes)), existing_df),
        dimension,
        max_key + 1,
    )


def lookup_keys(
    df: DataFrame, dimensions: Sequence[Dimension], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each dimension's surrogate key to every row."""
    lookup_dfs = [
        tables[dim.name].select(columns([dim.key, *dim.attributes]))
        for dim in dimensions
    ]
    return lookup_many(
        df,
        [(lookup_df, dim.attributes) for lookup_df, dim in zip(lookup_dfs, dimensions)],
    )


def build_fact(
    df: DataFrame,
    spec: StarSpec,
    dimensions: Mapping[str, DataFrame],
    reproducible: bool = False,
) -> DataFrame:
    """Build the fact table, with one row of keys and measures per input row.

    With ``reproducible``, generated fact keys are consecutive and stable across rebuilds, at the cost of a sort.
    """
    keyed_df = lookup_keys(df, spec.dimensions, dimensions)
    if spec.key not in df.columns:
        keyed_df = add_row_id(keyed_df, spec.key, df.columns if reproducible else None)
    return project(
        keyed_df, [spec.key, *(dim.key for dim in spec.dimensions), *spec.measures]
    )


def to_star(df: DataFrame, spec: StarSpec, reproducible: bool = False) -> Star:
    """Build the dimension and fact tables without writing them to storage."""
    dim_dfs = map_concurrently(
        df.sparkSession, lambda dim: build_dimension(df, dim), spec.dimensions
    )
    dimensions = {dim.name: dim_df for dim, dim_df in zip(spec.dimensions, dim_dfs)}
    return Star(spec, build_fact(df, spec, dimensions, reproducible), dimensions)


def join_dimension(fact_df: DataFrame, dim_df: DataFrame, join_key: str) -> DataFrame:
    """Replace a foreign key with its dimension's attributes. Intended for facts already aggregated by their keys."""
    return fact_df.join(dim_df, join_key).drop(join_key)


def flatten(star: Star) -> DataFrame:
    """Denormalize the fact table by replacing each dimension key with its attributes."""
    lookups = [(star.dimensions[dim.name], [dim.key]) for dim in star.spec.dimensions]
    return lookup_many(star.fact, lookups).drop(
        *[dim.key for dim in star.spec.dimensions]
    )


def key_faults(star: Star) -> DataFrame:
    """Count the rows, null or duplicate keys, and orphaned fact rows for each dimension."""

    def check_dimension(dimension: Dimension) -> DataFrame:
        key = column(dimension.key).alias("key")
        one = F.lit(1)
        zero = F.lit(0)
        dim_df = star.dimensions[dimension.name].select(
            key, one.alias("members"), zero.alias("facts")
        )
        fact_df = star.fact.select(key, zero.alias("members"), one.alias("facts"))
        counts_df = (
            dim_df.unionByName(fact_df)
            .groupBy("key")
            .sum("members", "facts")
            .toDF("key", "members", "facts")
        )
        return counts_df.agg(
            F.lit(dimension.name).alias("dimension"),
            sum_or_zero("members").alias("n_rows"),
            F.count_if(F.expr("members > 1 OR (key IS NULL AND members > 0)")).alias(
                "bad_keys"
            ),
            sum_or_zero(
                F.when(F.expr("members = 0 OR key IS NULL"), F.col("facts"))
            ).alias("orphan_facts"),
        )

    return union_all([check_dimension(dim) for dim in star.spec.dimensions])


def validate_keys(star: Star) -> None:
    """Raise ``ValueError`` if any dimension key is null or duplicated, or any fact row is orphaned."""
    violations = key_faults(star).filter("bad_keys > 0 OR orphan_facts > 0").collect()
    if violations:
        raise ValueError(
            f"The star's keys are broken: {[row.asDict() for row in violations]}"
        )
