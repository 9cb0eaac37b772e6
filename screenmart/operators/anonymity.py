"""Enforce k-anonymity by suppressing quasi-identifier columns, starting from the last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.functions.names import column, columns
from screenmart.operators.joins import union_all, join_summary


def assign_suppression_levels(
    profiles: DataFrame, quasi_ids: Sequence[str], k: int, max_suppressed: int
) -> DataFrame:
    """Add ``n_hidden`` to checkpointed profiles with ``n_rows`` counts. It is null for profiles that must be withheld.

    Each profile gets the lowest suppression level at which its equivalence class has at least ``k`` unassigned rows.
    """
    remaining, assigned = profiles, []
    for level in range(max_suppressed + 1):
        visible_cols = quasi_ids[: len(quasi_ids) - level]
        equivalence_classes = remaining.groupBy(columns(visible_cols)).agg(
            (F.sum("n_rows") >= k).alias("_blends_in")
        )
        flagged = checkpoint_df(
            join_summary(remaining, equivalence_classes, visible_cols)
        )
        assigned.append(
            flagged.filter("_blends_in")
            .drop("_blends_in")
            .withColumn("n_hidden", F.lit(level))
        )
        remaining = flagged.filter("NOT _blends_in").drop("_blends_in")
    return union_all([*assigned, remaining.withColumn("n_hidden", F.lit(None))])


def suppress_identifiers(df: DataFrame, quasi_ids: Sequence[str]) -> DataFrame:
    """Set each row's last ``n_hidden`` quasi-identifier columns to null."""
    reversed_cols = enumerate(reversed(quasi_ids))
    return df.withColumns(
        {
            name: F.when(F.col("n_hidden") <= index, column(name))
            for index, name in reversed_cols
        }
    )


def check_anonymity(df: DataFrame, quasi_ids: Sequence[str], k: int) -> None:
    """Raise ``ValueError`` if any combination of quasi-identifier values has fewer than ``k`` rows."""
    if (
        n_violations := df.groupBy(columns(quasi_ids))
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") < k)
        .count()
    ):
        raise ValueError(f"{n_violations} profiles have fewer than {k} rows")
