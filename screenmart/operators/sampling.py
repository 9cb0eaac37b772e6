"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.functions.names import column, columns
from screenmart.operators.joins import null_safe_join
from screenmart.operators.ordering import first_per_group


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows per stratum (all rows if fewer) and add the full stratum size as ``group_size``.

    Selects the rows with the lowest seeded hash of their unique key, so partitioning and retries don't affect the result.
    """
    sampled_df = first_per_group(
        df, strata, [F.xxhash64(F.lit(seed), column(key)), key], size
    )
    return null_safe_join(
        sampled_df,
        df.groupBy(columns(strata)).agg(F.count("*").alias("group_size")),
        strata,
    )
