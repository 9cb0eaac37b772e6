"""Per-load monitoring that traces data quality problems to the deliveries that introduced them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.functions.numbers import sum_or_zero
from screenmart.operators.cleaning import add_row_sum
from screenmart.operators.joins import join_summary
from screenmart.operators.matching import find_duplicate_groups
from screenmart.operators.ordering import range_partition_and_sort
from screenmart.operators.profiling import dedup_audit
from screenmart.operators.row_packing import RowPacking
from screenmart.screening import (
    CLEAN_COLUMNS,
    LOAD_COLUMNS,
    RAW_COLUMNS,
    SCORES,
    clean_forms,
)


def load_scorecard(bronze: DataFrame) -> DataFrame:
    """Count each load's raw rows, cleaned rows, and cleaned rows with missing values or a score mismatch."""
    checks = {
        f"missing_{name}": F.isnull(name) for name in ("age", "ethnicity", "respondent")
    }
    checks["score_mismatches"] = F.col("score_mismatch")
    audit_df = dedup_audit(clean_forms(bronze), ["source_file", "ingested_at"], checks)
    return audit_df.withColumnsRenamed(
        {"rows_before": "raw_rows", "rows_after": "clean_rows"}
    )


def load_score_drift(silver: DataFrame) -> DataFrame:
    """Compute the total variation distance between each load's scores and those of all strictly earlier loads."""
    current_cols = [f"own_{score}" for score in SCORES]
    baseline_cols = [f"earlier_{score}" for score in SCORES]
    count_exprs = [
        F.count_if(F.col("score") == score).alias(name)
        for score, name in zip(SCORES, current_cols)
    ]
    counts_by_load = checkpoint_df(
        silver.filter(F.col("score").isin(*SCORES))
        .groupBy(*LOAD_COLUMNS)
        .agg(*count_exprs)
    )

    counts_by_timestamp = counts_by_load.groupBy("ingested_at").agg(
        *[F.sum(name).alias(name) for name in current_cols]
    )
    running_totals = (
        range_partition_and_sort(counts_by_timestamp, ["ingested_at"])
        .sum_before(dict(zip(baseline_cols, map(F.col, current_cols))))
        .rows
    )
    baselines = add_row_sum(
        running_totals.drop(*current_cols), baseline_cols, "baseline_rows"
    )
    joined_df = join_summary(
        add_row_sum(counts_by_load, current_cols, "n_rows"), baselines, ["ingested_at"]
    )
    abs_diffs = [
        F.abs(F.try_divide(current, "n_rows") - F.try_divide(baseline, "baseline_rows"))
        for current, baseline in zip(current_cols, baseline_cols)
    ]
    return joined_df.select(
        "source_file",
        "ingested_at",
        "n_rows",
        "baseline_rows",
        (sum(abs_diffs) / 2).alias("distance"),
    )


def find_duplicate_loads(bronze: DataFrame) -> DataFrame:
    """Find loads that exactly duplicate an earlier load's rows, regardless of file name."""
    return find_duplicate_groups(bronze, LOAD_COLUMNS, RAW_COLUMNS).select(
        "source_file",
        "ingested_at",
        F.col("original.source_file").alias("first_file"),
        F.col("original.ingested_at").alias("first_ingested_at"),
        "n_rows",
    )


def load_overlap(silver: DataFrame) -> DataFrame:
    """Count each load's cleaned rows first seen in an earlier load, and identify the load that contributed the most.

    Detects files that were resent partially or with corrections. Different people can submit identical rows, so
    the signal is a high ``main_rows``. Each row is compared only with its first load, avoiding pairwise comparison.
    Rows are packed and shuffled once. However common a form is, ``silver`` contains it at most once per load.
    """
    load_key = F.struct(*LOAD_COLUMNS)
    packed_df = RowPacking(
        silver.select(*CLEAN_COLUMNS, *LOAD_COLUMNS).schema, keep=LOAD_COLUMNS
    ).pack(silver)
    origin_df = packed_df.select(
        *LOAD_COLUMNS,
        F.min(load_key)
        .over(Window.partitionBy(packed_df.drop(*LOAD_COLUMNS).columns))
        .alias("origin"),
    )
    origin_counts = origin_df.groupBy(
        *LOAD_COLUMNS,
        F.when(F.col("origin") != load_key, F.col("origin")).alias("origin"),
    ).count()
    repeated_count = F.when(F.isnotnull("origin"), F.col("count"))
    main_origin = F.min_by(
        "origin", F.when(F.isnotnull("origin"), F.struct(-F.col("count"), "origin"))
    )
    return origin_counts.groupBy("source_file", "ingested_at").agg(
        F.sum("count").alias("clean_rows"),
        sum_or_zero(repeated_count).alias("repeated_rows"),
        main_origin["source_file"].alias("main_file"),
        main_origin["ingested_at"].alias("main_ingested_at"),
        F.max(repeated_count).alias("main_rows"),
    )
