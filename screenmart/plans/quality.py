"""Read-only data quality checks that compare the raw and cleaned screenings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.functions.numbers import sum_or_zero
from screenmart.functions.text import (
    is_quoted,
    is_sentinel,
    is_integer_string,
    concat_matching_names,
)
from screenmart.operators import profiling
from screenmart.operators.cleaning import (
    clean_values,
    select_flagged_rows,
    rename_columns,
)
from screenmart.operators.joins import union_all
from screenmart.operators.outliers import box_stats
from screenmart.operators.rates import with_zero_count_row
from screenmart.plans.questions import scores_and_rates
from screenmart.screening import (
    ANSWERS,
    CLEAN_NAMES,
    CLEANING,
    ITEM_NUMBERS,
    LOAD_COLUMNS,
    VALID_AGE_RANGE,
    RAW_CATEGORIES,
    RAW_TEXT,
)

# Raw columns known to use the sentinel for missing values.
SENTINEL_COLUMNS = ("age", "ethnicity", "relation")
MONITORED_COLUMNS = ("age", "gender", "ethnicity", "respondent")
OPTIONAL_COLUMNS = (
    "age",
    "gender",
    "ethnicity",
    "born_with_jaundice",
    "family_history",
    "country",
    "used_app_before",
    "respondent",
)

# Cleaning outcomes in order of precedence. Each value is counted under the first that applies.
CLEANING_OUTCOME_COLUMNS = (
    "n_null",
    "n_sentinel",
    "n_invalid",
    "n_rewritten",
    "n_kept",
)

# (quality dimension, check name, raw column name, count aggregate)
Check = tuple[str, str, str, Column]


def _run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    results = [
        F.struct(*map(F.lit, labels), count_expr) for *labels, count_expr in checks
    ]
    summary = df.agg(F.array(results).alias("results"))
    return summary.select(
        F.inline("results").alias("quality_dimension", "check_name", "column_name", "n")
    )


def _count_rows_where(col: str, condition: Column | bool = True) -> Column:
    return sum_or_zero(
        F.when((F.col("column_name") == col) & condition, F.col("n_rows"))
    )


def _count_distinct_values(col: str) -> Column:
    return F.count(F.when(F.col("column_name") == col, F.col("value")))


def quality_report(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one count for each completeness, consistency, accuracy, uniqueness and outlier check.

    Each layer is aggregated to value counts for the checked columns, so a rule runs once per distinct value.
    """
    value = F.col("value")
    is_out_of_range = is_integer_string(F.trim(value)) & ~value.try_cast(
        "double"
    ).between(*VALID_AGE_RANGE)
    raw_counts = profiling.value_counts(bronze, ["age", *RAW_CATEGORIES])
    raw_checks = [
        *[
            (
                "completeness",
                "sentinels",
                col,
                _count_rows_where(col, is_sentinel("value")),
            )
            for col in SENTINEL_COLUMNS
        ],
        *[
            ("consistency", "quoted", col, _count_rows_where(col, is_quoted("value")))
            for col in RAW_CATEGORIES
        ],
        *[
            ("consistency", "distinct_before", col, _count_distinct_values(col))
            for col in RAW_CATEGORIES
        ],
        ("accuracy", "out_of_range", "age", _count_rows_where("age", is_out_of_range)),
    ]
    clean_counts = profiling.value_counts(
        silver, ["score_mismatch", *(CLEAN_NAMES[col] for col in RAW_CATEGORIES)]
    )
    clean_checks = [
        *[
            (
                "consistency",
                "distinct_after",
                col,
                _count_distinct_values(CLEAN_NAMES[col]),
            )
            for col in RAW_CATEGORIES
        ],
        (
            "accuracy",
            "score_mismatches",
            "result",
            _count_rows_where("score_mismatch", value == "true"),
        ),
    ]
    layer_counts = profiling.row_counts({"bronze": bronze, "silver": silver})
    duplicates_removed = F.expr("sum(if(table_name = 'bronze', n_rows, -n_rows))")
    return union_all(
        [
            _run_checks(raw_counts, raw_checks),
            _run_checks(clean_counts, clean_checks),
            _run_checks(
                layer_counts,
                [("uniqueness", "duplicates_removed", "*", duplicates_removed)],
            ),
            _run_checks(
                box_stats(silver, "age"),
                [("outliers", "box_outliers", "age", F.sum("n_outliers"))],
            ),
        ]
    )


def dedup_audit(bronze: DataFrame) -> DataFrame:
    """Count duplicates two ways: identical cleaned rows within a load, and identical raw rows across all loads."""
    clean_audit = profiling.dedup_audit(clean_values(bronze, CLEANING))
    raw_audit = profiling.duplicate_group_count(bronze, exclude=LOAD_COLUMNS).toDF(
        "raw_duplicate_groups"
    )
    combined_df = clean_audit.unionByName(raw_audit, allowMissingColumns=True)
    return combined_df.agg(*[F.max(name).alias(name) for name in combined_df.columns])


def category_values(bronze: DataFrame, silver: DataFrame, col: str) -> DataFrame:
    """Return a categorical column's sorted distinct values before and after cleaning. ``col`` is its Silver name."""
    return profiling.distinct_values(
        {"bronze": rename_columns(bronze, CLEANING.renames), "silver": silver}, col
    )


def age_profile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the count, min, max and mean of age before and after cleaning."""
    profiles = {
        "bronze": profiling.raw_numeric_profile(bronze, "age"),
        "silver": profiling.numeric_profile(silver, "age"),
    }
    return union_all(
        [
            profile.select(F.lit(layer).alias("layer"), "*")
            for layer, profile in profiles.items()
        ]
    )


def score_mismatches(silver: DataFrame) -> DataFrame:
    """Return the answer sum and reported score for rows where they differ. Neither is corrected."""
    return select_flagged_rows(silver, "score_mismatch", ["item_sum", "score"])


def missing_patterns(silver: DataFrame) -> DataFrame:
    """Return the count, mean score and positive rate for each combination of missing profile fields."""
    pattern = concat_matching_names({name: F.isnull(name) for name in OPTIONAL_COLUMNS})
    pattern_stats = scores_and_rates(
        silver.withColumn("missing_columns", pattern), ["missing_columns"]
    )
    return pattern_stats.select("missing_columns", "total", "avg_score", "pct_positive")


def form_breakoff(silver: DataFrame) -> DataFrame:
    """Summarize screenings by the last question answered (0 if none) and the number skipped before it."""
    answered_flags = [F.isnotnull(answer).cast("int") for answer in ANSWERS]
    last_answered = F.greatest(
        *[number * flag for number, flag in zip(ITEM_NUMBERS, answered_flags)]
    )
    progress_df = silver.withColumns(
        {"last_answered": last_answered, "skipped": last_answered - sum(answered_flags)}
    )
    return scores_and_rates(progress_df, ["last_answered", "skipped"])


def cleaning_change_audit(bronze: DataFrame) -> DataFrame:
    """Count the values in each raw text column that cleaning keeps, rewrites or sets to null, by reason."""
    clean_df = clean_values(
        bronze.selectExpr("*", *[f"{name} AS raw_{name}" for name in RAW_TEXT]),
        CLEANING,
    )

    def classify_outcome(name: str) -> Column:
        raw_col = f"raw_{name}"
        clean_col = CLEAN_NAMES[name]
        is_rewritten = (
            F.col(clean_col) != F.col(raw_col)
            if name in RAW_CATEGORIES
            else F.lit(False)
        )
        conditions = (
            F.isnull(raw_col),
            is_sentinel(raw_col),
            F.isnull(clean_col),
            is_rewritten,
            F.lit(True),
        )
        return F.coalesce(
            *[F.when(condition, code) for code, condition in enumerate(conditions)]
        ).alias(name)

    combination_counts = with_zero_count_row(
        clean_df.groupBy(*map(classify_outcome, RAW_TEXT)).agg(
            F.count("*").alias("total")
        )
    )
    unpivoted_df = combination_counts.unpivot(
        "total", list(RAW_TEXT), "column_name", "fate"
    )
    count_exprs = [
        sum_or_zero(F.when(F.col("fate") == code, F.col("total"))).alias(name)
        for code, name in enumerate(CLEANING_OUTCOME_COLUMNS)
    ]
    return unpivoted_df.groupBy("column_name").agg(*count_exprs)
