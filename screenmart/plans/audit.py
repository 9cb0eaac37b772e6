"""Detailed data quality checks on an existing warehouse. Full findings are stored for review."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import map_concurrently
from screenmart.functions.names import column
from screenmart.functions.reshape import explode_records
from screenmart.operators import profiling
from screenmart.operators.joins import union_all
from screenmart.operators.outliers import box_stats
from screenmart.plans import quality
from screenmart.plans.bronze import BRONZE
from screenmart.plans.silver import SILVER
from screenmart.screening import LOAD_COLUMNS
from screenmart.sources.warehouse import Warehouse

FINDINGS = "audit.findings"

_IN_BRONZE, _IN_SILVER = "'bronze'", "'silver'"


class AuditCheck(NamedTuple):
    """A quality check: ``find`` computes findings from Bronze and Silver, and ``sum_up`` summarizes the stored rows."""

    find: Callable[[DataFrame, DataFrame], DataFrame]
    sum_up: Callable[[DataFrame], DataFrame]


def _to_findings(
    df: DataFrame, layer: str, item: str, n: str, measure: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        f"{layer} AS layer",
        f"string({item}) AS item",
        f"{n} AS n",
        f"double({measure}) AS measure",
    )


def _count_findings(df: DataFrame, layer: str, item: str) -> DataFrame:
    return _to_findings(df.groupBy(item).count(), layer, item, "count")


def _metric_findings(df: DataFrame, layer: str) -> DataFrame:
    def build_metric_record(name: str) -> dict[str, str | Column]:
        return {"figure": name, "value": column(name).cast("double")}

    metrics = explode_records(
        build_metric_record(name) for name in df.columns if name not in ("layer", "n")
    )
    return _to_findings(df.select("*", metrics), layer, "figure", "n", "value")


CHECKS = {
    "raw_completeness": AuditCheck(
        lambda bronze_df, _: profiling.raw_completeness(
            bronze_df, exclude=LOAD_COLUMNS
        ),
        lambda df: _to_findings(
            df, _IN_BRONZE, "column_name", "n_missing", "pct_missing"
        ),
    ),
    "clean_completeness": AuditCheck(
        lambda _, silver_df: profiling.completeness(
            silver_df, quality.MONITORED_COLUMNS
        ),
        lambda df: _to_findings(
            df, _IN_SILVER, "column_name", "n_missing", "pct_missing"
        ),
    ),
    "ethnicity_values": AuditCheck(
        lambda bronze_df, silver_df: quality.category_values(
            bronze_df, silver_df, "ethnicity"
        ),
        lambda df: _to_findings(df, "layer", "ethnicity", "n_rows"),
    ),
    "duplicate_groups": AuditCheck(
        lambda bronze_df, _: profiling.duplicate_groups(
            bronze_df, exclude=LOAD_COLUMNS
        ),
        lambda df: _count_findings(df, _IN_BRONZE, "n_copies"),
    ),
    "score_mismatches": AuditCheck(
        lambda _, silver_df: quality.score_mismatches(silver_df),
        lambda df: _count_findings(df, _IN_SILVER, "score"),
    ),
    "age_profile": AuditCheck(
        quality.age_profile, lambda df: _metric_findings(df, "layer")
    ),
    "age_box_stats": AuditCheck(
        lambda _, silver_df: box_stats(silver_df, "age"),
        lambda df: _metric_findings(df, _IN_SILVER),
    ),
}


def audit(warehouse: Warehouse, checks: Collection[str] = tuple(CHECKS)) -> DataFrame:
    """Run checks on the stored Bronze and Silver tables and return a few summary rows per check.

    Each check overwrites its ``audit.<check>`` table. Findings of checks that are not run are preserved.
    """
    if unknown := set(checks) - set(CHECKS):
        raise ValueError(
            f"Unknown checks {sorted(unknown)}; choose from {list(CHECKS)}"
        )
    bronze, silver, findings = (
        warehouse.open(name) for name in (BRONZE, SILVER, FINDINGS)
    )
    bronze_df = bronze.read()
    silver_df = silver.read()

    def run_check(name: str) -> DataFrame:
        findings_df = findings.replace(name, CHECKS[name].find(bronze_df, silver_df))
        return (
            CHECKS[name]
            .sum_up(findings_df)
            .select(F.lit(name).alias("check_name"), "*")
        )

    summary_dfs = map_concurrently(warehouse.spark, run_check, dict.fromkeys(checks))
    findings.publish(
        **findings.notes | dict.fromkeys(checks, [bronze.version, silver.version])
    )
    return union_all(summary_dfs)
