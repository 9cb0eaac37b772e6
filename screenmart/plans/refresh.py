"""Full refresh: load CSV exports through Bronze, Silver and Gold, then build the quality and analysis reports.

Each stage records its input versions. Rerunning with the same files and timestamp skips stages that are
up to date, so an interrupted refresh resumes where it stopped.
"""

import logging
from collections.abc import Callable, Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from screenmart.execution import map_concurrently
from screenmart.functions.dates import to_utc
from screenmart.operators.profiling import row_counts
from screenmart.plans.bronze import BRONZE, ingest_exports
from screenmart.plans.gold import (
    GOLD,
    STAGED_DIMENSIONS,
    publish_fact,
    read_star,
    stage_dimensions,
)
from screenmart.plans.quality import quality_report
from screenmart.plans.questions import analysis_report
from screenmart.plans.silver import SILVER, build_silver
from screenmart.sources.csv_files import folder_signature
from screenmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORTS = "reports.refresh"
STAGES = ("bronze", "silver", "dimensions", "fact", "reports")


def publish_reports(warehouse: Warehouse) -> None:
    """Build and publish the quality and analysis reports from the current layers."""
    bronze, silver, gold, release = (
        warehouse.open(name) for name in (BRONZE, SILVER, GOLD, REPORTS)
    )
    report_builders = {
        "quality_report": lambda: quality_report(bronze.read(), silver.read()),
        "analysis_report": lambda: analysis_report(read_star(gold)),
    }
    map_concurrently(
        warehouse.spark,
        lambda name: release.replace(name, report_builders[name]()),
        report_builders,
    )
    release.publish(built_from=[bronze.version, silver.version, gold.version])


def _resolve_run_time(warehouse: Warehouse, signature: str | None) -> datetime:
    """Return the stored Bronze load's timestamp if ``signature`` matches it or is None, otherwise the current time."""
    last_load = warehouse.open(BRONZE).notes.get("built_from")
    if last_load and signature in (None, last_load[0]):
        return datetime.fromisoformat(last_load[1])
    return datetime.now(timezone.utc)


def refresh(
    warehouse: Warehouse,
    landing_path: str,
    run_time: datetime | None = None,
    stages: Collection[str] = STAGES,
    reproducible: bool = False,
) -> list[str]:
    """Run the selected stages in layer order, and return the names of those that were rebuilt.

    Each stage reads its stored upstream layer, so it can run independently. A failure stops all later stages.
    Without ``run_time``, a refresh of unchanged files resumes the previous run.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
    executed_stages = []

    def run_stage(
        stage: str, target: str, input_versions: list[str], build: Callable[[], object]
    ) -> None:
        if stage not in stages:
            return
        release = warehouse.open(target)
        if release.notes.get("built_from") != input_versions:
            build()
            executed_stages.append(stage)
            return
        log.info("%s is up to date", target)
        if target != STAGED_DIMENSIONS:
            release.register()

    def get_versions(*names: str) -> list[str]:
        return [warehouse.open(name).version for name in names]

    signature = (
        folder_signature(warehouse.spark, landing_path) if "bronze" in stages else None
    )
    run_time = run_time or _resolve_run_time(warehouse, signature)
    landing_version = [signature, to_utc(run_time).isoformat()]
    run_stage(
        "bronze",
        BRONZE,
        landing_version,
        lambda: ingest_exports(
            warehouse, landing_path, run_time, built_from=landing_version
        ),
    )
    run_stage(
        "silver",
        SILVER,
        get_versions(BRONZE),
        lambda: build_silver(warehouse, run_time),
    )
    run_stage(
        "dimensions",
        STAGED_DIMENSIONS,
        get_versions(SILVER),
        lambda: stage_dimensions(warehouse),
    )
    run_stage(
        "fact",
        GOLD,
        get_versions(SILVER, STAGED_DIMENSIONS),
        lambda: publish_fact(warehouse, reproducible),
    )
    run_stage(
        "reports",
        REPORTS,
        get_versions(BRONZE, SILVER, GOLD),
        lambda: publish_reports(warehouse),
    )
    return executed_stages


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every Bronze, Silver and Gold table."""
    releases = [warehouse.open(name) for name in (BRONZE, SILVER, GOLD)]
    return row_counts(
        {
            f"{release.layer}.{table}": release.read(table)
            for release in releases
            for table in sorted(release.tables)
        }
    )
