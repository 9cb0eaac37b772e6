"""Silver layer: one cleaned, typed row per screening."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from screenmart.operators.cleaning import (
    CleaningSpec,
    add_processed_at,
    apply_sum_check,
    clean_values,
    deduplicate,
)
from screenmart.plans.bronze import BRONZE
from screenmart.screening import CLEANING
from screenmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SILVER = "silver.screening_clean"


class SilverCounts(NamedTuple):
    """Row counts before and after deduplication."""

    rows_before: int
    rows_after: int


def to_silver(
    bronze: DataFrame,
    spec: CleaningSpec = CLEANING,
    strict: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Clean the values, then deduplicate the resulting rows.

    The deduplication key includes the audit columns, so duplicates across loads are kept. The score check is derived
    from the values, so it is added afterwards to keep it out of the shuffle. ``packed`` is passed to ``deduplicate``.
    """
    return apply_sum_check(
        deduplicate(clean_values(bronze, spec, strict), packed), spec
    )


def build_silver(
    warehouse: Warehouse, processed_at: datetime | None = None, strict: bool = True
) -> SilverCounts:
    """Rebuild the Silver table from Bronze. If ``strict``, a malformed age fails the job without changing the table."""
    bronze = warehouse.open(BRONZE)
    raw_df = bronze.read()
    clean_df = add_processed_at(
        to_silver(raw_df, strict=strict, packed=True), processed_at
    )
    written_df = warehouse.write_table(SILVER, clean_df, built_from=[bronze.version])
    counts = SilverCounts(raw_df.count(), written_df.count())
    log.info("%s: %d rows before and %d after removing duplicates", SILVER, *counts)
    return counts


def read_silver(warehouse: Warehouse) -> DataFrame:
    """Read the Silver table without its ``processed_at`` column."""
    return warehouse.read_table(SILVER).drop("processed_at")
