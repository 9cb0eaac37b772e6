"""Jobs that build and maintain the Silver and Gold tables. Jobs that write data return the persisted rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from screenmart.execution import small_tasks
from screenmart.operators.ordering import add_row_id
from screenmart.operators.star import Dimension, build_dimension, key_faults
from screenmart.plans.data_catalog import data_catalog
from screenmart.plans.gold import (
    GOLD,
    KEY_ORDER,
    WIDE_EXPORT,
    build_gold,
    export_wide,
    read_star,
)
from screenmart.plans.incremental import (
    LATEST_FILES,
    PROFILE_KEYS,
    extend_key_map,
    replace_files,
    update_from_files,
)
from screenmart.plans.research import export_anonymous
from screenmart.plans.silver import read_silver
from screenmart.queries.base import (
    BACKFILL_END,
    clean_screenings,
    gold_warehouse,
    raw_screenings,
    silver_warehouse,
    split_at,
)
from screenmart.screening import (
    DEMOGRAPHICS,
    FAMILY_HEALTH,
    LOCATION,
    TEST_CONTEXT,
    clean_forms,
)
from screenmart.sources.inputs import read_input
from screenmart.sources.warehouse import Warehouse


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver table: clean sentinels, quotes and spellings, cast, validate ages and scores, deduplicate."""
    return read_silver(silver_warehouse(spark, data_dir, strict=True))


def silver_replace_files(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_END
) -> DataFrame:
    """Return the cleaned rows from each file's latest load after a backfill and an incremental update."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in split_at(raw_screenings(spark, data_dir), "ingested_at", cutoff):
        replace_files(warehouse, batch_df)
    return warehouse.read_table(LATEST_FILES)


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the persisted Silver table and return the fact table."""
    warehouse = silver_warehouse(spark, data_dir)
    build_gold(warehouse)
    return read_star(warehouse.open(GOLD)).fact


def gold_replace_files(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_END
) -> DataFrame:
    """Return the fact table reflecting each file's latest load after a backfill and an incremental update."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in split_at(raw_screenings(spark, data_dir), "ingested_at", cutoff):
        update_from_files(warehouse, batch_df)
    return read_star(warehouse.open(GOLD)).fact.drop("ingested_at")


def _write_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    dimension_df = build_dimension(clean_screenings(spark, data_dir), dimension)
    return Warehouse.scratch(spark).write_table(f"gold.{dimension.name}", dimension_df)


def dim_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demographics dimension: age, age band and gender."""
    return _write_dimension(spark, data_dir, DEMOGRAPHICS)


def dim_family_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the family health dimension: jaundice at birth and family history."""
    return _write_dimension(spark, data_dir, FAMILY_HEALTH)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: ethnicity and country, with surrogate keys ordered by country first."""
    return _write_dimension(spark, data_dir, LOCATION)


def dim_test_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test context dimension: respondent, prior app use and the form's age group."""
    return _write_dimension(spark, data_dir, TEST_CONTEXT)


def dim_stable_keys(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_END
) -> DataFrame:
    """Return the profile key map after a backfill and an incremental update. Existing keys never change."""
    warehouse = Warehouse.scratch(spark)
    cleaned_df = clean_forms(raw_screenings(spark, data_dir))
    for run_number, batch_df in enumerate(
        split_at(cleaned_df, "ingested_at", cutoff), start=1
    ):
        extend_key_map(warehouse, batch_df, run_number)
    return warehouse.read_table(PROFILE_KEYS)


def fact_ordered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the cleaned rows a sequential ``screening_id`` that is deterministic across rebuilds."""
    # Ordered keys are materialized eagerly, so deduplication and sorting both run inside this block.
    with small_tasks(spark, raw_screenings(spark, data_dir).count()):
        return add_row_id(
            clean_screenings(spark, data_dir), "screening_id", order_by=KEY_ORDER
        )


def star_key_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, invalid keys and orphaned fact rows for each dimension of the persisted star schema."""
    return key_faults(read_star(gold_warehouse(spark, data_dir).open(GOLD)))


def gold_data_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of the persisted star schema with its description, lineage and profile."""
    return data_catalog(read_star(gold_warehouse(spark, data_dir).open(GOLD)))


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the persisted star schema and export it as a single denormalized table."""
    warehouse = gold_warehouse(spark, data_dir)
    export_wide(warehouse)
    return warehouse.read_table(WIDE_EXPORT)


def k_anonymous_export(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Export a k-anonymous dataset for external research, with at least ``k`` rows per demographic profile."""
    warehouse = silver_warehouse(spark, data_dir)
    export = export_anonymous(
        warehouse, read_silver(warehouse), read_input(spark, data_dir, "countries"), k
    )
    return spark.read.parquet(export.folder)
