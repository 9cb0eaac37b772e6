"""Shared input loaders and warehouse setup for queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.functions.dates import timestamp_or_now
from screenmart.plans import submissions
from screenmart.plans.bronze import attach_bronze
from screenmart.plans.gold import publish_star
from screenmart.plans.silver import build_silver, to_silver
from screenmart.sources.inputs import input_path, read_input
from screenmart.sources.warehouse import Warehouse

# Default cutoff for incremental jobs: earlier rows are the backfill and the rest are the incremental update.
BACKFILL_END = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Default train/test cutoff: models are trained on earlier rows and evaluated on the rest.
TRAINING_END = datetime(2025, 7, 1, tzinfo=timezone.utc)
# Default end of the observation period for waiting times.
OBSERVATION_END = datetime(2026, 1, 1, tzinfo=timezone.utc)


def raw_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze screening rows."""
    return read_input(spark, data_dir, "screening_raw")


def clean_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned screenings without persisting them. Malformed ages become null."""
    return to_silver(raw_screenings(spark, data_dir))


def current_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current app submissions without persisting them."""
    return submissions.current_submissions(read_input(spark, data_dir, "submissions"))


def silver_warehouse(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> Warehouse:
    """Create a scratch warehouse with the Bronze and Silver tables. Malformed ages fail only if ``strict`` is set."""
    warehouse = Warehouse.scratch(spark)
    attach_bronze(warehouse, input_path(data_dir, "screening_raw"))
    build_silver(warehouse, strict=strict)
    return warehouse


def gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a star schema built from the cleaned screenings."""
    warehouse = Warehouse.scratch(spark)
    publish_star(warehouse, clean_screenings(spark, data_dir))
    return warehouse


def split_at(
    df: DataFrame, timestamp_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into rows before ``cutoff`` and rows at or after it."""
    is_before_cutoff = F.col(timestamp_col) < timestamp_or_now(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
