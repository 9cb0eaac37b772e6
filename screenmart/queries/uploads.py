"""Queries on CSV files uploaded by clinics."""

from pyspark.sql import DataFrame, SparkSession

from screenmart.execution import spread
from screenmart.plans import uploads
from screenmart.screening import LOAD_COLUMNS
from screenmart.sources.inputs import read_input
from screenmart.sources.warehouse import Warehouse


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, "clinic_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's columns with their sanitized names, name collisions and inferred types."""
    return uploads.infer_schemas(_lines(spark, data_dir))


def clinic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that would fail a strict load, each with its rejection reason."""
    return uploads.rejected_lines(uploads.validate_lines(_lines(spark, data_dir)))


def clinic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid lines from all files into a common Bronze schema and return them. Invalid lines are quarantined."""
    warehouse = Warehouse.scratch(spark)
    uploads.ingest_uploads(warehouse, _lines(spark, data_dir))
    return warehouse.open(uploads.UPLOADS).read(uploads.ACCEPTED).drop(*LOAD_COLUMNS)
