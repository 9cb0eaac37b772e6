"""Input table schemas and readers. Each table is a file or folder named ``<table>.parquet`` in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenmart.screening import RAW_TYPES
from screenmart.sources.folders import FILE_STREAM_OPTIONS

_FORM_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RAW_TYPES.items())
_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "screening_raw": f"{_FORM_SCHEMA}, ingested_at timestamp, source_file string",
    "export_lines": _LINES_SCHEMA,
    "clinic_lines": _LINES_SCHEMA,
    "submissions": (
        "message_id bigint, submission_id bigint, revision int, withdrawn boolean, person_id bigint, "
        f"taken_at timestamp, received_at timestamp, {_FORM_SCHEMA}"
    ),
    "assessments": "assessment_id bigint, person_id bigint, assessed_at timestamp, diagnosis string",
    "countries": "country string, region_name string, adults bigint",
    "census_margins": "factor string, category string, adults bigint",
    "category_aliases": "field_name string, spelling string, canonical string",
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def input_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table])


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared."""
    return spark.read.load(
        input_path(data_dir, table), format="parquet", schema=SCHEMAS.get(table)
    )


def stream_input(
    spark: SparkSession, folder: str, table: str, **options: object
) -> DataFrame:
    """Stream Parquet files from a folder using the table's schema. ``options`` are passed to Spark's file source."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**FILE_STREAM_OPTIONS | options)
        .parquet(folder)
    )
