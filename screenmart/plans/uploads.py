"""Ingestion of clinic CSV uploads whose headers vary between files.

The input has one row per line: ``file_name``, ``line_no`` and ``line_text``. Headers are extracted by aggregation
and joined back to the lines, so no file has to fit in a single task and one job can process any number of files.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import map_concurrently, checkpoint_df
from screenmart.functions.names import as_safe_name
from screenmart.functions.text import SENTINELS, split_csv_line, try_parse
from screenmart.operators.cleaning import add_ingest_metadata, try_cast_columns
from screenmart.operators.joins import lookup
from screenmart.screening import RAW_ANSWERS, RAW_COLUMNS, RAW_INTEGERS
from screenmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPLOADS = "bronze.clinic_uploads"
ACCEPTED = "clinic_raw"
QUARANTINE = "clinic_quarantine"

NUMERIC_COLUMNS = (*RAW_ANSWERS, "age", "result")


class UploadCounts(NamedTuple):
    """Counts of accepted and quarantined lines."""

    accepted: int
    rejected: int


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.trim("line_text") != "")


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    header_aggs = F.min("line_no").alias("header_no"), F.min_by(
        "line_text", "line_no"
    ).alias("header")
    headers_df = (
        _drop_blank_lines(lines_df)
        .groupBy("file_name")
        .agg(*header_aggs)
        .withColumn("raw_names", split_csv_line(F.col("header")))
    )
    return checkpoint_df(
        headers_df.withColumn("safe_names", F.transform("raw_names", as_safe_name))
    )


def _parse_data_lines(
    lines_df: DataFrame, headers_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Split the lines after each header into ``fields`` and record any structural error in ``flaw``."""
    layouts_df = headers_df.select(
        "file_name",
        "header_no",
        "header",
        F.size("raw_names").alias("width"),
        *extra_cols,
    )
    data_lines_df = lookup(
        _drop_blank_lines(lines_df), layouts_df, ["file_name"]
    ).filter("line_no > header_no")
    # Wrap the split in a generator so Spark evaluates it once instead of inlining it into each downstream filter.
    parsed_df = data_lines_df.withColumn(
        "fields", F.explode(F.array(split_csv_line(F.col("line_text"))))
    )
    quote_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    structural_error = (
        F.when(F.col("line_text") == F.col("header"), "repeated_header")
        .when(quote_count % 2 == 1, "open_quote")
        .when(F.size("fields") != F.col("width"), "field_count")
    )
    return parsed_df.withColumn("flaw", structural_error)


def _infer_common_type(value: Column) -> Column:
    """Return an aggregate that infers the narrowest common type by ANDing each value's bitmask of compatible types."""
    type_bits = {"int": 0b0001, "bigint": 0b0010, "double": 0b0100, "boolean": 0b1000}
    type_mask = (
        F.when(try_parse(value, "int").isNotNull(), 0b0111)
        .when(try_parse(value, "bigint").isNotNull(), 0b0110)
        .when(try_parse(value, "double").isNotNull(), 0b0100)
        .when(F.lower(value).isin("true", "false"), 0b1000)
        .otherwise(0)
    )
    return F.coalesce(
        *[
            F.when(F.bit_and(type_mask).bitwiseAND(bit) > 0, name)
            for name, bit in type_bits.items()
        ]
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer each file's schema: sanitized column names, name collisions and the narrowest type for each column."""
    headers_df = _parse_headers(lines_df)
    valid_df = _parse_data_lines(lines_df, headers_df).filter("flaw IS NULL")
    values_df = valid_df.select(
        "file_name", F.posexplode("fields").alias("index", "value")
    ).filter("value != ''")
    types_df = values_df.groupBy("file_name", "index").agg(
        _infer_common_type(F.col("value")).alias("inferred_type")
    )

    fields_df = headers_df.select(
        "*", F.posexplode("safe_names").alias("index", "safe_name")
    )
    return fields_df.join(types_df, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        F.get("raw_names", "index").alias("raw_name"),
        "safe_name",
        (
            F.size(F.filter("safe_names", lambda name: name == F.col("safe_name"))) > 1
        ).alias("clashes"),
        F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
    )


def _header_positions(names: Sequence[str]) -> Column:
    """Return the zero-based index of each name in a file's header, or -1 if it is missing."""
    return F.transform(
        F.lit(list(names)),
        lambda name: F.array_position("safe_names", name).cast("int") - 1,
    )


def _is_malformed(text: Column) -> Column:
    """Check for a malformed integer. Most fields are 0 or 1, so those values short-circuit parsing."""
    return ~text.isin("0", "1", "", *SENTINELS) & F.isnull(try_parse(text, "int"))


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into string form columns, matched by name, with the first rejection ``reason`` if any."""
    parsed_df = _parse_data_lines(
        lines_df,
        _parse_headers(lines_df),
        (F.size(F.array_distinct("safe_names")) < F.size("safe_names")).alias("clash"),
        _header_positions(RAW_COLUMNS).alias("places"),
        _header_positions(NUMERIC_COLUMNS).alias("number_places"),
    )
    numeric_fields = F.transform(
        "number_places", lambda pos: F.trim(F.get("fields", pos))
    )
    first_malformed_index = (
        F.array_position(F.transform(numeric_fields, _is_malformed), True).cast("int")
        - 1
    )
    malformed_column = F.get(F.lit(list(NUMERIC_COLUMNS)), first_malformed_index)
    structural_error = F.when(F.col("clash"), "header_clash").otherwise(F.col("flaw"))
    values = F.transform(
        "places", lambda pos: F.when(F.get("fields", pos) != "", F.get("fields", pos))
    )
    return parsed_df.withColumn("values", values).select(
        "file_name",
        "line_no",
        F.coalesce(
            structural_error, F.when(malformed_column.isNotNull(), "bad_number")
        ).alias("reason"),
        F.when(structural_error.isNull(), malformed_column).alias("bad_column"),
        "line_text",
        *[F.get("values", index).alias(name) for index, name in enumerate(RAW_COLUMNS)],
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines from ``validate_lines`` that would fail a strict load, with their original text and reason."""
    return validated_df.filter("reason IS NOT NULL").drop(*RAW_COLUMNS)


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed ``validate_lines``, cast to the Bronze schema."""
    accepted_df = validated_df.filter("reason IS NULL").select(
        "file_name", "line_no", *RAW_COLUMNS
    )
    return try_cast_columns(accepted_df, dict.fromkeys(RAW_INTEGERS, "int"))


def ingest_uploads(
    warehouse: Warehouse, lines_df: DataFrame, ingested_at: datetime | None = None
) -> UploadCounts:
    """Overwrite the accepted and quarantine tables in a single release. Each data line goes to exactly one table."""
    validated_df = validate_lines(lines_df)
    tables = {
        ACCEPTED: add_ingest_metadata(
            accepted_rows(validated_df), F.col("file_name"), ingested_at
        ),
        QUARANTINE: rejected_lines(validated_df),
    }
    release = warehouse.open(UPLOADS)
    counts = map_concurrently(
        warehouse.spark,
        lambda name: release.replace(name, tables[name]).count(),
        tables,
    )
    release.publish()
    log.info("%s: %d lines accepted, %d quarantined", UPLOADS, *counts)
    return UploadCounts(*counts)
