"""Individual pipeline steps exposed as queries, for inspecting their output before changing a rule."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from screenmart.operators import cleaning, profiling, rates, star
from screenmart.plans.bronze import BRONZE
from screenmart.plans.questions import outcome_rates
from screenmart.plans.silver import SILVER
from screenmart.queries.base import clean_screenings, raw_screenings, silver_warehouse
from screenmart.screening import (
    CLEANING,
    LOAD_COLUMNS,
    LOCATION,
    VALID_AGE_RANGE,
    RAW_COLUMNS,
    STAR,
    with_age_band,
)
from screenmart.sources.catalog import read_table
from screenmart.sources.inputs import read_input

# Use a fixed timestamp for metadata columns so each step's output is deterministic.
STAMP_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def add_ingest_metadata(
    spark: SparkSession, data_dir: str, ingested_at: datetime = STAMP_TIME
) -> DataFrame:
    """Convert the forms in the app messages to a single Bronze load with ingestion metadata."""
    forms_df = cleaning.project(
        read_input(spark, data_dir, "submissions"), keep=RAW_COLUMNS
    )
    return cleaning.add_ingest_metadata(forms_df, "submissions", ingested_at)


def nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels in the raw forms with null."""
    return cleaning.nullify_sentinels(
        cleaning.project(raw_screenings(spark, data_dir), exclude=LOAD_COLUMNS)
    )


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes and surrounding whitespace from the raw categorical columns."""
    return cleaning.strip_quotes(raw_screenings(spark, data_dir), CLEANING.quoted)


def canonicalize_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize spelling variants of the ethnicity "Others" in the raw rows."""
    return cleaning.canonicalize(
        raw_screenings(spark, data_dir), "ethnicity", CLEANING.spellings["ethnicity"]
    )


def lowercase_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the gender column in the raw rows."""
    return cleaning.lowercase(raw_screenings(spark, data_dir), CLEANING.lowercased)


def cast_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ages to integers after replacing sentinels with null. Fails on a malformed age."""
    return cleaning.cast_columns(nullify_sentinels(spark, data_dir), CLEANING.types)


def try_cast_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ages in the app messages to double. Non-numeric values become null."""
    return cleaning.try_cast_columns(
        read_input(spark, data_dir, "submissions"), {"age": "double"}
    )


def null_implausible_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace out-of-range ages in the output of ``try_cast_ages`` with null."""
    return cleaning.null_outside_range(
        try_cast_ages(spark, data_dir), "age", *VALID_AGE_RANGE
    )


def parse_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw yes/no columns to booleans."""
    return cleaning.to_boolean(raw_screenings(spark, data_dir), CLEANING.booleans)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to their Silver names."""
    return cleaning.rename_columns(raw_screenings(spark, data_dir), CLEANING.renames)


def check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sum of the answers to the renamed rows and flag mismatches with the reported score."""
    return cleaning.apply_sum_check(rename_columns(spark, data_dir), CLEANING)


def deduplicate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw rows before any cleaning."""
    return cleaning.deduplicate(raw_screenings(spark, data_dir))


def add_processed_at(
    spark: SparkSession, data_dir: str, processed_at: datetime = STAMP_TIME
) -> DataFrame:
    """Add a processing timestamp to the cleaned rows."""
    return cleaning.add_processed_at(clean_screenings(spark, data_dir), processed_at)


def band_known_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cleaned rows with a missing age and add the age band."""
    return with_age_band(
        cleaning.drop_missing(clean_screenings(spark, data_dir), ["age"])
    )


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct members of the location dimension before surrogate keys are assigned."""
    return star.distinct_tuples(clean_screenings(spark, data_dir), LOCATION.attributes)


def lookup_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the location dimension's surrogate key to the cleaned rows."""
    cleaned_df = clean_screenings(spark, data_dir)
    return star.lookup_keys(
        cleaned_df,
        [LOCATION],
        {LOCATION.name: star.build_dimension(cleaned_df, LOCATION)},
    )


def rate_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate by ethnicity from a star schema that is built and joined without being persisted."""
    return outcome_rates(
        star.to_star(clean_screenings(spark, data_dir), STAR), ["ethnicity"]
    )


def mean_score_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reported score by ethnicity."""
    return rates.avg_by_group(clean_screenings(spark, data_dir), ["ethnicity"], "score")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the Bronze and Silver tables, read through the catalog."""
    prefix = silver_warehouse(spark, data_dir).prefix
    return profiling.row_counts(
        {name: read_table(spark, prefix + name) for name in (BRONZE, SILVER)}
    )
