"""Data quality queries for the full screening dataset, individual loads and category spellings."""

from pyspark.sql import DataFrame, SparkSession

from screenmart.operators import outliers, profiling
from screenmart.plans import loads, quality, spellings
from screenmart.plans.bronze import BRONZE
from screenmart.plans.silver import read_silver
from screenmart.queries.base import clean_screenings, raw_screenings, silver_warehouse
from screenmart.screening import DOMAINS, LOAD_COLUMNS
from screenmart.sources.inputs import read_input
from screenmart.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary counts for the persisted Bronze and Silver tables."""
    warehouse = silver_warehouse(spark, data_dir)
    return quality.quality_report(warehouse.read_table(BRONZE), read_silver(warehouse))


def raw_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and missing-value sentinels for each raw column."""
    return profiling.raw_completeness(
        raw_screenings(spark, data_dir), exclude=LOAD_COLUMNS
    )


def clean_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in age, gender, ethnicity and respondent after cleaning."""
    return profiling.completeness(
        clean_screenings(spark, data_dir), quality.MONITORED_COLUMNS
    )


def ethnicity_values(
    spark: SparkSession, data_dir: str, col: str = "ethnicity"
) -> DataFrame:
    """List the sorted values of a categorical column before and after cleaning."""
    return quality.category_values(
        raw_screenings(spark, data_dir), clean_screenings(spark, data_dir), col
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw rows within and across loads."""
    return profiling.duplicate_groups(
        raw_screenings(spark, data_dir), exclude=LOAD_COLUMNS
    )


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after deduplication, and the number of raw duplicate groups."""
    return quality.dedup_audit(raw_screenings(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for each raw column and for whole rows."""
    return profiling.approx_distinct_profile(
        raw_screenings(spark, data_dir).drop(*LOAD_COLUMNS)
    )


def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age range and mean before and after cleaning."""
    return quality.age_profile(
        raw_screenings(spark, data_dir), clean_screenings(spark, data_dir)
    )


def age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the cleaned ages."""
    return outliers.box_stats(clean_screenings(spark, data_dir), "age")


def age_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned rows whose age is outside the box plot fences."""
    return outliers.box_outliers(clean_screenings(spark, data_dir), "age")


def score_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find screenings whose answers do not sum to the reported score."""
    return quality.score_mismatches(clean_screenings(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned values outside their documented domains."""
    return profiling.domain_violations(clean_screenings(spark, data_dir), DOMAINS)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize combinations of missing fields and the screening scores for each."""
    return quality.missing_patterns(clean_screenings(spark, data_dir))


def form_breakoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize form breakoff points and the screening scores for each."""
    return quality.form_breakoff(clean_screenings(spark, data_dir))


def cleaning_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how cleaning changes the values of each string column."""
    return quality.cleaning_change_audit(raw_screenings(spark, data_dir))


def load_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing values and score mismatches for each load."""
    return loads.load_scorecard(raw_screenings(spark, data_dir))


def load_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load's score drift relative to all previous loads."""
    return loads.load_score_drift(clean_screenings(spark, data_dir))


def resent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were loaded more than once, regardless of file name."""
    return loads.find_duplicate_loads(raw_screenings(spark, data_dir))


def load_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load's overlap with previous loads and identify the main source of that overlap."""
    return loads.load_overlap(read_silver(silver_warehouse(spark, data_dir)))


def canonicalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rows with canonical spellings and return the mapping of original to canonical values."""
    aliases_df = read_input(spark, data_dir, "category_aliases")
    return spellings.publish_standardized(
        Warehouse.scratch(spark), clean_screenings(spark, data_dir), aliases_df
    )


def country_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unrecognized country spelling to the closest country in the reference table."""
    countries_df = read_input(spark, data_dir, "countries")
    return spellings.country_spelling_matches(
        clean_screenings(spark, data_dir), countries_df
    )
