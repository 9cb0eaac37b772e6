"""Business questions. Single-question queries run on the cleaned rows without persisting a star schema."""

from pyspark.sql import DataFrame, SparkSession

from screenmart.plans import questions
from screenmart.plans.gold import GOLD, read_star
from screenmart.queries.base import clean_screenings, gold_warehouse
from screenmart.sources.inputs import read_input

SELF_REPORTS_WITH_FAMILY_HISTORY = """
    SELECT country,
           age_band,
           count(*) AS total,
           count_if(is_positive) AS positives,
           double(round(100.0 * count_if(is_positive) / count(*), 1)) AS pct_positive
    FROM fact_screening
    JOIN dim_family_health USING (family_health_id)
    JOIN dim_test_context USING (test_context_id)
    JOIN dim_demographics USING (demographics_id)
    JOIN dim_location USING (location_id)
    WHERE respondent = 'Self' AND family_history
    GROUP BY country, age_band
"""


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report of all business questions and the age chart from the persisted star schema."""
    return questions.analysis_report(
        read_star(gold_warehouse(spark, data_dir).open(GOLD))
    )


def gold_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = SELF_REPORTS_WITH_FAMILY_HISTORY,
) -> DataFrame:
    """Run an ad hoc SQL statement against the persisted star schema."""
    return gold_warehouse(spark, data_dir).sql(statement, "gold")


def rate_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate by age band and gender."""
    return questions.rate_by_age_gender(clean_screenings(spark, data_dir))


def rate_by_family_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate with and without a family history of autism."""
    return questions.rate_by_family_history(clean_screenings(spark, data_dir))


def rate_by_jaundice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate with and without jaundice at birth."""
    return questions.rate_by_jaundice(clean_screenings(spark, data_dir))


def rate_by_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score and positive rate by respondent type."""
    return questions.rate_by_respondent(clean_screenings(spark, data_dir))


def top_countries(
    spark: SparkSession, data_dir: str, k: int = questions.TOP_COUNTRIES
) -> DataFrame:
    """Return the top ``k`` countries by screening count, with their positive rates."""
    return questions.top_countries(clean_screenings(spark, data_dir), k)


def rate_by_app_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score and positive rate with and without prior use of a screening app."""
    return questions.rate_by_app_use(clean_screenings(spark, data_dir))


def rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate by age band."""
    return questions.rate_by_age_band(clean_screenings(spark, data_dir))


def rate_by_country_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's ethnic groups by size and compute their positive rates."""
    return questions.rate_by_country_ethnicity(clean_screenings(spark, data_dir))


def rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate and screenings per million adults by region."""
    return questions.rate_by_region(
        clean_screenings(spark, data_dir), read_input(spark, data_dir, "countries")
    )


def rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive rates over a cube of age band, gender, family history and jaundice."""
    return questions.rate_cube(clean_screenings(spark, data_dir))
