"""Time series of app submissions by UTC day and month.

Rows are pre-aggregated by day or month, so the size of each window partition is bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.functions.dates import to_date_key, utc_date, utc_month
from screenmart.functions.numbers import percentage
from screenmart.operators.cleaning import drop_missing
from screenmart.operators.profiling import SKETCH_BITS
from screenmart.operators.rates import count_outcomes
from screenmart.screening import OUTCOME
from screenmart.sources.warehouse import Warehouse

CALENDAR = "gold.dim_date"


def _daily_counts(df: DataFrame, *keys: str) -> DataFrame:
    return count_outcomes(
        drop_missing(df, ["taken_at"]),
        [*keys, utc_date("taken_at").alias("calendar_date")],
        OUTCOME,
    )


def build_date_dimension(spark: SparkSession, epoch_days: range) -> DataFrame:
    """Build the date dimension for a range of days since 1970-01-01."""
    date = F.date_from_unix_date(F.col("id").cast("int"))
    return spark.range(epoch_days.start, epoch_days.stop, numPartitions=1).select(
        to_date_key(date).alias("date_id"),
        date.alias("calendar_date"),
        F.year(date).alias("year_no"),
        F.quarter(date).alias("quarter_no"),
        F.month(date).alias("month_no"),
        (F.weekday(date) + 1).alias("weekday_no"),
    )


def daily_trend(warehouse: Warehouse, submissions_df: DataFrame) -> DataFrame:
    """Write the date dimension spanning the submissions and return daily counts, zero-filling missing days."""
    daily_df = checkpoint_df(_daily_counts(submissions_df))
    epoch_day = F.unix_date("calendar_date")
    min_day, max_day = daily_df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    epoch_days = range(0) if min_day is None else range(min_day, max_day + 1)
    dates_df = warehouse.write_table(
        CALENDAR, build_date_dimension(warehouse.spark, epoch_days)
    )
    trend_df = dates_df.join(daily_df, "calendar_date", "left").select(
        *dates_df.columns, "total", "positives"
    )
    return trend_df.fillna(0, ["total", "positives"])


def rolling_country_rates(submissions_df: DataFrame, days: int = 28) -> DataFrame:
    """Compute each country's positive rate over a trailing window of ``days``, for each day it has submissions."""
    window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("calendar_date"))
        .rangeBetween(1 - days, 0)
    )
    total_col = f"total_{days}"
    positives_col = f"positives_{days}"
    rolling_sums = {
        total_col: F.sum("total").over(window),
        positives_col: F.sum("positives").over(window),
    }
    rolling_df = (
        _daily_counts(submissions_df, "country")
        .withColumns(rolling_sums)
        .drop("positives")
    )
    return rolling_df.withColumn(
        f"pct_positive_{days}", percentage(positives_col, total_col)
    )


def monthly_people(submissions_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of people screened per country.

    The cumulative count is a union of monthly HyperLogLog sketches, which avoids shuffling person IDs.
    """
    valid_df = drop_missing(submissions_df, ["person_id", "taken_at"])
    monthly_df = valid_df.groupBy(
        "country", utc_month("taken_at").alias("month_start")
    ).agg(
        F.count("*").alias("n_submissions"),
        F.hll_sketch_agg("person_id", SKETCH_BITS).alias("people"),
    )
    cumulative_sketch = F.hll_union_agg("people").over(
        Window.partitionBy("country").orderBy("month_start")
    )
    return monthly_df.select(
        "country",
        "month_start",
        "n_submissions",
        F.hll_sketch_estimate("people").alias("approx_people"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_people_to_date"),
    )
