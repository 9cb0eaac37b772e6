"""Business queries on how the positive screening rate varies between groups of people.

Each accepts the stored star schema, or the cleaned rows if none has been built, and returns the same result for both.
The figures describe a screening tool's outcome; they are not diagnoses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.operators import rates
from screenmart.operators.joins import join_summary
from screenmart.operators.ordering import sort_by, sort_by_measure, top_k
from screenmart.operators.star import Star
from screenmart.screening import OUTCOME, with_age_band

Screenings = Star | DataFrame

TOP_COUNTRIES = 15

QUESTIONS = {
    "age_gender": ("age_band", "gender"),
    "family_history": ("family_history",),
    "born_with_jaundice": ("born_with_jaundice",),
    "respondent": ("respondent",),
    "country": ("country",),
    "used_app_before": ("used_app_before",),
    "age_band": ("age_band",),
}


def _ensure_age_band(screenings: Screenings) -> Screenings:
    return screenings if isinstance(screenings, Star) else with_age_band(screenings)


def outcome_counts(screenings: Screenings, keys: Sequence[str]) -> DataFrame:
    """Return the ``total`` and ``positives`` counts for each group. ``keys`` may include ``age_band``."""
    return rates.count_outcomes(_ensure_age_band(screenings), keys, OUTCOME)


def outcome_rates(screenings: Screenings, keys: Sequence[str]) -> DataFrame:
    """Return ``outcome_counts`` with the positive rate as ``pct_positive``."""
    return rates.rate_by(_ensure_age_band(screenings), keys, OUTCOME)


def scores_and_rates(screenings: Screenings, keys: Sequence[str]) -> DataFrame:
    """Return ``outcome_rates`` with the mean reported score as ``avg_score``."""
    return rates.with_mean(
        rates.with_rate(
            rates.count_outcomes(_ensure_age_band(screenings), keys, OUTCOME, "score")
        ),
        "avg_score",
    )


def rate_by_age_gender(screenings: Screenings) -> DataFrame:
    """Return the positive rate by age band and gender."""
    return sort_by(
        outcome_rates(screenings, ["age_band", "gender"]), ["age_band", "gender"]
    )


def rate_by_family_history(screenings: Screenings) -> DataFrame:
    """Return the positive rate for people with and without an autistic relative."""
    return outcome_rates(screenings, ["family_history"]).drop("positives")


def rate_by_jaundice(screenings: Screenings) -> DataFrame:
    """Return the positive rate for people born with and without jaundice."""
    return outcome_rates(screenings, ["born_with_jaundice"]).drop("positives")


def rate_by_respondent(screenings: Screenings) -> DataFrame:
    """Return the mean score and positive rate by who completed the form."""
    group_stats = scores_and_rates(screenings, ["respondent"]).select(
        "respondent", "total", "avg_score", "pct_positive"
    )
    return sort_by_measure(group_stats, "total", ties=["respondent"])


def top_countries(screenings: Screenings, k: int = TOP_COUNTRIES) -> DataFrame:
    """Return the ``k`` countries with the most screenings, along with their positive rates."""
    return top_k(
        outcome_rates(screenings, ["country"]).drop("positives"),
        "total",
        k,
        ties=["country"],
    )


def rate_by_app_use(screenings: Screenings) -> DataFrame:
    """Return the mean score and positive rate by prior use of a screening app."""
    group_stats = scores_and_rates(screenings, ["used_app_before"])
    return group_stats.select("used_app_before", "total", "avg_score", "pct_positive")


def rate_by_age_band(screenings: Screenings) -> DataFrame:
    """Return the positive rate by age band, pooled across genders, for the age bar chart."""
    return sort_by(
        outcome_rates(screenings, ["age_band"]).select("age_band", "pct_positive"),
        ["age_band"],
    )


def analysis_report(screenings: Screenings, k: int = TOP_COUNTRIES) -> DataFrame:
    """Return results for all questions in one table, with group values as strings in ``group_1`` and ``group_2``."""
    counts_df = checkpoint_df(
        rates.count_outcomes_by_groupings(
            _ensure_age_band(screenings), QUESTIONS, OUTCOME, "score"
        )
    )
    label_cols = [
        F.get("values", index).alias(f"group_{index + 1}") for index in range(2)
    ]
    labeled_df = counts_df.select(
        F.col("grouping").alias("question"), *label_cols, "*"
    ).drop("grouping", "values")
    top_countries_df = top_k(
        labeled_df.filter("question = 'country'"), "total", k, ties=["group_1"]
    ).drop("position")
    report_df = labeled_df.filter("question != 'country'").unionByName(top_countries_df)
    return rates.with_mean(rates.with_rate(report_df), "avg_score")


def rate_by_country_ethnicity(screenings: Screenings) -> DataFrame:
    """Return the positive rate by country and ethnicity, ranked by screening count within each country."""
    group_stats = checkpoint_df(outcome_rates(screenings, ["country", "ethnicity"]))
    joined_df = join_summary(
        group_stats,
        group_stats.groupBy("country").agg(F.sum("total").alias("country_total")),
        ["country"],
    )
    ranked_df = sort_by_measure(joined_df, "total", ties=["ethnicity"], by=["country"])
    return ranked_df.select(
        "country",
        "ethnicity",
        "position",
        "total",
        "positives",
        "pct_positive",
        "country_total",
    )


def rate_by_region(screenings: Screenings, countries: DataFrame) -> DataFrame:
    """Return each region's screening count, positive rate and screenings per million adults.

    Countries without a region are grouped under a null region.
    """
    country_counts = outcome_counts(screenings, ["country"]).join(
        countries, "country", "left"
    )
    adult_population = (
        countries.groupBy("region_name")
        .agg(F.sum("adults").alias("adults"))
        .filter("adults > 0")
    )
    region_stats = rates.with_rate(
        rates.rollup_counts(country_counts, ["region_name"])
    ).join(adult_population, "region_name", "left")
    return region_stats.withColumn(
        "per_million", 1e6 * F.col("total") / F.col("adults")
    ).drop("adults")


def rate_cube(screenings: Screenings) -> DataFrame:
    """Return positive rates for every combination and subtotal of the dashboard's four filters."""
    filter_cols = ["age_band", "gender", "family_history", "born_with_jaundice"]
    return rates.rate_cube(_ensure_age_band(screenings), filter_cols, OUTCOME)
