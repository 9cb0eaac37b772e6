"""Standardize free-text category spellings using a maintained alias table, and suggest new aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.functions.reshape import explode_records
from screenmart.operators.joins import lookup_many
from screenmart.operators.matching import suggest_spelling
from screenmart.sources.warehouse import Warehouse

STANDARDIZED = "silver.screening_standardized"
FIELDS = ("gender", "ethnicity", "country", "respondent")


def standardize(silver: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each field to its canonical spelling, adding ``<field>_as_written`` and ``<field>_listed`` audit columns.

    Matching is case-insensitive. Conflicting aliases resolve to the canonical value that sorts first, so there is
    one entry per spelling and the join cannot fan out.
    """
    alias_lookup = aliases.dropna().groupBy(
        "field_name", F.lower("spelling").alias("spelling")
    )
    alias_lookup = checkpoint_df(
        alias_lookup.agg(F.min("canonical").alias("canonical"))
    )

    def get_field_aliases(name: str) -> DataFrame:
        return (
            alias_lookup.filter(F.col("field_name") == name)
            .drop("field_name")
            .toDF(f"{name}_key", f"{name}_standard")
        )

    lookups = [(get_field_aliases(name), [f"{name}_key"]) for name in FIELDS]
    joined_df = lookup_many(
        silver.withColumns({f"{name}_key": F.lower(name) for name in FIELDS}), lookups
    )
    return joined_df.select(
        *[
            F.coalesce(f"{name}_standard", name).alias(name) if name in FIELDS else name
            for name in silver.columns
        ],
        *[F.col(name).alias(f"{name}_as_written") for name in FIELDS],
        *[F.isnotnull(f"{name}_standard").alias(f"{name}_listed") for name in FIELDS],
    )


def spelling_changes(standardized_df: DataFrame) -> DataFrame:
    """Return each original value with its standardized value and row count."""
    changes = explode_records(
        {
            "field_name": name,
            "old_value": F.col(f"{name}_as_written"),
            "new_value": F.col(name),
            "listed": F.col(f"{name}_listed"),
        }
        for name in FIELDS
    )
    changes_df = standardized_df.select(changes).filter("old_value IS NOT NULL")
    return changes_df.groupBy(changes_df.columns).agg(F.count("*").alias("n_rows"))


def publish_standardized(
    warehouse: Warehouse, silver: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Write the cleaned rows with canonical spellings, and return ``spelling_changes`` for the written rows."""
    return spelling_changes(
        warehouse.write_table(STANDARDIZED, standardize(silver, aliases))
    )


def country_spelling_matches(
    silver: DataFrame, countries: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest reference country for each spelling not found in ``countries``."""
    reference_df = countries.select("country")
    spelling_counts = silver.filter("country IS NOT NULL").groupBy("country").count()
    unmatched_df = checkpoint_df(
        spelling_counts.join(reference_df, "country", "left_anti").toDF(
            "spelling", "n_rows"
        )
    )
    return suggest_spelling(unmatched_df, "spelling", reference_df, max_distance)
