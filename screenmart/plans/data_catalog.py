"""Data catalog for the star schema: column descriptions, lineage and profiling statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df
from screenmart.operators.joins import union_all
from screenmart.operators.profiling import table_profile
from screenmart.operators.star import Star
from screenmart.screening import (
    AGE_BANDS,
    ANSWERS,
    CLEAN_NAMES,
    CLEANING,
    DOMAINS,
    ITEM_NUMBERS,
    NO_AGE_BAND,
    OUTCOME,
    VALID_AGE_RANGE,
    STAR,
)

DESCRIPTIONS = {
    STAR.key: "Names the screening; valid within one build",
    **{
        dim.key: f"Key of {dim.name}; valid within one build" for dim in STAR.dimensions
    },
    **{
        answer: f"Answer to question {number}, 0 or 1"
        for number, answer in zip(ITEM_NUMBERS, ANSWERS)
    },
    "score": "Total as reported, 0 to 10",
    OUTCOME: "Outcome of the screening as reported; not a diagnosis",
    "age": "Years; null if missing or implausible",
    "age_band": "Band of the age",
    "gender": "Gender as stated, in lower case",
    "born_with_jaundice": "Whether the person was born with jaundice",
    "family_history": "Whether a close relative is autistic",
    "ethnicity": "Ethnicity as stated",
    "country": "Country of residence, in free text",
    "respondent": "Who filled in the form",
    "used_app_before": "Whether the person has used a screening app before",
    "age_desc": "Age group that the form is meant for",
}
RAW_SOURCES = {clean: raw for raw, clean in CLEAN_NAMES.items()} | {"age_band": "age"}
DOCUMENTED_DOMAINS = {
    **dict.fromkeys([STAR.key, *(dim.key for dim in STAR.dimensions)], "1 or more"),
    **{name: ", ".join(map(str, values)) for name, values in DOMAINS.items()},
    **{CLEAN_NAMES[name]: "true, false" for name in CLEANING.booleans},
    "age": " to ".join(map(str, VALID_AGE_RANGE)),
    "age_band": ", ".join([*AGE_BANDS, NO_AGE_BAND]),
    "ethnicity": "any text",
    "country": "any text",
}


def data_catalog(star: Star) -> DataFrame:
    """Return one row per fact or dimension column, with its type, description, domain, source column and profile."""
    tables = {star.spec.fact: star.fact, **star.dimensions}
    entries = [
        (
            table,
            name,
            data_type,
            DESCRIPTIONS.get(name),
            DOCUMENTED_DOMAINS.get(name),
            RAW_SOURCES.get(name),
        )
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]
    metadata_df = create_summary_df(
        star.fact.sparkSession,
        entries,
        "table_name string, column_name string, data_type string, description string, domain string, raw_column string",
    )
    profiles_df = union_all(
        [
            table_profile(df, ()).withColumn("table_name", F.lit(table))
            for table, df in tables.items()
        ]
    )
    return metadata_df.join(profiles_df, ["table_name", "column_name"])
