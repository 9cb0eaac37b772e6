"""Screening data model: form columns, cleaning rules, value domains and the star schema.

The form has ten yes/no questions, a reported score, a reported outcome and a short profile of the person. The
outcome comes from the source data. It is never derived from the score, and it is not a diagnosis.
"""

from pyspark.sql import DataFrame

from screenmart.functions.names import safe_name
from screenmart.operators.cleaning import (
    CleaningSpec,
    SumCheck,
    bucketize_column,
    apply_sum_check,
    clean_values,
)
from screenmart.operators.star import Dimension, StarSpec

ITEM_NUMBERS = range(1, 11)
ANSWERS = tuple(f"a{number}" for number in ITEM_NUMBERS)
RAW_ANSWERS = tuple(f"a{number}_score" for number in ITEM_NUMBERS)
SCORES = range(len(ANSWERS) + 1)
OUTCOME = "is_positive"

# CSV export header, including the source's misspellings.
EXPORT_HEADER = (
    *(f"A{number}_Score" for number in ITEM_NUMBERS),
    "age",
    "gender",
    "ethnicity",
    "jundice",
    "austim",
    "contry_of_res",
    "used_app_before",
    "result",
    "age_desc",
    "relation",
    "Class/ASD",
)
RAW_COLUMNS = tuple(safe_name(name) for name in EXPORT_HEADER)
RAW_INTEGERS = (*RAW_ANSWERS, "result")
RAW_TEXT = tuple(name for name in RAW_COLUMNS if name not in RAW_INTEGERS)
RAW_CATEGORIES = ("gender", "ethnicity", "contry_of_res", "age_desc", "relation")
RAW_TYPES = {name: "int" if name in RAW_INTEGERS else "string" for name in RAW_COLUMNS}

# Audit columns that together identify a load (one delivery of one file).
LOAD_COLUMNS = ("ingested_at", "source_file")

VALID_AGE_RANGE = (15, 100)

CLEANING = CleaningSpec(
    marked=("age", *RAW_CATEGORIES),
    quoted=RAW_CATEGORIES,
    spellings={"ethnicity": {"others": "Others"}},
    lowercased=("gender",),
    types={"age": "int"},
    ranges={"age": VALID_AGE_RANGE},
    booleans=("jundice", "austim", "used_app_before", "class_asd"),
    renames={
        **dict(zip(RAW_ANSWERS, ANSWERS)),
        "jundice": "born_with_jaundice",
        "austim": "family_history",
        "contry_of_res": "country",
        "result": "score",
        "relation": "respondent",
        "class_asd": OUTCOME,
    },
    sum_check=SumCheck(
        ANSWERS, reported="score", sum_name="item_sum", flag_name="score_mismatch"
    ),
)
CLEAN_NAMES = {name: CLEANING.renames.get(name, name) for name in RAW_COLUMNS}
CLEAN_COLUMNS = tuple(CLEAN_NAMES.values())
CHECK_COLUMNS = ("item_sum", "score_mismatch")

# Documented values of the cleaned columns. Cleaning doesn't enforce them; a data quality check reports violations.
DOMAINS = {
    **{answer: (0, 1) for answer in ANSWERS},
    "score": SCORES,
    "gender": ("m", "f"),
    "respondent": ("Self", "Parent", "Health care professional", "Relative", "Others"),
    "age_desc": ("18 and more",),
}

# Age bands used in reports. The first also includes ages 15 to 17; the NO_AGE_BAND label means "not provided".
AGE_EDGES = (25, 35, 45, 55)
AGE_BANDS = ("18-24", "25-34", "35-44", "45-54", "55+")
NO_AGE_BAND = "Não informado"

# Profile attributes known before the questionnaire is answered, with age bucketed into bands.
FACTORS = (
    "age_band",
    "born_with_jaundice",
    "country",
    "ethnicity",
    "family_history",
    "gender",
    "respondent",
    "used_app_before",
)


def clean_forms(df: DataFrame) -> DataFrame:
    """Clean the form columns and check the reported score. Malformed ages become null; duplicates are kept."""
    return apply_sum_check(clean_values(df, CLEANING), CLEANING)


def with_age_band(df: DataFrame) -> DataFrame:
    """Add an ``age_band`` column by bucketing ``age``."""
    return bucketize_column(df, "age", AGE_EDGES, AGE_BANDS, NO_AGE_BAND, "age_band")


DEMOGRAPHICS = Dimension(
    name="dim_demographics",
    key="demographics_id",
    key_type="int",
    attributes=("age", "gender"),
    derive=with_age_band,
)
FAMILY_HEALTH = Dimension(
    name="dim_family_health",
    key="family_health_id",
    key_type="int",
    attributes=("born_with_jaundice", "family_history"),
)
LOCATION = Dimension(
    name="dim_location",
    key="location_id",
    key_type="int",
    attributes=("ethnicity", "country"),
    order_by=("country",),
)
TEST_CONTEXT = Dimension(
    name="dim_test_context",
    key="test_context_id",
    key_type="int",
    attributes=("respondent", "used_app_before", "age_desc"),
)
STAR = StarSpec(
    fact="fact_screening",
    key="screening_id",
    measures=(*ANSWERS, "score", OUTCOME),
    dimensions=(DEMOGRAPHICS, FAMILY_HEALTH, LOCATION, TEST_CONTEXT),
)
