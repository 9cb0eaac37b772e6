"""Synthetic test documents in artificial languages."""

import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df

SYLLABLES = {
    "north": "th er ing st nd wh sh ea".split(),
    "south": "ción ñ os que ll ado í rr".split(),
    "east": "ко ли на ст во жи ра ду".split(),
}
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "key document digest size row copy tie _salt fingerprint ids group start bytes kept found".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "north"
    source: str | None = "web"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: object, n_words: int, lang: str = "north") -> str:
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents() -> list[Doc]:
    """Build documents with nulls in every column, empty and long texts, duplicate texts, rows and ids, and unusual characters."""
    duplicate_text = generate_text("shared", 120)
    return [
        *(
            Doc(100 + n, generate_text(n, 5 + 9 * n, lang), lang, f"src{n % 4}")
            for n, lang in enumerate([*SYLLABLES] * 8)
        ),
        Doc(1, None),
        Doc(2, "", source=None),
        Doc(3, " \t\r\n\x0b\x0c", lang=None),
        Doc(4, "one"),
        Doc(5, "12 + 34 = 46 #$%"),
        Doc(6, duplicate_text),
        Doc(7, duplicate_text.upper(), source=None),
        Doc(8, f"{duplicate_text} thst"),
        *[Doc(9, generate_text("repeated", 90))] * 3,
        Doc(10, generate_text("first of an id", 70)),
        Doc(10, generate_text("second of an id", 80)),
        Doc(None, generate_text("no id", 40), None, None),
        Doc(None, generate_text("no id either", 50)),
        Doc(None, duplicate_text),
        Doc(
            11,
            "É İ ǅ ΟΔΟΣ é ́x no break here\x1c\x00 😀 it's <|endoftext|> ##ing 日本語",
        ),
        Doc(12, "é İ ǅ ΟΔΟΣ"),
        Doc(13, "ha ha ho\n" * 200),
        Doc(-(2**62), generate_text("long", 30_000) + " " + "x" * 5_000, source="Ünï"),
    ]


def table(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Create a three-partition DataFrame of documents, with extra columns to test colliding and dotted names."""
    df = create_summary_df(
        spark, docs, "doc_id bigint, text string, lang string, source string"
    )
    extra_cols = dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("mine")) | {
        "a.b": F.array(F.lit(1))
    }
    return df.withColumns(extra_cols).repartition(3)
