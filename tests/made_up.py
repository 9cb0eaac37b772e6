"""Synthetic test data. All people, answers and places are fictional, and the text is intentionally malformed."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from screenmart.screening import EXPORT_HEADER, RAW_ANSWERS, RAW_COLUMNS
from screenmart.sources import inputs

SCHEMAS = inputs.SCHEMAS | {
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_tax double, l_returnflag string, l_shipdate timestamp",
    "events": "event_id bigint, event_type string, value double",
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

MISSING_VALUES = [None, "?", " ? ", "'?'", "", "'", "''"]
INTEGER_AGES = [
    None,
    "?",
    " ? ",
    "14",
    "15",
    " 24 ",
    "025",
    "+34",
    "35",
    "44",
    "54",
    "55",
    "100",
    "101",
    "-1",
    "1999",
]
MALFORMED_AGES = ["27.0", "thirty", "２５", "2e1", "25\t", "", "99999999999"]
YES_NO = ["yes", "no"] * 6 + [
    "Y",
    "n",
    "1",
    "0",
    "NO",
    " yes",
    "true",
    *MISSING_VALUES[:3],
]
COUNTRIES = ["Norland"] * 12 + [
    "'Süd Mark'",
    "Süd Mark",
    "Su\u0308d Mark",
    "NORLAND",
    "Nrland",
    "Norland\xa0",
    "Oz",
]
COUNTRIES += [
    "O",
    "Isle, Free",
    'The "Cape"',
    "back\\slash",
    "\uffee",
    "\U0001f3dd",
    "long " * 600,
    *MISSING_VALUES,
]
FILE_NAMES = ["big.csv"] * 4 + [
    "a b+c%20.csv",
    "Zoë=1.csv",
    "_draft.csv",
    "?",
    "B.csv",
    "b.csv",
]


def moment(days: float) -> datetime:
    """Return the UTC timestamp ``days`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def form(**values: object) -> dict:
    """Build a raw form from valid defaults, overridden by ``values``."""
    profile = {
        "age": "30",
        "gender": "f",
        "ethnicity": "Hill",
        "contry_of_res": "Norland",
        "relation": "Self",
    }
    flags = {
        "jundice": "no",
        "austim": "no",
        "used_app_before": "no",
        "class_asd": "NO",
    }
    return (
        dict.fromkeys(RAW_ANSWERS, 0)
        | profile
        | flags
        | {"result": 0, "age_desc": "'18 and more'"}
        | values
    )


def make_screening(file: str = "a.csv", day: float = 0, **values: object) -> dict:
    """Build a Bronze row containing a form and its ingestion metadata."""
    return form(ingested_at=moment(day), source_file=file, **values)


def make_varied_screenings(num_rows: int, countries: int = 20) -> list[dict]:
    """Generate valid, almost entirely distinct Bronze rows in batches of 5,000 per source file."""
    rng, rows = random.Random(0), []
    for row_index in range(num_rows):
        answers = {name: rng.randrange(2) for name in RAW_ANSWERS}
        profile = {
            "age": str(rng.randint(18, 70)),
            "contry_of_res": f"Land {rng.randrange(countries)}",
        }
        rows.append(
            make_screening(
                f"{row_index // 5_000}.csv",
                result=sum(answers.values()),
                **answers,
                **profile,
            )
        )
    return rows


def make_message(
    message_id: int, submission_id: int, revision: int = 1, **values: object
) -> dict:
    """Build an app submission message containing a form."""
    envelope = {
        "message_id": message_id,
        "submission_id": submission_id,
        "revision": revision,
        "withdrawn": False,
    }
    return (
        form(**envelope, person_id=1, taken_at=moment(0), received_at=moment(0))
        | values
    )


def _to_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark: SparkSession, table: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame from the rows with the schema of an input table."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write the rows as one Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def _random_form(rng: random.Random, ages: Sequence[str | None] = INTEGER_AGES) -> dict:
    positive_prob = rng.choice([0.25, 0.75])
    answers = [int(rng.random() < positive_prob) for _ in RAW_ANSWERS]
    score = sum(answers)
    if rng.random() < 0.2:
        answers[rng.randrange(10)] = rng.choice([None, 2, -1, 9])
    return dict(zip(RAW_ANSWERS, answers)) | {
        "age": rng.choice([*ages, *map(str, range(22, 40))]),
        "gender": rng.choice(
            ["m", "f"] * 8 + ["F", " m ", "'f'", "É", *MISSING_VALUES]
        ),
        "ethnicity": rng.choice(
            ["Hill"] * 6
            + ["'Low Coast '", " 'Hill'", "others", "'OTHERS'", *MISSING_VALUES]
        ),
        "jundice": rng.choice(YES_NO),
        "austim": rng.choice(["yes"] * 20 * (positive_prob > 0.5) + YES_NO),
        "contry_of_res": rng.choice(COUNTRIES),
        "used_app_before": rng.choice(YES_NO),
        "result": rng.choice([score] * 12 + [None, -3, 11, 5]),
        "age_desc": rng.choice(["'18 and more'"] * 8 + ["under 18", None]),
        "relation": rng.choice(
            ["Self"] * 9 + ["self", "Parent'", "Self\t", *MISSING_VALUES]
        ),
        "class_asd": rng.choice(
            ["YES" if score > 6 else "NO"] * 9 + ["pending", None, "y"]
        ),
    }


def _generate_screenings(rng: random.Random) -> list[dict]:
    days = [-400, -30, -30, 0, 0, 90, 181, 300]
    rows = [
        make_screening(rng.choice(FILE_NAMES), rng.choice(days), **_random_form(rng))
        for _ in range(400)
    ]
    batch = [make_screening("first.csv", -10, **_random_form(rng)) for _ in range(3)]
    batch.append(batch[0])
    redelivered = [
        row | {"source_file": name}
        for name in ("again.csv", "once more.csv")
        for row in batch
    ]
    different_count_batch = [
        row | {"ingested_at": moment(5)} for row in [*batch[:3], batch[1]]
    ]
    swapped = [
        make_screening("x.csv", gender=None, ethnicity="f"),
        make_screening("y.csv", gender="f", ethnicity=None),
    ]
    return [
        *rows,
        *[rows[0]] * 200,
        *rows[:40],
        *batch,
        *redelivered,
        *different_count_batch,
        *swapped,
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in range(400):
        taken_day = rng.choice([-20, -1e-9, 0, 0, 0.5, 1, 27, 28, 30, 31, 170, 200])
        envelope = {
            "withdrawn": rng.choice([False] * 7 + [None, True]),
            "person_id": rng.choice([7] * 15 + [None, *range(-2, 30)]),
            "taken_at": rng.choice([moment(taken_day)] * 9 + [None]),
            "received_at": moment(
                taken_day + rng.choice([-1, 0, 0.001, 0.002, 7, 7.001, 60])
            ),
        }
        submission_id = rng.randrange(-20, 200) + rng.choice([0, 0, 0, 2**21])
        values = _random_form(rng, INTEGER_AGES + MALFORMED_AGES)
        rows.append(
            make_message(
                message_id,
                submission_id,
                rng.choice([1, 1, 1, 2, 3]),
                **envelope,
                **values,
            )
        )
    return [*rows, *[rows[0]] * 200, *rows[:30]]


def _csv_line(fields: Sequence[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_line_rows(file_name: str, lines: Sequence[str]) -> list[dict]:
    """Build one row per line of a file, numbered from 1."""
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, start=1)
    ]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    rows = make_line_rows(
        "header only.csv", [_csv_line(EXPORT_HEADER)]
    ) + make_line_rows("blank.csv", ["", "  "])
    for name in sorted(set(FILE_NAMES)):
        body = [
            _csv_line([_random_form(rng)[col] for col in RAW_COLUMNS])
            for _ in range(25)
        ]
        bad_lines = [
            "",
            "   ",
            "1,0,x,1.0",
            "#1,1",
            f"{body[0]},surplus",
            body[1],
            body[1],
        ]
        rows += make_line_rows(name, [" ", _csv_line(EXPORT_HEADER), *body, *bad_lines])
    return rng.sample(rows, len(rows))


def _generate_clinic_lines(rng: random.Random) -> list[dict]:
    extras = {
        "Case No.": [1, 2**40],
        'Notes, "free"': ['a "b", c', None],
        "Min": [1, "2.5e1"],
        "OK?": [True, "FALSE"],
    }
    rows = make_line_rows("header only.csv", ["age,,Class/ASD"])
    for file_index in range(6):
        header = rng.sample([*EXPORT_HEADER, *extras], rng.randrange(18, 26))
        header += ["AGE", " age"] if file_index == 0 else []
        body = []
        for _ in range(20):
            values = dict(
                zip(
                    EXPORT_HEADER,
                    _random_form(rng, INTEGER_AGES + MALFORMED_AGES).values(),
                )
            )
            values |= {name: rng.choice(choices) for name, choices in extras.items()}
            values["A2_Score"] = rng.choice([0, 1] * 6 + [" 1 ", "?", " ", "x"])
            body.append(_csv_line([values.get(name) for name in header]))
        bad_lines = ["", _csv_line(header), f'{body[0]},"open', "1,2", f"{body[1]},"]
        rows += make_line_rows(
            f"clinic {file_index}.csv",
            ["", _csv_line(header), *body, body[2], *bad_lines],
        )
    return rng.sample(rows, len(rows))


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, ties, malformed text and skew (one key or row is about a third of a table)."""
    rng = random.Random(seed)
    numbers = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        0.0,
        -0.0,
        1e6,
        *[n / 4 for n in range(-9, 30)],
    ]
    labels = ["a"] * 4 + ["A", "é", "", " ? ", None]

    def make_rows(table: str, values: Sequence[Sequence]) -> list[dict]:
        return [
            dict(zip(_to_arrow_table(table, []).column_names, row, strict=True))
            for row in values
        ]

    def make_random_rows(table: str, num_rows: int, *choices: Sequence) -> list[dict]:
        return make_rows(
            table, [(key, *map(rng.choice, choices)) for key in range(num_rows)]
        )

    timestamps = [None, *map(moment, (-30, 0, 0.5, 29, 181, 250))]
    regions = [
        ("Norland", "North", 900),
        ("Süd Mark", "South", None),
        ("Oz", None, 5),
        ("Os", "North", 100),
    ]
    margins = [
        ("age_band", band, 10 + len(band) * n)
        for n, band in enumerate(["18-24", "25-34", "35-44", "55+"])
    ]
    margins += [
        ("gender", "f", 52),
        ("gender", "m", 49),
        ("gender", "é", None),
        ("age_band", "45-54", 0),
    ]
    margins += [
        ("region_name", "North", 70),
        ("region_name", "South", 30),
        ("region_name", "Nowhere", 9),
    ]
    aliases = [
        ("country", "NRLAND", "Norland"),
        ("country", "nrland", "Elsewhere"),
        ("country", "elsewhere", "Chain"),
    ]
    aliases += [
        ("gender", "É", "x"),
        ("gender", "É", "x"),
        ("respondent", "self", None),
        ("pets", "Hill", "Dale"),
    ]
    return {
        "screening_raw": _generate_screenings(rng),
        "submissions": _generate_messages(rng),
        "export_lines": _generate_export_lines(rng),
        "clinic_lines": _generate_clinic_lines(rng),
        "assessments": make_random_rows(
            "assessments", 90, [7] * 12 + [None, 99, *range(20)], timestamps, YES_NO
        ),
        "countries": make_rows("countries", regions),
        "census_margins": make_rows("census_margins", margins),
        "category_aliases": make_rows("category_aliases", aliases),
        "orders": make_random_rows(
            "orders",
            200,
            [1] * 20 + [None, *range(40)],
            labels,
            [None, 1.5, 2.25],
            labels,
        ),
        "lineitem": make_random_rows(
            "lineitem", 200, [None], numbers, labels, timestamps
        ),
        "events": make_random_rows("events", 300, labels, numbers),
    }
