"""End-to-end CLI tests for the refresh pipeline from CSV files to reports, including interruption and recovery."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from screenmart.cli import main
from screenmart.execution import map_concurrently
from screenmart.plans import gold
from screenmart.plans.analyses import ANALYSES
from screenmart.plans.audit import CHECKS, FINDINGS
from screenmart.plans.gold import GOLD, read_star
from screenmart.plans.managed import describe_managed
from screenmart.plans.questions import outcome_counts
from screenmart.plans.refresh import REPORTS, STAGES, refresh, table_counts
from screenmart.plans.silver import SILVER
from screenmart.plans.uploads import ACCEPTED, QUARANTINE, UPLOADS
from screenmart.screening import EXPORT_HEADER
from tests.comparing import row_multiset
from tests.made_up import moment, make_screening, write_table

HEADER = ",".join(EXPORT_HEADER)
LAYERS = STAGES[:-1]

# Sixteen synthetic forms, each with a different data quality issue. Whitespace within fields is significant.
FORMS = """\
1,1,1,1,1,1,1,0,0,0,26,f,Latino,no,yes,'United States',no,7,'18 and more',Self,YES
1,1,1,1,1,1,1,0,0,0,26,f,Latino,no,yes,'United States',no,7,'18 and more',Self,YES
1,1,1,1,1,1,1,0,0,0,26,F,Latino,no,yes,United States,no,7,'18 and more',Self,YES
1,0,0,0,0,0,0,0,0,0,?,m,?,no,no,India,no,1,'18 and more',?,NO
1,1,0,0,0,0,0,0,0,0,383,m,others,yes,no,India,no,2,'18 and more',Parent,NO
1,1,1,1,1,1,1,1,0,0,17,m,Others,N,0,Brazil,Y,8,'18 and more',Parent,YES
1,1,1,0,0,0,0,0,0,0,15,f,'Middle Eastern ',no,no,Jordan,no,3,'18 and more',Relative,NO
1,1,1,1,0,0,0,0,0,0,14,f,Asian,no,no,India,no,4,'18 and more',Self,NO
1,1,1,1,1,1,1,1,1,0,100,m,Asian,1,y,Brazil,no,9,'18 and more','Health care professional',YES
0,0,0,0,0,0,0,0,0,0,101,f,Black,no,no,Brazil,no,0,'18 and more',Self,NO
1,1,1,1,1,0,0,0,0,0,25,m,Black,no,no,'United States',no,6,'18 and more',Self,NO
1,1,1,1,1,1,1,1,1,,35,f,Latino,yes,yes,Jordan,yes,9,'18 and more',Self,YES
1,1,0,0,0,0,0,0,0,0,24,m,'?', yes,no,India,no,2,'18 and more', ? ,NO
1,1,1,1,1,1,1,0,0,0,45,f,Asian,no,no,Jordan,no,7,'18 and more',Self,maybe
1,1,1,0,0,0,0,0,0,0,55,m,Latino,no,no, 'Peru',no,3,'18 and more',Others,NO
1,1,1,1,0,0,0,0,0,0,34,f,Latino,no,yes,'United States',no,4,'18 and more',Self,NO
"""


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "forms.csv").write_text(f"{HEADER}\n{FORMS}")
    return folder


def make_single_form_csv(age, country):
    return f"{HEADER}\n0,0,0,0,0,0,0,0,0,0,{age},f,Asian,no,no,{country},no,0,'18 and more',Self,NO\n"


def run(warehouse, *args):
    main(
        [
            *map(str, args),
            "--target",
            warehouse.root.path,
            "--prefix",
            warehouse.prefix,
        ],
        warehouse.spark,
    )


def countries(warehouse):
    return {
        row.country: row.total
        for row in outcome_counts(
            read_star(warehouse.open(GOLD)), ["country"]
        ).collect()
    }


def test_refresh_matches_hand_computed_results(
    spark, warehouse, landing, tmp_path, capsys
):
    run(
        warehouse, "refresh", "--input", landing, "--at", "2025-01-01", "--reproducible"
    )
    assert dict(table_counts(warehouse).collect()) == {
        "bronze.screening_raw": 16,
        "silver.screening_clean": 14,
        "gold.dim_demographics": 12,
        "gold.dim_family_health": 5,
        "gold.dim_location": 13,
        "gold.dim_test_context": 8,
        "gold.fact_screening": 14,
    }
    reports = warehouse.open(REPORTS)
    analysis = {row[:3]: row[3:] for row in reports.read("analysis_report").collect()}
    assert analysis["age_gender", "18-24", "m"] == (2, 1, 50.0, 5.0)
    assert analysis["born_with_jaundice", "true", None] == (3, 2, 66.7, 6.67)
    assert analysis["respondent", "Self", None] == (7, 2, 28.6, 5.29)
    assert analysis["respondent", None, None] == (2, 0, 0.0, 1.5)
    checks = {row[1:3]: row.n for row in reports.read("quality_report").collect()}
    assert (
        checks["sentinels", "relation"],
        checks["out_of_range", "age"],
        checks["box_outliers", "age"],
    ) == (2, 3, 1)
    assert (
        checks["duplicates_removed", "*"],
        checks["score_mismatches", "result"],
    ) == (2, 1)
    assert countries(warehouse) == {
        "India": 4,
        "Brazil": 3,
        "Jordan": 3,
        "United States": 3,
        "'Peru": 1,
    }
    assert refresh(warehouse, str(landing), moment(0), reproducible=True) == []

    run(
        warehouse,
        "sql",
        "SELECT screening_id FROM fact_screening",
        "--output",
        tmp_path / "ids",
    )
    assert row_multiset(spark.read.parquet(str(tmp_path / "ids"))) == {
        (key,): 1 for key in range(1, 15)
    }
    for _ in range(2):
        capsys.readouterr()
        run(warehouse, "export")
        assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 14
    assert spark.table(warehouse.prefix + gold.WIDE_EXPORT).count() == 14


def test_interrupted_refresh_preserves_previous_star_schema_and_resumes(
    warehouse, landing, monkeypatch
):
    refresh(warehouse, str(landing), moment(0), LAYERS)
    before = countries(warehouse)

    # "Albion" sorts early, so rebuilding the dimension shifts the surrogate keys of existing countries.
    (landing / "more.csv").write_text(make_single_form_csv(40, "Albion"))
    with monkeypatch.context() as patch, pytest.raises(
        (PySparkException, Py4JJavaError), match="power cut"
    ):
        patch.setattr(
            gold,
            "build_fact",
            lambda df, *_: df.selectExpr("int(raise_error('power cut')) AS n"),
        )
        refresh(warehouse, str(landing), moment(0), LAYERS)
    assert countries(warehouse) == before
    counts_sql = "SELECT country, count(*) FROM fact_screening JOIN dim_location USING (location_id) GROUP BY country"
    assert dict(warehouse.sql(counts_sql, "gold").collect()) == before

    assert refresh(warehouse, str(landing), moment(0), LAYERS) == ["fact"]
    assert dict(warehouse.sql(counts_sql, "gold").collect()) == before | {"Albion": 1}


def test_refresh_without_timestamp_resumes_unless_input_files_change(
    warehouse, landing
):
    run(warehouse, "refresh", "--input", landing, "--stages", "bronze")
    assert refresh(warehouse, str(landing), stages=["bronze", "silver"]) == ["silver"]
    (landing / "more.csv").write_text(make_single_form_csv(40, "Albion"))
    assert refresh(warehouse, str(landing), stages=["bronze"]) == ["bronze"]


def test_incremental_load_after_refresh_updates_star_schema(
    warehouse, landing, tmp_path
):
    (landing / "more.csv").write_text(make_single_form_csv(40, "Albion"))
    refresh(warehouse, str(landing), moment(0), LAYERS)
    before = countries(warehouse)
    write_table(
        tmp_path / "new.parquet",
        "screening_raw",
        [make_screening("more.csv", day=1, contry_of_res="Oz")],
    )
    run(warehouse, "update", "files", "--input", tmp_path / "new.parquet")
    assert before.pop("Albion") == 1 and countries(warehouse) == before | {"Oz": 1}
    assert refresh(warehouse, str(landing), moment(0), LAYERS) == []


def test_audit_persists_findings_matching_hand_computed_results(
    spark, warehouse, landing, tmp_path
):
    refresh(warehouse, str(landing), moment(0), ["bronze", "silver"])
    run(warehouse, "audit", "--output", tmp_path / "summary")
    run(warehouse, "audit", "--checks", "score_mismatches")
    summary = {
        row[:3]: row[3:]
        for row in spark.read.parquet(str(tmp_path / "summary")).collect()
    }
    assert summary["raw_completeness", "bronze", "relation"] == (2, 12.5)
    assert summary["age_profile", "bronze", "max_age"] == (15, 383)
    assert summary["age_box_stats", "silver", "n_outliers"] == (10, 1)
    assert (
        summary["duplicate_groups", "bronze", "2"]
        == summary["ethnicity_values", "silver", None]
        == (1, None)
    )
    assert warehouse.sql("SELECT * FROM score_mismatches", "audit").collect() == [
        (5, 6)
    ]
    assert (
        set(warehouse.open(FINDINGS).tables) == set(CHECKS)
        and warehouse.open(SILVER).number == 1
    )


def test_all_analyses_and_anonymised_export_run_on_stored_layers(
    warehouse, landing, small_tables, tmp_path
):
    refresh(warehouse, str(landing), moment(0), LAYERS)
    run(
        warehouse,
        "update",
        "submissions",
        "--input",
        f"{small_tables}/submissions.parquet",
    )

    def run_analysis(name):
        run(
            warehouse,
            "analyse",
            name,
            "--data",
            small_tables,
            "--cutoff",
            "2025-07-01",
            "--output",
            tmp_path / name,
        )

    map_concurrently(warehouse.spark, run_analysis, ANALYSES)
    assert min(
        warehouse.spark.read.parquet(str(tmp_path / "top_countries")).collect()
    ) == (1, "India", 4, 0.0)
    run(warehouse, "anonymise", "--data", small_tables, "-k", 2)
    exported_rows = warehouse.sql(
        "SELECT n_hidden, country FROM screenings_anonymous", "export"
    ).collect()
    assert (
        sorted(row for row in exported_rows if row.n_hidden < 2)
        == [(0, "United States")] * 2 + [(1, "India")] * 2
    )
    assert len(exported_rows) == 10


def test_republishing_overwrites_managed_tables(spark, warehouse, landing):
    for file_format in ("parquet", "orc"):
        run(warehouse, "publish", "--input", landing, "--format", file_format)
    metadata = describe_managed(spark, warehouse.prefix).collect()
    assert len(metadata) == 79 and {
        (row.storage_format, row.managed) for row in metadata
    } == {("orc", True)}
    assert {row.n_rows for row in metadata} == {16, 14, 12, 5, 13, 8}


def test_uploads_match_columns_by_name_and_are_idempotent(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "north.csv").write_text(
        "RESULT,Notes,Age\n 7 ,fine,30\n\n1,hm,thirty\n2,short\n"
    )
    (tmp_path / "in" / "south.csv").write_text("age,AGE\n1,2\n")
    for _ in range(2):
        run(warehouse, "uploads", "--input", tmp_path / "in")
    release = warehouse.open(UPLOADS)
    assert release.read(ACCEPTED).select(
        "source_file", "result", "age", "gender"
    ).collect() == [("north.csv", 7, "30", None)]
    assert sorted(release.read(QUARANTINE).drop("line_text").collect()) == [
        ("north.csv", 4, "bad_number", "age"),
        ("north.csv", 5, "field_count", None),
        ("south.csv", 2, "header_clash", None),
    ]


def test_cli_runs_query_by_name(spark, small_tables, capsys):
    main(["query", "quality.raw_completeness", "--data", small_tables], spark)
    assert "contry_of_res" in capsys.readouterr().out
