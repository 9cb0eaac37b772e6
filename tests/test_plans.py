"""Tests for the physical plan properties that keep jobs fast on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from screenmart.execution import get_checkpoint_dir
from screenmart.operators.joins import (
    BROADCAST_BYTES_CONF,
    lookup,
    filter_by_unskewed_keys,
)
from screenmart.plans.gold import GOLD, read_star
from screenmart.plans.questions import analysis_report
from screenmart.plans.uploads import accepted_rows, validate_lines
from screenmart.queries import (
    layers,
    quality,
    questions,
    statistics,
    steps,
    submissions,
    uploads,
)
from screenmart.queries.base import current_submissions, gold_warehouse
from screenmart.queries.definitions import load_sql_definition
from screenmart.sources.inputs import read_input
from tests.comparing import assert_matches_sql
from tests.made_up import make_varied_screenings, write_tables
from tests.measuring import rows_moved


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def accepted_uploads(spark, folder):
    return accepted_rows(validate_lines(read_input(spark, folder, "clinic_lines")))


def test_top_countries_uses_one_scan_and_two_pre_aggregated_shuffles(
    spark, small_tables
):
    plan = explain_plan(questions.top_countries(spark, small_tables))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("HashAggregate"),
    ) == (1, 2, 4)
    assert "TakeOrderedAndProject" in plan


def test_dimension_scan_prunes_unused_columns(spark, small_tables):
    plan = explain_plan(steps.distinct_locations(spark, small_tables), "formatted")
    assert "ReadSchema: struct<ethnicity:string,contry_of_res:string>" in plan


def test_superseded_messages_are_dropped_before_shuffle(spark, small_tables):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        explain_plan(current_submissions(spark, small_tables)),
    )


@pytest.mark.parametrize(
    "query",
    [
        layers.fact_ordered_keys,
        quality.country_spelling_matches,
        statistics.retest_agreement,
        submissions.assessment_links,
        submissions.referral_priority,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    strained, small_tables, query
):
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas",
        explain_plan(query(strained, small_tables)),
    )


def test_analysis_report_scans_fact_table_once(spark, medium_tables):
    star = read_star(gold_warehouse(spark, medium_tables).open(GOLD))
    with rows_moved(spark) as metrics:
        analysis_report(star).collect()
    assert metrics["read"] // star.fact.count() == 1


def test_analysis_queries_do_not_require_spark_context(
    spark, small_tables, monkeypatch
):
    def raise_attribute_error(_):
        raise AttributeError("as in a Spark Connect session")

    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", get_checkpoint_dir(spark))
    monkeypatch.setattr(type(session), "sparkContext", property(raise_attribute_error))
    monkeypatch.setattr(type(session.range(0)), "rdd", property(raise_attribute_error))
    groups = (
        "age_gender",
        "family_history",
        "jaundice",
        "respondent",
        "app_use",
        "age_band",
    )
    for name in ("top_countries", *(f"rate_by_{group}" for group in groups)):
        assert_matches_sql(
            getattr(questions, name)(session, small_tables),
            load_sql_definition(name),
            small_tables,
        )


def test_unique_keys_are_looked_up_in_one_pass(strained):
    with rows_moved(strained) as metrics:
        assert (
            len(
                filter_by_unskewed_keys(
                    strained.range(5_000), strained.range(10), "id"
                ).collect()
            )
            == 10
        )
    assert metrics["read"] < 5_100 and metrics["shuffled"] < 5_100


def test_hot_key_is_salted_when_its_lookup_row_exceeds_broadcast_limit(strained):
    skewed_df = strained.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup(
        skewed_df,
        strained.range(30_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
    )
    partition_sizes = [
        n
        for _, n in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("value"))
        .collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.5 * 30_000 / len(partition_sizes)


def test_hot_key_rows_are_not_shuffled_into_one_partition(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup(
        skewed_df,
        session.range(9_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        hot_keys=5,
    )
    partition_sizes = [
        n
        for _, n in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("value"))
        .collect()
    ]
    assert sum(partition_sizes) == 9_000
    assert max(partition_sizes) < 1_000


@pytest.mark.parametrize(
    "query",
    [
        quality.age_box_outliers,
        quality.cleaning_change_audit,
        quality.domain_violations,
        quality.load_scorecard,
        statistics.scale_reliability,
        uploads.clinic_rejects,
        accepted_uploads,
    ],
    ids=lambda query: query.__name__,
)
def test_codegen_methods_stay_under_jit_size_limit(spark, small_tables, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain_plan(query(session, small_tables), "codegen"),
    )
    assert max(map(int, method_sizes)) < 8_000


def test_load_overlap_shuffles_narrow_rows_at_most_twice(strained, tmp_path):
    rows = make_varied_screenings(20_000)
    resent_rows = [row | {"source_file": "resent.csv"} for row in rows[:5_000]]
    folder = write_tables(tmp_path, {"screening_raw": rows + resent_rows})
    with rows_moved(strained) as metrics:
        assert_matches_sql(
            quality.load_overlap(strained, folder),
            load_sql_definition("load_overlap"),
            folder,
        )
    assert metrics["shuffled"] < 2.1 * 25_000
    assert metrics["shuffled_bytes"] < 35 * metrics["shuffled"]


@pytest.mark.parametrize(
    "query",
    [quality.dedup_audit, quality.duplicate_groups, quality.load_scorecard],
    ids=lambda query: query.__name__,
)
def test_duplicate_counts_shuffle_narrow_rows(spark, tmp_path, query):
    rows = make_varied_screenings(20_000)
    folder = write_tables(tmp_path, {"screening_raw": rows + rows[:500]})
    with rows_moved(spark) as metrics:
        assert_matches_sql(
            query(spark, folder), load_sql_definition(query.__name__), folder
        )
    assert metrics["shuffled_bytes"] < 35 * metrics["shuffled"]
