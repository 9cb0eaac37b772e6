"""Tests that incremental jobs produce the same tables regardless of batching, ordering or reruns."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from screenmart.cli import main
from screenmart.execution import ROWS_PER_TASK_CONF
from screenmart.operators.cleaning import deduplicate_hot_rows
from screenmart.operators.joins import BROADCAST_BYTES_CONF
from screenmart.operators.star import flatten
from screenmart.plans.gold import GOLD, KEY_ORDER, read_star
from screenmart.plans.incremental import (
    LATEST_FILES,
    PROFILE_KEYS,
    extend_key_map,
    follow_files,
    replace_files,
    update_from_files,
)
from screenmart.plans.silver import to_silver
from screenmart.plans.spellings import standardize
from screenmart.plans.submissions import SUBMISSIONS, merge_messages, read_submissions
from screenmart.queries.definitions import load_sql_definition
from screenmart.screening import LOAD_COLUMNS
from screenmart.sources import catalog
from screenmart.sources.inputs import read_input
from screenmart.sources.partitions import repartition_for_write, ingestion_day
from screenmart.sources.warehouse import Release, Warehouse
from tests.comparing import assert_matches_sql, row_multiset
from tests.made_up import make_df, make_message, make_screening, make_varied_screenings
from tests.measuring import rows_moved


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that runs a job and interrupts it after all writes, just before the commit."""

    def interrupt(*_, **__):
        raise InterruptedError

    def run_interrupted(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Release, "commit", interrupt)
            job(*args)

    return run_interrupted


def folders(warehouse, name):
    release = warehouse.open(name)
    return set(release.tables[release.group].folders)


def test_newer_delivery_replaces_file_and_stale_delivery_is_ignored(
    spark, warehouse, stopped
):
    def make_raw_df(*rows):
        return make_df(
            spark,
            "screening_raw",
            [make_screening(file, day, age=age) for file, day, age in rows],
        )

    def read_stored_rows():
        return sorted(
            warehouse.read_table(LATEST_FILES).select("source_file", "age").collect()
        )

    initial_df = make_raw_df(
        ("a", 0, "20"), ("a", 0, "21"), ("b", 1, "20"), ("c", 40, "22")
    )
    correction_df = make_raw_df(("a", 70, "30"), ("a", 80, "31"), ("a", 80, "31"))
    replace_files(warehouse, initial_df)
    unaffected_folders = {
        folder
        for folder in folders(warehouse, LATEST_FILES)
        if folder.endswith(("20250102", "20250210"))
    }
    stopped(replace_files, warehouse, correction_df)
    assert read_stored_rows() == [("a", 20), ("a", 21), ("b", 20), ("c", 22)]
    for batch_df in (correction_df, correction_df.union(initial_df)):
        replace_files(warehouse, batch_df)
        assert read_stored_rows() == [("a", 31), ("b", 20), ("c", 22)]
    assert len(unaffected_folders & folders(warehouse, LATEST_FILES)) == 2


def test_star_schema_reflects_corrections_after_interruptions_and_reruns(
    spark, warehouse, stopped
):
    def make_raw_df(*rows):
        return make_df(
            spark,
            "screening_raw",
            [
                make_screening(file, day, contry_of_res=country)
                for file, day, country in rows
            ],
        )

    def read_facts():
        fact_df, location_df = (
            spark.table(f"{warehouse.prefix}gold.{name}")
            for name in ("fact_screening", "dim_location")
        )
        return sorted(
            fact_df.join(location_df, "location_id", "left")
            .select("country", "screening_id")
            .collect()
        )

    update_from_files(warehouse, make_raw_df(("a", 0, "M"), ("b", 0, "Z")))
    before = read_facts()
    correction_df = make_raw_df(("a", 3, "A"), ("a", 3, "B"))
    replace_files(warehouse, correction_df)
    stopped(follow_files, warehouse)
    assert read_facts() == before
    for _ in range(2):
        update_from_files(warehouse, correction_df)
    after = read_facts()
    assert [row.country for row in after] == ["A", "B", "Z"] and after[-1] == before[-1]
    assert (
        len({row.screening_id for row in before + after}) == 4
        and warehouse.open(GOLD).number == 2
    )
    location_df = (
        read_star(warehouse.open(GOLD)).dimensions["dim_location"].drop("ethnicity")
    )
    assert dict(location_df.collect()) == {1: "M", 2: "Z", 3: "A", 4: "B"}


@pytest.fixture
def cramped(spark, warehouse):
    """Return a warehouse with a low rows-per-task limit, so a few thousand rows count as a large update."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF, "2000")
    return Warehouse(session, warehouse.root.path, warehouse.prefix)


def test_large_star_schema_update_shuffles_rows_once(cramped):
    raw_df = make_df(cramped.spark, "screening_raw", make_varied_screenings(20_000))
    with rows_moved(cramped.spark) as metrics:
        update_from_files(cramped, raw_df)
    assert metrics["shuffled"] < 1.2 * 20_000
    assert read_star(cramped.open(GOLD)).fact.count() == to_silver(raw_df).count()


def test_large_and_empty_updates_preserve_edge_case_rows(cramped):
    # Synthetic edge cases: duplicates with two spellings, all-null forms and a null source file name.
    null_row = dict.fromkeys(make_screening()) | {
        name: make_screening("blank.csv", 1)[name] for name in LOAD_COLUMNS
    }
    edge_cases = [
        make_screening("odd.csv", gender=gender) for gender in ("f", "'F'")
    ] * 3_000 + [null_row, make_screening(None, 2)] * 2
    initial_rows = make_varied_screenings(6_000) * 2 + edge_cases
    correction_rows = [
        row | {"ingested_at": make_screening(day=3)["ingested_at"]}
        for row in initial_rows[:2_500]
    ]
    for rows in (initial_rows, correction_rows, []):
        update_from_files(cramped, make_df(cramped.spark, "screening_raw", rows))

    current_rows = [
        row for row in initial_rows if row["source_file"] != "0.csv"
    ] + correction_rows
    expected_df = to_silver(make_df(cramped.spark, "screening_raw", current_rows))
    star = read_star(cramped.open(GOLD))
    assert row_multiset(cramped.read_table(LATEST_FILES)) == row_multiset(expected_df)
    assert row_multiset(flatten(star).select(*KEY_ORDER)) == row_multiset(
        expected_df.select(*KEY_ORDER)
    )
    assert (
        star.fact.agg(F.count_distinct("screening_id")).first()[0]
        == expected_df.count()
    )


def test_facts_are_repartitioned_for_write_after_shuffle_join(cramped):
    replace_files(
        cramped,
        make_df(
            cramped.spark,
            "screening_raw",
            make_varied_screenings(3_000, countries=1_000),
        ),
    )
    cramped.spark.conf.set(BROADCAST_BYTES_CONF, "10000")
    cramped.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    follow_files(cramped)
    files = read_star(cramped.open(GOLD)).fact.inputFiles()
    assert [Path(file).parent.name for file in files] == ["partition_label=20250101"]


def test_high_volume_day_and_heavily_duplicated_row_do_not_skew_partitions(cramped):
    raw_df = make_df(
        cramped.spark,
        "screening_raw",
        make_varied_screenings(16_000) + [make_screening("0.csv")] * 4_000,
    )
    repartitioned_df = repartition_for_write(
        deduplicate_hot_rows(raw_df, 2_000, by=LOAD_COLUMNS),
        ingestion_day(),
        {20250101: 20_000},
    )
    assert (
        max(
            n
            for _, n in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 1_000
    )


def test_surrogate_keys_are_stable_across_interruptions_reruns_and_out_of_order_profiles(
    spark, warehouse, stopped
):
    def make_silver_df(*countries):
        return to_silver(
            make_df(
                spark,
                "screening_raw",
                [make_screening(contry_of_res=country) for country in countries],
            )
        )

    extend_key_map(warehouse, make_silver_df("M", "Z"), 1)
    stopped(extend_key_map, warehouse, make_silver_df("B"), 2)
    for run_id in (2, 3):
        extend_key_map(warehouse, make_silver_df("A", "M", None), run_id)
    keys_df = warehouse.read_table(PROFILE_KEYS).select(
        "profile_id", "country", "first_run"
    )
    assert sorted(keys_df.collect()) == [
        (1, "M", 1),
        (2, "Z", 1),
        (3, None, 2),
        (4, "A", 2),
    ]


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, warehouse, awkward_tables, tmp_path
):
    messages_df = read_input(spark, awkward_tables, "submissions")
    for revision in (3, 1, 2):
        merge_messages(warehouse, messages_df.filter(F.col("revision") == revision))
    messages_df.filter("revision = 1").write.parquet(
        replay_path := str(tmp_path / "again")
    )
    main(
        [
            "update",
            "submissions",
            "--input",
            replay_path,
            "--target",
            warehouse.root.path,
            "--prefix",
            "again_",
        ],
        spark,
    )
    assert warehouse.open(SUBMISSIONS).number == 3
    assert_matches_sql(
        read_submissions(warehouse),
        load_sql_definition("submissions_upsert"),
        awkward_tables,
    )


def test_withdrawal_leaves_tombstone_and_rewrites_only_its_partition(
    spark, warehouse, stopped
):
    merge_messages(
        warehouse,
        make_df(spark, "submissions", [make_message(1, 1), make_message(2, 2**20)]),
    )
    before = folders(warehouse, SUBMISSIONS)
    withdrawal_df = make_df(
        spark, "submissions", [make_message(3, 1, revision=2, withdrawn=True)]
    )
    stopped(merge_messages, warehouse, withdrawal_df)
    assert read_submissions(warehouse).count() == 2
    merge_messages(warehouse, withdrawal_df)
    stored_df = warehouse.read_table(SUBMISSIONS).select(
        "submission_id", "person_id", "age"
    )
    assert sorted(stored_df.collect()) == [(1, None, None), (2**20, 1, 30)]
    assert len(before & folders(warehouse, SUBMISSIONS)) == 1
    assert before - folders(warehouse, SUBMISSIONS) < set(warehouse.stale_folders())
    assert (
        spark.table(warehouse.prefix + SUBMISSIONS).count()
        == read_submissions(warehouse).count()
        == 1
    )


def test_correction_rewrite_size_is_independent_of_id_range(spark, warehouse):
    merge_messages(
        warehouse,
        make_df(spark, "submissions", [make_message(n, n * 2**25) for n in range(6)]),
    )
    before = folders(warehouse, SUBMISSIONS)
    merge_messages(
        warehouse, make_df(spark, "submissions", [make_message(9, 0, revision=2)])
    )
    assert spark.read.parquet(*folders(warehouse, SUBMISSIONS) - before).count() == 1


def test_interrupted_catalog_update_keeps_table_available(
    spark, warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    merge_messages(warehouse, make_df(spark, "submissions", [make_message(1, 1)]))
    new_messages_df = make_df(spark, "submissions", [make_message(2, 2**20)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "register_view", interrupt)
        merge_messages(warehouse, new_messages_df)
    assert spark.table(warehouse.prefix + SUBMISSIONS).count() == 1
    monkeypatch.setattr(catalog, "unregister_table", interrupt)
    merge_messages(warehouse, new_messages_df)
    assert spark.table(warehouse.prefix + SUBMISSIONS).count() == 2


def test_standardize_does_not_drop_or_duplicate_rows(spark):
    silver_df = to_silver(
        make_df(
            spark,
            "screening_raw",
            [make_screening(contry_of_res=name) for name in ("ΟΔΟΣ", "Oz", None)],
        )
    )
    aliases = [
        {"field_name": "country", "spelling": "οδος", "canonical": name}
        for name in ("Way", "Road", "Road")
    ]
    standardized_df = standardize(
        silver_df, make_df(spark, "category_aliases", aliases)
    ).select("country", "country_listed")
    assert row_multiset(standardized_df) == {
        ("Road", True): 1,
        ("Oz", False): 1,
        (None, False): 1,
    }
