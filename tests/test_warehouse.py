"""Tests for warehouse tables, releases and catalog entries."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from screenmart.execution import (
    collect_summary,
    get_checkpoint_dir,
    get_shuffle_partitions,
)
from screenmart.session import tune_shuffle_partitions
from screenmart.sources import catalog
from screenmart.sources.warehouse import Warehouse


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_replaces_rows_and_schema_without_affecting_existing_readers(
    spark, tmp_path, file_format
):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "with space"),
        prefix=f"{file_format}_",
        file_format=file_format,
    )
    original_df = warehouse.write_table("layer.things", spark.range(3))
    warehouse.write_table("layer.things", spark.sql("SELECT DATE '2025-01-02' AS day"))
    assert warehouse.read_table("layer.things").collect() == [(date(2025, 1, 2),)]
    assert catalog.read_table(spark, f"{file_format}_layer.things").collect() == [
        (date(2025, 1, 2),)
    ]
    assert ids(original_df) == [0, 1, 2]
    assert [Path(folder).name[:2] for folder in warehouse.stale_folders()] == ["1-"]


def test_changes_are_invisible_until_published(spark, warehouse):
    release = warehouse.open("layer.things")
    release.replace("things", spark.range(1))
    with pytest.raises(LookupError, match="layer.things"):
        warehouse.read_table("layer.things")
    release.publish(reason="first")
    assert warehouse.open("layer.things").notes == {"reason": "first"}


def test_second_concurrent_writer_fails_to_publish(spark, warehouse):
    stale_release = warehouse.open("layer.things")
    warehouse.write_table("layer.things", spark.range(1))
    stale_release.replace("things", spark.range(2))
    with pytest.raises(FileExistsError):
        stale_release.publish()
    assert ids(warehouse.read_table("layer.things")) == [0]


def test_appends_and_overwrites_individual_partitions(spark, warehouse):
    release = warehouse.open("layer.things")
    partition_expr = F.floor(F.col("id") / 10)
    release.append("things", spark.range(0), partition_expr)
    release.append("things", spark.range(8, 12), partition_expr)
    release.append("things", spark.range(19, 21), partition_expr, replacing={1})
    release.publish()
    assert ids(warehouse.sql("SELECT * FROM things", "layer")) == [8, 9, 19, 20]
    assert ids(release.read(partitions={0, 2})) == [8, 9, 20]
    with pytest.raises(ValueError, match="holds"):
        release.append("things", spark.range(1).toDF("other"))


def test_compaction_keeps_rows_and_notes(spark, warehouse):
    release = warehouse.open("layer.things")
    for start in range(3):
        release.append("things", spark.range(start, start + 2))
    release.publish(batch=2)
    warehouse.compact("layer.things")
    compacted = warehouse.open("layer.things")
    assert (len(compacted.tables["things"].folders), compacted.notes) == (
        1,
        {"batch": 2},
    )
    assert ids(warehouse.sql("SELECT * FROM things", "layer")) == [0, 1, 1, 2, 2, 3]


def test_compaction_merges_within_partitions_and_can_deduplicate(spark, warehouse):
    release = warehouse.open("layer.things")
    partition_expr = F.floor(F.col("id") / 10)
    for batch_df in (spark.range(-2, 2), spark.range(-1, 0), spark.range(10, 11)):
        release.append("things", batch_df, partition_expr)
    original_folders = set(release.tables["things"].folders)
    release.compact(tidy={"things": lambda df: df.distinct()})
    assert sorted(release.tables["things"].folders.values()) == [-1, 0, 1]
    assert len(original_folders & set(release.tables["things"].folders)) == 2
    assert ids(release.read(partitions={-1})) == [-2, -1]


def test_catalog_updates_in_place_and_never_exposes_rekeyed_table_with_mismatched_release(
    spark, warehouse, monkeypatch
):
    def publish(df):
        release = warehouse.open("layer.pair")
        release.replace("names", df)
        release.replace("uses", df)
        release.publish(rekeyed="uses")

    def read_catalog_state():
        table_names = [
            f"{warehouse.prefix}layer.{table}" for table in ("names", "uses")
        ]
        return [
            ids(spark.table(name)) if spark.catalog.tableExists(name) else None
            for name in table_names
        ]

    def record_state_after(func):
        return lambda *args: (func(*args), states.append(read_catalog_state()))

    publish(spark.range(1))
    states = [read_catalog_state()]
    for func_name in ("register_table", "unregister_table"):
        monkeypatch.setattr(
            catalog, func_name, record_state_after(getattr(catalog, func_name))
        )
    publish(spark.range(1, 2))
    assert all(names and uses in (None, names) for names, uses in states) and states[
        -1
    ] == [[1], [1]]
    assert catalog.table_comment(spark, f"{warehouse.prefix}layer.names").startswith(
        "layer.pair@2"
    )


def test_managed_table_supports_self_overwrite_and_survives_failed_write(
    spark, warehouse
):
    catalog.ensure_namespace(spark, warehouse.namespace("layer"))
    spark.range(2).write.saveAsTable(name := f"{warehouse.prefix}layer.things")
    with pytest.raises(Exception, match="power cut"):
        catalog.write_managed_table(
            spark.table(name).selectExpr("int(raise_error('power cut')) AS id"), name
        )
    result_df = catalog.write_managed_table(
        spark.table(name).selectExpr("string(sum(id)) AS total"), name, "orc"
    )
    assert (result_df.columns, result_df.collect()) == (["total"], [("1",)])
    assert (catalog.table_kind(spark, name), catalog.table_format(spark, name)) == (
        "MANAGED",
        "orc",
    )


def test_shuffle_partitions_scale_with_input_size(spark):
    session = spark.newSession()
    for input_bytes, expected_partitions in (
        (2**20, 8),
        (2**40, 2**16),
        (2**41, 2**16),
    ):
        tune_shuffle_partitions(session, input_bytes)
        assert get_shuffle_partitions(session) == expected_partitions


def test_sql_resolves_unregistered_tables_and_restores_namespace(spark, warehouse):
    warehouse.write_table("layer.things", spark.range(2))
    catalog.unregister_table(spark, f"{warehouse.prefix}layer.things")
    assert ids(warehouse.sql("SELECT * FROM things", "layer")) == [0, 1]
    with pytest.raises(AnalysisException):
        warehouse.sql("SELECT * FROM nothing", "layer")
    assert spark.catalog.currentDatabase() == "default"


def test_write_table_does_not_drop_existing_managed_table(spark, warehouse):
    catalog.ensure_namespace(spark, warehouse.namespace("layer"))
    spark.range(1).write.saveAsTable(f"{warehouse.prefix}layer.things")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.write_table("layer.things", spark.range(5))
    assert ids(spark.table(f"{warehouse.prefix}layer.things")) == [0]


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_collect_summary_raises_over_row_limit_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_summary(spark.range(3), 2)
