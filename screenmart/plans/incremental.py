"""Incremental table updates that apply each run's rows without a full rebuild.

Each run publishes once, at the end. A failed run leaves the tables unchanged and is safe to retry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import (
    map_concurrently,
    checkpoint_df,
    get_rows_per_task,
    split_scan_by_rows,
)
from screenmart.operators.cleaning import (
    CleaningSpec,
    clean_values,
    deduplicate_hot_rows,
)
from screenmart.operators.history import get_latest_records, find_upserts
from screenmart.operators.joins import (
    fits_broadcast,
    filter_by_keys,
    filter_by_unskewed_keys,
)
from screenmart.operators.ordering import add_row_id
from screenmart.operators.star import Dimension, get_new_dimension_rows
from screenmart.plans.gold import GOLD, extend_dimensions, read_dimensions
from screenmart.plans.silver import SILVER, read_silver, to_silver
from screenmart.screening import ANSWERS, CLEANING, LOAD_COLUMNS, STAR
from screenmart.sources.partitions import (
    TASK_COLUMN,
    repartition_for_write,
    id_range,
    ingestion_day,
    collect_partition_labels,
)
from screenmart.sources.warehouse import Release, Warehouse

LATEST_FILES = "silver.screening_latest"
DELIVERIES = "latest_deliveries"
PROFILE_KEYS = "gold.profile_keys"

PROFILE_DIMENSION = Dimension(
    "profile_keys",
    "profile_id",
    ("country", "ethnicity", "age", "gender", "respondent"),
)


def upsert(
    release: Release,
    table: str,
    incoming_df: DataFrame,
    key: str,
    version_cols: Sequence[str],
) -> bool:
    """Upsert the highest version of each sequential id, and return whether the table changed.

    Reads only the id-range partitions of the incoming rows, and rewrites only those with inserts or updates.
    """
    partition = id_range(key)
    latest_df = get_latest_records(incoming_df, [key], version_cols)
    if table not in release.tables:
        release.append(table, repartition_for_write(latest_df, partition), partition)
        return True

    latest_df = checkpoint_df(latest_df)
    stored_versions = release.read(
        table, collect_partition_labels(latest_df, partition)
    ).select(key, *version_cols)
    changed_keys = checkpoint_df(
        find_upserts(
            stored_versions, latest_df.select(key, *version_cols), key, version_cols
        ).select(key)
    )
    affected_partitions = collect_partition_labels(changed_keys, partition)
    if affected_partitions:
        unchanged_df = filter_by_unskewed_keys(
            release.read(table, affected_partitions), changed_keys, key, listed=False
        )
        merged_df = (
            filter_by_unskewed_keys(latest_df, changed_keys, key)
            .unionByName(unchanged_df)
            .select(latest_df.columns)
        )
        release.append(
            table,
            repartition_for_write(merged_df, partition),
            partition,
            replacing=affected_partitions,
        )
    return bool(affected_partitions)


def _replace_loads(
    release: Release, table: str, rows: DataFrame, superseded_loads: DataFrame
) -> DataFrame:
    """Append rows and delete superseded loads, rewriting only those loads' day partitions. Returns the rows written."""
    affected_partitions = collect_partition_labels(superseded_loads, ingestion_day())
    if affected_partitions:
        rows = rows.unionByName(
            filter_by_keys(
                release.read(table, affected_partitions), superseded_loads, listed=False
            )
        )
    return release.append(table, rows, ingestion_day(), replacing=affected_partitions)


def _clean_by_day(
    bronze: DataFrame, rows_per_day: dict[int, int], max_load_rows: int
) -> DataFrame:
    """Clean the rows and repartition them by ingestion day.

    Duplicates share an ingestion day, so a large update uses one shuffle to both repartition and deduplicate.
    """
    rows_per_task = get_rows_per_task(bronze.sparkSession)
    if sum(rows_per_day.values()) <= rows_per_task:
        return repartition_for_write(to_silver(bronze), ingestion_day())
    clean_df = clean_values(bronze, CLEANING)
    # A row's duplicate count is bounded by the size of its load.
    if max_load_rows > rows_per_task:
        clean_df = deduplicate_hot_rows(
            clean_df, rows_per_task, by=[*LOAD_COLUMNS, *ANSWERS]
        )
    remaining_rules = CleaningSpec(sum_check=CLEANING.sum_check)
    return to_silver(
        repartition_for_write(clean_df, ingestion_day(), rows_per_day), remaining_rules
    ).drop(TASK_COLUMN)


def _update_latest_deliveries(
    release: Release, incoming_df: DataFrame, is_clean: bool = False
) -> None:
    latest_aggs = F.max("ingested_at").alias("ingested_at"), F.max_by(
        "count", "ingested_at"
    ).alias("n_rows")
    incoming_loads = (
        incoming_df.groupBy(*LOAD_COLUMNS)
        .count()
        .groupBy("source_file")
        .agg(*latest_aggs)
    )
    stored_loads = release.read_or_empty(
        DELIVERIES, incoming_loads.drop("n_rows")
    ).withColumnRenamed("ingested_at", "stored_at")
    file_versions = checkpoint_df(
        incoming_loads.join(stored_loads, "source_file", "full")
    )
    new_loads = file_versions.filter("stored_at IS NULL OR ingested_at > stored_at")
    superseded_loads = new_loads.filter("stored_at IS NOT NULL").selectExpr(
        "source_file", "stored_at AS ingested_at"
    )

    daily_stats = (
        new_loads.groupBy(ingestion_day())
        .agg(F.sum("n_rows"), F.max("n_rows"))
        .collect()
    )
    rows_per_day = {day: n_rows for day, n_rows, _ in daily_stats}
    max_load_rows = max((max_rows for _, _, max_rows in daily_stats), default=0)
    with split_scan_by_rows(incoming_df.sparkSession, sum(rows_per_day.values())):
        new_rows = filter_by_keys(incoming_df, new_loads.select(*LOAD_COLUMNS))
        new_rows = (
            repartition_for_write(new_rows, ingestion_day())
            if is_clean
            else _clean_by_day(new_rows, rows_per_day, max_load_rows)
        )
        _replace_loads(release, release.group, new_rows, superseded_loads)
    release.replace(
        DELIVERIES,
        file_versions.selectExpr(
            "source_file", "greatest(ingested_at, stored_at) AS ingested_at"
        ),
    )


def replace_files(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Merge complete loads into a Silver table that holds each file's latest delivery.

    Only deliveries newer than the stored ones are cleaned, and only day partitions containing a superseded delivery
    are rewritten. After a full refresh, the table is reinitialized from that refresh's cleaned rows.
    """
    release = warehouse.open(LATEST_FILES)
    full_refresh = warehouse.open(SILVER)
    if full_refresh.tables and release.notes.get("began_with") != full_refresh.version:
        release.tables.clear()
        _update_latest_deliveries(release, read_silver(warehouse), is_clean=True)
    _update_latest_deliveries(release, bronze)
    release.publish(began_with=full_refresh.version)


def current_screenings(warehouse: Warehouse) -> DataFrame:
    """Return the stored Silver rows, including new and corrected files merged since the last full refresh."""
    release = warehouse.open(LATEST_FILES)
    is_current = release.notes.get("began_with") == warehouse.open(SILVER).version
    return release.read() if is_current else read_silver(warehouse)


def follow_files(warehouse: Warehouse) -> None:
    """Sync the star schema with the deliveries stored by ``replace_files``, catching up on any missed runs.

    Only facts from new and replaced deliveries change. Dimensions are append-only, and other facts keep their ids.
    A full refresh writes the fact table without load columns, so the first update after one rebuilds it.
    """
    silver = warehouse.open(LATEST_FILES)
    gold = warehouse.open(GOLD)
    if "stream" in gold.notes:
        raise RuntimeError(f"{GOLD} is fed by a stream")
    current_loads = silver.read(DELIVERIES)
    applied_loads = gold.read_or_empty(DELIVERIES, current_loads)
    new_loads = checkpoint_df(current_loads.subtract(applied_loads))
    superseded_loads = checkpoint_df(applied_loads.subtract(current_loads))
    if DELIVERIES not in gold.tables:
        gold.tables.pop(STAR.fact, None)
    elif new_loads.isEmpty() and superseded_loads.isEmpty():
        gold.register()
        return

    spark = warehouse.spark
    silver_df = silver.read(
        partitions=collect_partition_labels(new_loads, ingestion_day())
    )
    fact_df = extend_dimensions(gold, filter_by_keys(silver_df, new_loads))
    n_rows = silver_df.count()
    # Each Silver file holds one day, and that layout is lost only if a lookup table is too large to broadcast.
    # Small updates are repartitioned regardless, which is cheap and keeps their ids close together.
    lookup_tables = [new_loads, *read_dimensions(gold).values()]
    if n_rows <= get_rows_per_task(spark) or not all(
        map_concurrently(spark, fits_broadcast, lookup_tables)
    ):
        fact_df = repartition_for_write(fact_df, ingestion_day())
    max_id = gold.notes.get("highest_id", 0)
    with split_scan_by_rows(spark, n_rows):
        written_df = _replace_loads(
            gold,
            STAR.fact,
            add_row_id(fact_df, STAR.key, start=max_id + 1),
            superseded_loads,
        )
    gold.replace(DELIVERIES, current_loads)
    max_id = max(max_id, written_df.agg(F.max(STAR.key)).first()[0] or 0)
    gold.publish(built_from=gold.notes.get("built_from"), highest_id=max_id)


def update_from_files(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Propagate new and corrected files through Silver to the star schema. Safe to rerun after any failure."""
    replace_files(warehouse, bronze)
    follow_files(warehouse)


def extend_key_map(
    warehouse: Warehouse,
    rows: DataFrame,
    run: int,
    dimension: Dimension = PROFILE_DIMENSION,
    name: str = PROFILE_KEYS,
) -> None:
    """Assign surrogate keys to attribute combinations missing from the key map. Existing keys never change."""
    release = warehouse.open(name)
    new_members = get_new_dimension_rows(
        rows, dimension, release.read() if release.tables else None
    )
    release.append(release.group, new_members.withColumn("first_run", F.lit(run)))
    release.publish()
