"""Bronze, Silver and Gold as managed tables in the Spark catalog, for teams whose tools require them.

Each table is replaced independently. Use a ``Warehouse`` if readers must never see tables from different builds.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.execution import map_concurrently, get_rows_per_task, small_tasks
from screenmart.operators.cleaning import add_processed_at
from screenmart.operators.joins import union_all
from screenmart.operators.star import to_star
from screenmart.plans.bronze import BRONZE
from screenmart.plans.silver import SILVER, to_silver
from screenmart.screening import STAR
from screenmart.sources import catalog
from screenmart.sources.folders import Folder

LAYERS = ("bronze", "silver", "gold")
TABLES = (
    BRONZE,
    SILVER,
    *(f"gold.{dim.name}" for dim in STAR.dimensions),
    f"gold.{STAR.fact}",
)

# Writer options that cap the rows per ORC stripe or Parquet row group, the smallest unit a task can read.
_BLOCK_ROW_LIMIT_OPTIONS = ("orc.stripe.row.count", "parquet.block.row.count.limit")


def publish_managed(
    bronze: DataFrame,
    root: str | None = None,
    prefix: str = "",
    file_format: str = "parquet",
    processed_at: datetime | None = None,
) -> None:
    """Create or replace all seven tables, regardless of who created the existing ones. Malformed ages become null.

    Namespaces are named ``prefix + layer``. New ones are created under ``root``, or at the catalog's default location.
    """
    spark = bronze.sparkSession
    for layer in LAYERS:
        catalog.ensure_namespace(
            spark, prefix + layer, root and (Folder(spark, root) / layer).path
        )

    def write_table(name: str, df: DataFrame, **options: object) -> DataFrame:
        return catalog.write_managed_table(df, prefix + name, file_format, **options)

    raw_df = write_table(
        BRONZE,
        bronze,
        **dict.fromkeys(
            _BLOCK_ROW_LIMIT_OPTIONS, math.ceil(get_rows_per_task(spark) / 2)
        ),
    )
    # Deduplication holds all of a task's distinct rows in memory, both before and after the shuffle.
    with small_tasks(spark, raw_df.count()):
        silver = write_table(SILVER, add_processed_at(to_silver(raw_df), processed_at))
    star = to_star(silver, STAR)
    tables = {**star.dimensions, STAR.fact: star.fact}
    map_concurrently(
        spark, lambda name: write_table(f"gold.{name}", tables[name]), tables
    )


def describe_managed(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return catalog metadata, row counts and non-null counts for every column except Silver's ``processed_at``."""

    def describe_table(name: str) -> DataFrame:
        df = catalog.read_table(spark, prefix + name).drop("processed_at")
        column_stats = F.array(
            [
                F.struct(F.lit(col), F.lit(dtype), F.count(col))
                for col, dtype in df.dtypes
            ]
        )
        summary = df.agg(F.count("*").alias("n_rows"), column_stats.alias("counts"))
        return summary.select(
            "n_rows", F.inline("counts").alias("column_name", "data_type", "n_values")
        ).select(
            F.lit(name).alias("table_name"),
            "column_name",
            "data_type",
            F.lit(catalog.table_format(spark, prefix + name)).alias("storage_format"),
            F.lit(catalog.table_kind(spark, prefix + name) == "MANAGED").alias(
                "managed"
            ),
            "n_rows",
            "n_values",
        )

    return union_all([describe_table(name) for name in TABLES])
