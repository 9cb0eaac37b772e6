"""Manage the Spark catalog tables and namespaces that expose the warehouse layers to SQL users."""

import logging
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenmart.functions.names import escaped

log = logging.getLogger(__name__)

# The current namespace is session-wide state, so only one statement may switch it at a time.
_NAMESPACE_LOCK = threading.Lock()


def ensure_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist."""
    statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)" + (
        " LOCATION :location" if location else ""
    )
    spark.sql(statement, {"name": name, "location": location})


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a catalog table, in case another session has replaced it since the last read."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_kind(spark: SparkSession, name: str) -> str | None:
    """Return the table type (``MANAGED``, ``EXTERNAL`` or ``VIEW``), or None if the table does not exist."""
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def table_format(spark: SparkSession, name: str) -> str:
    """Return the table's storage format in lowercase."""
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    return {row.col_name: row.data_type for row in details}["Provider"].lower()


def write_managed_table(
    df: DataFrame, name: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Create or replace a managed table, including its schema, and return the stored rows.

    The data is written to a staging table first, so a failed write leaves the old table intact and ``df`` may read
    from it. An existing managed table is renamed to ``<name>_replaced_<suffix>``, since dropping it would delete its
    files. ``options`` are passed to Spark's file writer.
    """
    spark = df.sparkSession
    suffix = uuid.uuid4().hex[:12]
    rename_sql = "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)"
    df.write.saveAsTable(f"{name}_new_{suffix}", file_format, **options)
    if table_kind(spark, name) == "MANAGED":
        spark.sql(rename_sql, {"old": name, "new": f"{name}_replaced_{suffix}"})
        log.info(
            "The earlier %s is now %s_replaced_%s, and may be dropped",
            name,
            name,
            suffix,
        )
    unregister_table(spark, name)
    spark.sql(rename_sql, {"old": f"{name}_new_{suffix}", "new": name})
    return read_table(spark, name)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    file_format: str,
    comment: str,
) -> None:
    """Register files as an external table. An existing one with the same format and schema is altered in place."""
    if (
        table_kind(spark, name) == "EXTERNAL"
        and table_format(spark, name) == file_format
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        sql_args = {"name": name, "path": path, "comment": comment}
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", sql_args)
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('comment' = :comment)",
            sql_args,
        )
    else:
        unregister_table(spark, name)
        spark.catalog.createTable(
            name, path=path, source=file_format, schema=schema, description=comment
        )


def register_view(
    spark: SparkSession,
    name: str,
    pattern: str,
    file_format: str,
    comment: str,
    shown: str,
) -> None:
    """Register a view over the files matching a glob pattern, filtered by the SQL predicate ``shown``.

    A view is needed because a table can have only one location. An existing view is altered in place.
    """
    query = f"SELECT * FROM {file_format}.{escaped(pattern)} WHERE {shown}"
    sql_args = {"name": name, "comment": comment}
    if table_kind(spark, name) == "VIEW":
        spark.sql(f"ALTER VIEW IDENTIFIER(:name) AS {query}", sql_args)
        spark.sql(
            "ALTER VIEW IDENTIFIER(:name) SET TBLPROPERTIES ('comment' = :comment)",
            sql_args,
        )
    else:
        unregister_table(spark, name)
        spark.sql(
            f"CREATE VIEW IDENTIFIER(:name) COMMENT :comment AS {query}", sql_args
        )


def table_comment(spark: SparkSession, name: str) -> str | None:
    """Return the comment of a table or view, or None if it does not exist."""
    return (
        spark.catalog.getTable(name).description
        if spark.catalog.tableExists(name)
        else None
    )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table or view. Raise for a managed table, since dropping it would delete its files."""
    table_type = table_kind(spark, name)
    if table_type not in (None, "EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} exists and is not an external table; choose another namespace prefix"
        )
    if table_type:
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IDENTIFIER(:name)",
            {"name": name},
        )


def run_sql(spark: SparkSession, statement: str, namespace: str) -> DataFrame:
    """Run a SQL statement, resolving unqualified table names against ``namespace``."""
    with _NAMESPACE_LOCK:
        previous_namespace = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(namespace)
        try:
            return spark.sql(statement)
        finally:
            spark.catalog.setCurrentDatabase(previous_namespace)
