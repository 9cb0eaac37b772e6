"""Profiling and dimensional modelling for any input table, defaulting to the sales and events tables."""

from pyspark.sql import DataFrame, SparkSession

from screenmart.operators.outliers import box_stats
from screenmart.operators.profiling import table_profile
from screenmart.operators.star import Dimension, StarSpec
from screenmart.plans.gold import publish_star
from screenmart.sources.inputs import read_input
from screenmart.sources.warehouse import Warehouse

ORDERS_STAR = StarSpec(
    fact="fact_order",
    key="o_orderkey",
    measures=("o_totalprice",),
    dimensions=(
        Dimension(
            "dim_customer_priority",
            "customer_priority_id",
            ("o_custkey", "o_orderpriority"),
        ),
        Dimension("dim_status", "status_id", ("o_orderstatus",)),
    ),
)


def any_table_profile(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Profile the completeness, cardinality and numeric range of every column."""
    return table_profile(read_input(spark, data_dir, table))


def any_table_star(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    spec: StarSpec = ORDERS_STAR,
) -> DataFrame:
    """Publish a table as a star schema and return the persisted fact table."""
    return publish_star(
        Warehouse.scratch(spark), read_input(spark, data_dir, table), spec
    ).fact


def any_table_box_stats(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    group: str = "event_type",
    measure: str = "value",
) -> DataFrame:
    """Compute exact box plot statistics for a measure by group."""
    return box_stats(read_input(spark, data_dir, table), measure, by=[group])
