"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The number of iterations is logarithmic in the component size, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.llm.corpus import salted_join


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined_df = salted_join(edges, min_parents, "parent", spread_by="node", how="left")
    return joined_df.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = salted_join(edges, min_parents, "node", spread_by="parent")
    return joined_df.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).isEmpty()


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a (``left``, ``right``) edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    directed_edges = pairs.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    )
    edges = checkpoint_df(
        directed_edges.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_df(_small_star(checkpoint_df(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")
