"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

An edge always points from a ``node`` to a smaller ``parent``. Each step is an aggregation and a
join, so no task collects the neighbours of a high-degree node, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from voxmood.llm.shuffles import join_aggregate, store

_EDGES_PER_FILE = 2_000_000


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_aggregate(edges, min_parents, "parent", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(edges, _min_parents(edges), "node")
    source = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(source.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.where("end = 0 AND degree > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the graph given by the two-column edge list ``pairs``.

    The component id is its smallest node id, and that node is omitted from the result. Self-loops,
    duplicate edges and edges with a null endpoint are ignored.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    edges = store(edges.where("node > parent").distinct())
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edges.count() // _EDGES_PER_FILE)
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)).coalesce(num_partitions))
    return edges.withColumnRenamed("parent", "component")
