"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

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

from loanprism import scratch
from loanprism.operators.skew import join_one_to_many


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``input_edges`` has two bigint columns. The edge count never grows, high-degree nodes are joined without
    collecting their edges in one task, and even a path graph converges in a logarithmic number of iterations.
    """
    node_columns = input_edges.columns
    edges = input_edges.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    edges = scratch.stage(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(scratch.stage(_large_star(edges))))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_flags = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = join_one_to_many(_min_neighbours(edges, "low"), edges, "low", "right")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = join_one_to_many(_min_neighbours(edges, "high"), edges, "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
