"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

A chain of any length converges in a polylogarithmic number of steps. Each step is a per-node min
aggregation and a join, so the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.operators.joins import join_skewed
from cliptrail.scratch import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node."""
    # Orient every edge from its larger endpoint, `node`, to its smaller endpoint, `root`.
    edges = materialize(
        links.filter(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_skewed(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_skewed(edges, _min_neighbours(edges), ["node"])
        .select(new_src.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    return (
        edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.bool_or(F.col("end") == 0).alias("points"))
        .filter(F.col("points") & (F.col("edges") > 1))
        .isEmpty()
    )
