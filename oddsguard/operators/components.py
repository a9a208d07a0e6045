"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsguard.operators.relational import salted_join
from oddsguard.sources.workspace import one_file_per_core, write_aside


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame, descending_edges: DataFrame) -> DataFrame:
    min_neighbours = descending_edges.groupBy("node").agg(
        F.min("other").alias("smallest")
    )
    return salted_join(edges, min_neighbours, "node", spread_by=["other"], how="left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    ascending_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    joined = _with_min_neighbour(ascending_edges, edges)
    return joined.select(
        F.col("other").alias("node"), F.coalesce("smallest", "node").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("other") == F.col("smallest")
    node = F.when(is_min_neighbour, F.col("node")).otherwise(F.col("other"))
    joined = _with_min_neighbour(edges, edges)
    return joined.select(
        node.alias("node"), F.col("smallest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return degrees.filter(
        (F.col("degree") > 1) & (F.col("lowest") < F.col("node"))
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own. The iteration count grows with the logarithm of component size
    rather than with diameter. Each iteration is checkpointed to the shared directory.
    """
    src_col, dst_col = edges.columns
    descending_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    forest = write_aside(
        one_file_per_core(
            descending_edges.filter(F.col("node") != F.col("other")).distinct()
        )
    )
    while not _is_star_forest(forest):
        forest = write_aside(one_file_per_core(_small_star(_large_star(forest))))
    return forest.withColumnRenamed("other", "root")
