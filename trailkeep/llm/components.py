"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of edges
never grows, and in practice even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.lanes import with_salted_aggregates
from trailkeep.sources.folders import checkpoint_to_parquet, computed_once


def smallest_reachable(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to the ``root`` of its component.

    The root is the component's smallest node. Roots and isolated nodes have no output row.
    """
    edges = checkpoint_to_parquet(_orient_edges(undirected_edges))
    while not _is_star_forest(edges):
        with computed_once(_large_star(edges)) as large_star_edges:
            edges = checkpoint_to_parquet(_small_star(large_star_edges))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    columns = edges.columns
    oriented_df = edges.select(
        F.greatest(*columns).alias("node"), F.least(*columns).alias("root")
    )
    return oriented_df.filter(F.col("node") != F.col("root")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_salted_aggregates(
            _symmetrize_edges(edges), "centre", "neighbour", smallest=F.min("neighbour")
        )
        .filter(F.col("neighbour") > F.col("centre"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("centre", "smallest").alias("root"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = with_salted_aggregates(
        edges, "node", "root", smallest=F.min("root")
    )
    return _orient_edges(edges_with_min.select(source.alias("moved"), "smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    is_unconverged = (F.count("*") > 1) & F.bool_or(
        F.col("neighbour") < F.col("centre")
    )
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(is_unconverged.alias("is_unsettled"))
    )
    return nodes.filter("is_unsettled").isEmpty()
