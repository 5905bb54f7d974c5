"""Graph traversals of unbounded depth, using a small number of iterative joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.joins import join_many_to_many, salted_lookup_join
from trailkeep.sources.folders import checkpoint_to_parquet, create_scratch_folder


def find_shortest_paths(
    edges: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    Edges connect only when their ``group_columns`` match. Each iteration extends the longest paths
    found so far. While the graph is chain-like, they are extended by all known paths, which
    doubles the depth. Once it fans out, they are extended by single edges, because longer steps
    would generate many duplicate pairs.
    """
    spark = edges.sparkSession
    pair_key = [*group_columns, "source", "target"]
    scratch_folder = create_scratch_folder(spark, "paths")
    hops = F.col("hops")

    def append_paths(new_paths: DataFrame) -> DataFrame:
        """Write new paths to the scratch folder and return all paths found so far."""
        new_paths.write.parquet(scratch_folder, mode="append")
        return spark.read.schema(new_paths.schema).parquet(scratch_folder)

    is_not_loop = F.col("source") != F.col("target")
    paths = append_paths(
        edges.filter(is_not_loop)
        .select(*pair_key)
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    edge_count = pair_count = paths.count()
    depth, max_hops = 1, min(edge_count, 1)
    while max_hops == depth:
        stride = depth if pair_count <= 2 * depth * edge_count else 1
        frontier = paths.filter(hops == depth).select(
            *group_columns, "source", F.col("target").alias("via")
        )
        extensions = paths.filter(hops <= stride).withColumnRenamed("source", "via")
        paths = append_paths(
            join_many_to_many(frontier, extensions, [*group_columns, "via"])
            .filter(is_not_loop)
            .select(*pair_key, (hops + depth).alias("hops"))
            .unionByName(paths)
            .groupBy(*pair_key)
            .agg(F.min(hops).alias("hops"))
            .filter(hops > depth)
        )
        pair_count, max_hops = paths.agg(F.count("*"), F.max(hops)).first()
        depth += stride
    return paths


def find_root_nodes(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` to its last existing ancestor.

    Returns ``node``, its root as ``top``, and its ``depth``; the last two are null if the path
    enters a cycle. Each iteration doubles the distance covered (pointer jumping). Depths are
    contiguous, so if an iteration resolves no nodes, all remaining paths lead into cycles.
    """
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("goes_on")
    )
    paths = checkpoint_to_parquet(
        salted_lookup_join(nodes, parent_lookup, ["parent"]).select(
            "node",
            F.when(F.col("goes_on"), F.col("parent"))
            .otherwise(F.col("node"))
            .alias("top"),
            F.col("goes_on").isNotNull().cast("bigint").alias("depth"),
            F.col("goes_on").isNull().alias("arrived"),
        )
    )
    unresolved_count = paths.filter(~F.col("arrived")).count()
    prev_count = None
    while unresolved_count not in (0, prev_count):
        ancestor_paths = paths.select(
            F.col("node").alias("top"), F.struct(*paths.columns).alias("next")
        )
        extended_paths = salted_lookup_join(
            paths.filter(~F.col("arrived")), ancestor_paths, ["top"], "inner"
        ).select(
            "node",
            "next.top",
            (F.col("depth") + F.col("next.depth")).alias("depth"),
            "next.arrived",
        )
        paths = checkpoint_to_parquet(
            paths.filter("arrived").unionByName(extended_paths)
        )
        unresolved_count, prev_count = (
            paths.filter(~F.col("arrived")).count(),
            unresolved_count,
        )
    return paths.select(
        "node",
        F.when(F.col("arrived"), F.col("top")).alias("top"),
        F.when(F.col("arrived"), F.col("depth")).cast("int").alias("depth"),
    )
