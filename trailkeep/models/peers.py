"""Clustering of logins into peer groups by schema usage."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.operators.audit.events import LOGIN, drop_continuation_records
from trailkeep.operators.joins import lookup_join, salted_lookup_join
from trailkeep.operators.ordered import GroupOrder
from trailkeep.sources.folders import checkpoint_to_parquet, written

_PROFILE_ROWS_PER_TASK = 100_000
_MIN_TASKS = 8


@dataclass(frozen=True, eq=False)
class PeerGroups:
    """Each login's group and centroid distance (``members``), and centroids (``mean_profiles``)."""

    members: DataFrame
    mean_profiles: DataFrame


def find_peer_groups(
    archive: DataFrame, centroids_path: str, num_groups: int = 12, seed: int = 1
) -> PeerGroups:
    """Cluster logins by their share of events per schema, and save the centroids.

    Each schema is a separate feature dimension, regardless of cardinality.
    """
    profiles = checkpoint_to_parquet(_build_profiles(archive))
    assignments = _cluster(profiles, num_groups, seed)
    labelled = lookup_join(profiles, assignments, [LOGIN], "inner")
    sums = labelled.groupBy("peer_group", "schema_name").agg(
        F.sum("share").alias("shares")
    )
    centroids = lookup_join(
        sums, assignments.groupBy("peer_group").count(), ["peer_group"]
    ).select(
        "peer_group",
        "schema_name",
        (F.col("shares") / F.col("count")).alias("mean_share"),
    )
    centroids = written(centroids, centroids_path)
    return PeerGroups(_centroid_distances(labelled, centroids), centroids)


def _build_profiles(archive: DataFrame) -> DataFrame:
    accesses = (
        drop_continuation_records(archive)
        .filter("succeeded")
        .dropna(subset=[LOGIN, "schema_name"])
    )
    counts = accesses.groupBy(LOGIN, "schema_name").count()
    totals = counts.groupBy(LOGIN).agg(F.sum("count").alias("event_count"))
    share = (F.col("count") / F.col("event_count")).alias("share")
    return lookup_join(counts, totals, [LOGIN]).select(
        LOGIN, "event_count", "schema_name", share
    )


def _cluster(profiles: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Assign each login a ``peer_group`` using k-means."""
    num_rows, num_schemas = profiles.agg(
        F.count("*"), F.count_distinct("schema_name")
    ).first()
    if num_schemas < 2 or num_groups < 2:
        return profiles.select(LOGIN, F.lit(0).alias("peer_group")).distinct()
    entries = F.sort_array(F.collect_list(F.struct("axis", "share")))
    # Initialization samples each partition in row order, so partition and sort deterministically.
    vectors = (
        salted_lookup_join(profiles, _index_schemas(profiles), ["schema_name"], "inner")
        .repartition(max(_MIN_TASKS, num_rows // _PROFILE_ROWS_PER_TASK), LOGIN)
        .groupBy(LOGIN)
        .agg(
            _sparse_vector(num_schemas, entries["axis"], entries["share"]).alias(
                "features"
            )
        )
        .sortWithinPartitions(LOGIN)
        .checkpoint()
    )
    # The block solver fails when there are fewer distinct profiles than groups.
    kmeans = KMeans(
        k=num_groups, seed=seed, predictionCol="peer_group", tol=1e-3, solver="row"
    )
    return kmeans.fit(vectors).transform(vectors).select(LOGIN, "peer_group")


def _index_schemas(profiles: DataFrame) -> DataFrame:
    """Assign each schema a zero-based feature index."""
    schemas = profiles.select(F.lit("all").alias("scope"), "schema_name").distinct()
    indexed = GroupOrder.fit(schemas, ["scope"], ["schema_name"]).count_after(
        schemas, "axis"
    )
    return indexed.select("schema_name", "axis")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, as Spark has no function for this."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    udt_struct = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    parsed = F.from_json(
        F.to_json(F.struct(udt_struct)), StructType().add("vector", VectorUDT())
    )
    return parsed["vector"]


def _centroid_distances(labelled: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each login's profile p to its centroid m.

    Since |p - m|^2 = |m|^2 + p.(p - 2m), only the schemas that a login uses need a row.
    """
    share, mean = F.col("share"), F.col("mean_share")
    # Safe to broadcast: one row per peer group.
    squared_norms = F.broadcast(
        centroids.groupBy("peer_group").agg(F.sum(mean * mean).alias("of_mean"))
    )
    distance = F.sqrt(F.greatest(F.col("of_login") + F.col("of_mean"), F.lit(0.0)))
    return (
        labelled.join(centroids, ["peer_group", "schema_name"])
        .groupBy(LOGIN, "event_count", "peer_group")
        .agg(F.sum(share * (share - 2 * mean)).alias("of_login"))
        .join(squared_norms, "peer_group")
        .select(LOGIN, "event_count", "peer_group", distance.alias("distance"))
    )
