"""Resolve nested role memberships and effective permissions after applying denials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.graphs import find_shortest_paths
from trailkeep.operators.joins import join_many_to_many, lookup_join
from trailkeep.operators.security.inventory import (
    PERMISSION_COLUMNS,
    SECURABLE_COLUMNS,
    is_public,
    is_user,
)
from trailkeep.sources.folders import checkpoint_to_parquet

_USER_KEY = ("database_id", "principal")


def role_closure(members: DataFrame) -> DataFrame:
    """Return every direct or inherited role membership with its shortest-path ``depth``."""
    edges = members.select(
        "database_id",
        F.col("principal").alias("source"),
        F.col("role_name").alias("target"),
    )
    return find_shortest_paths(edges, ["database_id"]).toDF(
        *_USER_KEY, "role_name", "depth"
    )


def resolve_user_grantees(members: DataFrame) -> DataFrame:
    """Return each ``grantee`` that applies to a user: their name, their roles, and null for PUBLIC."""
    users = members.filter(is_user()).select(*_USER_KEY).distinct()
    roles = lookup_join(role_closure(members), users, _USER_KEY, "left_semi")
    direct = users.withColumn("grantee", F.explode(F.array("principal", F.lit(None))))
    return direct.unionByName(
        roles.select(*_USER_KEY, F.col("role_name").alias("grantee"))
    )


def normalize_grants(grants: DataFrame) -> DataFrame:
    """Normalize all case variants of the PUBLIC grantee to null and deduplicate grants and denials."""
    return grants.withColumn(
        "grantee", F.when(~is_public(), F.col("grantee"))
    ).distinct()


def resolve_user_permissions(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each user's distinct grants and denials, whether direct or via a role or PUBLIC.

    ``only_public`` is true for those that apply only through PUBLIC.
    """
    return (
        join_many_to_many(
            resolve_user_grantees(members),
            normalize_grants(grants),
            ["database_id", "grantee"],
        )
        .groupBy(*_USER_KEY, *PERMISSION_COLUMNS, "is_deny")
        .agg(F.min(F.col("grantee").isNull()).alias("only_public"))
    )


def join_covering_permissions(
    requested: DataFrame, permissions: DataFrame
) -> DataFrame:
    """Join each ``requested`` permission to the same user's ``permissions`` that cover it.

    One permission covers another if each of its securable levels is null or equal. Comparing a
    user's permissions pairwise would be quadratic. Instead, each requested permission is masked
    with every null pattern in the user's permissions (at most eight) and then equi-joined. The
    levels of the covering permission are returned in the ``securable`` struct.
    """
    join_keys = [*_USER_KEY, "permission"]
    null_pattern = F.struct(
        *(F.col(level).isNotNull().alias(level) for level in SECURABLE_COLUMNS)
    )
    null_patterns = permissions.groupBy(*join_keys).agg(
        F.collect_set(null_pattern).alias("patterns")
    )
    masked_securable = F.struct(
        *(F.when(F.col("pattern")[c], F.col(c)).alias(c) for c in SECURABLE_COLUMNS)
    )
    probes = lookup_join(requested, null_patterns, join_keys, "inner").withColumn(
        "pattern", F.explode("patterns")
    )
    probes = probes.select(*requested.columns, masked_securable.alias("securable"))
    candidates = permissions.withColumn("securable", F.struct(*SECURABLE_COLUMNS)).drop(
        *SECURABLE_COLUMNS
    )
    return probes.join(candidates, [*join_keys, "securable"])


def compute_effective_permissions(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each user's grants that are not covered by any of their denials."""
    permissions = checkpoint_to_parquet(resolve_user_permissions(members, grants))
    granted = permissions.filter(~F.col("is_deny")).drop("is_deny")
    denied = permissions.filter("is_deny").select(*_USER_KEY, *PERMISSION_COLUMNS)
    overridden = join_covering_permissions(granted, denied).select(
        *_USER_KEY, *PERMISSION_COLUMNS
    )
    return lookup_join(
        granted, overridden, [*_USER_KEY, *PERMISSION_COLUMNS], "left_anti"
    )
