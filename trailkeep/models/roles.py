"""Role mining: propose least-privilege roles that cover observed usage.

Fewer roles are easier to manage but grant more unneeded permissions. Each database therefore
starts with one role per access type (read, write, execute). A schema, or a role's best candidate
object, is split off only if that removes enough unneeded permissions to justify another role.
Roles with identical members are then merged, which grants no additional access. A role contains
only object permissions that at least one member was observed to need.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.audit.events import LOGIN, OBJECT, drop_continuation_records
from trailkeep.operators.joins import lookup_join
from trailkeep.operators.security.inventory import (
    OWNER_USER,
    is_public_object_grant,
    is_user,
    required_permission,
    with_database_id,
)
from trailkeep.sources.folders import checkpoint_to_parquet

_ROLE_KEY = ("database_id", "role_name")
_PERMISSION_KEY = ("schema_name", "object_name", "permission")


@dataclass(frozen=True, eq=False)
class RoleProposal:
    """Proposed roles; ``needs`` has one row per user and used object permission, with its role."""

    needs: DataFrame

    def members(self) -> DataFrame:
        """Return the membership rows to add to the inventory."""
        principal_type = F.lit("USER").alias("principal_type")
        return self.needs.select(
            "database_id", "principal", principal_type, "role_name"
        ).distinct()

    def grants(self) -> DataFrame:
        """Return the grant rows to add to the inventory."""
        return self.needs.select(
            "database_id",
            "schema_name",
            "object_name",
            F.lit(None).cast("string").alias("column_name"),
            "permission",
            F.col("role_name").alias("grantee"),
            F.lit(False).alias("is_deny"),
        ).distinct()

    def summary(self, members: DataFrame, grants: DataFrame) -> DataFrame:
        """Summarize each role against the inventory's current ``members`` and ``grants``.

        ``new_users`` counts members without an account, ``owner_events`` counts events that ran
        with owner rights, and ``unused_share`` is the fraction of member-permission pairs not used.
        """
        unused_share = 1 - F.col("used") / (
            F.col("members").cast("double") * F.col("grants")
        )
        roles = self._content(grants).join(self._staffing(members), list(_ROLE_KEY))
        return roles.withColumn("unused_share", unused_share).drop("used")

    def _staffing(self, members: DataFrame) -> DataFrame:
        user_key = ["database_id", "principal"]
        accounts = members.filter(is_user()).select(
            *user_key, F.lit(True).alias("has_account")
        )
        return (
            lookup_join(self.members(), accounts.distinct(), user_key)
            .groupBy(*_ROLE_KEY)
            .agg(
                F.count("*").alias("members"),
                F.count_if(F.col("has_account").isNull()).alias("new_users"),
            )
        )

    def _content(self, grants: DataFrame) -> DataFrame:
        grant_key = ["database_id", *_PERMISSION_KEY]
        public_grants = grants.filter(is_public_object_grant()).select(
            *grant_key, F.lit(True).alias("public")
        )
        grant_usage = self.needs.groupBy(
            *_ROLE_KEY, "database_name", *_PERMISSION_KEY
        ).agg(
            F.count("*").alias("users"),
            F.sum("events").alias("events"),
            F.sum("owner_events").alias("owner_events"),
        )
        return (
            lookup_join(grant_usage, public_grants.distinct(), grant_key)
            .groupBy("database_id", "database_name", "role_name")
            .agg(
                F.count("*").alias("grants"),
                F.count("public").alias("public_grants_replaced"),
                F.sum("events").alias("covered_events"),
                F.sum("owner_events").alias("owner_events"),
                F.sum("users").alias("used"),
            )
        )


def propose_roles(
    archive: DataFrame, databases: DataFrame, role_cost: int = 50
) -> RoleProposal:
    """Mine roles for the given databases. A login acting as the owner gets its own user.

    Each additional role must remove at least ``role_cost`` unneeded user-permission pairs.
    """
    by_access_type = checkpoint_to_parquet(
        _get_required_permissions(archive, databases)
    )
    by_schema = _split_roles(
        by_access_type, F.col("schema_name"), role_cost, only_best=False
    )
    qualified_name = F.concat_ws(".", "schema_name", "object_name")
    return RoleProposal(
        _merge_roles_with_same_members(
            _split_roles(by_schema, qualified_name, role_cost, only_best=True)
        )
    )


def _split_roles(
    permissions: DataFrame, split_key: Column, role_cost: int, only_best: bool
) -> DataFrame:
    """Split roles by ``split_key`` wherever the saving is at least ``role_cost``.

    With ``only_best``, apply only the highest-saving split of each role.
    """
    keyed = permissions.withColumn("part", split_key)
    splits = _compute_split_savings(keyed).filter(F.col("saving") >= role_cost)
    if only_best:
        best_part = F.max_by("part", F.struct("saving", "part"))
        splits = splits.groupBy(*_ROLE_KEY).agg(best_part.alias("part"))
    splits = splits.select(*_ROLE_KEY, "part", F.lit(True).alias("splits"))
    role_name = F.when(F.col("splits"), F.concat_ws("_", "duty", "part")).otherwise(
        F.col("role_name")
    )
    renamed = lookup_join(keyed, splits, [*_ROLE_KEY, "part"]).withColumn(
        "role_name", role_name
    )
    return checkpoint_to_parquet(renamed.select(*permissions.columns))


def _compute_split_savings(permissions: DataFrame) -> DataFrame:
    """Compute ``saving``, the user-permission pairs removed by splitting off each ``part``.

    Members who do not use the part lose its grants; those who use only that part lose the rest.
    """
    only_part = F.when(F.min("part") == F.max("part"), F.min("part")).alias("part")
    members = permissions.groupBy(*_ROLE_KEY, "principal").agg(only_part)
    part_counts = permissions.groupBy(*_ROLE_KEY, "part").agg(
        F.count_distinct("principal").alias("users"),
        F.count_distinct(*_PERMISSION_KEY).alias("grants"),
    )
    single_part_users = members.groupBy(*_ROLE_KEY, "part").agg(
        F.count("*").alias("confined")
    )
    totals = single_part_users.groupBy(*_ROLE_KEY).agg(
        F.sum("confined").alias("all_users")
    )
    totals = totals.join(
        part_counts.groupBy(*_ROLE_KEY).agg(F.sum("grants").alias("all_grants")),
        list(_ROLE_KEY),
    )
    other_users = F.col("all_users") - F.col("users")
    other_grants = F.col("all_grants") - F.col("grants")
    saving = (
        other_users * F.col("grants") + F.coalesce("confined", F.lit(0)) * other_grants
    )
    joined = lookup_join(
        part_counts.join(single_part_users, [*_ROLE_KEY, "part"], "left"),
        totals,
        _ROLE_KEY,
    )
    return joined.select(*_ROLE_KEY, "part", saving.alias("saving"))


def _merge_roles_with_same_members(permissions: DataFrame) -> DataFrame:
    """Merge roles with identical members within a database, adding a ``_plus`` name suffix."""
    member_set_key = ["database_id", "member_set"]
    # Fingerprint each member set with two hash sums to avoid collecting it into a single row.
    hashes = (
        F.xxhash64(F.lit(salt), "principal").cast("decimal(38,0)") for salt in (1, 2)
    )
    roles = (
        permissions.select(*_ROLE_KEY, "principal")
        .distinct()
        .groupBy(*_ROLE_KEY)
        .agg(F.struct(*map(F.sum, hashes)).alias("member_set"))
    )
    merged_name = F.concat_ws("_", F.max("role_name"), F.when(F.count("*") > 1, "plus"))
    name_mapping = lookup_join(
        roles,
        roles.groupBy(*member_set_key).agg(merged_name.alias("merged_name")),
        member_set_key,
    )
    renamed = lookup_join(permissions, name_mapping, _ROLE_KEY).withColumn(
        "role_name", F.col("merged_name")
    )
    return checkpoint_to_parquet(renamed.select(*permissions.columns))


def _get_required_permissions(archive: DataFrame, databases: DataFrame) -> DataFrame:
    user = F.col("database_principal_name")
    permission = F.col("permission")
    principal = F.coalesce(F.nullif(user, F.lit(OWNER_USER)), LOGIN).alias("principal")
    usage = (
        drop_continuation_records(archive)
        .filter("succeeded")
        .groupBy(*OBJECT, principal, required_permission())
        .agg(
            F.count("*").alias("events"),
            F.count_if(user == OWNER_USER).alias("owner_events"),
        )
        .dropna()
    )
    access_type = F.when(permission == "SELECT", "reader").when(
        permission == "EXECUTE", "executor"
    )
    role_name = F.concat(F.lit("mined_"), access_type.otherwise("writer"))
    return with_database_id(usage, databases).withColumns(
        {"duty": role_name, "role_name": role_name}
    )
