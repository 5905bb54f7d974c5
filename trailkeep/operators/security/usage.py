"""Compare the security inventory with the audit archive for audit coverage and permission usage.

The archive is read once and aggregated before it is joined to the inventory, so a database with
most of the traffic does not skew the joins.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.audit.events import (
    LOGIN,
    OBJECT,
    is_write,
    drop_continuation_records,
)
from trailkeep.operators.joins import join_many_to_many, lookup_join
from trailkeep.operators.security.access import normalize_grants, resolve_user_grantees
from trailkeep.operators.security.inventory import (
    OWNER_USER,
    PERMISSION_BY_ACTION,
    PERMISSION_COLUMNS,
    SECURABLE_COLUMNS,
    is_ordinary_user,
    is_public_object_grant,
    required_permission,
    with_database_id,
    with_database_name,
)
from trailkeep.sources.folders import checkpoint_to_parquet

# An audit record identifies a user, an object and an action, but never a column.
_USAGE_KEY = ("database_id", "principal", "schema_name", "object_name", "permission")


def compute_audit_coverage(
    databases: DataFrame,
    audit_specs: DataFrame,
    archive: DataFrame,
    max_inactivity: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return each database's audit ``status``: 'unaudited', 'silent' or 'ok'.

    An audited database is 'silent' if it has no event within ``max_inactivity`` of the archive's
    latest event.
    """
    audited = audit_specs.filter(
        F.col("enabled") & (F.col("action_group") == "OBJECT_ACCESS")
    )
    archive_stats = checkpoint_to_parquet(
        archive.groupBy("database_name").agg(
            F.count("*").alias("archive_rows"), F.max("event_time").alias("last_event")
        )
    )
    is_recent = (
        archive_stats.agg(F.max("last_event")).scalar() - F.col("last_event")
        <= max_inactivity
    )
    status = F.when(F.col("enabled").isNull(), "unaudited").when(is_recent, "ok")
    return (
        databases.join(archive_stats, "database_name", "left")
        .join(
            audited.select("database_name", "enabled").distinct(),
            "database_name",
            "left",
        )
        .fillna(0, ["archive_rows"])
        .withColumn("status", status.otherwise("silent"))
        .select("database_id", "database_name", "status", "archive_rows", "last_event")
    )


def summarize_owner_usage(
    databases: DataFrame, members: DataFrame, archive: DataFrame
) -> DataFrame:
    """Summarize each login's activity as database owner and flag databases with no ordinary user."""
    is_owner = F.col("database_principal_name") == OWNER_USER
    login_counts = checkpoint_to_parquet(
        drop_continuation_records(archive)
        .groupBy("database_name", F.when(is_owner, F.col(LOGIN)).alias(LOGIN))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_owner).alias("dbo_events"),
            F.count_if(is_owner & is_write()).alias("dbo_writes"),
        )
    )
    totals = login_counts.groupBy("database_name").agg(
        F.sum("events").alias("all_events")
    )
    user_flags = members.groupBy("database_id").agg(
        F.max(is_ordinary_user()).alias("has_users")
    )
    database_stats = databases.join(user_flags, "database_id", "left").join(
        totals, "database_name"
    )
    owner_logins = login_counts.filter(F.col("dbo_events") > 0)
    return lookup_join(owner_logins, database_stats, ["database_name"], "inner").select(
        "database_id",
        "database_name",
        LOGIN,
        "dbo_events",
        "dbo_writes",
        (F.col("dbo_events") / F.col("all_events")).alias("event_share"),
        (~F.col("has_users").eqNullSafe(True)).alias("owner_only"),
    )


def filter_non_owner_accesses(archive: DataFrame) -> DataFrame:
    """Return successful object accesses by non-owners, with the ``permission`` each required."""
    return (
        drop_continuation_records(archive)
        .filter(F.col("succeeded") & (F.col("database_principal_name") != OWNER_USER))
        .withColumn("permission", required_permission())
        .dropna(subset=["object_name", "permission"])
    )


def summarize_public_grant_usage(
    databases: DataFrame, grants: DataFrame, archive: DataFrame
) -> DataFrame:
    """Count the uses and distinct users of each object permission granted to PUBLIC."""
    grant_key = ["database_id", "schema_name", "object_name", "permission"]
    public_grants = (
        grants.filter(is_public_object_grant()).select(*grant_key).distinct()
    )
    usage = (
        filter_non_owner_accesses(archive)
        .groupBy(*OBJECT, "permission")
        .agg(
            F.count("*").alias("use_count"),
            F.count_distinct("database_principal_name").alias("user_count"),
            F.max("event_time").alias("last_used"),
        )
    )
    return (
        lookup_join(
            with_database_name(public_grants, databases), usage, [*OBJECT, "permission"]
        )
        .fillna(0, ["use_count", "user_count"])
        .select(*grant_key, "use_count", "user_count", "last_used")
    )


def find_dormant_users(
    databases: DataFrame,
    members: DataFrame,
    grants: DataFrame,
    archive: DataFrame,
    max_inactivity: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return dormant users with their role and grant counts.

    A user is dormant if they have no successful event within ``max_inactivity`` of the archive's
    latest event.
    """
    user_key = ["database_id", "principal"]
    users = members.filter(is_ordinary_user()).groupBy(*user_key)
    users = users.agg(F.count_distinct("role_name").alias("role_count"))
    user_grants = (
        grants.filter(~F.col("is_deny"))
        .distinct()
        .withColumnRenamed("grantee", "principal")
    )
    user_grants = user_grants.groupBy(*user_key).agg(F.count("*").alias("grant_count"))
    activity = checkpoint_to_parquet(
        archive.groupBy(
            "database_name", F.col("database_principal_name").alias("principal")
        ).agg(
            F.max(F.when(F.col("succeeded"), F.col("event_time"))).alias("last_seen"),
            F.max("event_time").alias("last_attempt"),
        )
    )
    last_seen = F.col("last_seen")
    archive_end = activity.agg(F.max("last_attempt")).scalar()
    return (
        with_database_name(users.join(user_grants, user_key, "left"), databases)
        .join(activity, ["database_name", "principal"], "left")
        .filter(last_seen.isNull() | (archive_end - last_seen > max_inactivity))
        .fillna(0, ["grant_count"])
        .select(*user_key, "last_seen", "role_count", "grant_count")
    )


def access_basis(
    databases: DataFrame, members: DataFrame, grants: DataFrame, archive: DataFrame
) -> DataFrame:
    """Classify how each user is authorized for each object permission they have used.

    The ``basis`` is 'denied' if the user has a denial covering the whole object, regardless of
    their grants. Otherwise it is 'granted', or 'public' if revoking the object grants of PUBLIC
    would remove the access, or 'none' if no grant in the inventory explains the access. A column
    grant counts for its object unless that column is denied.
    """

    def is_effective(grant: Column) -> Column:
        def overrides_grant(denial: Column) -> Column:
            level_matches = (
                denial[n].isNull() | denial[n].eqNullSafe(grant[n])
                for n in SECURABLE_COLUMNS
            )
            return F.least(denial["is_deny"], *level_matches)

        return ~grant["is_deny"] & ~F.exists("entries", overrides_grant)

    def is_effective_after_public_revoke(grant: Column) -> Column:
        return is_effective(grant) & ~(
            grant["is_public"] & grant["object_name"].isNotNull()
        )

    basis = (
        F.when(
            F.exists("entries", lambda e: e["is_deny"] & e["column_name"].isNull()),
            "denied",
        )
        .when(F.exists("entries", is_effective_after_public_revoke), "granted")
        .when(F.exists("entries", is_effective), "public")
        .otherwise("none")
    )
    usage = checkpoint_to_parquet(_aggregate_permission_usage(databases, archive))
    is_public = F.col("grantee").isNull().alias("is_public")
    entries = F.collect_set(F.struct("scope.*", "column_name", "is_deny", is_public))
    matched_grants = (
        _match_usage_to_grants(usage, members, grants)
        .groupBy(*_USAGE_KEY)
        .agg(entries.alias("entries"))
    )
    return lookup_join(usage, matched_grants, _USAGE_KEY).select(
        *usage.columns, basis.alias("basis")
    )


def unused_permissions(
    databases: DataFrame, members: DataFrame, grants: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the grants with no recorded use by any user who holds them.

    A grant to a role or to PUBLIC is one row, as it takes one statement to revoke. Grants to the
    owner, and permissions whose use leaves no audit record, are excluded.
    """
    grant_key = ["database_id", "grantee", *PERMISSION_COLUMNS]
    is_auditable_grant = F.col("permission").isin(
        *PERMISSION_BY_ACTION.values()
    ) & ~F.col("is_deny")
    auditable_grants = normalize_grants(
        grants.filter(is_auditable_grant & (F.col("grantee") != OWNER_USER))
    )
    used = _match_usage_to_grants(
        checkpoint_to_parquet(_aggregate_permission_usage(databases, archive)),
        members,
        grants,
    ).select("database_id", "grantee", "scope.*", "column_name", "permission")
    unused = with_database_name(
        lookup_join(auditable_grants, used.distinct(), grant_key, "left_anti"),
        databases,
    )
    return unused.fillna("PUBLIC", ["grantee"]).select(*grant_key)


def _aggregate_permission_usage(databases: DataFrame, archive: DataFrame) -> DataFrame:
    totals = (
        filter_non_owner_accesses(archive)
        .groupBy(
            *OBJECT, F.col("database_principal_name").alias("principal"), "permission"
        )
        .agg(F.count("*").alias("use_count"), F.max("event_time").alias("last_used"))
    )
    return with_database_id(totals, databases).select(
        *_USAGE_KEY, "use_count", "last_used"
    )


def _match_usage_to_grants(
    usage: DataFrame, members: DataFrame, grants: DataFrame
) -> DataFrame:
    """Join each usage row to its user's grants and denials whose ``scope`` includes its object.

    Each usage row generates lookup keys at the object, schema or database level, but only for the
    user's grantees that have an entry for that permission at that level. A grantee has at most four
    levels per permission, so grants never fan out to all the users who hold them.
    """

    def build_scope(schema: Column, name: Column) -> Column:
        return F.struct(schema.alias("schema_name"), name.alias("object_name")).alias(
            "scope"
        )

    schema = F.col("schema_name")
    name = F.col("object_name")
    by_schema = F.col("by_schema")
    by_name = F.col("by_name")
    grantee_key = ["database_id", "grantee"]
    entries = normalize_grants(
        grants.filter(F.col("permission").isin(*PERMISSION_BY_ACTION.values()))
    )
    scoped_grants = checkpoint_to_parquet(entries).select(
        "*", build_scope(schema, name)
    )
    grant_levels = scoped_grants.select(
        *grantee_key,
        "permission",
        schema.isNotNull().alias("by_schema"),
        name.isNotNull().alias("by_name"),
    )
    user_levels = checkpoint_to_parquet(
        lookup_join(
            resolve_user_grantees(members),
            grant_levels.distinct(),
            grantee_key,
            "inner",
        )
    )
    scoped_usage = (
        join_many_to_many(
            usage.select(*_USAGE_KEY),
            user_levels,
            ["database_id", "principal", "permission"],
        )
        .filter(~by_schema | schema.isNotNull())
        .select(
            *_USAGE_KEY,
            "grantee",
            build_scope(F.when(by_schema, schema), F.when(by_name, name)),
        )
    )
    join_keys = [*grantee_key, "permission", "scope"]
    return lookup_join(
        scoped_usage,
        scoped_grants.drop("schema_name", "object_name"),
        join_keys,
        "inner",
    )
