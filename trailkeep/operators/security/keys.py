"""Reports on keys and certificates. The inventory holds no key material."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.graphs import find_root_nodes
from trailkeep.operators.joins import salted_lookup_join
from trailkeep.operators.security.inventory import with_database_name

USER_KEY_KINDS = ("symmetric", "certificate", "asymmetric")


def get_encryption_status(keys: DataFrame, databases: DataFrame) -> DataFrame:
    """Return each data key's encryption state and progress, with its database name if known."""
    return with_database_name(
        keys.filter(F.col("kind") == "data"), databases, "left"
    ).select(
        "key_id",
        "database_id",
        "database_name",
        "encryption_state",
        "percent_complete",
        "key_algorithm",
        "key_length",
    )


def list_user_keys(keys: DataFrame, databases: DataFrame) -> DataFrame:
    """Return all symmetric keys, certificates and asymmetric keys."""
    user_keys = keys.filter(F.col("kind").isin(*USER_KEY_KINDS))
    return with_database_name(user_keys, databases, "left").select(
        "key_id",
        "kind",
        "key_name",
        "server_instance_name",
        "database_id",
        "database_name",
        "key_algorithm",
        "key_length",
    )


def find_unrecoverable_data_keys(keys: DataFrame, databases: DataFrame) -> DataFrame:
    """Return active data keys whose certificate is missing or was never backed up."""
    active_keys = keys.filter(
        (F.col("kind") == "data") & ~F.col("encryption_state").eqNullSafe("unencrypted")
    ).select("key_id", "database_id", "protected_by")
    certificates = keys.filter(F.col("kind") == "certificate").select(
        F.col("key_id").alias("protected_by"),
        F.col("key_id").alias("certificate_id"),
        F.col("key_name").alias("certificate_name"),
        "backed_up_at",
    )
    problem = F.when(F.col("certificate_id").isNull(), "no_certificate").otherwise(
        "not_backed_up"
    )
    return (
        with_database_name(
            salted_lookup_join(active_keys, certificates, ["protected_by"]), databases
        )
        .filter(F.col("backed_up_at").isNull())
        .select(
            "key_id",
            "database_id",
            "database_name",
            problem.alias("problem"),
            "certificate_id",
            "certificate_name",
        )
    )


def resolve_key_chains(keys: DataFrame) -> DataFrame:
    """Resolve the root of each key's protection chain; ``status`` is 'rooted', 'broken' or 'cycle'."""
    nodes = keys.select(
        F.col("key_id").alias("node"), F.col("protected_by").alias("parent")
    )
    key_roots = find_root_nodes(nodes).toDF("key_id", "top_key_id", "depth")
    root_details = keys.select(
        F.col("key_id").alias("top_key_id"),
        F.col("kind").alias("top_kind"),
        F.when(F.col("protected_by").isNull(), "rooted")
        .otherwise("broken")
        .alias("status"),
    )
    return (
        keys.join(salted_lookup_join(key_roots, root_details, ["top_key_id"]), "key_id")
        .fillna("cycle", ["status"])
        .select("key_id", "kind", "status", "top_key_id", "top_kind", "depth")
    )
