"""Vulnerability assessment and rule-by-rule remediation of a security inventory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.security import checks, fixes
from trailkeep.operators.security.inventory import PERMISSION_COLUMNS, Inventory
from trailkeep.sources.datasets import Replace
from trailkeep.sources.store import Store


@dataclass(frozen=True)
class AssessmentRule:
    """A check, a description of its findings, and a fix that updates one inventory ``table``."""

    detail: str
    check: Callable[[Inventory], DataFrame]
    table: str
    fix: Callable[[Inventory], DataFrame]


# Rules keyed by their standard vulnerability assessment ID, in remediation order.
RULES = {
    "VA1245": AssessmentRule(
        detail="The owner is not the expected one, or server and database disagree about it.",
        check=lambda inventory: checks.check_owner(inventory.databases),
        table="databases",
        fix=lambda inventory: fixes.fix_owner(inventory.databases),
    ),
    "VA1143": AssessmentRule(
        detail="Only the owner can use the database, so routine work runs with full rights.",
        check=lambda inventory: checks.check_owner_only_access(
            inventory.databases, inventory.members
        ),
        table="members",
        fix=lambda inventory: fixes.add_reader(inventory.databases, inventory.members),
    ),
    "VA1054": AssessmentRule(
        detail="Every user holds this permission because it is granted to PUBLIC.",
        check=lambda inventory: checks.check_public_grants(
            inventory.databases, inventory.grants
        ),
        table="grants",
        fix=lambda inventory: fixes.revoke_grants(
            inventory.grants,
            fixes.build_public_revocations(inventory.databases, inventory.grants),
        ),
    ),
    "VA1219": AssessmentRule(
        detail="The database is not fully encrypted at rest.",
        check=lambda inventory: checks.check_encryption(
            inventory.databases, inventory.keys
        ),
        table="keys",
        fix=lambda inventory: fixes.add_data_keys(inventory.databases, inventory.keys),
    ),
}


def assess_inventory(
    inventory: Inventory, rule_ids: Sequence[str] = tuple(RULES)
) -> DataFrame:
    """Return one row per finding; permission columns are null for database-level findings."""
    if not rule_ids or not set(rule_ids) <= RULES.keys():
        raise ValueError(f"choose rules among {list(RULES)}, not {list(rule_ids)}")

    def evaluate_rule(rule_id: str) -> DataFrame:
        findings = RULES[rule_id].check(inventory)
        return findings.select(
            F.lit(rule_id).alias("rule_id"),
            "database_id",
            "database_name",
            *(
                c if c in findings.columns else F.lit(None).cast("string").alias(c)
                for c in PERMISSION_COLUMNS
            ),
            F.lit(RULES[rule_id].detail).alias("detail"),
        )

    return reduce(DataFrame.unionByName, map(evaluate_rule, dict.fromkeys(rule_ids)))


def remediate_inventory(inventory: Inventory, store: Store) -> list[Inventory]:
    """Apply each rule's fix in order, writing each corrected table to the store.

    Returns the original inventory followed by a snapshot after each fix.
    """
    snapshots = [inventory]
    for rule in RULES.values():
        columns = getattr(inventory, rule.table).columns
        store.commit(Replace(rule.table, rule.fix(snapshots[-1]).select(*columns)))
        snapshots.append(replace(snapshots[-1], **{rule.table: store.read(rule.table)}))
    return snapshots


def summarize_scans(snapshots: Sequence[Inventory]) -> DataFrame:
    """Scan each snapshot and count the databases that fail each rule and those that pass all rules."""

    def scan(scan_no: int, inventory: Inventory) -> DataFrame:
        """Return one row per finding, plus one row per database with a null ``rule_id``."""
        findings = assess_inventory(inventory).select("database_id", "rule_id")
        all_databases = inventory.databases.select("database_id", F.lit(None))
        return findings.union(all_databases).withColumn("scan_no", F.lit(scan_no))

    totals = (
        reduce(
            DataFrame.union,
            (scan(*indexed_snapshot) for indexed_snapshot in enumerate(snapshots)),
        )
        .groupBy("scan_no", "database_id")
        .agg(
            F.count("rule_id").alias("findings"),
            *(F.max(F.col("rule_id") == rule_id).alias(rule_id) for rule_id in RULES),
        )
        .groupBy("scan_no")
        .agg(
            F.count_if(F.col("findings") == 0).alias("clean_databases"),
            *(F.count_if(rule_id).alias(rule_id) for rule_id in RULES),
        )
    )
    # An empty inventory has no totals, but its scans must still be reported.
    scans = totals.sparkSession.range(len(snapshots)).select(
        F.col("id").cast("int").alias("scan_no")
    )
    return (
        scans.join(totals, "scan_no", "left")
        .fillna(0)
        .unpivot(
            ["scan_no", "clean_databases"], list(RULES), "rule_id", "failing_databases"
        )
        .select("scan_no", "rule_id", "failing_databases", "clean_databases")
    )
