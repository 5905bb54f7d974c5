from dataclasses import fields

import pytest

from tests.builders import table
from tests.compare import collect_row_counts, collect_rows
from trailkeep import Inventory, Store
from trailkeep.operators.security import access, fixes
from trailkeep.operators.security.assessment import (
    RULES,
    assess_inventory,
    remediate_inventory,
)
from trailkeep.plans.common import read_inventory


def grant(grantee: str, *securable_parts: str | None, is_deny: bool = False) -> dict:
    securable = dict(
        zip(("schema_name", "object_name", "column_name"), securable_parts)
    )
    entry = {"permission": "SELECT", "grantee": grantee, "is_deny": is_deny}
    return {"database_id": 1, **securable, **entry}


@pytest.fixture(scope="module")
def states(spark, awkward_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("inventory")))
    return remediate_inventory(read_inventory(spark, awkward_dir), store)


def test_each_fix_resolves_only_its_own_findings(states):
    findings = [set(collect_rows(assess_inventory(inventory))) for inventory in states]
    for rule_id, before, after in zip(RULES, findings, findings[1:]):
        assert (
            after == {finding for finding in before if finding[0] != rule_id} != before
        )
    assert not findings[-1]


def test_remediation_is_idempotent(spark, tmp_path, states):
    store = Store(spark, str(tmp_path))
    remediate_inventory(states[-1], store)
    reloaded = Inventory.load(store)
    for field in fields(Inventory):
        assert collect_row_counts(getattr(reloaded, field.name)) == collect_row_counts(
            getattr(states[-1], field.name)
        )


def test_new_data_keys_get_unique_unreferenced_ids(states):
    before_df = states[0].keys
    after_df = states[-1].keys
    new_ids = [
        row[0]
        for row in (
            collect_row_counts(after_df) - collect_row_counts(before_df)
        ).elements()
    ]
    used_ids = {
        key_id
        for row in collect_rows(before_df.select("key_id", "protected_by"))
        for key_id in row
    }
    assert not collect_row_counts(before_df) - collect_row_counts(after_df)
    assert new_ids and len(set(new_ids) - used_ids) == len(new_ids)


def test_assessment_runs_only_selected_rules(states):
    assert set(
        collect_rows(assess_inventory(states[0], ["VA1219"]).select("rule_id"))
    ) == {("VA1219",)}
    with pytest.raises(ValueError):
        assess_inventory(states[0], ["VA0000"])


def test_fix_owner_updates_only_named_databases(spark):
    databases_df = table(
        spark, "db_inventory", [{"database_name": name} for name in "ab"]
    )
    fixed_df = fixes.fix_owner(databases_df, b"\x07", names=["a"])
    assert sorted(
        collect_rows(
            fixed_df.select("database_name", "owner_sid", "dbo_sid", "changed")
        )
    ) == [
        ("a", b"\x07", b"\x07", True),
        ("b", None, None, False),
    ]


def test_revoking_object_grant_preserves_column_grants_and_denies(spark):
    revoked = grant("ann", "app", "t")
    other_grants = [
        grant("ann", "app", "t", "c"),
        grant("ann", "app", "t", is_deny=True),
    ]
    grants_df = table(spark, "db_grants", [revoked, revoked, *other_grants])
    remaining_df = fixes.revoke_grants(grants_df, table(spark, "db_grants", [revoked]))
    assert collect_row_counts(remaining_df) == collect_row_counts(
        table(spark, "db_grants", other_grants)
    )


def test_deny_overrides_only_grants_within_its_scope(spark):
    memberships = [
        ("ann", "USER", "staff"),
        ("staff", "ROLE", "all"),
        ("all", "ROLE", "staff"),
    ]
    members = [
        {
            "database_id": 1,
            "principal": name,
            "principal_type": principal_type,
            "role_name": role,
        }
        for name, principal_type, role in memberships
    ]
    grants = [
        grant("all", "vault", is_deny=True),
        grant("ann", "vault", "keys"),
        grant("Public", None, "secret", is_deny=True),
        grant("staff", "app", "secret", "c"),
        grant("all", "app"),
        grant("PUBLIC", "app"),
        grant("public", "app", "news"),
        grant("bo", "app", "payroll"),
    ]
    permissions_df = access.compute_effective_permissions(
        table(spark, "db_members", members), table(spark, "db_grants", grants)
    )
    assert collect_row_counts(
        permissions_df.select("principal", "schema_name", "object_name", "only_public")
    ) == {
        ("ann", "app", None, False): 1,
        ("ann", "app", "news", True): 1,
    }
