"""Check that matching accesses to grants adds little shuffle overhead. All names are synthetic."""

import pytest

from tests.builders import day, create_df, record, table
from tests.compare import collect_row_counts
from tests.shuffles import shuffled
from trailkeep.operators.security import usage

ACCESS_COUNT = 2000


@pytest.mark.parametrize(
    ("report", "column", "expected"),
    [
        (usage.access_basis, "basis", {("granted",): ACCESS_COUNT}),
        (usage.unused_permissions, "permission", {("DELETE",): 19}),
    ],
)
def test_roles_without_matching_permission_cause_no_join_fanout(
    spark, report, column, expected
):
    databases = create_df(
        spark, "database_id long, database_name string", [(1, "shop")]
    )
    user = {"database_id": 1, "principal": "ann", "principal_type": "USER"}
    members = table(
        spark, "db_members", [{**user, "role_name": f"r{n}"} for n in range(20)]
    )
    schema_grant = {"database_id": 1, "schema_name": "app", "is_deny": False}
    permissions = enumerate(["SELECT"] + 19 * ["DELETE"])
    grants = [
        {**schema_grant, "grantee": f"r{n}", "permission": name}
        for n, name in permissions
    ]
    accesses = [
        record(day(1), database_principal_name="ann", object_name=f"t{n}")
        for n in range(ACCESS_COUNT)
    ]
    tables = (
        table(spark, "db_grants", grants),
        table(spark, "audit_archive", accesses),
    )
    with shuffled(spark) as shuffle_metrics:
        assert (
            collect_row_counts(report(databases, members, *tables).select(column))
            == expected
        )
    assert ACCESS_COUNT < shuffle_metrics["rows"] < 10 * ACCESS_COUNT
