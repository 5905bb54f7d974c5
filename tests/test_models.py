from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import day, record, table
from tests.compare import collect_row_counts, collect_rows, run_sql
from trailkeep import Store
from trailkeep.models import risk
from trailkeep.models.anomalies import SessionBaseline
from trailkeep.models.peers import find_peer_groups
from trailkeep.models.roles import propose_roles
from trailkeep.operators.security.access import compute_effective_permissions
from trailkeep.operators.security.inventory import PERMISSION_BY_ACTION
from trailkeep.plans.common_sql import KEY_IS_ARCHIVED
from trailkeep.plans.learning import scoring
from trailkeep.sources.tables import read_table, read_tables


def roc_auc(scored: list[tuple[bool | None, float]]) -> float:
    """Return the ROC AUC: the probability that a positive example outscores a negative one."""
    pos, neg = (
        np.array([s for label, s in scored if label is target])
        for target in (True, False)
    )
    return (np.sign(pos[:, None] - neg[None, :]).mean() + 1) / 2


def test_denial_model_predicts_denials_on_later_records(spark, sample_dir):
    scored = collect_rows(scoring.denial_risk_model(spark, sample_dir))
    _, expected = run_sql(
        sample_dir,
        """SELECT DISTINCT file_name, audit_file_offset, succeeded FROM audit_log
           WHERE event_time >= '2017-11-05'""",
    )
    assert Counter(row[:3] for row in scored) == Counter(expected)
    assert 1 - roc_auc([row[2:] for row in scored]) > 0.75


def test_tampering_model_is_accurate_and_deterministic_on_later_changes(
    spark, sample_dir
):
    scored = collect_rows(scoring.tampered_change_model(spark, sample_dir))
    assert roc_auc([row[1:] for row in scored]) > 0.85
    assert Counter(scored) == collect_row_counts(
        scoring.tampered_change_model(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "plan", [scoring.denial_risk_model, scoring.tampered_change_model]
)
def test_edge_case_rows_get_valid_risk_scores(spark, awkward_dir, plan):
    scores = [row[-1] for row in collect_rows(plan(spark, awkward_dir))]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_reloaded_model_scores_identically_without_label_leakage(spark, tmp_path):
    model = risk.fit_denial_model(table(spark, "audit_archive", [record(day(1))]))
    model.save(str(tmp_path / "model"))
    denied_record = record(day(2), succeeded=False, additional_information="<details/>")
    requests_df = table(spark, "audit_log", [record(day(2)), denied_record])
    reloaded = risk.RiskModel.load(str(tmp_path / "model"))
    scores = [
        collect_row_counts(risk.score_requests(m, requests_df).select("risk"))
        for m in (model, reloaded)
    ]
    assert scores[0] == scores[1] and len(scores[0]) == 1


def test_injected_exfiltration_session_ranks_first(spark, tmp_path):
    def make_read(time, name: str, row_count: int, principal: int = 1) -> dict:
        details = f"<details><rows>{row_count}</rows></details>"
        identity = {
            "server_principal_id": principal,
            "server_principal_name": f"login {principal}",
        }
        return record(
            time, object_name=name, additional_information=details, **identity
        )

    def make_normal_reads(day_number: int) -> list[dict]:
        clerk_reads = [
            make_read(day(day_number, 10, minute), "orders", 2) for minute in range(3)
        ]
        export_reads = [
            make_read(day(day_number, 2, minute), "orders", 90_000, 2)
            for minute in range(30)
        ]
        return clerk_reads + export_reads

    archive_df = table(
        spark,
        "audit_archive",
        [row for n in range(1, 25) for row in make_normal_reads(n)],
    )
    SessionBaseline.learn(archive_df, Store(spark, str(tmp_path)))
    exfiltration = [
        make_read(day(26, 2, minute), f"table {minute}", 90_000) for minute in range(30)
    ]
    new_events_df = table(
        spark, "audit_log", [*make_normal_reads(26), *exfiltration, record(None)]
    )
    ranked_df = SessionBaseline(Store(spark, str(tmp_path))).rank(new_events_df)
    first, *others = collect_rows(
        ranked_df.select("server_principal_name", "session_start", "score")
    )
    assert first[:2] == ("login 1", day(26, 2))
    assert len(others) == 2 and all(first[2] > 5 * other[2] for other in others)


def test_every_new_event_is_in_one_ranked_session(spark, data_dir):
    ranked = collect_rows(
        scoring.access_anomaly_model(spark, data_dir).select("event_count", "score")
    )
    _, [(expected_event_count,)] = run_sql(
        data_dir,
        f"""SELECT count(*) FROM (SELECT DISTINCT * FROM audit_log) l
            WHERE sequence_number = 1 AND event_time IS NOT NULL AND NOT {KEY_IS_ARCHIVED}""",
    )
    counts, scores = zip(*ranked)
    assert sum(counts) == expected_event_count
    assert list(scores) == sorted(scores, reverse=True) and scores[-1] >= 0


def test_peer_groups_are_compact_and_deterministic_with_exact_distances(
    spark, sample_dir, tmp_path
):
    members_df = scoring.login_peer_groups(spark, sample_dir)
    members_pdf = pd.DataFrame(
        collect_rows(members_df), columns=members_df.columns
    ).set_index(members_df.columns[0])
    _, accesses = run_sql(
        sample_dir,
        """SELECT server_principal_name, schema_name FROM audit_archive
           WHERE succeeded AND sequence_number = 1""",
    )
    logins, schemas = (pd.Series(values) for values in zip(*accesses))
    profiles = pd.crosstab(logins, schemas, normalize="index")
    assert sorted(members_pdf.index) == sorted(profiles.index)
    offsets = profiles - profiles.groupby(members_pdf["peer_group"]).transform("mean")
    distances = np.linalg.norm(offsets.loc[members_pdf.index], axis=1)
    assert members_pdf["distance"].to_numpy() == pytest.approx(distances, abs=1e-7)
    assert (distances**2).sum() < 0.4 * ((profiles - profiles.mean()) ** 2).sum().sum()

    repartitioned_df = read_table(spark, sample_dir, "audit_archive").repartition(5)
    rerun_df = find_peer_groups(repartitioned_df, str(tmp_path / "means")).members
    assert collect_row_counts(rerun_df.drop("distance")) == collect_row_counts(
        members_df.drop("distance")
    )


@pytest.mark.parametrize("schemas", [["a", "a", "a"], ["a", "a", "b"]])
def test_fewer_profiles_than_groups_cluster_with_zero_distance(
    spark, tmp_path, schemas
):
    rows = [
        record(day(1), server_principal_name=n, schema_name=s)
        for n, s in zip("xyz", schemas)
    ]
    peer_groups = find_peer_groups(
        table(spark, "audit_archive", rows), str(tmp_path / "means")
    )
    group_sizes = collect_row_counts(
        peer_groups.members.select("peer_group", "distance")
    )
    assert sorted(group_sizes.values()) == sorted(Counter(schemas).values())
    assert all(distance == 0 for _, distance in group_sizes)


def test_fewer_logins_than_groups_over_many_schemas(spark, sample_dir, tmp_path):
    archive_df = read_table(spark, sample_dir, "audit_archive")
    login_col = "server_principal_name"
    top_logins_df = (
        archive_df.dropna(subset=login_col)
        .groupBy(login_col)
        .count()
        .orderBy(F.desc("count"))
        .limit(8)
    )
    members_df = find_peer_groups(
        archive_df.join(top_logins_df, login_col), str(tmp_path / "means")
    ).members
    assert sorted(collect_row_counts(members_df.select("peer_group")).values()) == 8 * [
        1
    ]


def test_rare_schemas_distinguish_profiles_at_high_cardinality(spark, tmp_path):
    accesses = [
        (f"wide {n}", f"common {schema}") for n in range(3) for schema in range(1200)
    ]
    accesses += [
        (f"{team} {n}", f"rare {team}") for team in "abcdefgh" for n in range(2)
    ]
    rows = [
        record(day(1), server_principal_name=login, schema_name=name)
        for login, name in accesses
    ]
    members_df = find_peer_groups(
        table(spark, "audit_archive", rows), str(tmp_path / "means")
    ).members
    assert sorted(collect_row_counts(members_df.select("peer_group")).values()) == [
        *8 * [2],
        3,
    ]


def test_anomaly_score_increases_with_read_size_at_any_scale(spark, tmp_path):
    def make_read(session_id: int, row_count: int) -> dict:
        return record(
            day(1, 12),
            session_id=session_id,
            additional_information=f"<rows>{row_count}</rows>",
        )

    training_df = table(spark, "audit_archive", [make_read(n, 10) for n in range(9)])
    baseline = SessionBaseline.learn(training_df, Store(spark, str(tmp_path)))
    reads = [make_read(digits, 10**digits - 1) for digits in (1, 12, 13, 19, 400)]
    ranked_df = baseline.rank(table(spark, "audit_archive", 2 * reads))
    assert [row.session_id for row in ranked_df.collect()] == [400, 19, 13, 12, 1]


def test_denial_model_is_deterministic(spark, awkward_dir):
    first, second = (
        collect_row_counts(scoring.denial_risk_model(spark, awkward_dir))
        for _ in range(2)
    )
    assert first and first == second


def test_mined_roles_cover_all_accesses_without_unused_grants(spark, data_dir):
    proposal = propose_roles(
        *read_tables(spark, data_dir, "audit_archive", "db_inventory")
    )
    allowed = compute_effective_permissions(proposal.members(), proposal.grants())
    allowed = set(collect_rows(allowed.drop("column_name", "only_public")))
    _, events = run_sql(
        data_dir,
        """SELECT database_id,
                  coalesce(nullif(database_principal_name, 'dbo'), server_principal_name),
                  schema_name, object_name, action_id
           FROM audit_archive JOIN db_inventory USING (database_name)
           WHERE succeeded AND sequence_number = 1""",
    )
    accesses = [(*event[:4], PERMISSION_BY_ACTION.get(event[4])) for event in events]
    required = [row for row in accesses if None not in row]
    assert set(required) <= allowed
    assert {(row[0], *row[2:]) for row in allowed} == {
        (row[0], *row[2:]) for row in required
    }
    summary_df = scoring.role_mining(spark, data_dir)
    assert collect_rows(summary_df.agg(F.sum("covered_events"))) == [(len(required),)]


def test_permission_sets_with_same_members_merge_into_one_role(spark):
    accesses = [("ann", "SEL"), ("bo", "SEL"), ("ann", "UPD"), ("ann", "EXEC")]
    rows = [
        record(day(1), database_principal_name=user, action_id=action)
        for user, action in accesses
    ]
    databases_df = table(
        spark, "db_inventory", [{"database_id": 1, "database_name": "shop"}]
    )
    members_df = propose_roles(
        table(spark, "audit_archive", rows), databases_df
    ).members()
    assert sorted(collect_row_counts(members_df.select("role_name")).values()) == [1, 2]


def test_role_is_split_only_when_benefit_outweighs_role_cost(spark):
    accesses = [(f"clerk {n}", "app", "orders") for n in range(10)]
    accesses += [
        ("admin", schema, f"t{n}") for schema in ("app", "vault") for n in range(5)
    ]
    rows = [
        record(
            day(1), database_principal_name=user, schema_name=schema, object_name=name
        )
        for user, schema, name in accesses
    ]
    archive_df = table(spark, "audit_archive", rows)
    databases_df = table(
        spark, "db_inventory", [{"database_id": 1, "database_name": "shop"}]
    )

    def count_clerk_grants(role_cost: int) -> int:
        proposal = propose_roles(archive_df, databases_df, role_cost)
        roles_df = proposal.members().where("principal = 'clerk 0'").select("role_name")
        return (
            proposal.grants()
            .join(roles_df, F.col("grantee") == F.col("role_name"))
            .count()
        )

    assert count_clerk_grants(role_cost=50) == 1
    assert count_clerk_grants(role_cost=500) == 11
