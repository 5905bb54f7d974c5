"""Jobs that fit, save and apply each model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.times import Instant, timestamp_literal
from trailkeep.models import risk
from trailkeep.models.anomalies import SessionBaseline
from trailkeep.models.peers import find_peer_groups
from trailkeep.models.roles import propose_roles
from trailkeep.operators.audit.load import find_pending_records
from trailkeep.operators.versioning.table import PERIOD_COLUMNS
from trailkeep.plans.common import PERSON_KEY
from trailkeep.schemas import ARCHIVE_COLUMNS, RECORD_ID
from trailkeep.sources.datasets import Replace
from trailkeep.sources.folders import checkpoint_to_parquet, create_scratch_folder
from trailkeep.sources.store import Store
from trailkeep.sources.tables import read_table, read_tables


def denial_risk_model(
    spark: SparkSession, data_dir: str, cutoff: Instant = "2017-11-05"
) -> DataFrame:
    """Train a denial risk model on the archive before ``cutoff``; score the log from then on."""
    archive, log = read_tables(spark, data_dir, "audit_archive", "audit_log")
    in_scoring_period = F.col("event_time") >= timestamp_literal(cutoff)
    model = risk.fit_denial_model(archive.filter(~in_scoring_period))
    model.save(f"{create_scratch_folder(spark, 'denial-risk')}/model")
    scored = risk.score_requests(model, log.filter(in_scoring_period))
    return scored.select(*RECORD_ID, "succeeded", "risk").distinct()


def tampered_change_model(
    spark: SparkSession, data_dir: str, cutoff: Instant = "2017-11-12"
) -> DataFrame:
    """Train a tampering model on labelled changes before ``cutoff``; score changes from then on."""
    change_feed, persons = read_tables(spark, data_dir, "person_changes", "persons")
    changes = change_feed.distinct()
    person_attributes = persons.drop(*PERIOD_COLUMNS)
    in_scoring_period = F.col("changed_at") >= timestamp_literal(cutoff)
    model = risk.fit_tampering_model(
        changes.filter(~in_scoring_period), person_attributes, PERSON_KEY
    )
    model.save(f"{create_scratch_folder(spark, 'tampering-risk')}/model")
    scored = risk.score_changes(
        model, changes.filter(in_scoring_period), person_attributes, PERSON_KEY
    )
    return scored.select("change_id", "tampered", "risk")


def access_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-login baselines on the archive and rank unarchived sessions by anomaly score."""
    archive, log = read_tables(spark, data_dir, "audit_archive", "audit_log")
    baseline = SessionBaseline.learn(
        archive, Store(spark, create_scratch_folder(spark, "baseline"))
    )
    records = log.select(*RECORD_ID, *ARCHIVE_COLUMNS).drop("statement")
    return baseline.rank(
        checkpoint_to_parquet(find_pending_records(records, archive).distinct())
    )


def login_peer_groups(
    spark: SparkSession, data_dir: str, groups: int = 12
) -> DataFrame:
    """Cluster logins by schema usage and measure each login's distance from its peer group."""
    centroids_path = f"{create_scratch_folder(spark, 'peer-groups')}/mean-profiles"
    archive = read_table(spark, data_dir, "audit_archive")
    return find_peer_groups(archive, centroids_path, groups).members


def role_mining(spark: SparkSession, data_dir: str, role_cost: int = 50) -> DataFrame:
    """Propose roles that cover all audited access without owner privileges or public grants.

    Save the proposed memberships and grants, and return a summary of each role.
    """
    archive, databases, members, grants = read_tables(
        spark, data_dir, "audit_archive", "db_inventory", "db_members", "db_grants"
    )
    proposal = propose_roles(archive, databases, role_cost)
    store = Store(spark, create_scratch_folder(spark, "proposed-roles"))
    store.commit(
        Replace("members", proposal.members()), Replace("grants", proposal.grants())
    )
    return proposal.summary(members, grants)
