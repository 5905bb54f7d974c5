"""Anomaly scoring of new sessions against each login's historical baseline.

Session features are indicators of data theft or misuse: event count, rows read, denials, accesses
to objects new to the login, and the share of events that were writes, at night, run as the owner
or impersonated. Each feature is compared with the login's archived sessions. For logins with
little history, the baseline is smoothed towards the global one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.audit.events import (
    ACCESS,
    LOGIN,
    is_denied,
    is_impersonated,
    is_write,
    drop_continuation_records,
)
from trailkeep.operators.audit.reports import SESSION_KEY, sum_by_session
from trailkeep.operators.joins import lookup_join, salted_lookup_join
from trailkeep.operators.security.inventory import OWNER_USER
from trailkeep.sources.datasets import Replace
from trailkeep.sources.folders import checkpoint_to_parquet
from trailkeep.sources.store import Store

WORKING_HOURS = (6, 21)

# Weight of the global prior, as an equivalent number of the login's own sessions.
_PRIOR_SESSIONS = 5
# Prevents an unbounded score for a small deviation from a zero-variance baseline.
_MIN_VARIANCE = 0.1

_CONTEXT_FEATURES = ("writes", "at_night", "as_owner", "impersonated")
_PRINCIPAL = "server_principal_id"
_FIRST_USES = "first_uses"
_BASELINES = "habits"


def _measure_expressions() -> dict[str, Column]:
    rows = F.regexp_extract("additional_information", r"<rows>([0-9]+)</rows>", 1)
    is_seen_before = (F.col("first_used") < F.col("event_time")).eqNullSafe(True)
    return {
        "event_count": F.lit(1),
        "rows_read": F.when(
            F.col("action_id") == "SEL", _clamp_to_finite(rows.try_cast("double"))
        ),
        "unfamiliar": F.col("object_name").isNotNull() & ~is_seen_before,
        "denied": is_denied(),
        "writes": is_write(),
        "at_night": ~F.hour("event_time").between(*WORKING_HOURS),
        "as_owner": F.col("database_principal_name") == OWNER_USER,
        "impersonated": is_impersonated(),
    }


def _clamp_to_finite(value: Column) -> Column:
    """Cap the value so a corrupt count with hundreds of digits cannot overflow sums to infinity."""
    return F.when(value > 1e200, 1e200).otherwise(value)


def _scale_measure(measure: str) -> Column:
    """Log-scale counts; convert context features to ratios so session length is not recounted."""
    return (
        F.col(measure) / F.col("event_count")
        if measure in _CONTEXT_FEATURES
        else F.log1p(measure)
    )


def _aggregate_sessions(records: DataFrame, first_uses: DataFrame) -> DataFrame:
    """Sum measures per session, computing most before the join to avoid shuffling text columns."""
    measures = _measure_expressions()
    pre_join_names = [
        name for name in measures if name not in ("event_count", "unfamiliar")
    ]
    pre_join_exprs = (measures[name].alias(name) for name in pre_join_names)
    events = drop_continuation_records(records).select(
        *SESSION_KEY, "event_time", *ACCESS, *pre_join_exprs
    )
    precomputed = {name: F.col(name) for name in pre_join_names}
    return sum_by_session(
        salted_lookup_join(events, first_uses, ACCESS), measures | precomputed
    )


def _most_common_login_names(records: DataFrame) -> DataFrame:
    """Return the most frequent login name for each principal."""
    name_counts = records.groupBy(_PRINCIPAL, LOGIN).agg(F.count(LOGIN).alias("count"))
    return name_counts.groupBy(_PRINCIPAL).agg(
        F.max(F.struct("count", LOGIN))[LOGIN].alias(LOGIN)
    )


@dataclass(frozen=True)
class SessionBaseline:
    """Each login's object access history and session measure moments, persisted in a store."""

    store: Store

    @classmethod
    def learn(cls, archive: DataFrame, store: Store) -> "SessionBaseline":
        """Compute baselines from the archive and save them to the store."""
        accesses = (
            drop_continuation_records(archive).filter("succeeded").groupBy(*ACCESS)
        )
        first_uses = checkpoint_to_parquet(
            accesses.agg(F.min("event_time").alias("first_used"))
        )
        measures = list(_measure_expressions())
        baselines = (
            _aggregate_sessions(archive, first_uses)
            .groupBy(_PRINCIPAL)
            .agg(
                F.count("*").alias("known_sessions"),
                *(
                    F.sum(_scale_measure(name)).alias(f"{name}_sum")
                    for name in measures
                ),
                *(
                    F.sum(_scale_measure(name) ** 2).alias(f"{name}_squares")
                    for name in measures
                ),
            )
        )
        store.commit(Replace(_FIRST_USES, first_uses), Replace(_BASELINES, baselines))
        return cls(store)

    def rank(self, records: DataFrame) -> DataFrame:
        """Return new sessions with a ``score`` and a ``main_signal``, most anomalous first.

        The score sums each measure's surprisal under a heavy-tailed distribution, so several
        elevated measures outrank a single extreme one.
        """
        timestamped = records.dropna(subset="event_time")
        sessions = _aggregate_sessions(timestamped, self.store.read(_FIRST_USES))
        baselines = self.store.read(_BASELINES)
        measures = list(_measure_expressions())
        moments = [name for name in baselines.columns if name != _PRINCIPAL]
        global_moments = baselines.agg(
            F.struct(*(F.sum(name).alias(name) for name in moments))
        ).scalar()
        principals = _most_common_login_names(timestamped).join(
            baselines, _PRINCIPAL, "left"
        )
        with_excesses = (
            lookup_join(sessions, principals, [_PRINCIPAL])
            .fillna(0, moments)
            .withColumn("everyone", global_moments)
            .withColumns({f"{name}_excess": _excess(name) for name in measures})
        )
        excesses = [F.col(f"{name}_excess") for name in measures]
        max_excess = F.nullif(F.greatest(*excesses), F.lit(0.0))
        signals = (
            F.when(excess == max_excess, name)
            for name, excess in zip(measures, excesses)
        )
        return with_excesses.select(
            LOGIN,
            *sessions.columns,
            "known_sessions",
            F.round(sum(F.log1p(excess * excess) for excess in excesses), 4).alias(
                "score"
            ),
            F.coalesce(*signals).alias("main_signal"),
        ).orderBy(F.desc("score"), "session_start")


def _excess(measure: str) -> Column:
    """Return the z-score of a session's measure against its baseline, floored at 0."""

    def smooth_moment(moment: str) -> Column:
        prior = F.col("everyone")[moment] / F.col("everyone.known_sessions")
        smoothed_sum = F.col(moment) + _PRIOR_SESSIONS * F.coalesce(prior, F.lit(0.0))
        return smoothed_sum / (F.col("known_sessions") + _PRIOR_SESSIONS)

    mean = smooth_moment(f"{measure}_sum")
    variance = smooth_moment(f"{measure}_squares") - mean * mean + _MIN_VARIANCE
    return F.greatest((_scale_measure(measure) - mean) / F.sqrt(variance), F.lit(0.0))
