"""Risk scoring with logistic regression on hashed categorical features.

Feature hashing fixes the model size regardless of the number of logins or objects, so scoring
needs no join, and unseen values carry no weight.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.audit.events import LOGIN, is_denied
from trailkeep.operators.joins import salted_lookup_join
from trailkeep.operators.security.inventory import OWNER_USER

Features = Mapping[str, Column]

# A feature value needs about this many examples to overcome the L2 regularization.
_PRIOR_STRENGTH = 3.0

# Floating-point sums across partitions vary between runs; this many digits are reproducible.
_RISK_DIGITS = 5


def _feature_tokens(features: Features) -> Column:
    """Encode each feature as a ``name=value`` token, or just its name if the value is null."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    ).alias("tokens")


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    ).transform(df)


@dataclass(frozen=True)
class RiskModel:
    """A fitted risk model. Scoring must use the same features as training."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: Column,
        features: Features,
        num_features: int = 2**16,
        max_iter: int = 20,
    ) -> "RiskModel":
        """Fit a model of the probability that ``label`` is true, ignoring unlabelled rows."""
        labelled = df.filter(label.isNotNull())
        # One featureless example of each class keeps the fit defined if a class never occurs.
        smoothing = df.sparkSession.range(2, numPartitions=1).select(F.array(), "id")
        examples = labelled.select(
            _feature_tokens(features), label.cast("int").alias("label")
        )
        examples = examples.union(smoothing)
        regression = LogisticRegression(
            regParam=_PRIOR_STRENGTH / examples.count(),
            standardization=False,
            maxIter=max_iter,
        )
        return cls(regression.fit(_hash_features(examples, num_features)))

    @classmethod
    def load(cls, path: str) -> "RiskModel":
        """Load a saved model."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a path that does not exist yet."""
        self.regression.save(path)

    def score(self, df: DataFrame, features: Features) -> DataFrame:
        """Add a non-null ``risk`` column with values from 0 to 1."""
        hashed = _hash_features(
            df.select("*", _feature_tokens(features)), self.regression.numFeatures
        )
        risk = F.round(vector_to_array("probability")[1], _RISK_DIGITS)
        return self.regression.transform(hashed).select(*df.columns, risk.alias("risk"))


def _request_features() -> Features:
    """Return the request features that are available before the outcome is known."""
    return {
        "action": F.col("action_id"),
        "database": F.col("database_name"),
        "schema": F.col("schema_name"),
        "object": F.col("object_name"),
        "login": F.col(LOGIN),
        "login in schema": F.concat_ws("|", LOGIN, "schema_name"),
        "as owner": F.col("database_principal_name") == OWNER_USER,
        "time of day": F.floor(F.hour("event_time") / 3),
    }


def fit_denial_model(archive: DataFrame) -> RiskModel:
    """Fit a model that predicts whether a request is denied."""
    return RiskModel.fit(archive, is_denied(), _request_features())


def score_requests(model: RiskModel, records: DataFrame) -> DataFrame:
    """Add each request's ``risk`` of denial; high-risk requests that succeeded warrant review."""
    return model.score(records, _request_features())


def _join_prior_row(
    changes: DataFrame, target: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Features]:
    """Join each change to its target row; return the result and its feature expressions."""
    value_columns = [name for name in target.columns if name not in keys]
    before = F.col("before")

    def classify_change(name: str) -> Column:
        return (
            F.when(before.isNull() | (F.col("op") == "D"), "whole row")
            .when(F.col(name).eqNullSafe(before[name]), "kept")
            .when(F.col(name).isNull(), "erased")
            .otherwise("changed")
        )

    features = {
        "op": F.col("op"),
        "channel": F.col("channel"),
        "login": F.col("changed_by"),
        "hour": F.hour("changed_at"),
        "time of day": F.floor(F.hour("changed_at") / 3),
        "new first name": F.col("first_name"),
        **{f"effect on {name}": classify_change(name) for name in value_columns},
    }
    prior_rows = target.select(*keys, F.struct(*value_columns).alias("before"))
    return salted_lookup_join(changes, prior_rows, keys), features


def fit_tampering_model(
    changes: DataFrame, people: DataFrame, keys: Sequence[str]
) -> RiskModel:
    """Fit a model on the ``tampered`` labels to detect malicious changes to a people table."""
    joined, features = _join_prior_row(changes, people, keys)
    return RiskModel.fit(joined, F.col("tampered"), features)


def score_changes(
    model: RiskModel, changes: DataFrame, people: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each change's ``risk`` of being malicious."""
    return model.score(*_join_prior_row(changes, people, keys)).drop("before")
