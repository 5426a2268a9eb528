"""Classifier for the probability that a moving bus is slow, by location, line, time and weather."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    count,
    exp,
    lit,
    unwrap_udt,
    xxhash64,
)

from fleetwake.config import SLOW_SPEED_KMH
from fleetwake.functions.clock import instant
from fleetwake.functions.geo import WORLD_BOUNDS, is_in_box, grid_cell
from fleetwake.operators.fixes import filter_moving_rows
from fleetwake.plans.models.features import hour_slot, normalized_weather_condition
from fleetwake.plans.models.quality import EvaluationMetric, area_under_roc
from fleetwake.workspace import materialize

_NUM_HASH_FEATURES = 2**15
_FEATURE_GROUPS_PER_TASK = 250_000

# L2 regularization strength as an equivalent number of examples, independent of dataset size.
_PRIOR_STRENGTH = 10.0


def examples(history: DataFrame) -> DataFrame:
    """Return the rows of moving buses with valid coordinates, labelled with ``is_slow``."""
    moving_rows = filter_moving_rows(history).filter(is_in_box(WORLD_BOUNDS))
    return moving_rows.withColumn("is_slow", col("speed") < SLOW_SPEED_KMH)


@dataclass(frozen=True)
class DelayRiskModel:
    """Logistic regression on hashed features, which can also score null and unseen values."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DelayRiskModel":
        """Fit on the output of ``examples``, grouped by features and label and weighted by count."""
        feature_groups = materialize(
            train_df.groupBy(_traits().alias("_traits"), "is_slow").count()
        )
        num_groups, num_examples = feature_groups.agg(
            count("*"), F.sum("count")
        ).first()
        # One featureless example per class keeps the fit well defined with little or no data.
        pseudo_examples = train_df.sparkSession.range(2).selectExpr(
            "cast(array() AS array<string>)", "id = 0", "1L"
        )
        # Sorting fixes the summation order, which makes the fit deterministic.
        sorted_df = (
            feature_groups.union(pseudo_examples)
            .repartition(
                max(math.ceil(num_groups / _FEATURE_GROUPS_PER_TASK), 1), "_traits"
            )
            .sortWithinPartitions(xxhash64("_traits", "is_slow"))
            .withColumn("label", col("is_slow").cast("double"))
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_STRENGTH / (num_examples or 1),
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        return cls(estimator.fit(_hash_features(sorted_df, _NUM_HASH_FEATURES)))

    @classmethod
    def load(cls, path: str) -> "DelayRiskModel":
        """Load a model written by ``save``."""
        return cls(LogisticRegressionModel.load(f"{path}/regression"))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already contain a model."""
        self.regression.save(f"{path}/regression")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk`` to a batch or streaming DataFrame of history rows. ``speed`` is not used.

        The regression's own ``transform`` would iterate over all its sparse coefficients for every
        row. Looking up a row's few active features in a dense copy gives the same probability.
        """
        hashed = _hash_features(
            df.withColumn("_traits", _traits()), self.regression.numFeatures
        )
        weights = DenseVector(self.regression.coefficients.toArray())
        scaler = ElementwiseProduct(
            scalingVec=weights, inputCol="features", outputCol="effects"
        )
        terms = unwrap_udt("effects")["values"]
        log_odds = aggregate(
            terms, lit(self.regression.intercept), lambda acc, x: acc + x
        )
        risk = 1 / (1 + exp(-log_odds))
        return scaler.transform(hashed).select(*df.columns, risk.alias("risk"))


def train_and_test(
    history: DataFrame, split: datetime | str, model_path: str
) -> tuple[DataFrame, EvaluationMetric]:
    """Fit and save a model on the examples before ``split``, and evaluate it on the rest."""
    labelled = examples(history)
    is_train = col("event_time") < instant(split)
    model = DelayRiskModel.fit(labelled.filter(is_train))
    model.save(model_path)
    scored = model.score(labelled.filter(~is_train)).select(
        "id", "is_slow", "risk", "is_delayed"
    )
    scored = materialize(scored)
    metric = area_under_roc(scored, "is_slow", "risk", flag="is_delayed")
    metric.report(history.sparkSession, model_path)
    return scored.drop("is_delayed"), metric


def _traits() -> Column:
    features = {
        "cell": grid_cell().values(),
        "downtown": [col("is_delayed").eqNullSafe(True)],
        "route": ["route_id"],
        "line": ["route_id", "direction_id"],
        "slot": [hour_slot("event_time")],
        "weather": [normalized_weather_condition()],
    }
    return array(
        *[concat_ws(":", lit(name), *values) for name, values in features.items()]
    )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        numFeatures=num_features, inputCol="_traits", outputCol="features"
    ).transform(df)
