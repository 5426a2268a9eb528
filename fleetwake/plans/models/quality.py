"""Evaluation metrics that compare a model with a simple baseline on held-out data."""

import json
import logging
import time
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from fleetwake.sources import storage

# Scores are binned to bound the number of rows collected to the driver for ranking.
_SCORE_BINS = 1000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationMetric:
    """A metric's value for a model and its baseline; ``None`` where undefined for the data."""

    measure: str
    rows: int
    model: float | None
    baseline: float | None

    def report(self, spark: SparkSession, model_path: str) -> None:
        """Log the metric and save it under ``model_path``, keeping the results of earlier runs."""
        payload = json.dumps(asdict(self))
        _log.info("Held-out quality of %s: %s", model_path, payload)
        storage.write_if_absent(
            spark, f"{model_path}/quality/{time.time_ns()}.json", payload
        )


def mean_absolute_error(
    test_df: DataFrame, label_col: str, prediction_col: str, baseline: Column | str
) -> EvaluationMetric:
    """Compute the mean absolute error of the model and baseline predictions; lower is better."""
    predictions = test_df.select(label_col, prediction_col, baseline).toDF(
        "actual", "model", "baseline"
    )
    metrics = predictions.selectExpr(
        "count(*)", "avg(abs(model - actual))", "avg(abs(baseline - actual))"
    )
    return EvaluationMetric("mean_absolute_error", *metrics.first())


def area_under_roc(
    test_df: DataFrame, label_col: str, probability_col: str, flag: str
) -> EvaluationMetric:
    """Compute ROC AUC for the model's ``probability_col`` and for the boolean baseline ``flag``."""
    score_bin = floor(col(probability_col) * _SCORE_BINS)
    counts = (
        test_df.groupBy(label_col, score_bin, col(flag).eqNullSafe(True))
        .count()
        .collect()
    )
    return EvaluationMetric(
        "area_under_roc",
        sum(count for *_, count in counts),
        _auc_from_counts((label, score, count) for label, score, _, count in counts),
        _auc_from_counts((label, score, count) for label, _, score, count in counts),
    )


def _auc_from_counts(counts: Iterable[tuple[bool, int, int]]) -> float | None:
    positives, negatives = Counter(), Counter()
    for label, score, count in counts:
        (positives if label else negatives)[score] += count
    concordant_pairs = negatives_below = 0
    for score in sorted(positives | negatives):
        concordant_pairs += positives[score] * (negatives_below + negatives[score] / 2)
        negatives_below += negatives[score]
    total_pairs = positives.total() * negatives.total()
    return concordant_pairs / total_pairs if total_pairs else None
