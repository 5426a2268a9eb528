"""Document quality scoring from text features and a host and section prior.

A logistic regression over surface features of the text provides each document's evidence. The prior
is the rate of good documents in the same host and section, shrunk towards the host and corpus-wide
rates.
"""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from fleetwake.llm.shrinkage import fit_hierarchical_posteriors
from fleetwake.llm.text import as_strings, code_points, in_categories, iter_slices
from fleetwake.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

# Unicode categories for the character-ratio features: letters, uppercase, digits and symbols.
_UNICODE_CATEGORY_GROUPS = (("L", "M"), ("Lu",), ("N",), ("P", "S"))
_SENTENCE_ENDS = tuple('.?!"。？！')
_NEWTON_STEPS = 30
_L2_PENALTY = 1.0
# Features are clipped at this many standard deviations; more extreme values add no information.
_MAX_Z_SCORE = 6.0


class _Classifier(NamedTuple):
    """Logistic regression over an intercept, the standardised features and their squares."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix. Squared terms capture low quality at both feature extremes."""
        scaled = ((features - self.centre) / self.scale).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        return np.column_stack([np.ones(len(scaled)), scaled, scaled**2 / _MAX_Z_SCORE])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    section: Column,
    min_score: float = 0.5,
    training_rows: int = 200_000,
) -> DataFrame:
    """Score ``docs(doc_id, text)`` with a model trained on 0/1 ``labels(doc_id, quality)``.

    ``host`` and ``section`` (a path prefix) identify a document's origin; ``extract_host`` and
    ``extract_section`` derive them from a URL. The text classifier is fitted on a hash-based sample
    of at most ``training_rows`` labelled documents. Host and section rates include every document,
    using its label if present and its ``text_score`` otherwise.

    Returns ``doc_id``, ``host``, ``section``, ``text_score``, ``host_rate``, ``section_rate``, the
    posterior ``quality_score``, and ``keep``, which is true if that score is at least
    ``min_score``. Each document is excluded from its own prior. Null or blank texts score 0 and
    are excluded from fitting. A null host or section is treated as empty, null labels are ignored,
    and multiple labels for one id are averaged. Without labels every text scores 0.5. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    group_cols = [
        coalesce(column.cast("string"), lit("")).alias(name)
        for name, column in (("host", host), ("section", section))
    ]
    features = arrow_udf(_extract_features, "array<float>")("text")
    avg_labels = materialize(
        labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    )
    is_example = col("label").isNotNull() & col("measures").isNotNull()
    df, example_count = materialize_with_metrics(
        docs.select("doc_id", *group_cols, features.alias("measures")).join(
            avg_labels, "doc_id", "left"
        ),
        count_if(is_example),
    )
    text_logit, base_logit = _fit_classifier(
        _sample(df.filter(is_example), example_count, training_rows)
    )

    outcome = when(
        col("measures").isNotNull(), coalesce("label", _sigmoid(col("logit")))
    )
    df = materialize(
        df.withColumn("logit", text_logit)
        .withColumn("outcome", outcome)
        .drop("measures")
    )
    posteriors = broadcast_if_small(
        fit_hierarchical_posteriors(df, ["host", "section"])
    )
    alpha = col("alpha") - col("outcome")
    beta = col("beta") - (1 - col("outcome"))
    # The lower bound only guards against rounding: the prior adds a positive pseudo-count to both.
    prior_logit = log(greatest(alpha, lit(1e-9)) / greatest(beta, lit(1e-9)))
    score = _sigmoid(col("logit") - base_logit + prior_logit)
    return df.join(posteriors, ["host", "section"]).select(
        "doc_id",
        "host",
        "section",
        _sigmoid(col("logit")).alias("text_score"),
        "host_rate",
        "section_rate",
        score.alias("quality_score"),
        (score >= min_score).alias("keep"),
    )


def _sigmoid(logit: Column) -> Column:
    return coalesce(1 / (1 + exp(-logit)), lit(0.0))


def _sample(examples: DataFrame, example_count: int, max_rows: int) -> pa.Table:
    bucket = pmod(xxhash64("doc_id", "measures"), lit(max(example_count, 1)))
    sample = examples.select(bucket.alias("lot"), "measures", "label").filter(
        col("lot") < max_rows
    )
    return sample.orderBy(*sample.columns).limit(max_rows).toArrow()


def _to_feature_matrix(features: pa.Array, num_features: int) -> np.ndarray:
    """Return a matrix with one row per non-null feature list."""
    return features.flatten().to_numpy().astype(np.float64).reshape(-1, num_features)


def _fit_classifier(examples: pa.Table) -> tuple[Column, float]:
    """Fit the classifier and return its logit for ``measures`` and the training base-rate logit."""
    if not examples.num_rows:
        return when(col("measures").isNotNull(), 0.0), 0.0
    num_features = len(examples["measures"][0])
    features = _to_feature_matrix(examples["measures"].combine_chunks(), num_features)
    labels = examples["label"].to_numpy()
    model = _Classifier(features.mean(axis=0), features.std(axis=0) + 0.01)
    design_matrix = model.terms(features)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (predicted - labels) + _L2_PENALTY * weights
        hessian = (design_matrix.T * (predicted * (1 - predicted))) @ design_matrix
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    model = model._replace(weights=weights)

    def predict_logits(batch: pa.Array) -> pa.Array:
        is_blank = batch.is_null().to_numpy(False)
        logits = np.zeros(len(batch))
        logits[~is_blank] = (
            model.terms(_to_feature_matrix(batch, num_features)) @ model.weights
        )
        return pa.array(logits, mask=is_blank)

    base_logit = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    return arrow_udf(predict_logits, "double")("measures"), base_logit


def _extract_features(batch: pa.Array) -> pa.Array:
    """Extract surface features that need no vocabulary; blank texts yield null."""
    features = []
    for chunk in iter_slices(batch):
        texts = list(as_strings(chunk))
        codes, text_indices = code_points(texts)
        category_counts = [
            np.bincount(
                text_indices[in_categories(codes, *categories)], minlength=len(texts)
            )
            for categories in _UNICODE_CATEGORY_GROUPS
        ]
        for text, counts in zip(texts, np.column_stack(category_counts)):
            features.append(
                [*(counts / len(text)), *_word_and_line_features(text)]
                if text.strip()
                else None
            )
    return pa.array(features, pa.list_(pa.float32()))


def _word_and_line_features(text: str) -> list[float]:
    """Compute length, diversity and repetition features over a text's words and lines."""
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    return [
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]
