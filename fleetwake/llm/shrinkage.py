"""Empirical-Bayes rates for nested groups, such as the hosts of a domain or the folders of a host.

Each group's rate has a beta prior. The prior mean is the parent's posterior mean excluding the
group's own rows, which avoids double counting. The prior strength maximises the marginal likelihood
of all groups' counts at that level. Sparse groups therefore shrink towards their parent, while
large groups are dominated by their own data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, log, zeroifnull

from fleetwake.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

# Candidate prior strengths in pseudo-counts: a geometric grid from 2 to 1,024, about 20% apart.
_PRIOR_STRENGTHS = [2 ** (step / 4) for step in range(4, 41)]


def fit_hierarchical_posteriors(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Fit the posterior Beta(``alpha``, ``beta``) of ``outcome`` for each leaf group.

    ``levels`` lists non-null columns, coarsest first, and the result includes each level's
    posterior mean as ``<level>_rate``. ``outcome`` is in [0, 1], or null if unknown. ``trials``
    counts the non-null outcomes, and a group with none falls back to its prior.
    """
    aggs = {"trials": F.count("outcome"), "hits": zeroifnull(F.sum("outcome"))}
    leaf_groups, trials, hits = materialize_with_metrics(
        df.groupBy(*levels).agg(*(expr.alias(name) for name, expr in aggs.items())),
        F.sum("trials"),
        F.sum("hits"),
    )
    # The global rate has a uniform prior.
    global_posterior = {
        "alpha": lit(1.0 + (hits or 0)),
        "beta": lit(1.0 + (trials or 0) - (hits or 0)),
    }
    parents = None
    for depth, level in enumerate(levels):
        groups = leaf_groups.groupBy(*levels[: depth + 1]).agg(
            *(F.sum(k).alias(k) for k in aggs)
        )
        if parents is None:
            groups = groups.withColumns(global_posterior)
        else:
            groups = groups.join(
                broadcast_if_small(parents.drop(*aggs)), list(levels[:depth])
            )
        parents = _shrink_to_parent(materialize(groups))
        parents = parents.withColumn(f"{level}_rate", F.expr("alpha / (alpha + beta)"))
    return parents.drop("hits")


def _shrink_to_parent(groups: DataFrame) -> DataFrame:
    """Replace the parent's ``alpha`` and ``beta`` on each group with the group's own posterior."""
    trials = col("trials")
    hits = col("hits")
    strength = col("strength")
    mean = (col("alpha") - hits) / (col("alpha") + col("beta") - trials)
    beta_binomial = (
        _log_rising_factorial(strength * mean, hits)
        + _log_rising_factorial(strength * (1 - mean), trials - hits)
        - _log_rising_factorial(strength, trials)
    )
    # Single-trial groups say nothing about strength. If there are no others, use maximum pooling.
    best_fit = (
        groups.filter(trials > 1)
        .withColumn("strength", explode(lit(_PRIOR_STRENGTHS)))
        .groupBy("strength")
        .agg(F.sum(beta_binomial).alias("log_likelihood"))
        .orderBy(desc("log_likelihood"), desc("strength"))
        .first()
    )
    best_strength = best_fit.strength if best_fit else _PRIOR_STRENGTHS[-1]
    return groups.withColumns(
        {
            "alpha": best_strength * mean + hits,
            "beta": best_strength * (1 - mean) + trials - hits,
        }
    )


def _log_rising_factorial(start: Column, count: Column) -> Column:
    """Compute lgamma(start + count) - lgamma(start) by Stirling's series, shifted up by 3."""

    def log_gamma_up_to_constant(x: Column) -> Column:
        z = x + 3
        series = (z - 0.5) * log(z) - z + 1 / (12 * z) - 1 / (360 * z**3)
        return series - log(x * (x + 1) * (x + 2))

    return log_gamma_up_to_constant(start + count) - log_gamma_up_to_constant(start)
