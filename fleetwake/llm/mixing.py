"""Temperature mixing: compute a token budget for each source and sample documents to fill it.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of
1 keeps the corpus proportions; towards 0 the weights become uniform and small sources are repeated.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from fleetwake.workspace import broadcast_if_small, materialize

_BISECTION_STEPS = 50
_ADDED_COLUMNS = ("epoch", "position", "source_weight", "source_budget", "exponent")


class MixTarget(NamedTuple):
    """Constraints on the data mix.

    ``entropy`` is the target entropy of the weights, as a fraction of that of uniform weights.
    ``max_epochs`` limits the passes over a source and takes precedence if the two conflict.
    ``size`` is the number of tokens to sample, as a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    size: float = 1.0


def choose_exponent(size_histogram: Mapping[int, int], target: MixTarget) -> float:
    """Return the exponent closest to 1 that meets ``target``, given the source count per size."""
    if not 0 < target.size <= target.max_epochs:
        raise ValueError("The size of the mix must be positive and at most max_epochs.")
    source_count = sum(size_histogram.values())
    if source_count < 2:
        return 1.0
    budget = target.size * _power_sum(size_histogram, 1)

    def meets_entropy_target(exponent: float) -> bool:
        normaliser = _power_sum(size_histogram, exponent)
        weights = (
            (size**exponent / normaliser, count)
            for size, count in size_histogram.items()
        )
        entropy = -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )
        return entropy >= target.entropy * math.log(source_count)

    def is_within_epoch_limit(exponent: float) -> bool:
        max_token_weight = min(size_histogram) ** (exponent - 1) / _power_sum(
            size_histogram, exponent
        )
        return max_token_weight * budget <= target.max_epochs

    entropy_exponent = _bisect(meets_entropy_target, wanted=1.0, safe=0.0)
    return _bisect(is_within_epoch_limit, wanted=entropy_exponent, safe=1.0)


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, as a measure of size that needs no tokenizer."""
    return regexp_count(text, lit(r"\S+"))


def mix_sources(
    docs: DataFrame, tokens: Column, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Sample from ``docs(doc_id, source)``, sized by ``tokens``, up to each source's token budget.

    A source's n documents are hashed into about sqrt(n) blocks. Each epoch reads the blocks in a
    new order, and the last epoch stops before the first document that would exceed the budget.
    Token counts are pre-aggregated by id, so a window partition holds the ids of one block or the
    block totals of one source, never all the rows of a source or id.

    Returns one row per sample: the columns of ``docs``; ``n_tokens``; a 0-based ``epoch``; a
    ``position`` from 0 to 1, whose sort order interleaves the sources evenly; ``source_weight``,
    ``source_budget`` and ``exponent``. These overwrite columns with the same names. A null source
    is treated as its own source. Rows sharing an id all count towards the budget and are sampled
    together at one position, and rows with a null id are keyed by token count. Documents without
    tokens, such as null and empty texts, are never sampled. Empty input produces empty output.
    """
    sized_docs = docs.withColumn("n_tokens", _size(tokens)).drop(*_ADDED_COLUMNS)
    keyed_docs = sized_docs.select(
        _source_join_key(),
        _sampling_hash(seed),
        "n_tokens",
        struct("*").dropFields("n_tokens").alias("row"),
    )
    samples = materialize(
        _sample_within_budgets(keyed_docs, target, seed).select(
            "origin", "lot", *_ADDED_COLUMNS
        )
    )
    sampled_docs = keyed_docs.filter("n_tokens > 0").join(
        samples.hint("merge"), ["origin", "lot"]
    )
    return sampled_docs.select("row.*", "n_tokens", *_ADDED_COLUMNS)


def sample_documents(
    docs: DataFrame, tokens: Column, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``mix_sources`` samples it.

    Sampling runs on token counts alone and is reduced to one cutoff per source: the sort key of its
    last sample. Each document is filtered against that cutoff, which avoids shuffling the texts.
    """
    keyed_docs = docs.select(
        "doc_id", "source", _size(tokens).alias("n_tokens"), struct("*").alias("row")
    )
    keyed_docs = keyed_docs.select(
        _source_join_key(), _sampling_hash(seed), "n_tokens", "row"
    )
    sort_key = struct("epoch", _block_hash(seed).alias("block_lot"), "block", "lot")
    samples = _sample_within_budgets(keyed_docs, target, seed)
    cutoffs = samples.groupBy("origin", "blocks").agg(
        F.max(sort_key).alias("last_turn")
    )
    return (
        keyed_docs.filter("n_tokens > 0")
        .join(broadcast_if_small(cutoffs), "origin")
        .withColumn("block", pmod("lot", "blocks"))
        .withColumn("epoch", explode(sequence(lit(0), "last_turn.epoch")))
        .filter(sort_key <= col("last_turn"))
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _size(tokens: Column) -> Column:
    return greatest(tokens.cast("long"), lit(0))


def _sampling_hash(seed: int) -> Column:
    doc_key = coalesce(col("doc_id").cast("string"), concat(lit("size "), "n_tokens"))
    return xxhash64(lit(seed), doc_key).alias("lot")


def _block_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "origin", "epoch", "block")


def _sample_within_budgets(
    keyed_docs: DataFrame, target: MixTarget, seed: int
) -> DataFrame:
    """Sample ``keyed_docs(origin, lot, n_tokens)`` up to each source's budget.

    Returns one row for each source, sampling hash (``lot``) and epoch that fits in the budget.
    """
    token_totals = keyed_docs.groupBy("origin", "lot").agg(
        F.sum("n_tokens").alias("size")
    )
    doc_sizes = materialize(token_totals.filter("size > 0"))
    block_counts = doc_sizes.groupBy("origin").agg(
        ceil(sqrt(F.count("*"))).alias("blocks")
    )
    doc_sizes = doc_sizes.join(broadcast_if_small(block_counts), "origin")
    doc_sizes = doc_sizes.withColumn("block", pmod("lot", "blocks"))
    blocks = materialize(
        doc_sizes.groupBy("origin", "block").agg(F.sum("size").alias("size"))
    )
    block_offsets = _permute_blocks(
        blocks, _compute_source_budgets(blocks, target), seed
    )

    block_window = Window.partitionBy("origin", "block").orderBy("lot")
    return (
        doc_sizes.withColumn("offset", _exclusive_running_sum("size", block_window))
        .join(broadcast_if_small(block_offsets), ["origin", "block"])
        .filter("block_start + offset + size <= source_budget")
        .withColumn("position", expr("(block_start + offset) / source_budget"))
    )


def _compute_source_budgets(blocks: DataFrame, target: MixTarget) -> DataFrame:
    sources = blocks.groupBy("origin").agg(F.sum("size").alias("source_size"))
    # Safe to collect: sources totalling n tokens have fewer than sqrt(2n) distinct sizes.
    size_histogram = dict(sources.groupBy("source_size").count().collect())
    exponent = choose_exponent(size_histogram, target)
    weight = F.pow("source_size", lit(exponent)) / _power_sum(size_histogram, exponent)
    budget = weight * target.size * _power_sum(size_histogram, 1)
    return sources.withColumns(
        {
            "source_weight": weight,
            "source_budget": F.round(budget).cast("long"),
            "exponent": lit(exponent),
        }
    )


def _permute_blocks(blocks: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Permute blocks per epoch and return those that start within budget, with token offsets."""
    last_epoch = expr("(source_budget - 1) div source_size").cast("int")
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        _block_hash(seed), "block"
    )
    block_start = col("epoch") * col("source_size") + _exclusive_running_sum(
        "size", epoch_window
    )
    return (
        blocks.join(budgets.filter("source_budget > 0"), "origin")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("block_start", block_start)
        .filter("block_start < source_budget")
        .drop("size", "source_size")
    )


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    running_sum = F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_sum - col(col_name)


def _power_sum(size_histogram: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_histogram.items())


def _bisect(predicate: Callable[[float], bool], wanted: float, safe: float) -> float:
    """Find the value closest to ``wanted``, towards ``safe``, where a monotone predicate holds."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (wanted + safe) / 2
        wanted, safe = (wanted, midpoint) if predicate(midpoint) else (midpoint, safe)
    return safe
