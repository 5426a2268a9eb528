import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col

from fleetwake.llm import queries
from fleetwake.llm.mixing import (
    MixTarget,
    choose_exponent,
    sample_documents,
    mix_sources,
    word_count,
)
from tests.llm.corpus import doc, documents, make_edge_case_documents, generate_text
from tests.support.compare import assert_same_rows
from tests.support.rows import records

SIZES = [1_000_000, 40_000, 40_000, 900]
SOURCES = {"web": 900, "books": 120, None: 30}
ROWS = [
    doc(1000 * source_index + n, generate_text(n, 5 + n % 30), source=source)
    for source_index, (source, count) in enumerate(SOURCES.items())
    for n in range(count)
]


def weights(exponent, sizes=SIZES):
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def normalized_entropy(probabilities):
    return -sum(p * math.log(p) for p in probabilities) / math.log(len(probabilities))


def mix(docs, *args, **kwargs):
    return mix_sources(docs, word_count(col("text")), *args, **kwargs)


def test_exponent_matches_target_entropy():
    exponent = choose_exponent(Counter(SIZES), MixTarget(entropy=0.8, max_epochs=1000))
    assert normalized_entropy(weights(exponent)) == pytest.approx(0.8)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = choose_exponent(
        Counter(SIZES), MixTarget(entropy=0.99, max_epochs=3, size=1.5)
    )
    assert weights(exponent)[-1] * 1.5 * sum(SIZES) / SIZES[-1] == pytest.approx(3)


def test_balanced_corpus_is_not_reweighted():
    assert choose_exponent({100: 3, 110: 1}, MixTarget()) == 1
    assert choose_exponent({100: 1}, MixTarget()) == 1


def test_rejects_mix_size_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        choose_exponent({100: 2}, MixTarget(size=5))


def test_each_source_fills_token_budget_with_full_epochs_and_one_partial_epoch(spark):
    samples = pd.DataFrame(
        records(mix(documents(spark, ROWS), MixTarget(0.8, max_epochs=9)))
    )
    sizes = [
        sum(len(r["text"].split()) for r in ROWS if r["source"] == s) for s in SOURCES
    ]
    source_weights = weights(samples.exponent[0], sizes)
    assert normalized_entropy(source_weights) == pytest.approx(0.8)
    assert samples.epoch.max() >= 2
    for (source, count), weight in zip(SOURCES.items(), source_weights):
        source_samples = samples[
            samples.source.fillna("") == (source or "")
        ].sort_values("position")
        budget = round(weight * sum(sizes))
        assert budget - 35 < source_samples.n_tokens.sum() <= budget
        token_offsets = source_samples.n_tokens.cumsum() - source_samples.n_tokens
        assert list(source_samples.position) == pytest.approx(
            list(token_offsets / budget)
        )
        *full_epochs, last_epoch = [
            tuple(ids) for _, ids in source_samples.groupby("epoch").doc_id
        ]
        assert all(len(ids) == len(set(ids)) == count for ids in full_epochs)
        assert len(last_epoch) == len(set(last_epoch))
        assert len(set(full_epochs)) == len(full_epochs)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ROWS).select("doc_id", "text", "source")
    assert_same_rows(mix(docs), mix(docs.repartition(5)))
    assert (
        mix(docs).select("doc_id").exceptAll(mix(docs, seed=1).select("doc_id")).count()
        > 50
    )


def test_edge_case_documents_are_sampled_once_unless_they_have_no_tokens(spark):
    samples = records(
        mix(documents(spark, make_edge_case_documents()), MixTarget(entropy=0)),
        "doc_id",
    )
    assert [row["doc_id"] for row in samples] == [
        9005,
        9006,
        9007,
        9007,
        9008,
        9008,
        9010,
        None,
    ]
    assert (samples[1]["n_tokens"], samples[1]["epoch"], samples[1]["block"]) == (
        80_000,
        0,
        "extra",
    )


@pytest.mark.parametrize(
    "target", [MixTarget(), MixTarget(0.8, size=0.3), MixTarget(1, 9, size=2)]
)
def test_sample_documents_matches_mix_sources_without_a_shuffle(spark, capsys, target):
    docs = documents(
        spark,
        [*ROWS, *(row for row in make_edge_case_documents() if row["doc_id"] != 9006)],
    )
    sampled_df = sample_documents(docs, word_count(col("text")), target)
    sampled_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sampled_df.columns == docs.columns
    assert {row["epoch"] for row in records(sampled_df)} == {"extra"}
    assert_same_rows(
        sampled_df.select("doc_id", "text"), mix(docs, target).select("doc_id", "text")
    )


def test_rows_with_skewed_doc_id_share_one_position_per_epoch(spark):
    docs = documents(spark, [*ROWS, *[doc(-1, "again and again")] * 525])
    samples = records(mix(docs, MixTarget(entropy=0, size=2)).where("doc_id = -1"))
    assert list(
        Counter((row["epoch"], row["position"]) for row in samples).values()
    ) == [525, 525]


def test_empty_input_returns_no_samples(spark):
    assert mix(documents(spark, [])).count() == 0
    assert sample_documents(documents(spark, []), word_count(col("text"))).count() == 0


def test_query_plan_has_no_python_udfs(spark, sample_dir, capsys):
    sampled_df = queries.source_mixture(spark, sample_dir)
    sampled_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert (
        sampled_df.count() == queries.read_table(spark, sample_dir, "documents").count()
    )
