import base64
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col

from fleetwake.llm import queries, tokens
from fleetwake.llm.packing import (
    PackingRules,
    pack_best_fit,
    pack_documents,
    pack_sequences,
)
from tests.llm.corpus import doc, documents, make_edge_case_documents, generate_text
from tests.support.compare import assert_same_rows
from tests.support.rows import column, create_df, records

SIZED_DOCS_SCHEMA = "doc_id long, source string, cluster_id long, n_tokens long"
RULES = PackingRules(
    capacity=100, max_sources=2, rival_sources=[("a", "b"), ("c", "c")]
)


def satisfies_packing_rules(chunks, rules):
    lengths, sources, clusters = zip(*chunks)
    non_null_clusters = [cluster for cluster in clusters if cluster is not None]
    return (
        sum(lengths) <= rules.capacity
        and len(set(sources)) <= rules.max_sources
        and len(set(non_null_clusters)) == len(non_null_clusters)
        and not any(Counter(pair) <= Counter(sources) for pair in rules.rival_sources)
    )


def assert_valid(placements, rules):
    sequences = {}
    for row in sorted(placements, key=lambda row: row["sequence_offset"] or 0):
        if row["sequence_id"] is not None:
            chunks = sequences.setdefault(row["sequence_id"], [])
            assert row["sequence_offset"] == sum(length for length, _, _ in chunks)
            chunks.append((row["n_tokens"], row["source"], row["cluster_id"]))
    assert all(satisfies_packing_rules(chunks, rules) for chunks in sequences.values())
    return sum(row["n_tokens"] for row in placements) / (
        len(sequences) * rules.capacity
    )


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_assigns_each_chunk_to_fullest_compatible_bin(seed):
    rng = random.Random(seed)
    chunks = [
        (
            rng.randint(1, 100),
            rng.choice([*"aabcd", None]),
            rng.choice([0, 0, 1, 2, None, n + 3]),
        )
        for n in range(300)
    ]
    bins, expected = [], []
    for chunk in chunks:
        bin_loads = [sum(length for length, _, _ in bin_chunks) for bin_chunks in bins]
        candidate_bins = [
            n
            for n, bin_chunks in enumerate(bins)
            if satisfies_packing_rules([*bin_chunks, chunk], RULES)
        ]
        best_bin = max(candidate_bins, key=bin_loads.__getitem__, default=len(bins))
        bins += [[]] * (best_bin == len(bins))
        bins[best_bin].append(chunk)
        expected.append((best_bin, [*bin_loads, 0][best_bin]))
    assert list(pack_best_fit(*zip(*chunks), RULES)) == expected


def test_every_token_is_packed_once_with_skewed_clusters(spark):
    rng = random.Random(7)
    rows = [
        {
            "doc_id": n,
            "source": rng.choice("aabd"),
            "cluster_id": n if n % 3 else -1,
            "n_tokens": rng.choice([rng.randint(1, 80), 100, 250]),
        }
        for n in range(1500)
    ]
    docs = create_df(spark, rows, SIZED_DOCS_SCHEMA)
    packed_df = pack_sequences(docs, RULES, shard_pieces=400)
    placements = records(packed_df, "doc_id", "token_start")
    assert assert_valid(placements, RULES) > 0.95
    assert [
        (row["doc_id"], row["token_start"], row["n_tokens"]) for row in placements
    ] == [
        (row["doc_id"], start, min(100, row["n_tokens"] - start))
        for row in rows
        for start in range(0, row["n_tokens"], 100)
    ]
    assert_same_rows(
        pack_sequences(docs.repartition(3), RULES, shard_pieces=400), packed_df
    )


def test_partial_sequences_are_repacked_across_shards(spark):
    lengths = [10] * 400 + [0] * 3
    rows = [
        {"doc_id": n, "source": "a", "n_tokens": length}
        for n, length in enumerate(lengths)
    ]
    packed_df = pack_sequences(
        create_df(spark, rows, SIZED_DOCS_SCHEMA), RULES, shard_pieces=40
    )
    placements = records(packed_df, "doc_id")
    assert [row["n_tokens"] for row in placements] == lengths
    assert assert_valid(placements, RULES) == 1


def test_packing_preserves_edge_case_documents(spark):
    rows = make_edge_case_documents()
    encoding = tokens.load_encoding(tokens.default_vocabulary().read_bytes())
    placements = records(pack_documents(documents(spark, rows)))
    assert_valid(placements, PackingRules())
    assert sorted(
        row["doc_id"] for row in placements if row["sequence_id"] is None
    ) == [9001, 9002]
    assert sorted(row["copy"] for row in placements if row["doc_id"] == 9007) == [0, 1]
    total_tokens = sum(len(encoding.encode_ordinary(row["text"] or "")) for row in rows)
    assert sum(row["n_tokens"] for row in placements) == total_tokens


def test_per_word_token_count_matches_full_text_encoding(spark, tmp_path):
    # Synthetic vocabulary that merges whitespace runs, as vocabularies for source code do.
    vocabulary = [bytes([n]) for n in range(256)] + [
        b"  ",
        b" a",
        b"\n ",
        b"'s",
        b"\xa0 ",
        b"ab",
        b" .",
    ]
    ranks = b"\n".join(
        b"%b %d" % (base64.b64encode(token), n) for n, token in enumerate(vocabulary)
    )
    (tmp_path / "ranks").write_bytes(ranks)
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("ab's1.  \n\u00a0é🚌", k=rng.randrange(30)))
        for _ in range(500)
    ]
    docs = documents(spark, map(doc, range(500), texts))
    token_counts_df = docs.select(
        "doc_id", tokens.token_count(col("text"), tmp_path / "ranks").alias("n")
    )
    encoding = tokens.load_encoding(ranks)
    assert column(token_counts_df, "n", "doc_id") == [
        len(encoding.encode_ordinary(text)) for text in texts
    ]


def test_query_packs_near_duplicates_and_case_variants_into_separate_sequences(
    spark, tmp_path
):
    # Synthetic texts: three near-duplicates, and two Cyrillic texts that differ only in case.
    text = generate_text(1, 200)
    cyrillic = generate_text(2, 10, "ба ко ми ру те")
    texts = [text, f"{text} ba", text.replace(" ", "\n", 1), cyrillic, cyrillic.upper()]
    docs = documents(spark, map(doc, range(5), texts))
    docs.select("doc_id", "source", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sequence_ids = column(
        queries.packed_sequences(spark, str(tmp_path)), "sequence_id", "doc_id"
    )
    assert len(sequence_ids) == 5
    assert len(set(sequence_ids[:3])) == 3
    assert sequence_ids[3] != sequence_ids[4]


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_query_achieves_high_packing_efficiency(spark, sample_dir):
    placements = records(queries.packed_sequences(spark, sample_dir))
    assert assert_valid(placements, PackingRules()) > 0.98
    docs = queries.read_table(spark, sample_dir, "documents")
    assert pd.DataFrame(placements).doc_id.nunique() == docs.count()
