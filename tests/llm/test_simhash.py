import itertools
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from fleetwake.llm import queries, simhash
from tests.llm.corpus import doc, documents, make_edge_case_documents, generate_text
from tests.support.brute_force import components
from tests.support.rows import create_df, records


def reference_simhash(text, shingle_size=4):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    pairs = itertools.combinations_with_replacement(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def assert_groups_match_brute_force(actual, rows):
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    component_by_fingerprint = components(find_pairs_within_radius(fingerprints, 4))
    min_doc_ids = {}
    for row, fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: -(pair[0]["doc_id"] or 0)
    ):
        if row["doc_id"] is not None:
            min_doc_ids[component_by_fingerprint[fingerprint]] = row["doc_id"]
    expected = [
        (r["doc_id"], f"{fp:016x}", min_doc_ids.get(component_by_fingerprint[fp]))
        for r, fp in zip(rows, fingerprints)
    ]
    actual = actual.collect()
    assert Counter(row[:3] for row in actual) == Counter(expected)
    representative_ids = Counter(
        min_doc_ids.get(component)
        for component in set(component_by_fingerprint.values())
    )
    assert Counter(row.doc_id for row in actual if row.kept) == representative_ids


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    flips = itertools.combinations([1 << bit for bit in range(64)], radius)
    differences = np.fromiter(map(sum, flips), np.uint64)
    masks = np.array(simhash.covering_masks(radius)).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


def test_three_covering_rounds_leave_at_most_eight_bits_unmasked():
    masks = {0}
    for _ in range(3):
        masks = {
            refined_mask
            for mask in masks
            for refined_mask in simhash.covering_masks(4, mask)
        }
    assert min((mask % 2**64).bit_count() for mask in masks) >= 56


@pytest.fixture(scope="module")
def clustered_values():
    rng = np.random.default_rng(3)
    values = set(rng.integers(-(2**63), 2**63, 50).tolist())
    for centre, (num_variable_bits, num_flips) in zip(
        list(values), [(26, 5), (26, 5), (63, 2), (40, 3)]
    ):
        for _ in range(200):
            flipped_bits = rng.choice(num_variable_bits, num_flips, replace=False)
            values.add(centre ^ sum(1 << int(bit) for bit in flipped_bits))
    return values


@pytest.mark.parametrize("bucket_size", [8, 512])
def test_spanning_edges_match_brute_force_components_even_with_oversized_buckets(
    spark, clustered_values, bucket_size
):
    nodes = create_df(
        spark, [{"node": value} for value in clustered_values], "node long"
    )
    edges = [
        tuple(row)
        for row in simhash.find_spanning_edges(nodes, 4, bucket_size).collect()
    ]
    self_loops = [(value, value) for value in clustered_values]
    assert components(edges + self_loops) == components(
        find_pairs_within_radius(clustered_values, 4)
    )


def test_splitting_oversized_buckets_preserves_all_pairs_within_radius(
    spark, clustered_values
):
    nodes = create_df(
        spark, [{"node": value} for value in clustered_values], "node long"
    )
    assert (
        simhash.assign_covering_buckets(nodes, 4, 4096)
        .toPandas()
        .bucket.value_counts()
        .max()
        > 32
    )
    assignments = simhash.assign_covering_buckets(nodes, 4, 16).toPandas()
    assert assignments.bucket.value_counts().max() <= 16
    buckets_by_node = assignments.groupby("node").bucket.agg(set).to_dict()
    assert all(
        buckets_by_node[a] & buckets_by_node[b]
        for a, b in find_pairs_within_radius(clustered_values, 4)
    )


def test_dedup_handles_near_duplicates_short_texts_and_edge_cases(spark):
    original = generate_text(1, 600)
    rows = [doc(n, f"{original} {generate_text(n, n % 7)}") for n in range(40)]
    rows += [
        doc(50, "One\vTwo"),
        doc(51, "one  two\r\n"),
        doc(52, "É\u00a0x"),
        doc(53, "é\u00a0x"),
    ]
    rows += [doc(None, original), *make_edge_case_documents()]
    docs = documents(spark, rows)
    groups_df = simhash.near_duplicates(docs)
    assert_groups_match_brute_force(groups_df, rows)
    assert groups_df.where("component_id = 0").count() > 30

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representative_ids = Counter(
        row.doc_id for row in groups_df.where("kept").collect()
    )
    assert (
        Counter(row["doc_id"] for row in records(deduplicated_df)) == representative_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = records(queries.read_table(spark, sample_dir, "documents"))
    assert_groups_match_brute_force(
        queries.near_duplicate_groups(spark, sample_dir), rows
    )
