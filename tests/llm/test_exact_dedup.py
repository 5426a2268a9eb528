import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from fleetwake.llm import exact_dedup, queries
from fleetwake.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_copies,
    flag_batch_duplicates,
)
from fleetwake.llm.fuse_filter import build_filter
from tests.llm.corpus import (
    doc,
    documents,
    make_edge_case_documents,
    generate_text,
    run_reference_sql,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import records

ROWS = [
    *(doc(n, generate_text(n % 40 if n % 3 else 0)) for n in range(150)),
    doc(200, generate_text(1).upper()),
    doc(201, "Äb"),
    doc(202, "äb"),
    doc(-5, "ÄB"),
    doc(None, generate_text(2)),
    *make_edge_case_documents(),
]


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[(row["text"] or "").encode().lower()].append(row["doc_id"])
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest()


@pytest.mark.parametrize("size", [0, 1, 2, 11, 1000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 500_000)
    fuse_filter = build_filter(np.concatenate([keys[:size], keys[: size // 2]]))
    assert fuse_filter.might_hold(keys[:size]).all()
    assert fuse_filter.might_hold(keys[size:]).sum() < 25
    assert size < 100_000 or 8 * len(fuse_filter.slots) / size < 19


@pytest.mark.parametrize("batches", [1, 3])
def test_keeps_largest_id_per_text_regardless_of_batch_count(spark, batches):
    result_df = find_copies(documents(spark, ROWS), batches).drop("identity")
    assert Counter(map(tuple, result_df.collect())) == Counter(brute_force_dedup(ROWS))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = Counter(
        doc_id for doc_id, _, _, is_kept, _ in brute_force_dedup(ROWS) if is_kept
    )
    assert Counter(row["doc_id"] for row in records(deduped_df)) == expected


def test_reloaded_snapshot_matches_only_stored_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_TASK", 20)
    docs_df = documents(spark, [doc(n, generate_text(n)) for n in range(400)])
    Snapshot(spark, str(tmp_path)).seal(docs_df.filter("doc_id < 200"), 200)
    keys_df = docs_df.select("doc_id", exact_dedup._key(exact_dedup._text_sha256()))
    matched_df = Snapshot(spark, str(tmp_path)).positives(keys_df, 400)
    assert sorted(row.doc_id for row in matched_df.collect()) == list(range(200))


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_key", lambda digest: (xxhash64(digest) % 2).alias("key")
    )
    stored_df = documents(spark, [doc(n, generate_text(n)) for n in range(20)])
    snapshot = Snapshot(spark, str(tmp_path)).seal(stored_df, 20)
    batch_df = documents(
        spark,
        [
            doc(50, generate_text(3).upper()),
            doc(51, generate_text(77)),
            doc(52, generate_text(77)),
        ],
    )
    actual = (
        flag_batch_duplicates(batch_df, [snapshot])
        .select("doc_id", "keep_id", "kept")
        .collect()
    )
    assert sorted(actual) == [(50, 3, False), (51, 52, False), (52, 52, True)]


def test_drop_exact_duplicates_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("exact_duplicate_groups", "documents", sample_dir)
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)
