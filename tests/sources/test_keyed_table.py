import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from fleetwake import schemas
from fleetwake.sources import stores
from fleetwake.sources.keyed_table import KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.rows import at, column, list_data_files, create_df

PAIRS_SCHEMA = schemas.record(key=schemas.STRING, n=schemas.BIGINT)
COUNTS_SCHEMA = schemas.record(time=schemas.TIMESTAMP, n=schemas.BIGINT)


def create_pairs_df(spark, **values):
    return create_df(
        spark, [{"key": key, "n": n} for key, n in values.items()], PAIRS_SCHEMA
    ).coalesce(1)


def create_counts_df(spark, *days):
    return create_df(
        spark, [{"time": at(days=day), "n": 1} for day in days], COUNTS_SCHEMA
    )


def test_upserts_are_idempotent_and_applied_in_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ("key",))
    assert table.read().count() == 0
    for tag, values in [
        ("1", {"a": 1, "b": 1}),
        ("2", {"a": 0}),
        ("2", {"a": 9}),
        ("3", {"c": 3}),
    ]:
        table.upsert(create_pairs_df(spark, **values), tag)
    table.accumulate(create_pairs_df(spark, b=10, d=4), {"n": F.sum}, "4")
    assert sorted(table.read().collect()) == [("a", 0), ("b", 11), ("c", 3), ("d", 4)]
    assert sorted(table.read(before="3").collect()) == [("a", 0), ("b", 1)]
    assert table.read(before="1").count() == 0
    assert table.tags() == ["1", "2", "3", "4"]
    assert stores.superseded_paths(spark, table.path) == table.superseded_paths()


def test_replace_from_does_not_rewrite_earlier_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ("time",), time_column="time"
    )
    null_time_df = create_df(spark, [{"time": None, "n": 1}], COUNTS_SCHEMA)
    table.upsert(create_counts_df(spark, 0, 1, 2, 2.01, 3).union(null_time_df), "1")
    old_files = set(tmp_path.rglob("*.parquet"))
    for days in (4, 5):
        table.replace_from(at(days=2.01), create_counts_df(spark, days), "2")
    assert_same_rows(
        table.read(), create_counts_df(spark, 0, 1, 2, 4).union(null_time_df)
    )
    new_files = set(tmp_path.rglob("*.parquet")) - old_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ("key",))
    table.upsert(create_pairs_df(spark, a=1), "1")
    with pytest.raises(Exception, match="write fails"):
        table.upsert(
            create_pairs_df(spark, a=2).filter(raise_error("write fails").isNull()), "2"
        )
    assert table.read().collect() == [("a", 1)]
    table.upsert(create_pairs_df(spark, a=3), "2")
    assert table.read().collect() == [("a", 3)]


def test_small_upserts_have_bounded_write_amplification_and_directory_count(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ("key",), kept_versions=2)
    table.upsert(
        spark.range(100_000).selectExpr("md5(string(id)) AS key", "0L AS n"), "fleet"
    )
    seen_files = list_data_files(tmp_path)
    rows_written = 0
    max_entries = 0
    for batch_id in range(24):
        table.upsert(
            create_pairs_df(spark, busy=batch_id, **{f"new {batch_id}": 1}),
            str(batch_id),
        )
        new_files = list_data_files(tmp_path) - seen_files
        rows_written += sum(pq.read_metadata(file).num_rows for file in new_files)
        seen_files |= new_files
        max_entries = max(
            max_entries, len([*tmp_path.iterdir(), *tmp_path.glob("*/*.json")])
        )
    assert rows_written < 5 * 2 * 24
    assert max_entries < 15
    assert tuple(table.read().selectExpr("count(*)", "sum(n)").first()) == (
        100_025,
        23 + 24,
    )


def test_files_from_previous_run_are_listed_as_superseded_but_not_deleted(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ("key",)).upsert(
        create_pairs_df(spark, a=0), "earlier"
    )
    old_files = list_data_files(tmp_path) | set(tmp_path.glob("*/*.json"))
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ("key",), kept_versions=1)
    for n in range(6):
        table.upsert(create_pairs_df(spark, a=n), str(n))
    assert all(file.exists() for file in old_files)
    expirable_paths = {
        file.parent if file.suffix == ".parquet" else file for file in old_files
    }
    superseded_paths = set(map(Path, table.superseded_paths()))
    assert expirable_paths <= superseded_paths
    active_files = [*table.read().inputFiles(), *table.read(before="5").inputFiles()]
    assert not any(
        path.name in file for path in superseded_paths for file in active_files
    )


def test_only_affected_partitions_are_read_or_rewritten(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ("time",), time_column="time"
    )
    table.accumulate(create_counts_df(spark, 0, 1), {"n": F.sum}, "first")
    [unaffected_file] = [
        file for file in list_data_files(tmp_path) if "2024-01-05" in str(file)
    ]
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the file so the upserts fail if they read it.
    unaffected_file.write_text("not parquet")
    for tag in "abcd":
        table.accumulate(create_counts_df(spark, 1), {"n": F.sum}, tag)
    unaffected_file.write_bytes(original_bytes)
    assert column(table.read(), "n", "time") == [1, 5]
    assert len(table.read().inputFiles()) == 3


def test_key_lookup_filters_rows_before_shuffle(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ("key",))
    table.upsert(create_pairs_df(spark, a=1, b=1), "1")
    table.upsert(create_pairs_df(spark, a=2), "2")
    matched_df = table.read_keys_of(create_pairs_df(spark, a=0, z=0))
    matched_df.explain()
    plan_nodes = re.findall(
        r"Exchange hash|BroadcastHashJoin|FileScan", capsys.readouterr().out
    )
    assert plan_nodes == ["Exchange hash", "BroadcastHashJoin", "FileScan"]
    assert matched_df.collect() == [("a", 2)]
