from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from fleetwake import schemas
from fleetwake.sources import stores
from fleetwake.sources.load_folder import LoadFolder
from fleetwake.sources.storage import PREVIOUS_VERSIONS_DIR
from tests.support.rows import (
    at,
    column,
    list_data_files,
    create_df,
    history_row,
    records,
)

PAIRS_SCHEMA = schemas.record(key=schemas.STRING, n=schemas.BIGINT)


def create_pairs_df(spark, **values):
    return create_df(
        spark, [{"key": key, "n": n} for key, n in values.items()], PAIRS_SCHEMA
    )


@pytest.fixture
def stored_rows():
    return [history_row(day, event_time=at(days=day)) for day in range(3)] + [
        history_row(3, event_time=None, route_id=" é ")
    ]


@pytest.fixture
def history(spark, tmp_path, stored_rows):
    table = stores.history_table(spark, str(tmp_path / "history"))
    table.append(create_df(spark, stored_rows, schemas.HISTORY_SCHEMA))
    return table


def test_date_partitioned_table_round_trips_rows(spark, history, stored_rows):
    assert (
        records(stores.history_table(spark, history.path).read(), "id") == stored_rows
    )


def test_raises_on_schema_mismatch(spark, history):
    with pytest.raises(ValueError, match="another schema"):
        stores.quarantine_table(spark, history.path)


def test_time_range_read_prunes_partitions(history):
    for file in list_data_files(history.path):
        if "2024-01-06" not in str(file):
            # Corrupt the file so the query fails if it reads it.
            file.write_text("not parquet")
    assert column(history.read_between(at(-60, days=1), at(days=1)), "id") == [1]


def test_append_can_skip_existing_keys(spark, history):
    incoming_rows = [
        history_row(1, event_time=at(days=9)),
        history_row(3),
        history_row(4),
    ]
    history.append(
        create_df(spark, incoming_rows, schemas.HISTORY_SCHEMA), skip_stored=True
    )
    assert column(history.read(), "id") == [0, 1, 2, 3, 4]


def test_replayed_batch_reads_only_affected_partitions(spark, history):
    for file in list_data_files(history.path):
        if "2024-01-06" not in str(file):
            # Corrupt the file so the append fails if it reads it.
            file.write_text("not parquet")
    replayed_rows = [history_row(row_id, event_time=at(days=1)) for row_id in (1, 9)]
    history.append_batch(
        create_df(spark, replayed_rows, schemas.HISTORY_SCHEMA), may_be_replay=True
    )
    assert column(history.read_between(at(days=1), at(days=1)), "id") == [1, 9]


def test_staged_files_from_killed_job_are_not_committed(spark, history):
    batch_df = create_df(spark, [history_row(4)], schemas.HISTORY_SCHEMA)
    batch_df.write.parquet(
        f"{history.path}/_temporary/0/task_1_0000_m_000000/event_date=2024-01-05"
    )
    history.append(batch_df, skip_stored=True)
    assert column(history.read(), "id") == [0, 1, 2, 3, 4]


def test_replace_dates_leaves_other_partitions_unchanged(history):
    old_files = list_data_files(history.path)
    history.replace_dates(history.read().filter("id = 1").withColumn("speed", lit(1.0)))
    assert column(history.read(), "speed", "id") == [20.0, 1.0, 20.0, 20.0]
    assert len(old_files - list_data_files(history.path)) == 1


def test_replace_retains_previous_version_and_leaves_table_unchanged_on_failure(
    spark, history, stored_rows
):
    with pytest.raises(Exception, match="write fails"):
        history.replace(history.read().filter(raise_error("write fails").isNull()))
    assert records(history.read(), "id") == stored_rows
    history.replace(history.read().filter("id = 1"))
    assert column(history.read(), "id") == [1]
    [previous_version_dir] = Path(history.path, PREVIOUS_VERSIONS_DIR).iterdir()
    assert column(spark.read.parquet(str(previous_version_dir)), "id") == [0, 1, 2, 3]


def test_rows_with_same_timestamp_are_written_by_multiple_tasks(spark, tmp_path):
    single_row_df = create_df(spark, [history_row(0)], schemas.HISTORY_SCHEMA)
    table = stores.history_table(spark, str(tmp_path))
    table.append(single_row_df.withColumn("id", expr("explode(sequence(1L, 200000L))")))
    assert table.read().count() == 200_000
    assert len(list_data_files(tmp_path)) > 1


def test_compaction_rewrites_only_fragmented_partitions(spark, history):
    batch_df = create_df(
        spark, [history_row(n) for n in range(10, 40)], schemas.HISTORY_SCHEMA
    )
    writer = batch_df.write.option("maxRecordsPerFile", 1)
    writer.parquet(f"{history.path}/event_date=2024-01-05", mode="append")
    expected_rows = records(history.read(), "id")
    old_files = list_data_files(history.path)
    assert history.merge_small_files() == ["2024-01-05"]
    assert records(history.read(), "id") == expected_rows
    assert len(list_data_files(history.path)) == 4
    assert len(list_data_files(history.path) & old_files) == 3
    assert history.merge_small_files() == []


def test_registered_table_is_queryable_with_sql(spark, history):
    history.register("registered_history")
    history.append(
        create_df(
            spark, [history_row(4, event_time=at(days=4))], schemas.HISTORY_SCHEMA
        )
    )
    history.register("registered_history")
    result_df = spark.sql(
        "SELECT id FROM registered_history WHERE event_date >= '2024-01-07'"
    )
    assert column(result_df, "id") == [2, 4]


def test_load_is_not_visible_until_committed(spark, tmp_path):
    folder = LoadFolder(spark, str(tmp_path), PAIRS_SCHEMA)
    folder.add(create_pairs_df(spark, a=1), "first")
    with pytest.raises(Exception, match="write fails"):
        folder.add(
            create_pairs_df(spark, b=2).filter(raise_error("write fails").isNull()),
            "second",
        )
    assert [load.tag for load in folder.loads()] == ["first"]
    folder.add(create_pairs_df(spark, b=2), "second")
    folder.add(create_pairs_df(spark, c=3), "second")
    assert dict(folder.read().collect()) == {"a": 1, "b": 2}
    assert folder.last_value("n") == 2
    assert stores.superseded_paths(spark, folder.path) == []


def test_status_upsert_overwrites_only_when_seq_is_greater(spark, tmp_path):
    def create_status_df(route, **seq_by_key):
        rows = [
            {"status_key": key, "seq": seq, "route": route}
            for key, seq in seq_by_key.items()
        ]
        return create_df(spark, rows, schemas.STATUS_SCHEMA)

    table = stores.status_table(spark, str(tmp_path))
    table.upsert(create_status_df("old", a=5, b=5, c=5), "first")
    table.upsert(create_status_df(None, a=4, b=5, c=6), "second")
    assert column(table.read(), "route", "status_key") == ["old", "old", None]
