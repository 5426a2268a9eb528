"""Tests for the on-disk output and idempotency of the history jobs."""

import pytest

from fleetwake import schemas
from fleetwake.config import Point
from fleetwake.operators import weather
from fleetwake.plans.feed.rebuild import rebuild_from_responses
from fleetwake.plans.history import maintenance
from fleetwake.plans.history.spatial_copy import SpatialCopy
from fleetwake.plans.summaries.route_speed import RouteSpeedSummary
from fleetwake.plans.tracks.drawing import export_day_tracks
from fleetwake.sources import storage, stores
from tests.support.rows import (
    at,
    column,
    list_data_files,
    create_df,
    history_row,
    ping,
    place,
    records,
    vehicle_response,
    weather_response,
)


def write_history(spark, tmp_path, rows):
    history = stores.history_table(spark, str(tmp_path / "history"))
    history.append(create_df(spark, rows, schemas.HISTORY_SCHEMA))
    return history


def test_compaction_rerun_overwrites_output(spark, tmp_path):
    rows = [history_row(n, event_time=at(days=n % 2)) for n in range(40)]
    history_df = create_df(spark, rows, schemas.HISTORY_SCHEMA).repartition(8)
    maintenance.compact(history_df, str(tmp_path))
    assert len(list_data_files(tmp_path)) == 2
    output = maintenance.compact(history_df.filter("id % 2 = 1"), str(tmp_path))
    assert output.read().select("id", "copies").collect() == [(1, 20)]


def test_weather_repair_rewrites_only_partitions_with_fallback_rows(spark, tmp_path):
    rows = [
        history_row(1, weather_condition="Unknown", temperature=0.0),
        history_row(2),
        history_row(3, event_time=at(days=-1), weather_condition=None),
        history_row(4, event_time=None, weather_condition=None),
    ]
    history = write_history(spark, tmp_path, rows)
    responses_df = create_df(
        spark, [weather_response(1, "Snow", at(), -4)], schemas.WEATHER_RESPONSES_SCHEMA
    )
    original_files = list_data_files(history.path)
    for _ in range(2):
        repair_log = maintenance.repair_weather(
            history, weather.build_timeline(responses_df), f"{tmp_path}/log"
        )
        repaired_row = rows[0] | {"weather_condition": "Snow", "temperature": -4.0}
        assert records(history.read(), "id") == [repaired_row, *rows[1:]]
        assert column(repair_log.read(), "id") == [1]
        assert len(original_files - list_data_files(history.path)) == 1


def test_downsampling_archives_rows_idempotently(spark, tmp_path):
    times = [
        at(0),
        at(4),
        at(4),
        at(5),
        at(6),
        at(7),
        at(7),
        at(days=1),
        at(days=1),
        None,
        None,
    ]
    rows = [history_row(n, event_time=time) for n, time in enumerate(times)]
    history = write_history(spark, tmp_path, rows)
    original_files = list_data_files(history.path)

    archive = maintenance.downsample_old_rows(history, at(7), str(tmp_path / "archive"))
    assert column(archive.read(), "id") == [0, 2, 3]
    assert records(history.read().union(archive.read()), "id") == rows
    assert len(original_files - list_data_files(history.path)) == 1
    files_before_rerun = list_data_files(tmp_path)
    maintenance.downsample_old_rows(history, at(7), archive.path)
    assert list_data_files(tmp_path) == files_before_rerun


def test_downsampling_recovers_from_crash_during_partition_swap(
    spark, tmp_path, monkeypatch
):
    history = write_history(spark, tmp_path, [history_row(1), history_row(2)])
    original_rename = storage.rename

    def fail_on_staged_partition_rename(spark, source, target):
        if "_draft/" in source:
            raise OSError("crash made up for the test")
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(storage, "rename", fail_on_staged_partition_rename)
        maintenance.downsample_old_rows(history, at(days=1), str(tmp_path / "archive"))
    archive = maintenance.downsample_old_rows(
        history, at(days=1), str(tmp_path / "archive")
    )
    assert (column(history.read(), "id"), column(archive.read(), "id")) == ([1], [2])


def test_summary_merges_late_rows_and_ignores_replayed_loads(spark, tmp_path):
    rows = [
        history_row(1, speed=10.0),
        history_row(2, event_time=at(days=1)),
        history_row(3, speed=0.0),
    ]
    history_df = create_df(spark, rows, schemas.HISTORY_SCHEMA)
    for last_id in (2, 2, 3, 1):
        summary = RouteSpeedSummary(spark, str(tmp_path))
        summary.catch_up(history_df.filter(f"id <= {last_id}"))
    assert summary.last_merged_id() == 3
    totals_df = summary.read().select("pings", "avg_speed", "last_id")
    assert sorted(totals_df.collect()) == [(1, 20.0, 2), (2, 5.0, 3)]


def test_radius_search_prunes_distant_partitions(spark, tmp_path):
    offsets = [0, 499.99, 500.01, 30_000, -30_000]
    rows = [history_row(n, **place(north, 0)) for n, north in enumerate(offsets)]
    spatial_copy = SpatialCopy(spark, str(tmp_path))
    spatial_copy.write(create_df(spark, rows, schemas.HISTORY_SCHEMA))
    partition_dirs = sorted(tmp_path.glob("band=*"))
    for file in list_data_files(partition_dirs[0]) | list_data_files(
        partition_dirs[-1]
    ):
        # Corrupt the file so the query fails if it is read.
        file.write_text("not parquet")
    assert column(spatial_copy.near(Point(**place(0, 0)), 500.0), "id") == [0, 1]


def test_export_partitions_by_date_and_overwrites_previous_output(spark, tmp_path):
    positions = [
        {"latitude": 41.5, "longitude": -87.1234567},
        {"latitude": -0.0, "longitude": 1e-5},
    ]
    rows = [
        history_row(n, event_time=at(-n, days=n // 2), **positions[n % 2])
        for n in range(4)
    ]
    fixes_df = create_df(spark, rows, schemas.HISTORY_SCHEMA)
    export_day_tracks(fixes_df, str(tmp_path))
    tracks_df = export_day_tracks(fixes_df.filter("id < 2"), str(tmp_path))
    assert [partition.name for partition in tmp_path.glob("event_date=*")] == [
        "event_date=2024-01-05"
    ]
    assert column(tracks_df, "track") == [
        "SRID=4326;LINESTRING(0.000010 0.000000,-87.123457 41.500000)"
    ]


def test_rebuild_is_idempotent(spark, tmp_path):
    polls = [
        vehicle_response(1, [ping(), ping(lat=""), ping(minute=1, lat="41.8750")])
    ] * 2
    responses_df = create_df(spark, polls, schemas.VEHICLE_RESPONSES_SCHEMA)
    empty_weather_df = create_df(spark, [], schemas.WEATHER_RESPONSES_SCHEMA)
    for _ in range(2):
        panel_df = rebuild_from_responses(responses_df, empty_weather_df, str(tmp_path))
    assert panel_df.drop("time").collect() == [("9", 2, 16.65, 1, 0.0)]
    sinks = stores.ProcessorStores.under(spark, str(tmp_path))
    outputs = [
        stores.message_folder(spark, f"{tmp_path}/messages"),
        *vars(sinks).values(),
    ]
    assert [output.read().count() for output in outputs] == [3, 2, 1, 1]
