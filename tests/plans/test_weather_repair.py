"""Tests for the amount of data a weather repair shuffles and writes."""

import pyarrow.parquet as pq

from fleetwake import schemas, workspace
from fleetwake.operators import weather
from fleetwake.plans.history import maintenance
from fleetwake.sources import stores
from tests.support.rows import (
    at,
    column,
    list_data_files,
    create_df,
    history,
    place,
    weather_response,
)


def test_only_rows_with_missing_weather_are_joined_to_corrections(
    spark, tmp_path, monkeypatch
):
    conditions = ["Unknown", None, *["Clear"] * 20]
    history_df = history(
        spark, [{"weather_condition": condition} for condition in conditions]
    )
    table = stores.history_table(spark, str(tmp_path / "history"))
    table.append(history_df)
    responses_df = create_df(
        spark, [weather_response(1, "Snow", at())], schemas.WEATHER_RESPONSES_SCHEMA
    )
    original_join = type(history_df).join
    id_join_row_counts = []

    def join_spy(left, right, on, how):
        if isinstance(on, str) and on == "id":
            id_join_row_counts.append(left.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(history_df), "join", join_spy)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    maintenance.repair_weather(
        table, weather.build_timeline(responses_df), str(tmp_path / "log")
    )
    assert (
        column(table.read(), "weather_condition", "id") == ["Snow"] * 2 + ["Clear"] * 20
    )
    assert id_join_row_counts == [2]


def test_rows_with_same_position_are_stored_contiguously(spark, tmp_path):
    table = stores.history_table(spark, str(tmp_path))
    table.append(history(spark, [place(100 * (n % 5), 0) for n in range(50)]))
    latitudes_per_file = (
        pq.read_table(file)["latitude"].to_pylist()
        for file in list_data_files(tmp_path)
    )
    latitudes = [
        latitude for file_latitudes in latitudes_per_file for latitude in file_latitudes
    ]
    assert len(latitudes) == 50
    assert (
        sum(previous != current for previous, current in zip(latitudes, latitudes[1:]))
        == 4
    )
