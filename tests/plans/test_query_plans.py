"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from fleetwake import workspace
from fleetwake.catalog import named_queries
from fleetwake.operators import weather
from fleetwake.sources import tables
from tests.support.compare import assert_same_rows, run_reference_sql

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_radius_search_pushes_down_bounding_box_filter(plan_of):
    plan = plan_of("radius_search")
    assert re.search(r"PartitionFilters: .*band", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(longitude", plan)


def test_filters_do_not_reparse_json(plan_of):
    assert not re.search(r"Condition : .*from_json", plan_of("valid_pings"))


@pytest.mark.parametrize(
    "name", ["vehicle_trips", "latest_vehicle_status", "map_point_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "weather_asof_enrich",
        "vehicle_speed",
        "feed_outages",
        "route_speed_filled",
        "route_delay_hourly",
        "zone_traffic_hourly",
        "zone_headways",
        "bus_bunching",
        "nearest_vehicles_to_terminals",
    ],
)
def test_plan_uses_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan_of(name)
    )


@pytest.mark.parametrize("name", ["history_speed_rebuild", "publish_lag_percentiles"])
def test_shuffle_exchange_is_reused(spark, sample_dir, capsys, name):
    result_df = QUERIES[name](spark, sample_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[(?:seq|msg_value|id)#", final_plan)) == 1


def test_falls_back_to_shuffle_join_above_broadcast_threshold(
    spark, sample_dir, plan_of, monkeypatch
):
    name = "zone_traffic_hourly"
    assert "BroadcastHashJoin" in plan_of(name)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan_of(name)
    assert_same_rows(
        QUERIES[name](spark, sample_dir), run_reference_sql(name, sample_dir)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(2**25, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_weather_join_uses_single_hourly_key(
    spark, sample_dir, capsys, monkeypatch, limit, join
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    polls_df = tables.vehicle_responses(session, sample_dir)
    timeline = weather.build_timeline(tables.weather_responses(session, sample_dir))
    joined_df = weather.with_weather(polls_df, "polled_at", timeline)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan
    assert re.search(
        rf"{join} \[.*polled_at.* / 3600.*\], \[_hour#\d+L\], LeftOuter", plan
    )
    assert joined_df.count() == polls_df.count()
