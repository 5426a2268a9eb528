"""Tests for the geofence reports, using hand-calculated expected values."""

import pytest

from fleetwake import schemas
from fleetwake.plans.places import zones
from tests.support.rows import at, create_df, history, collect_sorted_tuples

NOWHERE = 9


def make_zone(zone_id, latitude, **fields):
    bounds = {
        "lat_min": latitude,
        "lat_max": latitude + 0.5,
        "lon_min": 0.0,
        "lon_max": 0.5,
    }
    return {"zone_id": zone_id, "zone_kind": "junction", **bounds, **fields}


def make_fix(vehicle_id, minute, latitude, seconds=0, **fields):
    position = {"latitude": float(latitude), "longitude": 0.5}
    return {
        "vehicle_id": vehicle_id,
        "event_time": at(minute, seconds),
        **position,
        **fields,
    }


@pytest.fixture(scope="module")
def fences(spark):
    """Return zones 1 and 2, starting at latitudes 1 and 2, and zone 5, overlapping zone 2's upper half."""
    return create_df(
        spark,
        [make_zone(1, 1.0), make_zone(2, 2.0), make_zone(5, 2.25)],
        schemas.GEOFENCES_SCHEMA,
    )


def test_traffic_includes_boundaries_and_overlaps_and_averages_only_moving_speeds(
    spark, fences
):
    speeds = [0.99, 1.0, 100.0, 100.01]
    rows = [
        make_fix("ab"[n % 2], 59, 2.5, speed=speed) for n, speed in enumerate(speeds)
    ]
    rows += [
        make_fix("a", 60, 1, speed=0.0),
        make_fix("a", 60, 1.5001),
        make_fix("a", 0, 1, event_time=None),
    ]
    traffic_df = zones.hourly_traffic(history(spark, rows), fences)
    assert collect_sorted_tuples(
        traffic_df, "zone_id", "hour_start", "pings", "vehicles", "avg_moving_speed"
    ) == [
        (1, at(60), 1, 1, None),
        (2, at(0), 4, 2, 50.5),
        (5, at(0), 4, 2, 50.5),
    ]


def test_audit_reports_first_finding_and_maps_duplicates_to_lowest_id(spark):
    zone_rows = [
        make_zone(4, 1.0),
        make_zone(3, 1.0),
        make_zone(6, 2.0),
        make_zone(7, 2.0),
        make_zone(8, 1.0, lat_max=0.0),
    ]
    audit_df = zones.audit_geofences(
        history(spark, [make_fix("a", 0, 1)]),
        create_df(spark, zone_rows, schemas.GEOFENCES_SCHEMA),
    )
    assert collect_sorted_tuples(
        audit_df, "zone_id", "finding", "same_as", "pings"
    ) == [
        (3, "ok", None, 1),
        (4, "duplicate", 3, 1),
        (6, "unvisited", None, 0),
        (7, "duplicate", 6, 0),
        (8, "unusable", None, 0),
    ]


def test_arrival_is_detected_on_zone_entry_or_after_gap_over_ten_minutes(spark, fences):
    rows = [
        make_fix("a", 0, 1),
        make_fix("a", 10, 1),
        make_fix("a", 20, 1, seconds=1),
        make_fix("c", 30, 1),
        make_fix("b", 30, 1),
        make_fix("d", 31, 1, direction_id="Southbound"),
        make_fix("e", 32, 1, route_id=None),
        make_fix("b", 33, NOWHERE),
        make_fix("b", 34, 1),
        make_fix("f", 13 * 60, 1),
    ]
    assert collect_sorted_tuples(
        zones.headways(history(spark, rows), fences), "id", "headway_s"
    ) == [(0, None), (2, 1201), (3, 599), (4, 0), (5, None), (8, 240), (9, None)]


def test_mean_wait_includes_two_hour_headway(spark, fences):
    rows = [make_fix(str(minute), minute, 1) for minute in (0, 20, 80, 200)]
    waits_df = zones.estimate_rider_waits(zones.headways(history(spark, rows), fences))
    # The headways have mean waits of 10, 30 and 60 minutes and cover 10%, 30% and 60% of riders.
    assert collect_sorted_tuples(waits_df, *waits_df.columns[4:]) == [
        (3, 4000, 46 * 60, 46 * 60 - 2000, 1, 7200)
    ]


def test_journey_starts_at_last_terminal_fix_and_lasts_at_most_two_hours(spark, fences):
    rows = [
        make_fix("a", 0, 1),
        make_fix("a", 5, 1),
        make_fix("a", 9, NOWHERE),
        make_fix("a", 125, 2.5, route_id="4"),
    ]
    rows += [
        make_fix("a", 135, 1),
        make_fix("a", 165, 2),
        make_fix("b", 0, 1),
        make_fix("b", 120, 2, seconds=1),
    ]
    flows_df = zones.compute_terminal_flows(history(spark, rows), fences)
    assert collect_sorted_tuples(flows_df, *flows_df.columns) == [
        (1, 2, 2, 1, 4500, 7200),
        (2, 1, 1, 1, 600, 600),
    ]


def test_running_times_include_long_legs_and_exclude_legs_spanning_trips(spark, fences):
    rows = [
        make_fix("slow", 0, 1),
        *(make_fix("slow", m, NOWHERE) for m in (10, 20, 30)),
        make_fix("slow", 40, 2),
    ]
    for minutes in (2, 3, 4, 5, 6):
        rows += [
            make_fix(f"bus {minutes}", 0, 1),
            make_fix(f"bus {minutes}", minutes, 2.5),
        ]
    rows += [make_fix("silent", 0, 1), make_fix("silent", 10, 2, seconds=1)]
    rows += [
        make_fix("turned", 0, 1),
        make_fix("turned", 1, NOWHERE, direction_id="Back"),
        make_fix("turned", 2, 2),
    ]
    running_times_df = zones.compute_running_times(history(spark, rows), fences)
    assert collect_sorted_tuples(running_times_df, *running_times_df.columns[2:]) == [
        (1, 2, 6, 240, 2400)
    ]
