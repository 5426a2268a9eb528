"""Tests for the route speed and service reports, using hand-calculated expected values."""

from datetime import date

import pytest

from fleetwake.operators.fixes import filter_moving_rows
from fleetwake.plans.routes import service, speeds
from tests.support.rows import at, history, place, collect_sorted_tuples

MIDNIGHT = 13 * 60


def pings(route_id, minute, *speed_values, **fields):
    return [
        {"route_id": route_id, "event_time": at(minute), "speed": speed, **fields}
        for speed in speed_values
    ]


def trip(vehicle_id, start_minute, end_minute, **fields):
    return [
        {
            "vehicle_id": vehicle_id,
            "event_time": at(minute),
            **place(100 * minute, 0),
            **fields,
        }
        for minute in range(start_minute, end_minute + 1)
    ]


def test_gaps_are_forward_filled_and_rolling_hour_spans_twelve_periods(spark):
    rows = [*pings("9", 5, 10, 10, 40), *pings("9", 10, 60, None), *pings("9", 75, 99)]
    series_df = speeds.build_forward_filled_series(history(spark, rows), at(0), at(75))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            series_df, "time", "pings", "filled_speed", "hour_speed"
        )
    ] == [
        (0, None, None),
        (3, 20, 20),
        (1, 60, 30),
        *[(0, 60, 30)] * 10,
        (0, 60, 60),
        (0, 60, None),
    ]


def test_slowdown_alert_requires_three_slow_pings_and_ten_in_previous_hour(spark):
    cases = {
        "alert": (0, 10, [29.9] * 3),
        "at the ratio": (0, 10, [30] * 3),
        "two pings": (0, 10, [5] * 2),
        "thin baseline": (0, 9, [5] * 3),
        "old baseline": (-1, 10, [5] * 3),
        None: (0, 10, [5] * 3),
    }
    rows = []
    for route_id, (baseline_minute, baseline_count, slow_speeds) in cases.items():
        rows += pings(route_id, baseline_minute, *[50] * baseline_count) + pings(
            route_id, 60, *slow_speeds
        )
    alerts_df = speeds.detect_slowdowns(history(spark, rows))
    assert collect_sorted_tuples(alerts_df, "route_id", "time", "baseline_speed") == [
        ("alert", at(60), 50)
    ]


def test_speed_profile_interpolates_percentiles_and_separates_weekends(spark):
    rows = pings("9", 0, 0.9, 1, 41, 100, 101) + pings("9", MIDNIGHT, 7)
    profile_df = speeds.hourly_speed_profile(filter_moving_rows(history(spark, rows)))
    friday, saturday = collect_sorted_tuples(profile_df, *profile_df.columns[1:])
    assert friday == pytest.approx((False, 11, 3, 13, 41, 82.3))
    assert saturday == (True, 0, 1, 7, 7, 7)


def test_delay_is_relative_to_85th_percentile_speed_and_non_negative(spark):
    rows = (
        pings("9", 0, *[20] * 16)
        + pings("9", 60, 39.9999)
        + pings("9", 120, 40, 60, 60, 60)
    )
    delays_df = speeds.hourly_delay(history(spark, rows + pings(None, 0, 5)))
    assert collect_sorted_tuples(
        delays_df, "hour_start", "free_flow_speed", "delay_s_per_km"
    ) == [(at(0), 40, 90), (at(60), 40, 0), (at(120), 40, 0)]


def test_bottlenecks_rank_by_median_then_pings_then_cell(spark):
    speeds_by_cell = {
        (0, 0): [1] * 4,
        (9, 9): [2, 2, 2, 50, 50, 50],
        (8, 8): [3] * 6,
        (1, 7): [3] * 5,
        (2, 1): [3] * 5,
        (2, 2): [3] * 5,
        (1, 1): [4] * 9,
    }
    rows = []
    for (y, x), speed_values in speeds_by_cell.items():
        rows += pings(
            "9", 0, *speed_values, latitude=(y + 0.5) / 500, longitude=(x + 0.5) / 500
        )
    ranked = collect_sorted_tuples(
        speeds.find_bottlenecks(history(spark, rows)), "slow_rank", "cell_y", "cell_x"
    )
    assert ranked == [(1, 9, 9), (2, 8, 8), (3, 1, 7), (4, 2, 1), (5, 2, 2)]


def test_rollup_separates_null_keys_from_subtotals_and_counts_distinct_vehicles(spark):
    rows = pings("9", 0, 10, 0, is_delayed=True) + pings(
        "9", 0, 30, direction_id=None, is_delayed=None
    )
    totals_df = service.service_rollup(history(spark, rows)).filter("rollup_level < 2")
    assert collect_sorted_tuples(totals_df, "rollup_level", *totals_df.columns[3:]) == [
        (0, "Northbound", 2, 1, 10, 1),
        (0, None, 1, 1, 30, 0),
        (1, None, 3, 1, 20, 2 / 3),
    ]


def test_reliability_percentiles_require_five_fixes_and_group_by_initial_weather(spark):
    rows = [
        fix for minutes in (3, 4, 10, 12, 15) for fix in trip(str(minutes), 0, minutes)
    ]
    rows += trip("other", 0, 0, weather_condition=None) + trip("other", 10, 13)
    rows += trip("broken", 0, 2) + trip("broken", 13, 15)
    durations_df = service.trip_reliability(history(spark, rows))
    assert collect_sorted_tuples(durations_df, *durations_df.columns[2:]) == [
        ("Clear", 4, 600, 900, 0.5),
        ("Unknown", 1, 780, 780, 0),
    ]


def test_peak_vehicles_includes_trips_started_on_previous_day(spark):
    rows = trip("a", MIDNIGHT - 5, MIDNIGHT + 14) + trip(
        "b", MIDNIGHT + 1, MIDNIGHT + 20
    )
    daily_df = service.daily_service(history(spark, rows))
    assert collect_sorted_tuples(
        daily_df, "event_date", "trips", "peak_vehicles", "peak_at"
    ) == [
        (date(2024, 1, 5), 1, 1, at(MIDNIGHT - 5)),
        (date(2024, 1, 6), 1, 2, at(MIDNIGHT + 1)),
    ]


def test_trip_overlap_is_inclusive_and_earliest_peak_is_reported(spark):
    rows = trip("a", 0, 10) + trip("b", 11, 21) + trip("c", 21, 26) + trip("a", 26, 31)
    daily_df = service.daily_service(history(spark, rows))
    assert collect_sorted_tuples(daily_df, *daily_df.columns[2:]) == [
        (4, 3, at(0), at(31), 0.5, pytest.approx(3), 2, at(21))
    ]
