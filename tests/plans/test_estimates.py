"""Compare sketch estimates and regression fits with exact results."""

import math
from datetime import date

import numpy as np
import pytest

from fleetwake import schemas
from fleetwake.operators.fixes import filter_moving_rows
from fleetwake.plans.routes.weather_effects import fit_route_regressions
from fleetwake.plans.summaries import queries, sketches
from fleetwake.sources import tables
from tests.support.rows import create_df, history_row, records

COEFFICIENTS = ["base_speed", "downtown_effect", "rain_effect", "snow_effect"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_values(rows, value_col, *key_funcs):
    groups = {}
    for row in rows:
        for key_func in key_funcs:
            key = key_func(row["route_id"], row["event_time"].date())
            groups.setdefault(key, []).append(row[value_col])
    return groups


def test_approx_percentiles_have_rank_error_within_two_percent(spark, data_dir):
    moving_rows = records(filter_moving_rows(tables.bus_history(spark, data_dir)))
    speeds_by_group = group_values(
        moving_rows,
        "speed",
        lambda route, day: (route, day),
        lambda route, _: (route, None),
    )
    actual = queries.approx_speed_percentiles(spark, data_dir).collect()
    assert len(actual) == len(speeds_by_group)
    for route, day, ping_count, *estimates in actual:
        speeds = sorted(speeds_by_group[route, day])
        assert ping_count == len(speeds)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(math.floor((quantile - 0.02) * ping_count), 1)
            max_rank = min(math.ceil((quantile + 0.02) * ping_count) + 1, ping_count)
            assert speeds[min_rank - 1] <= estimate <= speeds[max_rank - 1]


def test_vehicle_count_sketches_merge_across_routes_and_days(spark, data_dir):
    rows = records(
        tables.bus_history(spark, data_dir).dropna(subset=["event_time", "route_id"])
    )
    ids_by_group = group_values(
        rows,
        "vehicle_id",
        lambda route, day: (route, day),
        lambda route, _: (route, None),
        lambda _, day: (None, day),
        lambda *_: (None, None),
    )
    actual = queries.approx_active_vehicles(spark, data_dir).collect()
    assert {
        (route, day): (pings, vehicles) for route, day, pings, vehicles in actual
    } == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in ids_by_group.items()
    }


def test_estimates_high_cardinality_vehicle_count_over_date_range(spark, tmp_path):
    history_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS vehicle_id",
        "'9' AS route_id",
        "timestamp_seconds(id div 100000 * 86400) AS event_time",
    )
    table = sketches.sketch_table(spark, str(tmp_path))
    for _ in range(2):
        sketches.store_vehicle_sketches(history_df, table)
    estimates_df = sketches.estimate_active_vehicles(table, first=date(1970, 1, 2))
    total = estimates_df.where("route_id IS NULL AND event_date IS NULL").first()
    assert (total.pings, total.vehicles) == (200_000, pytest.approx(200_000, rel=0.03))


def test_route_regressions_match_least_squares_on_raw_rows(spark, data_dir):
    moving_df = filter_moving_rows(tables.bus_history(spark, data_dir))
    fits = {row["route_id"]: row for row in records(fit_route_regressions(moving_df))}
    rows_by_route = dict(list(moving_df.toArrow().to_pandas().groupby("route_id")))
    assert fits.keys() == {
        route for route, rows in rows_by_route.items() if len(rows) >= 30
    }
    for route, fit in fits.items():
        rows = rows_by_route[route]
        features = [
            rows.is_delayed.eq(True),
            *map(rows.weather_condition.eq, ("Rain", "Snow")),
        ]
        varying_features = {
            name: feature
            for name, feature in zip(COEFFICIENTS[1:], features)
            if feature.nunique() > 1
        }
        design_matrix = np.column_stack(
            [np.ones(len(rows)), *varying_features.values()]
        )
        solution, _, rank, _ = np.linalg.lstsq(design_matrix, rows.speed, rcond=None)
        expected = dict.fromkeys([*COEFFICIENTS, "rmse"]) | {
            "route_id": route,
            "pings": len(rows),
        }
        if rank == len(solution):
            expected |= dict(zip(["base_speed", *varying_features], solution))
            expected["rmse"] = np.sqrt(
                np.mean((design_matrix @ solution - rows.speed) ** 2)
            )
        assert fit == pytest.approx(expected)


def test_rank_deficient_regression_has_null_coefficients(spark):
    rows = [
        history_row(n, weather_condition=["Rain", "Snow"][n % 2]) for n in range(30)
    ]
    [fit] = fit_route_regressions(
        create_df(spark, rows, schemas.HISTORY_SCHEMA)
    ).collect()
    assert fit == ("9", 30, None, None, None, None, None)
