from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import array, col, lit, struct

from fleetwake.config import DOWNTOWN, Point
from fleetwake.functions import clock, geo, parsing
from tests.support.rows import column, create_df


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def assert_expression_results(spark, data_type, expression, cases):
    df = create_df(
        spark, [{"n": n, "x": x} for n, x in enumerate(cases)], f"n int, x {data_type}"
    )
    actual = column(df.select("n", expression(col("x")).alias("value")), "value", "n")
    assert dict(zip(cases, actual)) == cases


def test_parse_decimal(spark):
    valid = {
        "41.875": 41.875,
        "+1": 1.0,
        " -.5 ": -0.5,
        "5.": 5.0,
        "4.1E1": 41.0,
        "418": 418.0,
    }
    invalid = [
        None,
        "",
        "n/a",
        "nan",
        "inf",
        "Infinity",
        "1d",
        "1_0",
        "41,8",
        "0x1p2",
        "1e999",
    ]
    assert_expression_results(
        spark, "string", parsing.parse_decimal, valid | dict.fromkeys(invalid)
    )


def test_parse_feed_time_uses_24_hour_clock_and_rejects_invalid_times(spark):
    valid = {
        "20240101 00:05": utc(2024, 1, 1, 0, 5),
        "20240101 12:05": utc(2024, 1, 1, 12, 5),
        "20240229 23:59": utc(2024, 2, 29, 23, 59),
        "20240101 9:5": utc(2024, 1, 1, 9, 5),
    }
    invalid = [
        None,
        "",
        "20240230 10:00",
        "20240101 24:00",
        "20240101 10:60",
        "2024011 09:05",
    ]
    invalid += [
        "20240101 13:05:30",
        "20240101 10:00\n",
        " 20240101 10:00",
        "00000101 10:00",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_expression_results(
        spark, "string", lambda text: parsing.parse_feed_time(text, "UTC"), cases
    )


def test_parse_feed_time_uses_feed_time_zone(spark):
    cases = {
        "20240101 10:00": utc(2024, 1, 1, 16),
        "20240701 10:00": utc(2024, 7, 1, 15),
    }
    assert_expression_results(
        spark,
        "string",
        lambda text: parsing.parse_feed_time(text, "America/Chicago"),
        cases,
    )


def test_parse_iso_time(spark):
    valid = {
        "2024-01-01T11:01:15.250000": utc(2024, 1, 1, 11, 1, 15, 250_000),
        "2024-01-01T11:01:15": utc(2024, 1, 1, 11, 1, 15),
        "2024-01-01T11:01:15+01:00": utc(2024, 1, 1, 10, 1, 15),
    }
    invalid = [None, "2024", "now", "2024-02-30T10:00:00"]
    assert_expression_results(
        spark, "string", parsing.parse_iso_time, valid | dict.fromkeys(invalid)
    )


def test_iso_text_uses_utc_with_microsecond_precision(spark):
    cases = {
        utc(2024, 1, 3, 23, 0, 7): "2024-01-03T23:00:07.000000",
        utc(1969, 12, 31, 23, 59, 59, 12): "1969-12-31T23:59:59.000012",
    }
    assert_expression_results(spark, "timestamp", clock.iso_text, cases)


def test_period_start_and_utc_date_round_down(spark):
    pre_epoch = utc(1969, 12, 31, 23, 59, 59, 999_999)
    post_epoch = utc(2024, 1, 3, 23, 55)
    periods = {pre_epoch: utc(1969, 12, 31, 23, 55), post_epoch: post_epoch}
    assert_expression_results(
        spark, "timestamp", lambda ts: clock.period_start(ts, 300), periods
    )
    assert_expression_results(
        spark,
        "timestamp",
        clock.utc_date,
        {pre_epoch: date(1969, 12, 31), post_epoch: date(2024, 1, 3)},
    )


POSITION_TYPE = "struct<latitude: double, longitude: double>"


def test_downtown_bounding_box_is_inclusive(spark):
    cases = {
        (41.875, -87.635): True,
        (41.890, -87.615): True,
        (41.8901, -87.615): False,
    }
    assert_expression_results(
        spark, POSITION_TYPE, lambda point: geo.is_in_box(DOWNTOWN, point), cases
    )


def test_planar_and_haversine_distances(spark):
    origin = struct(lit(0.0).alias("latitude"), lit(0.0).alias("longitude"))
    planar_cases = {(1.0, 0.0): 111_000.0, (0.0, -1.0): 85_000.0}
    assert_expression_results(
        spark,
        POSITION_TYPE,
        lambda point: geo.planar_distance_m(Point(0.0, 0.0), point),
        planar_cases,
    )
    haversine_cases = {
        (0.0, 0.0): 0.0,
        (0.0, 180.0): pytest.approx(20_015_086.8),
        None: None,
    }
    assert_expression_results(
        spark,
        POSITION_TYPE,
        lambda point: geo.haversine_distance_m(origin, point),
        haversine_cases,
    )


def test_cell_id_round_trip(spark):
    def round_trip(point):
        return array(
            *geo.decode_cell_id(geo.encode_cell_id(**geo.grid_cell(point))).values()
        )

    cases = {
        (90.0, -180.0): [45_000, -90_000],
        (-90.0, 180.0): [-45_000, 90_000],
        (0.0, -1e-9): [0, -1],
    }
    assert_expression_results(spark, POSITION_TYPE, round_trip, cases)
