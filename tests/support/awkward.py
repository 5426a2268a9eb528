"""Edge-case tables for testing every query. All data, including the corrupted text, is synthetic.

The data is skewed: one vehicle accounts for a third of the rows. Timestamps include sub-minute and
pre-1970 values and exact gap, range and day boundaries. Many buses cluster at one location, and
every nullable column contains some nulls.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.support.rows import (
    at,
    history_row,
    message,
    ping,
    place,
    vehicle_response,
    weather_response,
)

NAN, INF = math.nan, math.inf
GAPS_S = [60] * 24 + [0, 0, 0.5, 17.25, 120, 180, 299, 300, 301, 599, 600, 601]
VEHICLES = ["1", "01", " 1", "", "a", "A", "bus:1", "🚌" * 50, "x" * 51]


def utc(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute, tzinfo=timezone.utc)


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    history = _generate_history(rng)
    messages = _generate_messages(rng, history)
    rows_by_table = {
        "bus_history": history,
        "ping_messages": messages,
        "vehicle_status": _generate_status(rng, history, messages),
        "vehicle_responses": _generate_vehicle_responses(rng),
        "weather_responses": _generate_weather_responses(rng),
        "geofences": _generate_geofences(rng, history),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def _generate_random_walk(
    rng: random.Random, start: datetime, steps: int, outlier_rate: float
) -> list[tuple]:
    """Generate (time, position) pairs with varying speeds, stops and occasional GPS outliers."""
    time, north, east, max_step_m, path = (
        start,
        rng.uniform(-900, 900),
        rng.uniform(-900, 900),
        300,
        [],
    )
    for _ in range(steps):
        time += timedelta(
            seconds=rng.choice(GAPS_S) if rng.random() > 0.005 else 30_000
        )
        max_step_m = (
            rng.choice([0, 4, 14, 300, 300, 300]) if rng.random() < 0.12 else max_step_m
        )
        north = max(-1500, min(1500, north + rng.uniform(-max_step_m, max_step_m)))
        east = max(-1500, min(1500, east + rng.uniform(-max_step_m, max_step_m)))
        jump_m = rng.choice([2500, 9000, 40_000]) if rng.random() < outlier_rate else 0
        path.append(
            (
                time,
                {axis: round(v, 6) for axis, v in place(north + jump_m, east).items()},
            )
        )
    return path


def _generate_history(rng: random.Random) -> list[dict]:
    starts = [
        utc(3, 23),
        utc(5, 22),
        utc(7, 21),
        utc(7, 21),
        utc(8, 22),
        utc(10, 15),
        utc(7, 22),
    ]
    starts += [utc(6, 1), datetime(1969, 12, 31, 22, tzinfo=timezone.utc)]
    tracks = {
        name: _generate_random_walk(rng, start, 220, 0.02)
        for name, start in zip(VEHICLES, starts)
    }
    tracks["hot"] = _generate_random_walk(rng, utc(7, 10), 1400, 0.4)
    rows = []
    for vehicle, path in tracks.items():
        route = {"route_id": "9", "direction_id": "Northbound"}
        for time, position in path:
            if rng.random() < 0.05:
                route = {
                    "route_id": rng.choice(["9", "9", "9", "66", " 9", "", None]),
                    "direction_id": rng.choice(
                        ["Northbound", "Northbound", "Südwärts", None]
                    ),
                }
            rows.append(
                history_row(None, vehicle, event_time=time, **route, **position)
            )
    for index in range(240):
        spread_m = [0, 0.0004, 3, 150, 2500][index % 5]
        coords = place(
            rng.uniform(-spread_m, spread_m), rng.uniform(-spread_m, spread_m)
        )
        rows += [
            history_row(None, f"c{index}", event_time=utc(8, 0, m), **coords)
            for m in (0, 1)
        ]
    for time in (utc(4), utc(4, 0, 5), utc(8), utc(9), utc(10, 17, 55), utc(10, 18)):
        offsets = (timedelta(microseconds=step) for step in (-1, 0, 1))
        rows += [
            history_row(None, "edge", event_time=time + offset) for offset in offsets
        ]

    for row in rows:
        row["geom"] = f"SRID=4326;POINT({row['longitude']} {row['latitude']})"
        row["is_delayed"] = row["latitude"] > 41.882 and row["longitude"] > -87.635
        row["speed"] = rng.choice(
            [0.0, 1.0, 10.0, rng.uniform(1, 9), rng.uniform(1, 60)]
        )
        row["weather_condition"] = rng.choice(
            ["Clear", "Clear", "Rain", "Snow", "snow", "Unknown"]
        )
    rows += [dict(row) for row in rng.choices(rows, k=300)] + [
        dict(rows[5]) for _ in range(200)
    ]
    edge_cases = [{name: None} for name in list(rows[0])[2:]] + [
        {"latitude": 0.0, "longitude": 0.0},
        {"latitude": -0.0, "longitude": 0.0},
        *({"latitude": value} for value in (NAN, INF, 90.0, -85.0, 418.8)),
        *({"longitude": value} for value in (NAN, -INF, 180.0, -180.0)),
        *({"speed": value} for value in (NAN, -1.0, 100.0, 100.01, 2.5e6)),
        *(
            {"geom": text}
            for text in ("", "POINT(1 2)", "SRID=4326;POINT(41.8781 -87.6298)")
        ),
        {"weather_condition": "é" * 100},
        {"weather_condition": "é" * 101},
        {"direction_id": "d" * 51},
    ]
    for row in rng.sample(rows, 400):
        row.update(rng.choice(edge_cases))
    ids = rng.sample(range(-500, 20_000), len(rows) - 1) + [2**62]
    return [row | {"id": row_id} for row, row_id in zip(rows, ids)]


def _generate_feed_pings(
    rng: random.Random, start: datetime, steps: int
) -> list[tuple[datetime, dict]]:
    tracks = {
        vehicle: _generate_random_walk(rng, start, steps, 0.01) for vehicle in VEHICLES
    }
    tracks["hot"] = _generate_random_walk(rng, start, 5 * steps, 0.05)
    edge_cases = [
        *({"vid": value} for value in (None, 1, 7.5)),
        *({"lat": value} for value in (None, "", "nan", "1d", "41,8")),
        *({"lat": value} for value in (" +4.188e1 ", 41.875, "1e999")),
        *(
            {"lon": value}
            for value in (None, "inf", "0x10", "-87.635", "-87.", ".5", "-0", True)
        ),
        *(
            {"tmstmp": text}
            for text in (None, "", "20240230 10:00", "20240110 24:00", 20240110)
        ),
        *(
            {"tmstmp": text}
            for text in ("20240110 9:5", "20000101 00:00", "20240110 09:05:30")
        ),
        *({"rt": value} for value in (None, "09", " 9", 9, "66", "66", "66", "r" * 51)),
        *({"rtdir": value} for value in (None, "é" * 50, "é" * 51)),
        *({"des": text} for text in (None, '"lat": 1.50, \\', "{x}", "Zé\n ")),
        {"extra": {"nested": {"deep": [1, 2.50]}, "flag": False}, "Vid": []},
    ]
    pings = []
    for vehicle, path in tracks.items():
        for time, position in path:
            coords = {
                "lat": f"{position['latitude']:.6f}",
                "lon": f"{position['longitude']:.6f}",
            }
            payload = ping(vehicle, tmstmp=time.strftime("%Y%m%d %H:%M"), **coords)
            pings.append(
                (
                    time,
                    payload | rng.choice(edge_cases) if rng.random() < 0.1 else payload,
                )
            )
    return sorted(pings, key=lambda entry: entry[0])


def _generate_messages(rng: random.Random, history: list[dict]) -> list[dict]:
    weather_values = [
        {"condition": "Snow", "temperature": -2.5, "wind_speed": 4}
    ] * 12 + [
        None,
        "Snow",
        [1],
        {"condition": 5, "temperature": "3"},
        {"condition": "c" * 101, "temperature": None},
    ]
    timestamps = ["2024-01-10T18:00:01.250000"] * 8 + [
        "2024-01-10T18:00:01",
        "2024",
        "soon",
        None,
    ]
    invalid_payloads = [None, "", "null", "[1]", "{bad", "{'vid': '1'}", '"text"']
    rows, seq = [], 19_000
    for time, payload in _generate_feed_pings(rng, utc(10, 22), 130):
        extras = {
            "weather": rng.choice(weather_values),
            "timestamp_produced": rng.choice(timestamps),
        }
        text = json.dumps(payload | extras, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.05:
            unquoted = (
                text.replace(f'"{payload["lat"]}"', "41.8800")
                if payload["lat"]
                else text
            )
            text = rng.choice(
                [
                    *invalid_payloads,
                    text[:-9],
                    text + "}",
                    text + text,
                    f"[{text}]",
                    unquoted,
                    unquoted,
                ]
            )
        delay = rng.choice([0] * 30 + [-400, -20_000, 3.5, 700])
        seq += rng.choice([1, 1, 1, 40])
        rows.append(message(seq, text, time + timedelta(seconds=delay)))
    assert {row["seq"] for row in rows} & {row["id"] for row in history}
    duplicates = [row | {"seq": 10**15 + row["seq"]} for row in rng.sample(rows, 30)]
    return rows + duplicates + _generate_countdown_trip(seq + 1)


def _generate_countdown_trip(first_seq: int) -> list[dict]:
    """Generate a trip with every countdown format, a direction change and two repairable pings."""
    countdowns = ["9", 7, "007", 5.0, "DLY", " 3", "1000", None, "DUE"]
    overrides = [{"prdctdn": countdown} for countdown in countdowns] + [
        {"rtdir": "Southbound"}
    ]
    overrides += [
        {"lat": "41,8750"},
        {},
        {"tmstmp": "20240105 11:12:30", "lat": "41.8800"},
    ]
    return [
        message(first_seq + minute, ping("counted", minute, **fields), at(minute))
        for minute, fields in enumerate(overrides)
    ]


def _generate_status(
    rng: random.Random, history: list[dict], messages: list[dict]
) -> list[dict]:
    rows = []
    for index, vehicle in enumerate([*VEHICLES[1:], "hot", "edge", "retired"]):
        ids = sorted(row["id"] for row in history if row["vehicle_id"] == vehicle) or [
            5
        ]
        seq = [ids[-1], ids[0] - 1, ids[len(ids) // 2], 2**61][index % 4]
        written_at = max(row["received_at"] for row in messages) - timedelta(
            seconds=rng.choice([299, 300, 301])
        )
        rows.append(
            {"status_key": f"bus:{vehicle}", "seq": seq, "written_at": written_at}
        )
    return rows


def _generate_vehicle_responses(rng: random.Random) -> list[dict]:
    pings, rows = _generate_feed_pings(rng, utc(3, 5), 60), []
    while pings:
        size = rng.randint(1, 6)
        polled_at = pings[0][0]
        payloads = [payload for _, payload in pings[:size]]
        pings = pings[size:]
        if rng.random() < 0.15:
            payloads.insert(
                0, rng.choice([None, 3, "text", json.dumps(ping()), [ping()], {}])
            )
        row = vehicle_response(
            2**60 + 7 * len(rows), payloads, polled_at, poller_id=len(rows) % 3
        )
        if rng.random() < 0.45:
            bodies = [
                None,
                "",
                "<html>",
                "[]",
                "{}",
                row["body"][:-3],
                row["body"] + "x",
            ]
            bodies += [
                json.dumps({"bustime-response": value})
                for value in (1, {"vehicle": []})
            ]
            bodies += [
                json.dumps({"bustime-response": {"vehicle": value}})
                for value in (ping(), [1])
            ]
            statuses = [{"http_status": status} for status in (None, 500)]
            row |= rng.choice([{"body": body} for body in bodies] + statuses)
        rows.append(row)
    return rows + rng.choices(rows, k=20) + [rows[3]] * 100


def _generate_weather_responses(rng: random.Random) -> list[dict]:
    rows, time = [], utc(3, 6)
    for fetch_id in rng.sample(range(1000), 160):
        time += timedelta(seconds=rng.choice([0, 60, 600, 600, 600.5, 20_000]))
        condition = rng.choice(["Clear", "Rain", "Snow", "Unknown", "", 7, None, {}])
        row = weather_response(
            fetch_id, condition, time, rng.choice([-3, 0.25, 8.5, "2", None])
        )
        body = row["body"]
        bodies = [
            None,
            body[:-1],
            body.replace("[{", "[{}, {"),
            body.replace("}]", "}, 5]"),
        ]
        variants = [
            {"http_status": 429},
            {"http_status": None},
            *({"body": b} for b in bodies),
        ]
        rows.append(row | rng.choice(variants) if rng.random() < 0.3 else row)
    far_future_row = weather_response(
        1001, "Ash", datetime(9000, 1, 1, tzinfo=timezone.utc)
    )
    return rows + rng.choices(rows, k=20) + [far_future_row]


def _generate_geofences(rng: random.Random, history: list[dict]) -> list[dict]:
    def make_bbox(south_west: dict, north_east: dict) -> dict:
        return {
            "lat_min": south_west["latitude"],
            "lat_max": north_east["latitude"],
            "lon_min": south_west["longitude"],
            "lon_max": north_east["longitude"],
        }

    bboxes = []
    for _ in range(70):
        north = rng.uniform(-1600, 1200)
        east = rng.uniform(-1600, 1200)
        height = rng.choice([150, 400, 400, 3000, -200])
        width = rng.choice([150, 400])
        bboxes.append(
            make_bbox(place(north, east), place(north + height, east + width))
        )
    point_rows = [
        row
        for row in history[:40]
        if row["geom"] and row["latitude"] == row["latitude"]
    ]
    bboxes += (
        [make_bbox(row, row) for row in point_rows[:6]]
        + bboxes[:6]
        + [bboxes[7] | {"lon_min": None}]
    )
    zone_kinds = ["terminal", "terminal", "junction", "junction", "Junction", None]
    zones = [bounds | {"zone_kind": rng.choice(zone_kinds)} for bounds in bboxes]
    zones.append(
        {"lat_min": -INF, "lat_max": 500.0, "lon_min": -200.0, "lon_max": 180.0}
    )
    return [zone | {"zone_id": zone_id} for zone_id, zone in enumerate(zones)]
