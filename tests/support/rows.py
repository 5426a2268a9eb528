"""Builders for small test inputs. All vehicles, locations and payloads are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwake import schemas
from fleetwake.sources.load_folder import LoadFolder
from fleetwake.sources.storage import PREVIOUS_VERSIONS_DIR

SCHEMAS = {
    "vehicle_responses": schemas.VEHICLE_RESPONSES_SCHEMA,
    "weather_responses": schemas.WEATHER_RESPONSES_SCHEMA,
    "ping_messages": schemas.MESSAGES_SCHEMA,
    "bus_history": schemas.HISTORY_SCHEMA,
    "vehicle_status": schemas.STATUS_SCHEMA,
    "geofences": schemas.GEOFENCES_SCHEMA,
}

START = datetime(2024, 1, 5, 11, 0, tzinfo=timezone.utc)


def at(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def place(north_m: float, east_m: float) -> dict[str, float]:
    """Return the coordinates at the given offset in metres from the city centre."""
    return {
        "latitude": 41.8781 + north_m / 111_000,
        "longitude": -87.6298 + east_m / 85_000,
    }


def metres_between(a: dict, b: dict) -> float:
    north_m = (a["latitude"] - b["latitude"]) * 111_000
    east_m = (a["longitude"] - b["longitude"]) * 85_000
    return (north_m * north_m + east_m * east_m) ** 0.5


def history_row(
    row_id: int | None, vehicle: str | None = "1001", **fields: object
) -> dict:
    defaults = {
        "route_id": "9",
        "direction_id": "Northbound",
        "event_time": START,
        **place(0, 0),
        "speed": 20.0,
        "is_delayed": False,
        "weather_condition": "Clear",
        "temperature": 1.5,
    }
    return {"id": row_id, "vehicle_id": vehicle, "geom": None, **defaults, **fields}


def ping(vid: object = "1001", minute: float = 0, **fields: object) -> dict:
    defaults = {
        "lat": "41.8700",
        "lon": "-87.6300",
        "rt": "9",
        "rtdir": "Northbound",
        "des": "Depot",
    }
    return {
        "vid": vid,
        "tmstmp": at(minute).strftime("%Y%m%d %H:%M"),
        **defaults,
        **fields,
    }


def message(seq: int, value: dict | str | None, received_at: datetime = START) -> dict:
    text = json.dumps(value) if isinstance(value, dict) else value
    return {
        "seq": seq,
        "msg_key": f"key {seq}",
        "msg_value": text,
        "received_at": received_at,
    }


def vehicle_response(
    poll_id: int, pings: list, polled_at: datetime = START, **fields: object
) -> dict:
    body = json.dumps({"bustime-response": {"vehicle": pings}})
    defaults = {
        "poller_id": 1,
        "polled_at": polled_at,
        "http_status": 200,
        "body": body,
    }
    return {"poll_id": poll_id, **defaults, **fields}


def weather_response(
    fetch_id: int,
    condition: object,
    fetched_at: datetime,
    temp: object = 1.5,
    **fields: object,
) -> dict:
    body = {
        "weather": [{"main": condition}],
        "main": {"temp": temp},
        "wind": {"speed": 4},
    }
    defaults = {"fetched_at": fetched_at, "http_status": 200, "body": json.dumps(body)}
    return {"fetch_id": fetch_id, **defaults, **fields}


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by ``sort_cols`` if given."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def column(df: DataFrame, name: str, *sort_cols: str) -> list:
    """Collect one column's values, sorted by ``sort_cols`` or, by default, the column itself."""
    return [row[name] for row in records(df, *(sort_cols or [name]))]


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def list_data_files(folder: Path | str) -> set[Path]:
    """Return the current Parquet files under a folder. Spark uses new file names on every write."""
    return {
        file
        for file in Path(folder).rglob("*.parquet")
        if PREVIOUS_VERSIONS_DIR not in file.parts
    }


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a history DataFrame from field overrides, assigning IDs in input order."""
    return create_df(
        spark,
        [history_row(n) | row for n, row in enumerate(rows)],
        schemas.HISTORY_SCHEMA,
    )


def collect_sorted_tuples(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row.values()) for row in records(df.select(*cols), *cols)]


def land_batch(folder: LoadFolder, *rows: dict) -> None:
    """Append the rows to the folder as its next batch."""
    folder.add(
        create_df(folder.spark, rows, folder.schema).coalesce(1),
        str(len(folder.loads())),
    )
