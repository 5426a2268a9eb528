"""Explicit schemas for the inputs and stores. No job infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + record(**fields).fields)


VEHICLE_RESPONSES_SCHEMA = record(
    poll_id=BIGINT, poller_id=BIGINT, polled_at=TIMESTAMP, http_status=INT, body=STRING
)

WEATHER_RESPONSES_SCHEMA = record(
    fetch_id=BIGINT, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)

# seq records the arrival order explicitly, because DataFrames are unordered.
MESSAGES_SCHEMA = record(
    seq=BIGINT, msg_key=STRING, msg_value=STRING, received_at=TIMESTAMP
)

# The publisher also records each message's position in the source feed.
PUBLISHED_MESSAGES_SCHEMA = extend_schema(
    MESSAGES_SCHEMA, poll_id=BIGINT, array_index=INT
)

HEARTBEATS_SCHEMA = record(
    poll_id=BIGINT,
    poller_id=BIGINT,
    polled_at=TIMESTAMP,
    outcome=STRING,
    records=BIGINT,
)

QUARANTINE_SCHEMA = extend_schema(MESSAGES_SCHEMA, reason=STRING)

HISTORY_SCHEMA = record(
    id=BIGINT,
    vehicle_id=STRING,
    route_id=STRING,
    direction_id=STRING,
    event_time=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    geom=STRING,
    speed=DOUBLE,
    is_delayed=BOOLEAN,
    weather_condition=STRING,
    temperature=DOUBLE,
)

STATUS_SCHEMA = record(
    status_key=STRING,
    route=STRING,
    dest=STRING,
    velocity=DOUBLE,
    risk=STRING,
    last_updated=STRING,
    seq=BIGINT,
    written_at=TIMESTAMP,
)

GEOFENCES_SCHEMA = record(
    zone_id=BIGINT,
    zone_name=STRING,
    zone_kind=STRING,
    lat_min=DOUBLE,
    lat_max=DOUBLE,
    lon_min=DOUBLE,
    lon_max=DOUBLE,
)
