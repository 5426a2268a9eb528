"""Tests for the JDBC history store, using an embedded Derby database."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkRuntimeError

from fleetwake import schemas
from fleetwake.sources.database import MAX_RETRIES, SETTINGS_PREFIX, HistoryDatabase
from tests.support.rows import at, column, create_df, history_row, records


@pytest.fixture
def database(spark):
    return replace(HistoryDatabase.embedded(spark), retry_pause_s=0).create_if_absent()


def test_rows_round_trip_unchanged(spark, database):
    rows = [
        dict.fromkeys(schemas.HISTORY_SCHEMA.names) | {"id": -1, "vehicle_id": ""},
        history_row(
            1, "🚌" * 50, route_id=" 9 ", event_time=at(750, 0.000001), speed=0.1 + 0.2
        ),
        history_row(2**62, event_time=at(-660), latitude=41.8781, geom="a'b\"c\n"),
    ]
    database.append(create_df(spark, rows, schemas.HISTORY_SCHEMA))
    assert records(database.create_if_absent().read(), "id") == rows
    assert column(database.read_between(at(-660), at(750)), "id") == [2**62]


def test_replayed_batch_inserts_only_missing_rows(spark, database):
    batch_df = create_df(spark, map(history_row, range(500)), schemas.HISTORY_SCHEMA)
    database.append(batch_df.filter("id % 3 = 0"))
    database.append(batch_df)
    database.append(batch_df, skip_stored=True)
    assert column(database.read(), "id") == list(range(500))


def test_insert_raises_after_five_retries(spark, database, monkeypatch):
    attempts = []

    def fail_insert(self, rows):
        attempts.append(rows)
        raise PySparkRuntimeError("connection lost")

    monkeypatch.setattr(HistoryDatabase, "_insert", fail_insert)
    with pytest.raises(PySparkRuntimeError):
        database.append(create_df(spark, [history_row(1)], schemas.HISTORY_SCHEMA))
    assert len(attempts) == 1 + MAX_RETRIES == 6


def test_reads_connection_settings_from_session_config(spark):
    session = spark.newSession()
    assert HistoryDatabase.configured(session) is None
    # Dummy URL and credentials; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.invalid/fleet",
        "user": "u",
        "password": "made-up",
    }
    for name, value in settings.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    database = HistoryDatabase.configured(session)
    assert {"url": database.url, **database.properties} == settings
    assert "made-up" not in repr(database)
    assert '"vehicle_id" VARCHAR(50) NOT NULL' in database.table_definition()
