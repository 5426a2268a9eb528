"""A fake Spark Kafka connector backed by the directory given in ``kafka.bootstrap.servers``."""

import json
import time
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from fleetwake.sources.kafka import RECORDS_SCHEMA


def make_fake_data_source() -> type[DataSource]:
    """Return a fake Kafka source, using local classes so Spark pickles them by value for workers."""

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, folder):
            self.folder = folder

        def write(self, records):
            self.folder.mkdir(exist_ok=True)
            payload = json.dumps([[record.key, record.value] for record in records])
            (self.folder / f"{time.time_ns()}.json").write_text(payload)
            return WriterCommitMessage()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, folder, batch_size):
            self.folder, self.batch_size = folder, batch_size

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            records = list(
                self.readBetweenOffsets(
                    start, {"next": start["next"] + self.batch_size}
                )
            )
            return iter(records), {"next": start["next"] + len(records)}

        def readBetweenOffsets(self, start, end):
            files = sorted(self.folder.iterdir())
            messages = (pair for file in files for pair in json.loads(file.read_text()))
            records = [
                (key.encode(), value.encode(), 3, offset, None)
                for offset, (key, value) in enumerate(messages)
            ]
            return iter(records[start["next"] : end["next"]])

    class FakeKafka(DataSource):
        def schema(self):
            return RECORDS_SCHEMA

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(
                Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
            )

        def simpleStreamReader(self, schema):
            folder = Path(
                self.options["kafka.bootstrap.servers"], self.options["subscribe"]
            )
            return FakeKafkaStreamReader(
                folder, int(self.options["maxOffsetsPerTrigger"])
            )

    return FakeKafka
