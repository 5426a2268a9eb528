"""Test the Parquet files a replay writes to simulate a topic."""

import pyarrow.parquet as pq

from fleetwake import schemas
from fleetwake.streaming import replay
from tests.support.rows import list_data_files, create_df, message, ping, records


def test_replay_writes_all_rows_without_dictionary_encoding(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "new_folder", lambda *_: str(tmp_path))
    rows = [message(seq, ping()) for seq in range(500)]
    replay.Replay(create_df(spark, rows, schemas.MESSAGES_SCHEMA), "seq")
    files = [str(file) for file in list_data_files(tmp_path)]
    assert records(spark.read.parquet(*files), "seq") == rows
    payload_index = schemas.MESSAGES_SCHEMA.names.index("msg_value")
    column_chunks = (
        pq.read_metadata(file).row_group(0).column(payload_index) for file in files
    )
    assert not any(chunk.has_dictionary_page for chunk in column_chunks)
