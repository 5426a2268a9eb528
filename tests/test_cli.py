"""End-to-end tests of the CLI commands, chained as an operator would run them."""

from types import SimpleNamespace

import pytest

from fleetwake import cli, schemas, workspace
from fleetwake.catalog import named_queries
from fleetwake.plans.summaries.route_speed import RouteSpeedSummary
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    column,
    create_df,
    message,
    ping,
    records,
    vehicle_response,
    weather_response,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test session and expands ``@name`` to a temporary path."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def read(spark, tmp_path):
    """Write three polls of one bus and a later weather response, then return an output reader."""
    pings = [
        ping(minute=0),
        ping(minute=1, lat="41.8750"),
        ping(minute=1, lat="41.8750"),
    ]
    polls = [vehicle_response(n, [payload], at(n)) for n, payload in enumerate(pings)]
    create_df(spark, polls, schemas.VEHICLE_RESPONSES_SCHEMA).write.parquet(
        str(tmp_path / "polls")
    )
    weather_df = create_df(
        spark, [weather_response(1, "Snow", at(30))], schemas.WEATHER_RESPONSES_SCHEMA
    )
    weather_df.write.parquet(str(tmp_path / "weather"))
    return lambda name: spark.read.parquet(
        str(tmp_path / name), recursiveFileLookup=True
    )


def test_pipeline_from_raw_responses_to_history_maintenance(
    spark, tmp_path, run, read, capsys
):
    run(
        "publish --responses @polls --weather @weather --topic @topic --checkpoint @c1 --once"
    )
    run(
        "process --topic @topic --history @history --status @status --quarantine @quarantine"
        " --checkpoint @c2 --once --time-zone America/Chicago"
    )
    assert column(read("history"), "speed", "id") == [0.0, 33.3, 0.0]
    assert column(read("history"), "event_time")[0] == at(6 * 60)
    _, second_id, _ = column(read("history"), "id")

    for name in cli.PANELS:
        run(f"panel {name} --history @history --now 2024-01-05T17:05 --output @{name}")
    assert column(read("route-speeds"), "avg_speed") == pytest.approx([11.1])
    assert column(read("recent-positions"), "speed") == [0.0, 33.3]
    assert read("geometry-track").count() == 3
    for now, vehicle, expected_count in [
        ("11:06:59", 1001, 1),
        ("11:07", 1001, 0),
        ("11:03", 7, 0),
    ]:
        name = f"status-{vehicle}-{expected_count}"
        run(
            f"status --status @status --now 2024-01-05T{now} --vehicles {vehicle} --output @{name}"
        )
        assert read(name).count() == expected_count

    run(
        "follow transitions --topic @topic --output @transitions --checkpoint @c3 --once"
    )
    run("summarise --history @history --output @summary")
    run("repair-weather --history @history --weather @weather --log @repairs")
    run("compact --history @history --output @compact")
    run("thin --history @history --cutoff 2024-02-01 --archive @archive")
    assert column(read("transitions"), "transition") == ["enter"]
    assert column(
        RouteSpeedSummary(spark, str(tmp_path / "summary")).read(), "pings"
    ) == [3]
    assert column(read("compact"), "copies") == [1, 2]
    assert read("history").select("id", "weather_condition").collect() == [
        (second_id, "Snow")
    ]

    run("superseded --store @history")
    pre_repair_version, _ = sorted((tmp_path / "history" / "_previous").iterdir())
    assert capsys.readouterr().out.split() == [str(pre_repair_version)]


def test_batch_and_scoring_commands_can_be_chained(spark, tmp_path, run, read):
    run("rebuild --responses @polls --weather @weather --output @out")
    run("load-history --rows @out/history --history @loaded --refused @refused")
    run(
        "append-backlog --messages @out/messages --history @appended --quarantine @quarantine"
    )
    assert_same_rows(read("loaded"), read("appended"))

    run("export-tracks --history @loaded --output @tracks")
    run("train-risk --history @loaded --model @model")
    run(
        "score-risk --topic @out/messages --model @model --output @scores --checkpoint @c1 --once"
    )
    run("train-arrivals --history @loaded --model @eta")
    run(
        "predict-arrivals --topic @out/messages --model @eta --output @due --checkpoint @c3 --once"
    )
    run(
        "join-weather --responses @polls --weather @weather --output @join --checkpoint @c2 --once"
    )
    assert column(spark.read.json(str(tmp_path / "tracks")), "points") == [2]
    assert column(read("scores"), "high_delay_risk", "seq") == [False, True, True]
    assert column(read("due"), "event_time") == [at(1)]
    assert column(read("join"), "pings") == [3]


def test_recover_rejects_inserts_repaired_rows_idempotently(spark, tmp_path, run, read):
    # The invalid values are synthetic. Only the first two can be repaired unambiguously.
    invalid_cases = [
        {"lat": "41,8750", "des": '"lon": "1,5"'},
        {"tmstmp": "20240105 11:02:59", "lon": "-87,6"},
        {"lat": "41,87,50"},
        {"tmstmp": "20240105 24:00:00"},
        {"lat": "41,8750", "rt": "r" * 51},
    ]
    messages = [
        message(seq, ping(**fields))
        for seq, fields in enumerate([*invalid_cases, {"minute": 5}])
    ]
    create_df(spark, messages, schemas.MESSAGES_SCHEMA).write.parquet(
        str(tmp_path / "messages")
    )
    run(
        "append-backlog --messages @messages --history @history --quarantine @quarantine"
    )
    for _ in range(2):
        run(
            "recover-rejects --quarantine @quarantine --history @history --status @status"
        )
    run("merge-files --history @history")
    history_rows = records(read("history").select("id", "event_time", "geom"), "id")
    assert [tuple(row.values()) for row in history_rows] == [
        (0, at(0), "SRID=4326;POINT(-87.6300 41.8750)"),
        (1, at(2), "SRID=4326;POINT(-87.6 41.8700)"),
        (5, at(5), "SRID=4326;POINT(-87.6300 41.8700)"),
    ]
    # 2,610 m in two minutes, then 555 m in five minutes from the ping rejected for field length.
    assert column(read("history"), "speed", "id") == [0.0, 78.29, 6.66]


def test_missing_history_path_is_rejected_and_not_created(tmp_path, run):
    with pytest.raises(SystemExit, match="no table"):
        run("panel route-speeds --history @absent")
    assert not (tmp_path / "absent").exists()


def test_query_accepts_only_known_parameters(spark, tmp_path, sample_dir, run):
    run(f"query radius_search --data {sample_dir} --set radius_m=120 --output @near")
    assert (
        100
        < max(column(spark.read.parquet(str(tmp_path / "near")), "distance_m"))
        <= 120
    )
    with pytest.raises(SystemExit, match="no parameter"):
        run(f"query radius_search --data {sample_dir} --set colour=red")


def test_list_prints_one_help_line_per_query(run, capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())


def test_workspace_uses_shared_checkpoint_dir(spark):
    assert workspace.new_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_run_live_runs_publisher_and_processor(run, read):
    run(
        "run-live --responses @polls --weather @weather --topic @topic --history @history"
        " --status @status --quarantine @quarantine --checkpoint @state --once"
    )
    assert column(read("history"), "speed", "id") == [0, 33.3, 0]
