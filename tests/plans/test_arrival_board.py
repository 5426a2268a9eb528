from pyspark.sql.functions import (
    concat_ws,
    floor,
    substring_index,
    timestamp_seconds,
    unix_seconds,
)

from fleetwake import schemas
from fleetwake.functions.clock import instant
from fleetwake.operators import messages
from fleetwake.operators.fixes import deduplicate_fixes
from fleetwake.plans.models.arrival_board import predict_arrivals, filter_live_arrivals
from fleetwake.plans.models.arrival_times import ArrivalModel, build_training_examples
from fleetwake.sources import tables
from fleetwake.workspace import materialize
from tests.support.rows import at, create_df, history, message, ping, place, records


def test_board_reports_prediction_basis_and_omits_unsupported_etas(spark, tmp_path):
    training_rows = [
        {"vehicle_id": vehicle_id, "event_time": at(minute), **place(400 * minute, 0)}
        for vehicle_id in "abc"
        for minute in range(11)
    ]
    model = ArrivalModel(spark, str(tmp_path))
    model.fit(build_training_examples(history(spark, training_rows)))
    ping_specs = [
        ("silent", 55, 0, {}),
        ("running", 59, 800, {}),
        ("running", 60, 1200, {}),
        ("lost its sign", 59, 800, {}),
        ("lost its sign", 60, 1600, {"rtdir": None}),
        ("lost its fix", 59, 800, {}),
        ("lost its fix", 60, 1e300, {}),
        ("came late", 59, 800, {}),
        ("came late", 60, 0, {"tmstmp": "20240105 08:00"}),
        ("reset clock", 60, 1200, {"tmstmp": "20000101 00:03"}),
        ("off its line", 60, 9000, {}),
        ("signed long ago", 49, 0, {}),
        ("signed long ago", 60, 0, {"rt": None}),
        ("off the globe", 60, 1e300, {}),
        ("new route", 60, 0, {"rt": "X9"}),
        *(("shared", 60, north_m, {}) for north_m in (0, 3600, 400, 4000)),
    ]
    message_rows = []
    for seq, (vid, minute, north_m, overrides) in enumerate(ping_specs):
        lat, lon = place(north_m, 0).values()
        message_rows.append(
            message(seq, ping(vid, minute, lat=lat, lon=lon, **overrides), at(minute))
        )
    arrivals_df = predict_arrivals(
        model,
        messages.decode_valid_pings(
            create_df(spark, message_rows, schemas.MESSAGES_SCHEMA)
        ),
    )
    board_rows = records(filter_live_arrivals(arrivals_df, instant(at(60))))
    assert {row["vid"]: (row["basis"], row["due_at"]) for row in board_rows} == {
        "running": ("cell", at(67)),
        "lost its sign": ("cell", at(66)),
        "lost its fix": ("cell", at(67)),
        "came late": ("cell", at(67)),
        "reset clock": ("cell", at(67)),
        "off its line": ("line", at(65)),
        "signed long ago": ("no_line", None),
        "off the globe": ("no_position", None),
        "new route": ("unknown_line", None),
        "shared": ("shared_id", None),
    }


def test_backtested_arrival_predictions_beat_median_baseline(
    spark, tmp_path, sample_dir
):
    model = ArrivalModel(spark, str(tmp_path))
    model.fit(
        build_training_examples(
            deduplicate_fixes(tables.bus_history(spark, sample_dir))
        )
    )
    pings_df = materialize(
        messages.decode_valid_pings(tables.ping_messages(spark, sample_dir))
    )
    # Append the window ID to the vehicle ID to get a prediction at the end of each 30-minute window.
    window_id = floor(unix_seconds("received_at") / 1800)
    boards_df = predict_arrivals(
        model, pings_df.withColumn("vid", concat_ws("@", "vid", window_id))
    )
    window_end = timestamp_seconds(
        (substring_index("vid", "@", -1).cast("long") + 1) * 1800
    )
    vehicle_id = substring_index("vid", "@", 1)
    boards_df = materialize(
        filter_live_arrivals(boards_df, window_end).withColumn("vehicle_id", vehicle_id)
    )
    assert (
        boards_df.where("basis = 'shared_id' AND vehicle_id != '0'").count()
        < 0.01 * boards_df.count()
    )

    column_mapping = {
        "seq": "id",
        "vid": "vehicle_id",
        "rt": "route_id",
        "rtdir": "direction_id",
    }
    observed_df = build_training_examples(
        deduplicate_fixes(pings_df.withColumnsRenamed(column_mapping))
    )
    eval_df = boards_df.dropna(subset="due_at").join(
        observed_df, ["vehicle_id", "event_time"]
    )
    eval_pdf = eval_df.select("predicted_s", "remaining_s").toPandas()
    assert len(eval_pdf) > 50
    mae = (eval_pdf.predicted_s - eval_pdf.remaining_s).abs().mean()
    assert mae < 0.75 * (model.fleet_median_s() - eval_pdf.remaining_s).abs().mean()
