"""Queries that train and apply models on the history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.functions.geo import WORLD_BOUNDS, is_null_island, is_in_box
from fleetwake.operators.fixes import (
    LINE,
    deduplicate_fixes,
    filter_moving_rows,
    service_trip_fixes,
)
from fleetwake.operators.messages import last_arrival, decode_valid_pings
from fleetwake.operators.snapping import snap_to_lines
from fleetwake.plans.dashboard.queries import NOW
from fleetwake.plans.models import (
    arrival_board,
    arrival_times,
    delay_risk,
    route_recognition,
    speed_forecast,
)
from fleetwake.plans.models.abnormal_trips import flag_trips
from fleetwake.sources import tables
from fleetwake.workspace import materialize, new_folder

# Default train/test split (UTC): models train on earlier history and are tested on the rest.
TEST_START = "2024-01-09 00:00:00"


def _load_trip_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        service_trip_fixes(deduplicate_fixes(tables.bus_history(spark, data_dir)))
    )


def delay_risk_classifier(
    spark: SparkSession, data_dir: str, split: str = TEST_START
) -> DataFrame:
    """Predict the risk of slow traffic for every held-out ping from a moving bus."""
    history = tables.bus_history(spark, data_dir)
    scored, _ = delay_risk.train_and_test(
        history, split, new_folder(spark, "delay-risk-model")
    )
    return scored


def route_speed_forecast(
    spark: SparkSession, data_dir: str, split: str = TEST_START
) -> DataFrame:
    """Return each route's forecast and actual moving speed for every held-out 15-minute period."""
    moving_rows = filter_moving_rows(tables.bus_history(spark, data_dir))
    forecasts, _ = speed_forecast.backtest(
        moving_rows, split, new_folder(spark, "speed-forecast")
    )
    return forecasts


def route_speed_outlook(
    spark: SparkSession, data_dir: str, now: str = NOW
) -> DataFrame:
    """Return each route's forecast speed for the coming 15-minute period and its typical speed."""
    return speed_forecast.forecast_current_period(
        filter_moving_rows(tables.bus_history(spark, data_dir)), now
    )


def arrival_time_prediction(
    spark: SparkSession, data_dir: str, split: str = TEST_START
) -> DataFrame:
    """Return the predicted and actual remaining trip time for every fix of the held-out trips."""
    fixes = deduplicate_fixes(tables.bus_history(spark, data_dir))
    predictions, _ = arrival_times.train_and_test(
        fixes, split, new_folder(spark, "arrival-model")
    )
    return predictions


def live_arrival_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination ETA of each bus that is live as of the last message."""
    model = arrival_times.ArrivalModel(spark, new_folder(spark, "arrival-model"))
    model.fit(
        arrival_times.build_training_examples(
            deduplicate_fixes(tables.bus_history(spark, data_dir))
        )
    )
    messages = tables.ping_messages(spark, data_dir)
    arrivals = arrival_board.predict_arrivals(model, decode_valid_pings(messages))
    return arrival_board.filter_live_arrivals(arrivals, last_arrival(messages))


def track_route_recognition(
    spark: SparkSession, data_dir: str, split: str = TEST_START
) -> DataFrame:
    """Infer the route and direction of every held-out or unlabelled fix from its GPS track."""
    fixes = deduplicate_fixes(tables.bus_history(spark, data_dir))
    predictions, _ = route_recognition.train_and_test(
        fixes, split, new_folder(spark, "route-model")
    )
    return predictions
