"""Score live pings with saved models to predict delay risk and arrival times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetwake.config import DEFAULT_RULES, PingRules
from fleetwake.functions.geo import is_in_box
from fleetwake.operators import messages
from fleetwake.plans.models.arrival_board import ARRIVAL_SCHEMA, predict_arrivals
from fleetwake.plans.models.arrival_times import ArrivalModel
from fleetwake.plans.models.delay_risk import DelayRiskModel
from fleetwake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, record
from fleetwake.sources.dated_table import DatedTable
from fleetwake.sources.keyed_table import KeyedTable
from fleetwake.streaming.job import MicroBatch, StreamJob

_SCORES_SCHEMA = record(
    seq=BIGINT, vid=STRING, received_at=TIMESTAMP, high_delay_risk=BOOLEAN, risk=DOUBLE
)


def score_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table of scored pings, creating it if it does not exist."""
    return DatedTable(
        spark, path, _SCORES_SCHEMA, "received_at", ("seq",)
    ).create_if_absent()


def arrival_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest arrival prediction for each vehicle."""
    return KeyedTable(spark, path, ARRIVAL_SCHEMA, ("vid",), "seq")


def risk_scorer(
    source: DataFrame,
    model_path: str,
    scores: DatedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
) -> StreamJob:
    """Build an inference-only job that appends each ping's predicted ``risk`` and zone flag."""
    pings_df = (
        messages.decode_valid_pings(source, rules.time_zone)
        .withColumnsRenamed({"rt": "route_id", "rtdir": "direction_id"})
        .withColumn("is_delayed", is_in_box(rules.risk_zone))
    )
    scored_df = DelayRiskModel.load(model_path).score(pings_df)

    def append_scores(batch: MicroBatch) -> None:
        scores.append_batch(batch.rows, batch.may_be_replay)

    output_df = scored_df.withColumn("high_delay_risk", col("is_delayed")).select(
        *_SCORES_SCHEMA.names
    )
    return StreamJob(output_df, append_scores, checkpoint)


def arrival_predictor(
    source: DataFrame,
    model_path: str,
    arrivals: KeyedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that upserts arrival predictions, scoring each vehicle once per micro-batch."""
    model = ArrivalModel(source.sparkSession, model_path)

    def upsert_predictions(batch: MicroBatch) -> None:
        previous_df = arrivals.read_keys_of(batch.rows, before=batch.tag)
        arrivals.upsert(predict_arrivals(model, batch.rows, previous_df), batch.tag)

    feature_cols = [
        "rt",
        "rtdir",
        "event_time",
        "latitude",
        "longitude",
        "weather_condition",
    ]
    pings_df = messages.decode_valid_pings(source, rules.time_zone)
    return StreamJob(
        pings_df.select("vid", "seq", "received_at", "des", *feature_cols),
        upsert_predictions,
        checkpoint,
    )
