"""Tests for model holdout accuracy, reproducibility and absence of target leakage."""

import json
import statistics

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fleetwake import schemas, sql_specs
from fleetwake.functions.clock import instant
from fleetwake.operators.fixes import deduplicate_fixes, filter_moving_rows
from fleetwake.plans.models import arrival_times, delay_risk, speed_forecast
from fleetwake.plans.models.queries import TEST_START
from fleetwake.sources import tables
from tests.support.brute_force import area_under_roc
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import column, create_df, history_row, place, records


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return tables.bus_history(spark, sample_dir)


def perturb_speeds_from(history, start_time):
    should_perturb = (col("event_time") >= instant(start_time)) & col("speed").between(
        1, 100
    )
    return history.withColumn(
        "speed", when(should_perturb, 101 - col("speed")).otherwise(col("speed"))
    )


def test_delay_risk_beats_downtown_flag_baseline(spark, history, tmp_path):
    scored_df, metrics = delay_risk.train_and_test(
        history, TEST_START, str(tmp_path / "model")
    )
    scored_pdf = scored_df.toPandas()
    assert (
        len(scored_pdf)
        == delay_risk.examples(history).where(f"event_time >= '{TEST_START}Z'").count()
    )
    assert scored_pdf.risk.between(0, 1).all()
    assert metrics.model == pytest.approx(
        area_under_roc(scored_pdf.is_slow, scored_pdf.risk), abs=0.001
    )
    assert metrics.model > max(0.7, metrics.baseline)
    [report_path] = (tmp_path / "model" / "quality").glob("*.json")
    assert json.loads(report_path.read_text())["baseline"] == metrics.baseline

    perturbed_df = perturb_speeds_from(history, TEST_START).repartition(5)
    rerun_df, _ = delay_risk.train_and_test(
        perturbed_df, TEST_START, str(tmp_path / "again")
    )
    assert column(rerun_df, "risk", "id") == column(scored_df, "risk", "id")

    loaded_model = delay_risk.DelayRiskModel.load(str(tmp_path / "model"))
    rescored_df = loaded_model.score(history.join(scored_df.select("id"), "id"))
    assert column(rescored_df, "risk", "id") == column(scored_df, "risk", "id")
    unseen_rows = [
        {"id": 1},
        history_row(2, route_id="new", latitude=1e300, weather_condition="Ash"),
    ]
    risks = column(
        loaded_model.score(create_df(spark, unseen_rows, schemas.HISTORY_SCHEMA)),
        "risk",
    )
    assert all(0 < risk < 1 for risk in risks)


def test_speed_forecast_beats_route_mean_baseline_without_lookahead(history, tmp_path):
    forecasts_df, metrics = speed_forecast.backtest(
        filter_moving_rows(history), TEST_START, str(tmp_path)
    )
    moving_pdf = filter_moving_rows(history).toArrow().to_pandas()
    periods = moving_pdf.groupby(
        ["route_id", moving_pdf.event_time.dt.floor("15min").rename("time")]
    ).speed
    examples_pdf = (
        periods.mean()[periods.size() >= 5].rename("actual_speed").reset_index()
    )
    is_train = examples_pdf.time < pd.Timestamp(TEST_START, tz="UTC")
    train_pdf = examples_pdf[is_train]
    test_pdf = examples_pdf[~is_train].merge(
        forecasts_df.toArrow().to_pandas(), on=["route_id", "time"]
    )
    assert len(test_pdf) == (~is_train).sum() == metrics.rows

    actual = test_pdf.actual_speed_x
    route_means = test_pdf.route_id.map(
        train_pdf.groupby("route_id").actual_speed.mean()
    )
    baseline_mae = (
        (route_means.fillna(train_pdf.actual_speed.mean()) - actual).abs().mean()
    )
    model_mae = (test_pdf.forecast_speed - actual).abs().mean()
    assert (metrics.model, metrics.baseline) == pytest.approx((model_mae, baseline_mae))
    assert model_mae <= 0.9 * baseline_mae

    noon = "2024-01-09 12:00:00"
    perturbed_df = filter_moving_rows(perturb_speeds_from(history, noon))
    rerun_df, _ = speed_forecast.backtest(perturbed_df, TEST_START, str(tmp_path))
    up_to_noon = col("time") <= instant(noon)
    assert_same_rows(
        *[df.where(up_to_noon).drop("actual_speed") for df in (rerun_df, forecasts_df)]
    )


def test_arrival_model_beats_median_baseline(spark, history, sample_dir, tmp_path):
    fixes_df = deduplicate_fixes(history)
    predictions_df, metrics = arrival_times.train_and_test(
        fixes_df, TEST_START, str(tmp_path)
    )
    labels_pdf = run_sql(
        f"""
        SELECT id, date_diff('second', event_time, end_time) AS remaining_s,
            end_time < '{TEST_START}' AS is_early
        FROM ({sql_specs.build_statement("trips")}) AS trip
        JOIN ({sql_specs.build_statement("fixes")}) USING (vehicle_id, route_id, direction_id)
        WHERE event_time BETWEEN start_time AND end_time AND trip.fixes >= 5
        ORDER BY id
        """,
        sample_dir,
    ).to_pandas()
    test_pdf = labels_pdf[~labels_pdf.is_early]
    predictions_pdf = pd.DataFrame(records(predictions_df, "id"))
    assert predictions_pdf.id.tolist() == test_pdf.id.tolist()
    assert predictions_pdf.remaining_s.tolist() == test_pdf.remaining_s.tolist()

    baseline_mae = (
        (
            predictions_pdf.remaining_s
            - labels_pdf[labels_pdf.is_early].remaining_s.median()
        )
        .abs()
        .mean()
    )
    model_mae = (predictions_pdf.remaining_s - predictions_pdf.predicted_s).abs().mean()
    assert (metrics.model, metrics.baseline) == pytest.approx((model_mae, baseline_mae))
    assert model_mae <= 0.75 * baseline_mae
    assert (predictions_pdf.predicted_s >= 0).all()

    loaded_model = arrival_times.ArrivalModel(spark, str(tmp_path))
    unseen_df = create_df(
        spark,
        [history_row(1, route_id="new", weather_condition="Ash")],
        schemas.HISTORY_SCHEMA,
    )
    assert column(loaded_model.predict(unseen_df), "predicted_s") == [
        loaded_model.fleet_median_s()
    ]


def test_risk_score_matches_regression_probability(spark):
    rows = [
        history_row(
            n, speed=3.0 + n % 13, route_id=[None, "9", ""][n % 3], **place(300 * n, 0)
        )
        for n in range(60)
    ]
    labelled_df = delay_risk.examples(create_df(spark, rows, schemas.HISTORY_SCHEMA))
    model = delay_risk.DelayRiskModel.fit(labelled_df)
    features_df = labelled_df.withColumn("_traits", delay_risk._traits())
    predictions_df = model.regression.transform(
        delay_risk._hash_features(features_df, model.regression.numFeatures)
    )
    expected = [
        row.probability[1]
        for row in predictions_df.orderBy("id").select("probability").collect()
    ]
    assert column(model.score(labelled_df), "risk", "id") == pytest.approx(
        expected, rel=1e-12
    )


def test_current_forecast_matches_backtest_for_busiest_period(history, tmp_path):
    moving_df = filter_moving_rows(history)
    holdout_df, _ = speed_forecast.backtest(moving_df, TEST_START, str(tmp_path))
    now = statistics.mode(column(holdout_df, "time"))
    backtest_df, _ = speed_forecast.backtest(moving_df, now, str(tmp_path))
    expected = records(backtest_df.where(col("time") == instant(now)))
    forecasts_by_route = {
        row["route_id"]: row
        for row in records(speed_forecast.forecast_current_period(moving_df, now))
    }
    assert 3 < len(expected) < len(forecasts_by_route)
    for row in expected:
        forecast = forecasts_by_route[row["route_id"]]
        assert forecast["time"] == row["time"]
        assert forecast["forecast_speed"] == pytest.approx(
            row["forecast_speed"], abs=0.001
        )
