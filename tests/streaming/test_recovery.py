"""Test that streaming results are unchanged when each batch crashes once and is replayed."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from fleetwake import sql_specs
from fleetwake.plans.models.queries import live_arrival_board
from fleetwake.streaming import queries
from tests.support.brute_force import area_under_roc
from tests.support.compare import assert_same_rows, run_sql, run_reference_sql

QUERIES_WITH_SQL_SPEC = [
    "feed_publish_stream",
    "ping_processor_stream",
    "stream_weather_join",
    "stream_stall_alerts",
    "live_status_upsert_stream",
    "stream_dedup_pings",
    "stream_geofence_transitions",
    "stream_live_sessions",
    "stream_route_speed_5m",
    "stream_downtown_occupancy",
    "stream_reject_rates",
]
ESTIMATION_QUERIES = [
    "stream_delay_risk_scoring",
    "stream_busiest_cells",
    "stream_arrival_board",
]


def run_with_crashes(job, *replays):
    """Run the job, crashing each batch once after its writes but before Spark commits it."""
    crashed_tags = set()

    def process_and_crash_once(batch):
        job.step(batch)
        if batch.tag not in crashed_tags:
            crashed_tags.add(batch.tag)
            raise RuntimeError("crash made up for the test")

    while any([replay.land_next() for replay in replays]):
        query = replace(job, step=process_and_crash_once).start()
        with pytest.raises(StreamingQueryException, match="made up"):
            query.awaitTermination(600)
    job.catch_up()
    assert len(crashed_tags) >= 3


@pytest.fixture(scope="module")
def crashed_runs(spark, awkward_dir, sample_dir):
    def run_query(name):
        return getattr(queries, name)(
            spark, awkward_dir if name in QUERIES_WITH_SQL_SPEC else sample_dir
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(queries, "run_to_end", run_with_crashes)
        return {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_SQL_SPEC + ESTIMATION_QUERIES
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    crashed_runs, awkward_dir, name
):
    assert_same_rows(crashed_runs[name].result(), run_reference_sql(name, awkward_dir))


def test_busiest_cells_include_all_heavy_hitters_within_error_bounds(
    crashed_runs, sample_dir
):
    cells = run_sql(
        f"""
        SELECT floor(latitude * 500) AS y, floor(longitude * 500) AS x, count(*) AS pings
        FROM ({sql_specs.build_statement("pings")})
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
        GROUP BY ALL
        """,
        sample_dir,
    )
    exact_counts = {(row["y"], row["x"]): row["pings"] for row in cells.to_pylist()}
    total = sum(exact_counts.values())
    estimates = {
        (y, x): rest
        for y, x, *rest in crashed_runs["stream_busiest_cells"].result().collect()
    }
    assert estimates.keys() >= {
        cell for cell, pings in exact_counts.items() if pings >= 0.005 * total
    }
    for cell, (pings, total_pings) in estimates.items():
        assert total_pings == total
        assert exact_counts[cell] >= 0.004 * total
        assert abs(pings - exact_counts[cell]) <= 0.001 * total


def test_every_ping_is_scored_once_and_slow_pings_rank_higher(crashed_runs, sample_dir):
    scores_df = crashed_runs["stream_delay_risk_scoring"].result()
    pings = run_reference_sql("vehicle_speed", sample_dir)
    assert_same_rows(
        scores_df.drop("risk"), pings.select(["seq", "vid", "high_delay_risk"])
    )
    scored_pdf = pings.to_pandas().merge(scores_df.toPandas(), on="seq")
    moving_pdf = scored_pdf[scored_pdf.velocity_kmh.between(1, 100)]
    assert scored_pdf.risk.between(0, 1).all()
    assert area_under_roc(moving_pdf.velocity_kmh < 10, moving_pdf.risk) > 0.65


def test_streaming_arrival_board_matches_batch_result(spark, crashed_runs, sample_dir):
    expected = live_arrival_board(spark, sample_dir).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(crashed_runs["stream_arrival_board"].result(), expected)
