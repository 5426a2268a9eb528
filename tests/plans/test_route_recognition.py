from pyspark.sql.functions import col, when

from fleetwake import workspace
from fleetwake.functions.clock import instant
from fleetwake.operators.fixes import deduplicate_fixes
from fleetwake.plans.models.queries import TEST_START
from fleetwake.plans.models.route_recognition import train_and_test
from fleetwake.sources import tables
from tests.support.compare import assert_same_rows
from tests.support.rows import at, history, place, collect_sorted_tuples


def test_infers_holdout_routes_without_label_leakage(spark, tmp_path, sample_dir):
    fixes_df = deduplicate_fixes(tables.bus_history(spark, sample_dir))
    inferred_df, metrics = train_and_test(
        fixes_df, TEST_START, str(tmp_path / "honest")
    )
    labelled_df = inferred_df.filter("NOT unlabelled").join(fixes_df, "id")
    correct_df = labelled_df.filter(
        "inferred_route_id = route_id AND inferred_direction_id = direction_id"
    )
    assert metrics.model == correct_df.count() / labelled_df.count() > 0.85

    is_held_out = col("event_time") >= instant(TEST_START)
    mislabelled_df = fixes_df.withColumn(
        "route_id", when(is_held_out, "9").otherwise(col("route_id"))
    )
    rerun_df, _ = train_and_test(
        mislabelled_df.repartition(3), TEST_START, str(tmp_path / "misled")
    )
    assert_same_rows(rerun_df.drop("unlabelled"), inferred_df.drop("unlabelled"))


def test_unseen_location_gets_known_route_unless_training_set_is_empty(spark, tmp_path):
    fixes_df = history(
        spark, [{}, {"vehicle_id": "far", "route_id": None, **place(90_000, 0)}]
    )
    inferred_df, _ = train_and_test(fixes_df, at(1), str(tmp_path / "some"))
    assert collect_sorted_tuples(inferred_df, *inferred_df.columns) == [
        (1, True, "9", "Northbound")
    ]
    inferred_df, _ = train_and_test(fixes_df, at(0), str(tmp_path / "none"))
    assert collect_sorted_tuples(inferred_df, *inferred_df.columns) == [
        (0, False, None, None),
        (1, True, None, None),
    ]


def test_partition_count_scales_with_routes_per_location(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_SORT", 20, raising=False)
    rows = [{"vehicle_id": str(n), "route_id": f"{n % 39:02d}"} for n in range(40)]
    fixes_df = history(spark, [*rows, {"vehicle_id": "unsigned", "route_id": None}])
    inferred_df, _ = train_and_test(fixes_df, at(1), str(tmp_path))
    assert collect_sorted_tuples(inferred_df, *inferred_df.columns) == [
        (40, True, "00", "Northbound")
    ]
    # Each of the 41 fixes fans out to 39 candidate routes.
    assert inferred_df.rdd.getNumPartitions() >= 41 * 39 / 20
