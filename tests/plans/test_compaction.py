"""Tests for task parallelism in history compaction."""

from fleetwake import workspace
from fleetwake.plans.history import maintenance
from tests.support.rows import history, collect_sorted_tuples


def test_compaction_splits_large_partition_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_SORT", 10, raising=False)
    source_path = str(tmp_path / "source")
    history(spark, [{}] * 490 + [{"latitude": None}] * 10).coalesce(1).write.parquet(
        source_path
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "compaction")
    try:
        output = maintenance.compact(
            spark.read.parquet(source_path), str(tmp_path / "output")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_tuples(output.read(), "id", "copies") == [(0, 490), (490, 10)]

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("compaction"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= 50
