"""Context managers that capture task counts and input metrics for Spark stages."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def _capture_stage_ids(spark: SparkSession) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stage_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id)):
        stage_ids += job.stageIds


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    task_counts = []
    tracker = spark.sparkContext.statusTracker()
    with _capture_stage_ids(spark) as stage_ids:
        yield task_counts
    task_counts += [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids]


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_from_shuffle: int


@contextmanager
def work_per_stage(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    metrics = []
    status_store = spark.sparkContext._jsc.sc().statusStore()
    with _capture_stage_ids(spark) as stage_ids:
        yield metrics
    for stage_id in sorted(set(stage_ids)):
        # In a long-running session, Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.append(
                StageMetrics(
                    stage.numTasks(), stage.inputRecords(), stage.shuffleReadRecords()
                )
            )
    assert metrics, "No stage was seen"
