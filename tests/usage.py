"""Collect shuffle, spill and output metrics for Spark stages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage run in the ``with`` block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(30_000)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    tracked_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stage_metrics.extend(map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids))
