"""Helpers for counting the rows Spark shuffles or writes during an action."""

import uuid
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import SparkSession

from hitcurve.session import session_settings
from tests.samples import make_entry

# 40 songs, each charting on 90 consecutive days.
STEADY_CHART = [
    make_entry(40 * day + song, f"s{song}", date(2022, 1, 1) + timedelta(day))
    for day in range(90)
    for song in range(40)
]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows ``action`` shuffles, with automatic broadcast joins disabled to simulate a large dataset."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_written_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows ``action`` writes to tables, including intermediate tables."""
    return sum(stage.outputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
