"""Fault injection for simulating cluster failures in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.005


@contextmanager
def machines_getting_lost(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate worker loss by repeatedly telling the scheduler that the host with all shuffle output was removed.

    A failure is injected when a stage is partly complete, and at most once per job so that jobs still make progress.
    Yields a set that collects the ids of retried stages.
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_sc.env().blockManager().blockManagerId().host()
    stop_event = Event()
    affected_job_ids = set()
    retried_stage_ids = set()

    def inject_failures() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            stages = list(
                filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
            )
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            job_ids = tracker.getActiveJobsIds()
            if (
                job_ids
                and affected_job_ids.isdisjoint(job_ids)
                and any(stage.numCompletedTasks for stage in stages)
            ):
                affected_job_ids.update(job_ids)
                jvm_sc.dagScheduler().workerRemoved("worker", host, "lost for the test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
            future.result()
