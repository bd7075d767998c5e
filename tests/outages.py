"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.002


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output once during each job that reads a shuffle.

    The job's tasks then hit fetch failures, and Spark recomputes the upstream stages. Raises
    AssertionError if no stage was retried, since the test would not have exercised recovery.
    """
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def inject_failures() -> set[int]:
        seen_job_ids, stage_ids = set(), set()
        map_output_tracker = spark_env.mapOutputTracker()
        executor_id = spark_env.executorId()
        while not stop_event.wait(_POLL_SECONDS):
            for job in filter(
                None,
                map(
                    status_tracker.getJobInfo,
                    set(status_tracker.getActiveJobsIds()) - seen_job_ids,
                ),
            ):
                seen_job_ids.add(job.jobId)
                if len(job.stageIds) > 1:
                    map_output_tracker.removeOutputsOnExecutor(executor_id)
                    stage_ids.update(job.stageIds)
        return stage_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    retried_stages = [
        stage
        for stage in map(status_tracker.getStageInfo, future.result())
        if stage and stage.currentAttemptId
    ]
    assert retried_stages, "no stage had to be run again"
