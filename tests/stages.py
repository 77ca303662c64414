"""Capture Spark stage metrics for a block of code."""

from __future__ import annotations

from contextlib import contextmanager


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with the metrics of each stage that ran inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def iter_job_ids_desc():
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = jvm_context.statusStore().jobsList(None).iterator()
        while jobs.hasNext():
            yield jobs.next().jobId()

    previous_job_id = next(iter_job_ids_desc(), -1)
    yield stages
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(previous_job_id + 1, next(iter_job_ids_desc(), -1) + 1),
    )
    stages.extend(
        map(
            jvm_context.statusStore().lastStageAttempt,
            {stage_id for job in jobs if job for stage_id in job.stageIds},
        )
    )
