"""Replay the scheduled loads over a log's history, as if each had run at its scheduled time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.functions.values import instant
from tillflow.plans.clean_load import load_clean_tables
from tillflow.plans.loads import LoadResult
from tillflow.session import run_concurrently
from tillflow.sources.lake import Lake
from tillflow.topics import WAREHOUSE_TOPICS, Topic

StarLoad = Callable[[Mapping[Topic, DataFrame], Lake, datetime], list[LoadResult]]


def backfill(
    log_df: DataFrame,
    lake: Lake,
    run_times: Sequence[datetime],
    topics: Sequence[Topic] = WAREHOUSE_TOPICS,
    then: StarLoad | None = None,
) -> list[list[LoadResult]]:
    """Load the clean tables and ``then`` the star schema per run time. Return the results of each run's last job.

    Each run reads the rows ingested before its run time, and the last run reads all rows. History is immutable, so
    runs are incremental and every payload is parsed once. Stored tables are also immutable, so a star schema load
    can run concurrently with the next run's clean table load.
    """

    def load_clean(run_time: datetime) -> list[LoadResult]:
        if run_time == run_times[-1]:
            return load_clean_tables(
                log_df,
                lake,
                run_time,
                topics=topics,
                settled_before=max(run_times[:-1], default=None),
            )
        ingested_df = log_df.filter(col("ingestion_ts") < instant(run_time))
        return load_clean_tables(
            ingested_df, lake, run_time, topics=topics, settled_before=run_time
        )

    if then is None:
        return [load_clean(run_time) for run_time in run_times]

    star_results = []
    clean_results = load_clean(run_times[0])
    for run_time, next_run_time in zip_longest(run_times, run_times[1:]):
        clean_tables = {
            topic: result.rows
            for topic, result in zip(topics, clean_results, strict=True)
        }
        jobs = {"star": partial(then, clean_tables, lake, run_time)}
        if next_run_time is not None:
            jobs["clean"] = partial(load_clean, next_run_time)
        job_results = run_concurrently(lake.spark, jobs)
        star_results.append(job_results["star"])
        clean_results = job_results.get("clean")
    return star_results
