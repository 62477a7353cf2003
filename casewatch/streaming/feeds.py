"""Registry of streaming jobs that read Parquet files from a folder, with their input schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from casewatch.codebook import CASE_SCHEMA, ORIGIN_SCHEMA, REQUIRED_FIELDS
from casewatch.scratch import get_shared_folder
from casewatch.sources.datasets import SCHEMAS
from casewatch.sources.store import Store
from casewatch.streaming import cases, notifications, portal, states
from casewatch.streaming.runner import FILES_PER_BATCH, read_feed

# Each state store partition writes a file per micro-batch. Counts by state and date need few
# partitions, regardless of how many the session uses to shuffle cases.
SMALL_STATE_PARTITIONS = 4

_RAW_FIELDS = (*REQUIRED_FIELDS, "co_mun_not", "nosocomial")
RAW_SCHEMA = ", ".join([ORIGIN_SCHEMA, *(f"{name} string" for name in _RAW_FIELDS)])


@dataclass(frozen=True)
class FeedJob:
    """A streaming job. Set ``small_state`` if it only shuffles counts by state and date."""

    writer: Callable[[DataFrame, Store], DataStreamWriter]
    schema: str
    small_state: bool = False


FEED_JOBS = {
    "latest-cases": FeedJob(cases.upsert_cases, RAW_SCHEMA),
    "daily-cases": FeedJob(notifications.count_daily_cases, RAW_SCHEMA),
    "hospital-clusters": FeedJob(notifications.detect_hospital_clusters, RAW_SCHEMA),
    "state-indicators": FeedJob(
        states.track_state_indicators, CASE_SCHEMA, small_state=True
    ),
    "growth-alerts": FeedJob(states.raise_growth_alerts, CASE_SCHEMA, small_state=True),
    "file-changes": FeedJob(portal.follow_file_changes, SCHEMAS["remote_files"]),
}


def follow_feed(
    name: str, folder: str, store: Store, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamWriter:
    """Build the writer for a job in ``FEED_JOBS``, reading the folder with its declared schema."""
    job = FEED_JOBS[name]
    spark = _create_small_state_session(store.spark) if job.small_state else store.spark
    return job.writer(read_feed(spark, folder, job.schema, files_per_batch), store)


def _create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session with few shuffle partitions, leaving the original's setting unchanged.

    The new session inherits the other settings and uses the same shared folder.
    """
    get_shared_folder(spark)
    session = spark.newSession()
    for setting, value in spark.conf.getAll.items():
        if session.conf.isModifiable(setting):
            session.conf.set(setting, value)
    session.conf.set("spark.sql.shuffle.partitions", SMALL_STATE_PARTITIONS)
    return session
