"""Output folders and stores for named queries, created in shared scratch storage."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from casewatch.jobs.merge import replace_cases
from casewatch.scratch import create_work_folder
from casewatch.sources.datasets import read_dataset
from casewatch.sources.store import Store

log = logging.getLogger(__name__)


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return the path of a new output folder and log it so the output can be found."""
    path = create_work_folder(spark, purpose).path
    log.info("writing to %s", path)
    return path


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in a new output folder."""
    return Store(spark, new_output_folder(spark, "store"))


def create_working_copy(spark: SparkSession, data_dir: str) -> Store:
    """Create a store and initialise its case table from the data folder's ``stored_cases``."""
    store = create_empty_store(spark)
    replace_cases(read_dataset(spark, data_dir, "stored_cases"), store)
    return store
