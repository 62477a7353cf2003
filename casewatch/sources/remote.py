"""Fetch pages, file sizes and files over HTTP using a fixed number of tasks.

Failed requests are reported in the result instead of failing the job. Results are materialized,
so reading them again does not repeat the requests.
"""

from __future__ import annotations

import shutil
import sys
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, localtimestamp, xxhash64

from casewatch.scratch import materialize

PARALLEL_REQUESTS = 16
TIMEOUT_SECONDS = 60

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_pages(urls: DataFrame, parallelism: int = PARALLEL_REQUESTS) -> DataFrame:
    """Fetch each ``url``, returning the ``portal_pages`` columns plus an ``error`` column."""
    return _request_each(urls.select("url"), _read_page, parallelism).select(
        xxhash64("url", "requested_at").alias("page_id"),
        "url",
        col("requested_at").alias("fetched_at"),
        col("answer").alias("html"),
        "error",
    )


def check_sizes(links: DataFrame, parallelism: int = PARALLEL_REQUESTS) -> DataFrame:
    """Return the server-reported size of each linked file, using the ``remote_files`` schema."""
    return _request_each(
        links.select("url", "file_name"), _read_size, parallelism
    ).select(
        "url",
        "file_name",
        col("answer").try_cast("bigint").alias("size_bytes"),
        col("requested_at").alias("checked_at"),
    )


def download(
    downloads: DataFrame, folder: str, parallelism: int = PARALLEL_REQUESTS
) -> DataFrame:
    """Stream each URL directly into ``folder``. Implements ``Fetcher``.

    Tasks write through PyArrow, so the folder must be on a file system that it supports.
    """
    requests = downloads.select("url", "file_name")
    results = _request_each(requests, partial(_download_file, folder), parallelism)
    return results.select("file_name", "url", "error")


def _request_each(
    df: DataFrame, request_fn: Callable[[dict], str | None], parallelism: int
) -> DataFrame:
    """Send one request per distinct row, adding ``answer``, ``error`` and ``requested_at``."""
    columns = [*df.columns, "answer", "error"]

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(dict.fromkeys(columns, pa.string()))
        for batch in batches:
            for row in batch.to_pylist():
                try:
                    row["answer"] = request_fn(row)
                except (OSError, ValueError, LookupError, HTTPException) as error:
                    row["error"] = str(error)
                yield pa.RecordBatch.from_pylist([row], schema)

    requests = df.distinct().repartition(parallelism, "url")
    responses = requests.mapInArrow(
        send_requests, ", ".join(f"{name} string" for name in columns)
    )
    return materialize(responses.withColumn("requested_at", localtimestamp()))


def _open(url: str, method: str = "GET"):
    encoded_url = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    return urlopen(Request(encoded_url, method=method), timeout=TIMEOUT_SECONDS)


def _read_page(row: dict) -> str:
    with _open(row["url"]) as response:
        return response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


def _read_size(row: dict) -> str | None:
    with _open(row["url"], "HEAD") as response:
        return response.headers.get("Content-Length")


def _download_file(folder: str, row: dict) -> None:
    if "/" in row["file_name"]:
        raise ValueError("a file name cannot hold a slash")
    fs, root = FileSystem.from_uri(quote(folder.replace("s3a:", "s3:", 1), safe=":/@"))
    fs.create_dir(f"{root}/_partial")
    temp_path = f"{root}/_partial/{uuid.uuid4().hex}"
    with _open(row["url"]) as response, fs.open_output_stream(temp_path) as output:
        shutil.copyfileobj(response, output)
        if int(response.headers.get("Content-Length", output.tell())) != output.tell():
            raise OSError("the transfer was cut off")
    fs.move(temp_path, f"{root}/{row['file_name']}")
