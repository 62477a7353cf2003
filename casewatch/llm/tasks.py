"""Run NumPy code inside Spark tasks on slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewatch.llm.arrays import sizes_to_offsets, run_start_mask
from casewatch.llm.worker_memory import tidy_worker
from casewatch.shipping import ship_package

# Intermediate arrays are many times the size of their text and are fastest when they fit in CPU cache.
SLICE_BYTES = 1024 * 1024

# Spark's default batches reach 64 MB, and the JVM and the Python worker each hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    _prepare_session(rows.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tidy_worker():
            yield from (
                _to_record_batch(columns, arrow_schema) for columns in work(batches)
            )

    return rows.mapInArrow(apply, schema)


def map_each_batch(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each batch of rows."""
    return map_batches(rows, lambda batches: map(work, batches), schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to slices of whole rows, each containing about ``slice_bytes`` of text."""
    return map_batches(
        rows,
        lambda batches: map(work, slice_text_batches(batches, column, slice_bytes)),
        schema,
    )


def make_text_udf(
    spark: SparkSession, work: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that returns one struct per text, so other columns stay in the JVM."""
    _prepare_session(spark)
    arrow_schema = _parse_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        with tidy_worker():
            results = _to_arrow_table(
                (work(batch["text"]) for batch in slices), arrow_schema
            )
        return results.to_struct_array().combine_chunks()

    return arrow_udf(apply, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    schema: str,
    turn: Column | None = None,
) -> DataFrame:
    """Apply ``work`` to each group. The caller must bound the group size.

    Groups are hash-partitioned by key, which can give some tasks several times the average load.
    If the keys map to consecutive integers, pass that index as ``turn`` to distribute groups
    round-robin. The partition count is explicit because Spark would otherwise coalesce partitions
    by byte size, which underestimates their compute cost.
    """
    return map_groups_in_parts(rows, keys, lambda group: [work(group)], schema, turn)


def map_groups_in_parts(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    turn: Column | None = None,
) -> DataFrame:
    """Like ``map_groups``, but ``work`` yields each group's result in any number of batches."""
    _prepare_session(rows.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        # Skip memory cleanup for small groups: there are thousands and they leave little to free.
        with tidy_worker() if group.nbytes >= SLICE_BYTES else nullcontext():
            return _to_arrow_table(work(group), arrow_schema)

    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(
        F.hash(*keys) if turn is None else turn, lit(n_partitions)
    ).cast("int")
    return (
        rows.withColumn("task", partition_id)
        .repartitionById(n_partitions, "task")
        .groupBy("task", *keys)
        .applyInArrow(apply, schema)
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. A slice exceeds ``slice_bytes`` by at most its last text."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(run_start_mask(byte_offsets // slice_bytes)),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and set the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_table(parts: Iterable[Columns], arrow_schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        (_to_record_batch(columns, arrow_schema) for columns in parts), arrow_schema
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
