"""Run vectorized Arrow and NumPy functions in Spark tasks with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmill.operators.evaluation import with_pushdown_barrier
from labelmill.sources.task_access import ship_library

Columns = Mapping[str, object]
Batches = Iterator[pa.RecordBatch]

# Vectorized code uses tens of times its input size in memory, so slice Spark's batches further.
SLICE_BYTES = 2**20
_BYTES_PER_ROW = 512


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Wrap ``mapInArrow`` so that ``func`` takes small batches and yields columns keyed by name."""
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_partition(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            for columns in func(
                chunk for batch in batches for chunk in _slice_batch(batch)
            ):
                yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, result_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless function to each batch using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns returned by ``func``. Other columns stay in the JVM."""
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        with _release_memory_on_exit():
            results = (
                func(chunk["text"])
                for chunk in _slice_batch(pa.record_batch({"text": texts}))
            )
            batches = [
                pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
                for columns in results
            ]
            return pa.concat_batches(batches).to_struct_array()

    return (
        with_pushdown_barrier(df, "text", process_texts("text"))
        .select("*", "text.*")
        .drop("text")
    )


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Share NumPy's allocator with Arrow and free unused memory on exit, as workers are reused."""
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.system_memory_pool().release_unused()
        pa.set_memory_pool(original_pool)


def _slice_batch(batch: pa.RecordBatch) -> Batches:
    row_sizes = np.full(batch.num_rows, _BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)
