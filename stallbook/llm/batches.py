"""Run NumPy code in Spark tasks over size-limited slices of Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.session import is_local

# Intermediate arrays can be up to 50 times the size of the input text.
SLICE_BYTES = 1 << 20
# Each batch has several off-heap copies across the JVM and Python. Spark's default is 64 MB.
BATCH_BYTES = 4 << 20

ColumnBatch = Mapping[str, Any]


def slice_batch(
    batch: pa.RecordBatch | pa.Array, most_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of at most ``most_bytes``. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > most_bytes:
        midpoint = len(batch) // 2
        yield from slice_batch(batch.slice(0, midpoint), most_bytes)
        yield from slice_batch(batch.slice(midpoint), most_bytes)
    elif len(batch):
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's slices, in order, to produce the columns in ``schema``."""
    arrow_schema = _prepare_arrow_session(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(chunk for batch in batches for chunk in slice_batch(batch)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, producing zero or more rows matching ``schema``."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def with_text_columns(
    docs_df: DataFrame, func: Callable[[pa.Array], ColumnBatch], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to the ``text`` column."""
    arrow_schema = _prepare_arrow_session(docs_df.sparkSession, schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            for chunk in slice_batch(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    result_struct = F.arrow_udf(compute_columns, schema)(F.col("text").cast("string"))
    return docs_df.withColumns(
        {name: result_struct[name] for name in arrow_schema.names}
    )


def _prepare_arrow_session(spark: SparkSession, schema: str) -> pa.Schema:
    """Limit the session's Arrow batch size and return ``schema`` as an Arrow schema.

    In local mode, also add this library to the workers' ``PYTHONPATH``. On a cluster, the library
    is shipped with the job.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            Path(__file__).parents[2],
        ]
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(map(str, filter(None, paths)))
        )
    return to_arrow_schema(StructType.fromDDL(schema))
