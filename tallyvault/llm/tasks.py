"""Helpers for running vectorised code in Spark tasks, on chunks of text small enough to bound memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyvault.sources.shipping import ship_package

# Vectorised code uses tens of bytes of memory per byte of text. Longer texts are never split; they produce larger chunks.
CHUNK_BYTES = 1 << 20

# The JVM and the Python worker each hold several off-heap copies of a batch, and do not release that memory afterwards.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty chunks with about `CHUNK_BYTES` of data in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield dictionaries of columns matching the `ddl` schema."""
    _ensure_batch_size_limit(df.sparkSession)
    schema = DataType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], ddl: str
) -> DataFrame:
    """Apply `func` to each chunk of `df`, which must have a `text` column. `func` may return any number of rows."""
    return map_batches(df, lambda batches: map(func, iter_chunks(batches)), ddl)


def apply_text_udf(
    func: Callable[..., object], ddl: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of `text` and any `extra_cols`, returning a column of type `ddl`."""
    _ensure_batch_size_limit(SparkSession.active())
    return_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(return_type)

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        results = [
            _to_arrow_array(func(*chunk.columns), arrow_type)
            for chunk in iter_chunks([batch])
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return arrow_udf(run, return_type)(text, *extra_cols)


def _ensure_batch_size_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the session already has one. It stays set because evaluation is lazy."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
