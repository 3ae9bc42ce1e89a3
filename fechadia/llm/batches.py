"""Utilities for vectorized text processing on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fechadia.llm.hashing import counts_to_offsets, run_lengths
from fechadia.session import use_default_conf

CHUNK_BYTES = 1 << 20

MetricArrays = Mapping[str, np.ndarray | pa.Array | list]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``piece_bytes`` of ``column`` data."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        counts = run_lengths(np.cumsum(sizes, dtype=np.int64) // piece_bytes)
        for start, count in zip(counts_to_offsets(counts), counts):
            yield batch.slice(start, count)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until each reaches ``min_bytes``. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size so neither the JVM nor Python buffers tens of MB."""
    return use_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(CHUNK_BYTES)
    )


def compute_text_metrics(
    df: DataFrame, metrics_fn: Callable[[pa.Array], MetricArrays], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``schema``, computed by ``metrics_fn``."""
    output_schema = StructType([*df.drop("text").schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            columns = {
                **dict(zip(chunk.column_names, chunk.columns)),
                **metrics_fn(chunk["text"]),
            }
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array."""
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )
