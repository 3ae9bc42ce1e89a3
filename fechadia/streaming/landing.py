"""Helpers for reading landing directories as streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fechadia.sources.lines import with_file_names
from fechadia.sources.tables import TABLE_SCHEMAS

# Process a backlog in micro-batches of about this size instead of all at once.
MAX_BATCH_BYTES = 64 * 1024**3

# By default, Spark silently skips files modified over a week before the newest file it has seen.
# Files moved or copied with their timestamps preserved can be that old.
_UNLIMITED_FILE_AGE = "3650000d"


def stream_rows(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream rows from Parquet files arriving in ``path``."""
    return _create_file_reader(spark, max_batch_bytes).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream the existing and newly arriving files of an input table."""
    # The braces make the path a glob, which matches either a single file or a directory.
    return stream_rows(
        spark, f"{data_dir}/{{{table_name}}}.parquet", TABLE_SCHEMAS[table_name]
    )


def stream_lines(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from text files arriving in ``path``, as columns ``arquivo`` and ``texto``."""
    return with_file_names(_create_file_reader(spark, max_batch_bytes).text(path))


def _create_file_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )


def start(
    writer: DataStreamWriter, output_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; if None, process available input and stop.

    The checkpoint is stored inside the output directory. Batch IDs are only meaningful with the
    output that recorded them, so neither should be replaced without the other.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_path}/_checkpoint"
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each batch. A restart may replay the last batch with the same ID."""
    return start(stream_df.writeStream.foreachBatch(process_batch), output_path, every)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
