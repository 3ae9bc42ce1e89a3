"""Read and write CSV or Parquet datasets partitioned by a column."""

import logging
import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from enum import Enum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fechadia.operators.skew import row_salt
from fechadia.schemas import INT, STRING, record
from fechadia.session import use_default_conf
from fechadia.storage.filesystem import Location

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet")

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 10_000_000
_MAX_CONCURRENT_WRITES = 16
_LARGE_PARTITION_SCHEMA = record(_folder=STRING, _files=INT, _first_task=INT)

# RFC 4180 quoting. By default, Spark escapes with backslashes and trims surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}
# Fail instead of returning nulls when a published file's header or values don't match the schema.
_CSV_VALIDATION_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False}

PartitionStrategy = Callable[[DataFrame, str], DataFrame]
# Row counts keyed by partition directory name.
PartitionSizes = Mapping[str, int]


class OverwriteMode(Enum):
    """How a write handles existing data at the target path."""

    EVERYTHING = ("overwrite", "static")
    WRITTEN_FOLDERS = ("overwrite", "dynamic")
    NOTHING = ("append", "static")


def partition_name(folder_column: str = "data_venda") -> Column:
    """Return each row's partition directory name, for a date or integer partition column."""
    value = F.coalesce(F.col(folder_column).cast("string"), F.lit(NULL_PARTITION))
    return F.concat(F.lit(f"{folder_column}="), value)


def collect_partition_names(
    rows: DataFrame, folder_column: str = "data_venda"
) -> set[str]:
    """Collect the distinct partition directory names for ``rows``."""
    names_df = (
        rows.select(folder_column).distinct().select(partition_name(folder_column))
    )
    return {name for (name,) in names_df.collect()}


def collect_partition_sizes(
    counts_df: DataFrame, folder_column: str = "data_venda"
) -> PartitionSizes:
    """Collect row counts from ``counts_df``, which has one ``count`` per partition."""
    return dict(counts_df.select(partition_name(folder_column), "count").collect())


def get_day_partitions(start_date: date, end_date: date) -> set[str]:
    """Return the daily partition names from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(f"the first day, {start_date}, is after the last, {end_date}")
    day_offsets = range((end_date - start_date).days + 1)
    return {f"data_venda={start_date + timedelta(offset)}" for offset in day_offsets}


def files_by_size(rows: DataFrame, folder_column: str) -> DataFrame:
    """Rebalance by the partition column; Spark splits large partitions at its advisory size."""
    return rows.hint("rebalance", folder_column)


def files_by_count(
    rows: DataFrame,
    folder_column: str,
    sized_like: DataFrame | None = None,
    sizes: PartitionSizes | None = None,
) -> DataFrame:
    """Repartition to write at most ``ceil(row_count / MIN_ROWS_PER_FILE)`` files per partition.

    Rebalancing by size also splits small output partitions that share a shuffle partition with a
    large one. Counting first costs a single-column scan but guarantees a bound on the file count.
    Files are as large as possible while keeping all cores busy. If ``rows`` is expensive to
    compute, pass a similarly distributed input as ``sized_like`` to count instead. Precomputed
    ``sizes`` skip the scan; they only affect the file layout, never which rows are written.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if sizes is None:
        counts_df = (
            (rows if sized_like is None else sized_like).groupBy(folder_column).count()
        )
        sizes = collect_partition_sizes(counts_df, folder_column)
    rows_per_file = min(
        max(sum(sizes.values()) // (2 * cores), MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE
    )

    # Small partitions share the first tasks; each file of a large partition gets a dedicated task.
    num_shared_tasks = max(
        cores, 2 * sum(n for n in sizes.values() if n <= rows_per_file) // rows_per_file
    )
    large_file_counts = {
        name: math.ceil(n / rows_per_file)
        for name, n in sizes.items()
        if n > rows_per_file
    }
    if not large_file_counts:
        return rows.repartition(num_shared_tasks, folder_column)
    *task_offsets, num_tasks = accumulate(
        large_file_counts.values(), initial=num_shared_tasks
    )
    task_id = F.coalesce(
        F.col("_first_task") + row_salt(rows, F.col("_files")),
        F.pmod(F.hash(folder_column), F.lit(num_shared_tasks)),
    )
    # The lookup is small: one row per large partition, fewer than Spark lists to commit the write.
    values = [name.partition("=")[2] for name in large_file_counts]
    lookup_df = create_literal_df(
        spark,
        zip(values, large_file_counts.values(), task_offsets),
        _LARGE_PARTITION_SCHEMA,
    )
    join_key = F.nullif("_folder", F.lit(NULL_PARTITION)).cast(
        rows.schema[folder_column].dataType
    )
    return (
        rows.join(
            F.broadcast(lookup_df), F.col(folder_column).eqNullSafe(join_key), "left"
        )
        .select(*rows.columns, task_id.alias("_task"))
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def publish(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    folder_column: str | None = "data_venda",
    replace: OverwriteMode = OverwriteMode.EVERYTHING,
    arrange: PartitionStrategy = files_by_size,
) -> None:
    """Write ``rows`` partitioned by ``folder_column``, or unpartitioned if that column is absent.

    ``arrange`` distributes rows across write tasks, which determines the file count. The partition
    overwrite mode is set on the writer, overriding the session default.
    """
    options = _CSV_OPTIONS if _is_csv(file_format) else {}
    is_partitioned = folder_column in rows.columns
    if replace is OverwriteMode.WRITTEN_FOLDERS and not is_partitioned:
        raise ValueError(f"replacing single folders needs the column {folder_column!r}")
    save_mode, overwrite_mode = replace.value
    if is_partitioned:
        writer = arrange(rows, folder_column).write.partitionBy(folder_column)
    else:
        writer = rows.write
    writer = writer.format(file_format).options(
        partitionOverwriteMode=overwrite_mode, **options
    )
    if replace is OverwriteMode.NOTHING:
        # With the default attempt ID, Hadoop also commits task output left by a killed earlier job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
    # File-open overhead dominates small writes to many partitions, so avoid coalescing to one task.
    with use_default_conf(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "16k",
    ):
        writer.mode(save_mode).save(path)
    log.info("wrote %s as %s", path, file_format)


def publish_lines(lines_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the single column of ``lines_df`` as headerless text files."""
    lines_df.write.mode("overwrite").text(path)


def publish_empty_folders(
    spark: SparkSession,
    path: str,
    folders: Iterable[str],
    schema: StructType,
    file_format: str = "parquet",
) -> None:
    """Write ``folders`` as empty partitions, which a dynamic partition overwrite would skip.

    Spark needs a separate small write for each partition, so the writes run concurrently.
    """
    options = _CSV_OPTIONS if _is_csv(file_format) else {}
    empty_df = create_empty_df(spark, schema)

    def write_empty_partition(partition_dir: str) -> None:
        writer = empty_df.drop(partition_dir.partition("=")[0]).write.format(
            file_format
        )
        writer.options(**options).mode("overwrite").save(f"{path}/{partition_dir}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        list(pool.map(write_empty_partition, sorted(folders)))


def read_published(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    folders: Iterable[str] | None = None,
) -> DataFrame:
    """Read a dataset written by ``publish``, with columns in ``schema`` order.

    If ``folders`` is given, files are listed only for those partitions; missing ones read as empty.
    """
    reader = spark.read.format(file_format).schema(schema)
    if _is_csv(file_format):
        # A null sentinel that never occurs in the data distinguishes quoted empty strings from nulls.
        reader = reader.options(
            **_CSV_OPTIONS, **_CSV_VALIDATION_OPTIONS, nullValue=uuid.uuid4().hex
        )
    paths = [path]
    if folders is not None:
        existing_partitions = set(folders).intersection(Location(spark, path).names())
        if not existing_partitions:
            return create_empty_df(spark, schema)
        paths = [
            f"{path}/{partition_dir}" for partition_dir in sorted(existing_partitions)
        ]
        reader = reader.option("basePath", path)
    # Spark defaults to one listing task per directory; one per core is faster.
    with use_default_conf(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(spark.sparkContext.defaultParallelism),
    ):
        return reader.load(paths).select(schema.names)


def read_if_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if it doesn't exist yet."""
    if Location(spark, path).exists():
        return read_published(spark, path, schema)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it doesn't start a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _is_csv(file_format: str) -> bool:
    if file_format not in FORMATS:
        raise ValueError(f"file format must be one of {FORMATS}, not {file_format!r}")
    return file_format == "csv"
