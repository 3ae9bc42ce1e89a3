"""An append-only Parquet table with idempotent writes keyed by batch ID."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fechadia.schemas import DATE, LONG, record
from fechadia.storage.datasets import (
    NULL_PARTITION,
    files_by_count,
    files_by_size,
    collect_partition_names,
    publish,
    read_published,
)
from fechadia.storage.filesystem import Location
from fechadia.storage.revisions import RevisedTable

Days = Collection[str | None]

BATCHES_PER_COMPACTION = 64

_BEFORE = "before-"


def collect_distinct_days(rows: DataFrame, day_column: str = "data_venda") -> Days:
    """Collect the distinct dates as strings. Dates are low-cardinality, so the result is small."""
    days = rows.select(day_column).distinct().select(F.col(day_column).cast("string"))
    return [day for (day,) in days.collect()]


class BatchLog:
    """A table partitioned as ``batch=N/month=M`` and sorted by the date in ``day_column``.

    Rewriting a batch, e.g. after a restart, overwrites its partition, so it is never counted twice.
    Partitioning by month stops a few late rows from creating a small file for each past day;
    readers still skip other days using the sorted files' statistics. Old batches are compacted
    into ``_settled/month=M``, so the number of directories scanned doesn't grow with the log's age.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str = "data_venda",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day_column = day_column
        storage_schema = record(*schema, batch=LONG, month=DATE)
        self._settled = RevisedTable(spark, f"{path}/_settled", storage_schema, "month")

    def write(
        self, batch: int, rows: DataFrame, sized_like: DataFrame | None = None
    ) -> None:
        """Write ``rows`` to the batch's partition. See ``files_by_count`` for ``sized_like``."""

        def with_month(df: DataFrame) -> DataFrame:
            return df.withColumn("month", F.trunc(self.day_column, "month"))

        def repartition_and_sort(df: DataFrame, month_column: str) -> DataFrame:
            if sized_like is None:
                repartitioned_df = files_by_size(df, month_column)
            else:
                repartitioned_df = files_by_count(
                    df, month_column, with_month(sized_like)
                )
            return repartitioned_df.sortWithinPartitions(month_column, self.day_column)

        batch_df = with_month(rows.to(self.schema))
        path = f"{self.path}/batch={batch}"
        publish(batch_df, path, folder_column="month", arrange=repartition_and_sort)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the rows for ``days`` (all rows by default), including the ``batch`` column."""
        compacted_before = self._horizon()
        rows = self._read_batches(self._open_batches(compacted_before))
        months = None if days is None else {day and f"{day[:-2]}01" for day in days}
        if compacted_before:
            partitions = months and [
                f"month={month or NULL_PARTITION}" for month in months
            ]
            rows = rows.union(
                self._settled.read(partitions).filter(F.col("batch") < compacted_before)
            )
        if days is not None:
            rows = rows.filter(
                _isin_null_safe("month", months)
                & _isin_null_safe(self.day_column, days)
            )
        return rows.drop("month")

    def compact(self, before: int) -> None:
        """Compact batches with IDs below ``before`` into month partitions once enough accumulate.

        Those batches must be final. Their original partitions are never reread and may be expired.
        """
        self._settled.begin()
        batches = [
            batch for batch in self._open_batches(self._horizon()) if batch < before
        ]
        if len(batches) >= BATCHES_PER_COMPACTION:
            rows = self._read_batches(batches)
            merged_df = self._settled.read(
                collect_partition_names(rows, "month")
            ).union(rows)
            self._settled.revise(
                merged_df, f"{_BEFORE}{before}", sorted_by=[self.day_column]
            )

    def _horizon(self) -> int:
        """Return the batch ID below which all batches have been compacted."""
        return max(self._settled.numbers(_BEFORE), default=0)

    def _open_batches(self, compacted_before: int) -> list[int]:
        names = Location(self.spark, self.path).names()
        batches = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        return [batch for batch in batches if batch >= compacted_before]

    def _read_batches(self, batches: list[int]) -> DataFrame:
        partitions = [f"batch={batch}" for batch in batches]
        return read_published(
            self.spark, self.path, self._settled.schema, folders=partitions
        )


def _isin_null_safe(column: str, days: Days) -> Column:
    non_null_days = [day for day in days if day is not None]
    # Parquet predicate pushdown misses the dates skipped by the 1582 Gregorian calendar reform.
    compare_as_string = any(day.startswith("1582-10") for day in non_null_days)
    in_days = (
        F.col(column)
        .cast("string" if compare_as_string else "date")
        .isin(non_null_days)
    )
    return in_days | F.col(column).isNull() if None in days else in_days
