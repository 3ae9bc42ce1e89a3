"""The sales ledger: Parquet partitioned by day, with appends, compaction and in-place updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.functions.money import sales_total
from fechadia.operators.corrections import get_latest_adjustments
from fechadia.operators.skew import lookup_join
from fechadia.schemas import (
    AMOUNT,
    DATE,
    TIMESTAMP_NTZ,
    INT,
    LONG,
    RECEIVED_SALE_SCHEMA,
    TOTAL,
    record,
)
from fechadia.storage.datasets import (
    MIN_ROWS_PER_FILE,
    create_empty_df,
    collect_partition_names,
    publish,
    read_published,
)
from fechadia.storage.revisions import RevisedTable
from fechadia.storage.workspace import checkpoint_to_workspace

# An adjusted sale stores the adjustment's id and timestamp and its own ``original`` values, because
# a later adjustment supersedes the earlier one and is applied to the original values.
LEDGER_SCHEMA = record(
    *RECEIVED_SALE_SCHEMA,
    load=INT,
    ajuste_id=LONG,
    ajustado_em=TIMESTAMP_NTZ,
    original=record(valor=AMOUNT, data_venda=DATE),
)

# Revision name prefix for merges, followed by a sequence number.
_MERGE_PREFIX = "adjustments-"


class SalesLedger:
    """The sales table at ``path``. Each write first completes any interrupted revision."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = RevisedTable(spark, path, LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        """Return all stored sales that aren't cancelled, with schema ``LEDGER_SCHEMA``."""
        return self._table.read()

    def append(self, sales: DataFrame, load: int) -> bool:
        """Append a numbered load in a few files per day. Return False if it was already appended."""
        return self._table.append_load(sales.select(RECEIVED_SALE_SCHEMA.names), load)

    def inventory(self) -> DataFrame:
        """Return the row count, sales total, load count and file count of each day partition."""
        sales = self.read().withColumn("file", F.input_file_name())
        by_file = sales.groupBy("data_venda", "file", "load")
        file_stats = by_file.agg(
            F.count("*").alias("rows"), sales_total().alias("total")
        )
        partition = F.element_at(F.split("file", "/"), -2).alias("folder")
        return file_stats.groupBy(partition, "data_venda").agg(
            F.sum("rows").alias("row_count"),
            F.sum("total").cast(TOTAL).alias("total"),
            F.count_distinct("load").cast("int").alias("loads"),
            F.count_distinct("file").alias("file_count"),
        )

    def compact(self) -> DataFrame:
        """Compact partitions with more than one file per ``MIN_ROWS_PER_FILE`` rows, plus one.

        Returns the resulting inventory, with ``files_before`` and ``files_after``.
        """
        self._table.begin()
        before = checkpoint_to_workspace(
            self.inventory().select("folder", "row_count", "file_count")
        )
        fragmented = before.filter(
            (F.col("file_count") - 1) * MIN_ROWS_PER_FILE > F.col("row_count")
        )
        partitions = [row.folder for row in fragmented.collect()]
        if partitions:
            self._table.revise(self._table.read(partitions))
        after = self.inventory().withColumnRenamed("file_count", "files_after")
        files_before = before.select(
            "folder", F.col("file_count").alias("files_before")
        )
        return after.join(files_before, "folder")

    def merge_adjustments(self, adjustments: DataFrame) -> None:
        """Apply each sale's latest adjustment unless the same or a later one is already applied.

        Only partitions that lose or gain a row are rewritten. Cancelled sales are stored outside
        the day partitions, since a later correction restores them. An adjustment whose sale isn't
        stored yet is ignored and can be resubmitted.
        """
        self._table.begin()
        self._table.require_whole_loads()
        merge_count = len(self._table.numbers(_MERGE_PREFIX))
        latest = get_latest_adjustments(adjustments)
        latest = checkpoint_to_workspace(
            latest.select("venda_id", F.struct("*").alias("decision"))
        )
        # Nulls sort first in struct comparisons, so ``is_stale`` is false when there is no incoming
        # adjustment and true for a sale's first one.
        incoming_version = F.struct("decision.ajustado_em", "decision.ajuste_id")
        is_stale = incoming_version > F.struct("ajustado_em", "ajuste_id")
        is_cancellation = F.col("decision.cancels")

        def join_adjustments(df: DataFrame, how: str = "left") -> DataFrame:
            return lookup_join(df, latest, "venda_id", how, few_matches=True)

        cancelled = lookup_join(self._cancelled_after(merge_count), latest, "venda_id")
        # Sale ids increase over time, so a range filter skips most files in older partitions.
        min_id, max_id = latest.agg(F.min("venda_id"), F.max("venda_id")).first()
        in_range = self.read().filter(F.col("venda_id").between(min_id, max_id))
        stale = checkpoint_to_workspace(
            join_adjustments(in_range, "inner").filter(is_stale)
        )
        adjusted = _apply_adjustments(stale.unionByName(cancelled.filter(is_stale)))
        if adjusted.isEmpty():
            return
        upserts = adjusted.filter(~is_cancellation)
        stale_partitions = collect_partition_names(stale)
        unchanged = join_adjustments(
            self._table.read(stale_partitions | collect_partition_names(upserts))
        ).filter(~is_stale)

        all_cancelled = cancelled.filter(~is_stale).unionByName(
            adjusted.filter(is_cancellation)
        )
        cancelled_path = self._cancelled_path(merge_count + 1)
        publish(all_cancelled.to(LEDGER_SCHEMA), cancelled_path, folder_column=None)
        self._table.revise(
            unchanged.unionByName(upserts),
            f"{_MERGE_PREFIX}{merge_count + 1}",
            stale_partitions,
        )

    def _cancelled_path(self, merge_count: int) -> str:
        return f"{self._table.path}/_cancelled/{merge_count}"

    def _cancelled_after(self, merge_count: int) -> DataFrame:
        if not merge_count:
            return create_empty_df(self._table.spark, LEDGER_SCHEMA)
        return read_published(
            self._table.spark, self._cancelled_path(merge_count), LEDGER_SCHEMA
        )


def _apply_adjustments(df: DataFrame) -> DataFrame:
    original = F.coalesce("original", F.struct("valor", "data_venda"))
    return df.withColumns(
        {
            "original": original,
            "valor": F.coalesce("decision.new_valor", original["valor"]),
            "data_venda": F.coalesce("decision.new_day", original["data_venda"]),
            "ajuste_id": F.col("decision.ajuste_id"),
            "ajustado_em": F.col("decision.ajustado_em"),
        }
    )
