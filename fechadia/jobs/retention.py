"""Data retention: roll up expired sales partitions into an archive of monthly product aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.functions.dates import sale_month
from fechadia.functions.figures import (
    PARTIAL_AGG_COLUMNS,
    merge_partial_aggs,
    finalize_metrics,
    partial_sales_aggs,
)
from fechadia.schemas import DATE, INT, LONG, RECEIVED_SALE_SCHEMA, record
from fechadia.storage.datasets import (
    create_empty_df,
    collect_partition_names,
    publish,
    read_published,
)
from fechadia.storage.revisions import RevisedTable

_GROUP = ["produto_id", "month_start"]
_ARCHIVED = record(
    produto_id=LONG,
    month_start=DATE,
    sale_rows=LONG,
    **dict.fromkeys(PARTIAL_AGG_COLUMNS, LONG),
)
# Revision name prefix for expiry runs, followed by a sequence number.
_EXPIRY = "expiry-"


class TieredSales:
    """Two tiers under ``path``: a ``store`` of row-level sales by day, an ``archive`` of expired ones.

    Each expiry run writes its own archive partition, which becomes visible once the store commits
    the expiry. A single commit therefore moves the sales between tiers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._store = RevisedTable(
            spark, f"{path}/store", record(*RECEIVED_SALE_SCHEMA, load=INT)
        )
        self._archive_path = f"{path}/archive"

    def append(self, sales: DataFrame, load: int) -> bool:
        """Append a numbered load, including late-arriving sales for expired days.

        Returns False if the load was already appended.
        """
        return self._store.append_load(sales.select(RECEIVED_SALE_SCHEMA.names), load)

    def expire(self, before: date) -> set[str]:
        """Archive sales dated earlier than ``before``. Sales with a null date never expire.

        Returns the expired partition names. These partitions are emptied, but deleting their
        directories is left to the storage owner. Other partitions are untouched.
        """
        self._store.begin()
        self._store.require_whole_loads()
        expired = self._store.read().filter(F.col("data_venda") < before)
        if partitions := collect_partition_names(expired):
            expiry_number = len(self._store.numbers(_EXPIRY)) + 1
            publish(
                _aggregate_monthly_sales(expired),
                f"{self._archive_path}/expiry={expiry_number}",
            )
            empty_df = create_empty_df(self._spark, self._store.schema)
            self._store.revise(
                empty_df, f"{_EXPIRY}{expiry_number}", vacated=partitions
            )
        return partitions

    def monthly_figures(self) -> DataFrame:
        """Return the sales metrics per ``tier``, product and sale month."""
        partitions = [f"expiry={number}" for number in self._store.numbers(_EXPIRY)]
        archived = read_published(
            self._spark, self._archive_path, _ARCHIVED, folders=partitions
        )
        all_tiers = archived.withColumn("tier", F.lit("archive")).unionByName(
            _aggregate_monthly_sales(self._store.read()).withColumn(
                "tier", F.lit("store")
            )
        )
        partial_aggs = all_tiers.groupBy("tier", *_GROUP).agg(
            F.sum("sale_rows").alias("sale_rows"), *merge_partial_aggs()
        )
        return partial_aggs.select("tier", *_GROUP, "sale_rows", *finalize_metrics())


def _aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("produto_id", sale_month()).agg(
        F.count("*").alias("sale_rows"), *partial_sales_aggs()
    )
