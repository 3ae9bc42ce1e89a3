"""Erase deleted customers from all stored tables, keeping their sales in anonymized form."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.functions.money import sales_total
from fechadia.jobs.checks import require_same_rows
from fechadia.operators.register import changes_to_states, get_latest_states
from fechadia.operators.skew import lookup_join
from fechadia.operators.summaries import build_customer_summary
from fechadia.schemas import (
    CUSTOMER_SCHEMA,
    CUSTOMER_CHANGE_SCHEMA,
    INT,
    RECEIVED_SALE_SCHEMA,
    customer_summary_schema,
    record,
)
from fechadia.storage.datasets import (
    PartitionSizes,
    partition_name,
    collect_partition_sizes,
    collect_partition_names,
)
from fechadia.storage.revisions import RevisedTable
from fechadia.storage.workspace import checkpoint_to_workspace

# The register and change log are hash-partitioned by id, so one erasure request rewrites one shard.
_SHARDS = 16


class CustomerStores:
    """The tables under ``path`` with customer data: sales, summary, register and change log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.sales = RevisedTable(spark, f"{path}/sales", RECEIVED_SALE_SCHEMA)
        self.summary = RevisedTable(spark, f"{path}/summary", customer_summary_schema())
        self.register, self.changes = (
            RevisedTable(spark, f"{path}/{name}", record(*schema, shard=INT), "shard")
            for name, schema in [
                ("register", CUSTOMER_SCHEMA),
                ("changes", CUSTOMER_CHANGE_SCHEMA),
            ]
        )

    def store(self, sales: DataFrame, register: DataFrame, changes: DataFrame) -> None:
        """Store the three inputs and publish their summary, leaving existing tables unchanged."""
        shard = F.pmod(F.xxhash64("cliente_id"), _SHARDS)
        dfs_by_table = {
            self.sales: sales,
            self.summary: build_customer_summary(sales, register),
            self.register: register.withColumn("shard", shard),
            self.changes: changes.withColumn("shard", shard),
        }
        for table, df in dfs_by_table.items():
            table.begin()
            if table.is_new():
                table.create(df)

    def erase_deleted(self) -> int:
        """Erase customers whose latest change is a delete, and return how many were erased.

        Their sales are kept with a null customer id. The change log determines whom to erase, so
        it is rewritten last; retrying an interrupted run then finds the same customers.
        """
        for table in (self.sales, self.summary, self.register, self.changes):
            table.begin()
            table.empty_old_stages()
        states = get_latest_states(changes_to_states(self.changes.read()))
        deleted_ids = checkpoint_to_workspace(
            states.filter("deleted").select("cliente_id", "deleted")
        )

        summary_partitions, register_shards, log_shards = (
            _find_partitions_with_customers(
                deleted_ids, [self.summary, self.register, self.changes]
            )
        )
        # The summary gives their purchase dates but may be stale, so scan the other partitions too.
        unchecked_sales = self.sales.read(
            set(self.sales.folders()).difference(summary_partitions)
        )
        unreported_days = collect_partition_names(
            lookup_join(unchecked_sales, deleted_ids, "cliente_id", "semi")
        )

        if days := unreported_days.union(summary_partitions):
            self._anonymize_sales(days, deleted_ids)
        if summary_partitions:
            summary = build_customer_summary(
                self.sales.read(summary_partitions), self.register.read()
            )
            self.summary.revise(summary, sizes=summary_partitions)
        for table, shards in [
            (self.register, register_shards),
            (self.changes, log_shards),
        ]:
            if shards:
                retained_df = lookup_join(
                    table.read(shards), deleted_ids, "cliente_id", "anti"
                )
                empty_shards = [
                    shard for shard, n_retained in shards.items() if not n_retained
                ]
                table.revise(retained_df, vacated=empty_shards, sizes=shards)
        return deleted_ids.count()

    def _anonymize_sales(self, days: set[str], deleted_ids: DataFrame) -> None:
        def compute_daily_totals(sales: DataFrame) -> DataFrame:
            aggs = F.count("*").alias("rows"), sales_total().alias("total")
            return sales.groupBy("data_venda").agg(*aggs)

        def validate_totals(staged_df: DataFrame) -> None:
            require_same_rows(
                expected_totals,
                compute_daily_totals(staged_df),
                "erasing would change sales",
            )

        original_sales = self.sales.read(days)
        expected_totals = checkpoint_to_workspace(compute_daily_totals(original_sales))
        sizes = collect_partition_sizes(
            expected_totals.withColumnRenamed("rows", "count")
        )
        flagged_sales = lookup_join(original_sales, deleted_ids, "cliente_id")
        masked_id = F.when(F.isnull("deleted"), F.col("cliente_id"))
        self.sales.revise(
            flagged_sales.withColumn("cliente_id", masked_id),
            check=validate_totals,
            sizes=sizes,
        )


def _find_partitions_with_customers(
    deleted_ids: DataFrame, tables: list[RevisedTable]
) -> list[PartitionSizes]:
    """For each table, map the partitions containing ``deleted_ids`` to their retained row counts.

    All tables are scanned in one join, so ``deleted_ids`` is sized and sent to executors only once.
    """
    id_dfs = [
        table.read().select(
            F.lit(index).alias("table"), table.folder_column, "cliente_id"
        )
        for index, table in enumerate(tables)
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), id_dfs
    )
    partition_columns = sorted({table.folder_column for table in tables})
    affected_partitions = (
        lookup_join(combined_df, deleted_ids, "cliente_id")
        .groupBy("table", *partition_columns)
        .agg(
            F.count("deleted").alias("theirs"),
            F.count_if(F.isnull("deleted")).alias("others"),
        )
        .filter("theirs > 0")
        .withColumns({column: partition_name(column) for column in partition_columns})
        .collect()
    )
    return [
        {
            row[table.folder_column]: row.others
            for row in affected_partitions
            if row.table == index
        }
        for index, table in enumerate(tables)
    ]
