"""Published daily reports that merge in new sales incrementally, without rereading earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fechadia.functions.figures import (
    CUSTOMER_METRICS,
    PRODUCT_METRICS,
    MetricNames,
    merge_partial_aggs,
    finalize_metrics,
)
from fechadia.functions.money import to_cents
from fechadia.operators.skew import lookup_join
from fechadia.schemas import (
    INT,
    LONG,
    customer_summary_schema,
    product_balance_schema,
    record,
)
from fechadia.storage.datasets import collect_partition_names
from fechadia.storage.revisions import RevisedTable
from fechadia.storage.workspace import cached


class RunningReport:
    """A daily report stored as Parquet partitioned by day, with two extra columns.

    ``amounts`` is the average's denominator, which keeps merged averages exact, and ``last_load``
    is the highest load that contributed to the row. ``counters`` lists further additive integer
    columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        metric_names: MetricNames,
        counters: Sequence[str] = (),
    ) -> None:
        table_schema = record(
            *schema, **dict.fromkeys(counters, LONG), amounts=LONG, last_load=INT
        )
        self._table = RevisedTable(spark, path, table_schema)
        self._keys = [name for name in schema.names if name not in metric_names]
        self._names = metric_names
        self._counters = counters

    def read(self) -> DataFrame:
        """Return the report's rows, including ``last_load``."""
        return self._table.read().drop("amounts")

    def has_added(self, load: int, kind: str = "load") -> bool:
        self._table.begin()
        return self._table.has_applied(f"{kind}-{load}")

    def add(self, load: int, partial_aggs: DataFrame, kind: str = "load") -> bool:
        """Merge a load's partial aggregates, rewriting only the affected partitions.

        Returns False if the load was already merged. Each ``kind`` of load is numbered separately.
        """
        if self.has_added(load, kind):
            return False
        new_aggs = partial_aggs.withColumn("last_load", F.lit(load))
        revision = f"{kind}-{load}"
        if self._table.is_new():
            self._table.create(self._with_figures(new_aggs), revision)
            return True
        with cached(new_aggs):
            self._table.revise(self.merged_days(new_aggs), revision)
        return True

    def merged_days(self, new_aggs: DataFrame) -> DataFrame:
        """Return the affected partitions with ``new_aggs`` merged in.

        Unmatched stored rows aren't re-aggregated.
        """
        # Joining on a hash is null-safe. A row matched by a collision is just re-aggregated alone.
        join_key = F.xxhash64(*self._keys).alias("key")
        existing = self._table.read(collect_partition_names(new_aggs)).select(
            "*", join_key
        )
        changed_keys = (
            new_aggs.select(self._keys)
            .to(existing.select(self._keys).schema)
            .select(join_key)
        )
        matched = lookup_join(existing, changed_keys, "key", "semi").select(
            *self._keys,
            *self._counters,
            to_cents(F.col(self._names.total)).alias("cents"),
            F.col(self._names.sales).alias("ids"),
            "amounts",
            "last_load",
        )
        agg_exprs = [
            *merge_partial_aggs(),
            *[F.sum(name).alias(name) for name in self._counters],
        ]
        grouped = matched.unionByName(new_aggs).groupBy(self._keys)
        merged = self._with_figures(
            grouped.agg(*agg_exprs, F.max("last_load").alias("last_load"))
        )
        return merged.unionByName(
            lookup_join(existing, changed_keys, "key", "anti").drop("key")
        )

    def _with_figures(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.select("*", *finalize_metrics(self._names)).to(
            self._table.schema
        )


def open_balance(
    spark: SparkSession, path: str, id_type: DataType = LONG
) -> RunningReport:
    """Open the daily product balance at ``path``."""
    return RunningReport(spark, path, product_balance_schema(id_type), PRODUCT_METRICS)


def open_summary(
    spark: SparkSession, path: str, id_type: DataType = LONG
) -> RunningReport:
    """Open the daily customer summary at ``path``."""
    return RunningReport(
        spark, path, customer_summary_schema(id_type), CUSTOMER_METRICS
    )
