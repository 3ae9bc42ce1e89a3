"""Emit one alert per customer and day when spending reaches a limit."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fechadia.functions.dates import epoch_micros
from fechadia.functions.money import from_cents, sale_cents
from fechadia.operators.ordered import add_running_sums
from fechadia.operators.skew import lookup_join
from fechadia.schemas import DATE, TIMESTAMP_NTZ, LONG, TOTAL, record
from fechadia.storage.batch_log import BatchLog, collect_distinct_days
from fechadia.storage.datasets import collect_partition_names
from fechadia.storage.revisions import RevisedTable
from fechadia.storage.workspace import cached
from fechadia.streaming.landing import start_foreach_batch

ALERT_SCHEMA = record(
    cliente_id=LONG,
    data_venda=DATE,
    reached_at=TIMESTAMP_NTZ,
    total_then=TOTAL,
    rows_then=LONG,
)

_GROUP_KEYS = ["cliente_id", "data_venda"]
_SPENDING_SCHEMA = record(
    cliente_id=LONG, data_venda=DATE, recebido_em=TIMESTAMP_NTZ, cents=LONG, rows=LONG
)

# Arrival timestamps are sorted in blocks of 2^26 microseconds (about a minute).
_ARRIVAL_BLOCK_BITS = 26


def start_spend_alerts(
    sales_df: DataFrame, path: str, limit: Decimal, every: str | None = None
) -> StreamingQuery:
    """Write an alert under ``path`` as soon as a customer's daily spending reaches ``limit``.

    Spending per arrival timestamp is logged alongside the alerts, so an out-of-order row moves the
    existing alert to an earlier time instead of creating a duplicate.
    """
    if limit <= 0:
        raise ValueError(f"limit must be positive, not {limit}")
    limit_cents = math.ceil(limit * 100)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        spending_log = BatchLog(
            batch_df.sparkSession, f"{path}/spending", _SPENDING_SCHEMA
        )
        batch_totals_df = batch_df.groupBy(*_GROUP_KEYS, "recebido_em").agg(
            F.sum(sale_cents()).alias("cents"), F.count("*").alias("rows")
        )
        spending_log.compact(before=batch_id)
        spending_log.write(batch_id, batch_totals_df, sized_like=batch_df)

        spending_df = spending_log.read(collect_distinct_days(batch_df))
        with cached(
            find_groups_at_limit(
                spending_df, batch_df if batch_id else None, limit_cents
            )
        ) as alert_keys_df:
            if partitions := collect_partition_names(alert_keys_df):
                table = _get_alert_table(batch_df.sparkSession, path)
                table.begin()
                alerts_df = _find_first_limit_reached(
                    lookup_join(spending_df, alert_keys_df, _GROUP_KEYS, "semi"),
                    limit_cents,
                )
                if table.is_new():
                    table.create(alerts_df)
                else:
                    unchanged_df = lookup_join(
                        table.read(partitions), alert_keys_df, _GROUP_KEYS, "anti"
                    )
                    table.revise(unchanged_df.unionByName(alerts_df))

    purchases_df = (
        sales_df.filter(F.col("valor") > 0)
        .select(*_GROUP_KEYS, "recebido_em", "valor")
        .dropna()
    )
    return start_foreach_batch(purchases_df, upsert_alerts, path, every)


def read_spend_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts written by ``start_spend_alerts``."""
    return _get_alert_table(spark, path).read()


def find_groups_at_limit(
    spending_df: DataFrame, batch_df: DataFrame | None, limit_cents: int
) -> DataFrame:
    """Return customer-day keys at or above the limit, restricted to ``batch_df`` keys if given."""
    if batch_df is not None:
        spending_df = lookup_join(
            spending_df, batch_df.select(_GROUP_KEYS), _GROUP_KEYS, "semi"
        )
    totals_df = spending_df.groupBy(_GROUP_KEYS).agg(F.sum("cents").alias("cents"))
    return totals_df.filter(F.col("cents") >= limit_cents).select(_GROUP_KEYS)


def _get_alert_table(spark: SparkSession, path: str) -> RevisedTable:
    return RevisedTable(spark, f"{path}/alerts", ALERT_SCHEMA)


def _find_first_limit_reached(spending_df: DataFrame, limit_cents: int) -> DataFrame:
    """Return when each group first reached the limit, with its total and row count at that time."""
    running_totals_df = add_running_sums(
        spending_df,
        keys=_GROUP_KEYS,
        order=["recebido_em", "batch"],
        block=F.shiftright(epoch_micros(F.col("recebido_em")), _ARRIVAL_BLOCK_BITS),
        sums={"spent": F.col("cents"), "rows_then": F.col("rows")},
        wanted_blocks=(F.col("spent_before") < limit_cents)
        & (F.col("spent_after") >= limit_cents),
    )
    # Several batches may log the same timestamp; the latest batch has the complete running total.
    sort_key = F.struct("recebido_em", -F.col("batch"))
    return (
        running_totals_df.filter(F.col("spent") >= limit_cents)
        .groupBy(_GROUP_KEYS)
        .agg(
            F.min("recebido_em").alias("reached_at"),
            from_cents(F.min_by("spent", sort_key)).alias("total_then"),
            F.min_by("rows_then", sort_key).alias("rows_then"),
        )
    )
