"""Close each sales day after a grace period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fechadia.functions.dates import arrival_delay
from fechadia.functions.money import sales_total_or_zero, sum_or_zero
from fechadia.schemas import DATE, LONG, RECEIVED_SALE_SCHEMA, TOTAL, record
from fechadia.session import session_setting
from fechadia.storage.datasets import publish, read_if_published
from fechadia.streaming.landing import start

CLOSED_DAY_SCHEMA = record(data_venda=DATE, closed_rows=LONG, closed_total=TOTAL)

# Each state store partition writes a file per batch, and a few suffice for one row per day.
_STATE_PARTITIONS = 4


def start_day_close(
    sales_df: DataFrame,
    closed_path: str,
    late_path: str,
    grace_days: int,
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain daily on-time totals at ``closed_path`` and append all other rows to ``late_path``.

    A row is on time if it was received at most ``grace_days`` days after its sale date. This is
    evaluated per row, unlike a watermark, which a single future-dated sale could advance past every
    open day. The streaming state holds one row per day.
    """
    is_on_time = (arrival_delay() <= grace_days).eqNullSafe(True)
    daily_totals_df = (
        sales_df.filter(is_on_time)
        .groupBy("data_venda")
        .agg(
            F.count("*").alias("closed_rows"),
            sales_total_or_zero().alias("closed_total"),
        )
    )

    def write_daily_totals(batch_df: DataFrame, _batch_id: int) -> None:
        publish(batch_df, f"{closed_path}/days", folder_column=None)

    totals_sink = daily_totals_df.writeStream.outputMode("complete").foreachBatch(
        write_daily_totals
    )
    late_sink = (
        sales_df.filter(~is_on_time)
        .writeStream.format("parquet")
        .option("path", late_path)
    )
    with session_setting(
        sales_df.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return start(totals_sink, closed_path, every), start(
            late_sink, late_path, every
        )


def read_day_close(spark: SparkSession, closed_path: str, late_path: str) -> DataFrame:
    """Return daily row counts and totals for the stored on-time and late sales."""
    closed_df = read_if_published(spark, f"{closed_path}/days", CLOSED_DAY_SCHEMA)
    late_df = read_if_published(spark, late_path, RECEIVED_SALE_SCHEMA).select(
        "data_venda", "valor"
    )
    return (
        closed_df.unionByName(late_df, allowMissingColumns=True)
        .groupBy("data_venda")
        .agg(
            sum_or_zero("closed_rows").alias("closed_rows"),
            sum_or_zero("closed_total").cast(TOTAL).alias("closed_total"),
            F.count_if(F.isnull("closed_rows")).alias("late_rows"),
            sales_total_or_zero().alias("late_total"),
        )
    )
