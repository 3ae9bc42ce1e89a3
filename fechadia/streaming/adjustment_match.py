"""Join a stream of adjustments to the stream of sales they reference."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fechadia.functions.dates import epoch_micros
from fechadia.functions.money import integer_divide
from fechadia.operators.skew import lookup_join
from fechadia.schemas import AMOUNT, DATE, TIMESTAMP_NTZ, LONG, STRING, record
from fechadia.storage.batch_log import BatchLog, Days, collect_distinct_days
from fechadia.streaming.landing import start_foreach_batch

_ADJUSTMENT_SCHEMA = record(
    ajuste_id=LONG, venda_id=LONG, operacao=STRING, new_valor=AMOUNT
)
MATCH_SCHEMA = record(
    *_ADJUSTMENT_SCHEMA, sale_valor=AMOUNT, sale_received=TIMESTAMP_NTZ
)

_LOG_SCHEMAS = {
    "adjustments": record(
        *_ADJUSTMENT_SCHEMA, recebido_em=TIMESTAMP_NTZ, arrival_day=DATE
    ),
    "sales": record(
        venda_id=LONG, sale_valor=AMOUNT, sale_received=TIMESTAMP_NTZ, arrival_day=DATE
    ),
    "matches": record(*MATCH_SCHEMA, arrival_day=DATE),
}


def start_adjustment_match(
    adjustments_df: DataFrame,
    sales_df: DataFrame,
    path: str,
    window: timedelta,
    every: str | None = None,
) -> StreamingQuery:
    """Join each adjustment to its sale's rows received within ``window`` and write to ``path``.

    Spark's stream-stream outer join requires a watermark and drops late data. Instead, both sides
    are logged by arrival day, and each side's new rows are joined to the other side's logged days
    within the window. Each pair is emitted once, by the later of its two batches.
    """
    if window <= timedelta(0):
        raise ValueError(f"reach must be positive, not {window}")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        adjustment_log, sales_log, match_log = _open_batch_logs(
            batch_df.sparkSession, path
        )
        for batch_log in (adjustment_log, sales_log, match_log):
            batch_log.compact(before=batch_id)
        is_current = F.col("batch") == batch_id
        is_earlier = F.col("batch") < batch_id
        window_days = _collect_days_in_window(batch_df, window)

        existing_df = adjustment_log.read(window_days).filter(is_earlier)
        incoming_df = (
            batch_df.dropna(subset=["ajuste_id"]).to(adjustment_log.schema).distinct()
        )
        adjustment_log.write(
            batch_id, incoming_df.join(existing_df, "ajuste_id", "anti")
        )
        sales_log.write(
            batch_id, batch_df.filter(F.isnull("ajuste_id")), sized_like=batch_df
        )

        window_adjustments_df = adjustment_log.read(window_days)
        window_sales_df = sales_log.read(window_days)
        matches_df = join_within_window(
            window_adjustments_df.filter(is_current), window_sales_df, window
        ).unionByName(
            join_within_window(
                window_adjustments_df.filter(is_earlier),
                window_sales_df.filter(is_current),
                window,
            )
        )
        match_log.write(batch_id, matches_df)

    arrival_day = F.col("recebido_em").cast("date").alias("arrival_day")
    adjustment_events_df = adjustments_df.withColumnRenamed(
        "valor", "new_valor"
    ).select(*_ADJUSTMENT_SCHEMA.names, "recebido_em", arrival_day)
    sale_events_df = sales_df.dropna(subset=["venda_id"]).select(
        "venda_id",
        F.col("valor").alias("sale_valor"),
        F.col("recebido_em").alias("sale_received"),
        arrival_day,
    )
    events_df = adjustment_events_df.unionByName(
        sale_events_df, allowMissingColumns=True
    )
    return start_foreach_batch(events_df, match_batch, path, every)


def read_adjustment_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return the stored matches, plus currently unmatched adjustments with null sale columns."""
    adjustment_log, _, match_log = _open_batch_logs(spark, path)
    matches_df = match_log.read()
    matched_ids_df = matches_df.select("ajuste_id").distinct()
    unmatched_df = adjustment_log.read().join(matched_ids_df, "ajuste_id", "anti")
    return matches_df.to(MATCH_SCHEMA).union(unmatched_df.to(MATCH_SCHEMA))


def _open_batch_logs(spark: SparkSession, path: str) -> list[BatchLog]:
    return [
        BatchLog(spark, f"{path}/{name}", _LOG_SCHEMAS[name], "arrival_day")
        for name in _LOG_SCHEMAS
    ]


def _collect_days_in_window(batch_df: DataFrame, window: timedelta) -> Days:
    num_days = -(-window // timedelta(days=1))
    date_range = F.sequence(
        F.date_sub("arrival_day", num_days), F.date_add("arrival_day", num_days)
    )
    arrival_days_df = batch_df.select("arrival_day").distinct()
    return collect_distinct_days(
        arrival_days_df.select(F.explode(date_range).alias("day")), "day"
    )


def join_within_window(
    adjustments_df: DataFrame, sales_df: DataFrame, window: timedelta
) -> DataFrame:
    """Join each adjustment to its sale's rows received within ``window`` before or after it.

    The join key includes a time bucket, so a heavily duplicated sale is only compared with nearby
    adjustments. Its rows stay distributed across tasks, and its adjustments are replicated to them.
    """
    window_micros = window // timedelta(microseconds=1)

    def time_bucket(timestamp_column: str) -> Column:
        return integer_divide(epoch_micros(F.col(timestamp_column)), window_micros)

    candidate_buckets = F.sequence(
        time_bucket("recebido_em") - 1, time_bucket("recebido_em") + 1
    )
    bucketed_adjustments_df = adjustments_df.drop("batch").withColumn(
        "slot", F.explode(candidate_buckets)
    )
    bucketed_sales_df = sales_df.drop("batch", "arrival_day").withColumn(
        "slot", time_bucket("sale_received")
    )
    received_at = F.col("recebido_em")
    return lookup_join(
        bucketed_sales_df, bucketed_adjustments_df, ["venda_id", "slot"], "inner"
    ).filter(F.col("sale_received").between(received_at - window, received_at + window))
