"""Streaming sales ingestion from landing files and from an at-least-once source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fechadia.functions.layout import SALES_LAYOUT, FixedWidthLayout
from fechadia.operators.skew import lookup_join
from fechadia.schemas import SALE_SCHEMA
from fechadia.sources.sales_files import parse_valid_sales, get_rejected_lines
from fechadia.storage.batch_log import BatchLog, collect_distinct_days
from fechadia.storage.datasets import files_by_size
from fechadia.streaming.landing import start, start_foreach_batch


def start_file_ingest(
    lines_df: DataFrame,
    sales_path: str,
    quarantine_path: str,
    every: str | None = None,
    layout: FixedWidthLayout = SALES_LAYOUT,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append parsed sales partitioned by day, and quarantine invalid lines with a ``reason``.

    Both outputs are Spark file sinks, whose metadata logs give readers exactly-once semantics.
    """
    sales_df = files_by_size(
        parse_valid_sales(lines_df, "arquivo", layout=layout), "data_venda"
    )
    sales_sink = sales_df.writeStream.format("parquet").partitionBy("data_venda")
    quarantine_sink = get_rejected_lines(lines_df, layout).writeStream.format("parquet")
    return (
        start(sales_sink.option("path", sales_path), sales_path, every),
        start(quarantine_sink.option("path", quarantine_path), quarantine_path, every),
    )


def start_sales_dedup(
    sales_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append each version of a sale to ``path`` once, no matter how late its duplicates arrive.

    No watermark could safely expire a sale, so Spark's state store would grow into a second copy of
    all sales on the executors. Instead, each batch is deduplicated against previously written sales
    with the same dates and IDs. Rows with a null ``venda_id`` are always kept.
    """

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_log = BatchLog(batch_df.sparkSession, path, SALE_SCHEMA)
        sales_log.compact(before=batch_id)
        existing_df = (
            sales_log.read(collect_distinct_days(batch_df)).filter(
                F.col("batch") < batch_id
            )
            if batch_id
            else None
        )
        sales_log.write(
            batch_id, filter_unseen_sales(batch_df, existing_df), sized_like=batch_df
        )

    return start_foreach_batch(
        sales_df.select(SALE_SCHEMA.names), deduplicate_batch, path, every
    )


def filter_unseen_sales(
    incoming_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return distinct incoming sales not in ``existing_df``, plus all those with a null ID."""
    has_id = F.col("venda_id").isNotNull()
    versions_df = incoming_df.filter(has_id).withColumn("seen", F.lit(False))
    if existing_df is not None:
        seen_df = lookup_join(
            existing_df, incoming_df.select("venda_id"), "venda_id", "semi"
        )
        versions_df = versions_df.unionByName(
            seen_df.select(*SALE_SCHEMA.names, F.lit(True).alias("seen"))
        )
    unseen_df = (
        versions_df.groupBy(SALE_SCHEMA.names)
        .agg(F.max("seen").alias("seen"))
        .filter("NOT seen")
    )
    return unseen_df.drop("seen").unionByName(incoming_df.filter(~has_id))


def read_deduplicated_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales written by ``start_sales_dedup``."""
    return BatchLog(spark, path, SALE_SCHEMA).read().drop("batch")
