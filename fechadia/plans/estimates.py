"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from fechadia.operators import estimates
from fechadia.operators.skew import find_heavy_hitters
from fechadia.sources.tables import read_table
from fechadia.storage.datasets import publish, read_published
from fechadia.storage.workspace import new_workspace_path


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per product and day, then estimate monthly and overall distinct buyers."""
    output_path = new_workspace_path(spark, "buyer-sketches")
    sketches = estimates.build_daily_buyer_sketches(
        read_table(spark, data_dir, "vendas")
    )
    publish(sketches, output_path, folder_column=None)
    return estimates.estimate_distinct_buyers(
        read_published(spark, output_path, estimates.BUYER_SKETCH_SCHEMA)
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median, 90th and 99th percentile ticket."""
    return estimates.estimate_ticket_quantiles(read_table(spark, data_dir, "vendas"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers and products: all with at least 0.2% of sales, none below 0.1%."""
    sales = read_table(spark, data_dir, "vendas")
    return find_heavy_hitters(sales, ["cliente_id", "produto_id"], share=0.0015)
