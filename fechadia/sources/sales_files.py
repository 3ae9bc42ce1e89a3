"""Permissive and strict parsing of fixed-width sales lines into typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.functions.layout import SALES_LAYOUT, FixedWidthLayout
from fechadia.sources.lines import read_lines


def parse_sales(
    lines: DataFrame, *keep_cols: str, layout: FixedWidthLayout = SALES_LAYOUT
) -> DataFrame:
    """Parse every line, returning ``keep_cols`` and the sale fields (null if unparseable)."""
    return lines.select(*keep_cols, *layout.read(F.col("texto")))


def parse_valid_sales(
    lines: DataFrame, *keep_cols: str, layout: FixedWidthLayout = SALES_LAYOUT
) -> DataFrame:
    """Parse only valid lines, returning ``keep_cols`` and the sale fields (never null)."""
    line = F.col("texto")
    return lines.filter(layout.is_valid(line)).select(
        *keep_cols, *layout.read_valid(line)
    )


def get_rejected_lines(
    lines: DataFrame, layout: FixedWidthLayout = SALES_LAYOUT
) -> DataFrame:
    """Return the raw lines that ``parse_valid_sales`` filters out, with a rejection ``reason``."""
    line = F.col("texto")
    return lines.filter(~layout.is_valid(line)).withColumn("reason", layout.fault(line))


def read_sales_files(
    spark: SparkSession, path: str, layout: FixedWidthLayout = SALES_LAYOUT
) -> DataFrame:
    """Read one sale per line from a file, directory or glob. Malformed lines never fail the run."""
    return parse_sales(read_lines(spark, path), layout=layout)
