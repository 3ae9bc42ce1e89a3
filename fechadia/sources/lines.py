"""Read text files as one row per line. A path can be a file, a directory or a glob pattern."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fechadia.storage.workspace import checkpoint_to_workspace


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read UTF-8 lines, including blank ones, into ``arquivo`` (file name) and ``texto``.

    Supports LF and CRLF line endings. A missing path fails immediately, before any action runs.
    """
    return with_file_names(spark.read.text(path))


def with_file_names(text_scan: DataFrame) -> DataFrame:
    """Select ``arquivo`` (file name) and ``texto`` (line) from a batch or streaming text scan."""
    return text_scan.select("_metadata.file_name", "value").toDF("arquivo", "texto")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add a consecutive 1-based ``linha_id`` across files in path order.

    Only one row per file split is sorted; line numbers are derived from each split's offset. The
    scan is checkpointed because recomputing it might produce different split boundaries.
    """
    scan = spark.read.text(path).select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("scan_no"),
        F.col("_metadata.file_name").alias("arquivo"),
        F.col("value").alias("texto"),
    )
    lines = checkpoint_to_workspace(scan)
    splits = lines.groupBy("split").agg(
        F.count("*").alias("lines"), F.max("scan_no").alias("last")
    )
    offset = F.sum("lines").over(Window.orderBy("split")) - F.col("last")
    lines_with_offset = lines.join(
        splits.select("split", offset.alias("shift")), "split"
    )
    line_no = F.col("scan_no") + F.col("shift")
    return lines_with_offset.select(line_no.alias("linha_id"), "arquivo", "texto")
