"""Export jobs for downstream systems. Rerunning a job overwrites its output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.functions.layout import SALES_LAYOUT, FixedWidthLayout
from fechadia.storage.datasets import publish, publish_lines


def export_register(register: DataFrame, path: str) -> None:
    """Write the register as CSV with a header. As in the source files, empty fields mean null."""
    string_cols = [
        F.nullif(name, F.lit("")).alias(name) for name in ("nome", "data_nascimento")
    ]
    publish(register.select("cliente_id", *string_cols), path, "csv")


def export_sales(
    sales: DataFrame,
    records_path: str,
    quarantine_path: str,
    layout: FixedWidthLayout = SALES_LAYOUT,
) -> DataFrame:
    """Write sales as fixed-width records and quarantine those that don't fit ``layout``.

    Returns every sale with either its encoded ``record`` or a rejection ``reason``.
    """
    record = layout.write().alias("record")
    reason = layout.misfit().alias("reason")
    encoded = sales.select(*layout.names, record, reason)
    publish_lines(encoded.filter(F.isnull("reason")).select("record"), records_path)
    publish(
        encoded.dropna(subset=["reason"]).drop("record"),
        quarantine_path,
        folder_column=None,
    )
    return encoded


def normalize_sales_lines(
    lines: DataFrame, records_path: str, layout: FixedWidthLayout = SALES_LAYOUT
) -> DataFrame:
    """Write every fully parseable line as a record that conforms exactly to ``layout``.

    Returns the lines with their ``record`` and a ``status``: 'same', 'repaired' or 'unusable'.
    """
    line, record = F.col("texto"), F.col("record")
    parseable_lines = lines.filter(layout.is_readable(line))
    publish_lines(_with_records(parseable_lines, layout).select(record), records_path)
    status = (
        F.when(record.isNull(), "unusable")
        .when(record == line, "same")
        .otherwise("repaired")
    )
    return _with_records(lines, layout).withColumn("status", status)


def _with_records(lines: DataFrame, layout: FixedWidthLayout) -> DataFrame:
    """Add ``record``. Valid lines pass through; only the few invalid ones are re-encoded."""
    line = F.col("texto")
    is_valid = layout.is_valid(line)
    parsed = lines.select("*", *layout.read(F.when(~is_valid, line)))
    record = F.when(is_valid, line).otherwise(layout.write())
    return parsed.select(*lines.columns, record.alias("record"))
