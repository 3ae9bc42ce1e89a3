"""Ingestion jobs that split raw lines into typed data and a quarantine. A rerun overwrites both."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.errors import DataCheckError
from fechadia.functions.layout import SALES_LAYOUT, FixedWidthLayout
from fechadia.operators.deliveries import score_file_quality
from fechadia.operators.skew import lookup_join
from fechadia.sources.register_files import validate_register
from fechadia.sources.sales_files import parse_valid_sales, get_rejected_lines
from fechadia.storage.datasets import publish, read_published
from fechadia.storage.workspace import checkpoint_to_workspace


class LineCounts(NamedTuple):
    accepted: int
    rejected: int


def split_sales_lines(
    lines: DataFrame,
    sales_path: str,
    quarantine_path: str,
    layout: FixedWidthLayout = SALES_LAYOUT,
) -> LineCounts:
    """Write valid lines as typed sales and quarantine the rest with a ``reason``, without a shuffle.

    Both outputs keep the lineage columns. Fails unless their row counts add up to the input count.
    """
    outputs = {
        sales_path: parse_valid_sales(lines, *_lineage_columns(lines), layout=layout),
        quarantine_path: get_rejected_lines(lines, layout),
    }
    written_counts = []
    for path, df in outputs.items():
        publish(df, path, folder_column=None)
        written_counts.append(
            read_published(lines.sparkSession, path, df.schema).count()
        )
    counts = LineCounts(*written_counts)
    input_count = lines.count()
    if sum(counts) != input_count:
        raise DataCheckError(
            f"{input_count} lines were delivered, but the outputs hold {counts}"
        )
    return counts


def validate_sales_files(
    lines: DataFrame, sales_path: str, quarantine_path: str, max_bad_percent: int = 10
) -> DataFrame:
    """Quarantine files with too many invalid lines and write the remaining valid lines as sales.

    Valid lines in a quarantined file get the reason 'held'. Returns the per-file quality scores.
    """
    scores = checkpoint_to_workspace(score_file_quality(lines, max_bad_percent))
    flagged = lookup_join(
        lines, scores.filter("held").select("arquivo", "held"), "arquivo"
    )
    accepted = parse_valid_sales(
        flagged.filter(F.isnull("held")), *_lineage_columns(lines)
    )
    publish(accepted, sales_path, folder_column=None)
    reason = F.coalesce(
        SALES_LAYOUT.fault(F.col("texto")), F.when(F.col("held"), "held")
    )
    quarantined = flagged.select(*lines.columns, reason.alias("reason")).dropna(
        subset=["reason"]
    )
    publish(quarantined, quarantine_path)
    return scores


def split_register_lines(
    lines: DataFrame, register_path: str, quarantine_path: str
) -> None:
    """Split numbered CSV lines into a typed register with unique ids and rejects with a reason."""
    register, rejected = validate_register(lines)
    publish(register, register_path)
    publish(rejected, quarantine_path)


def _lineage_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "texto"]
