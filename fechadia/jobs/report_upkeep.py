"""Maintenance jobs for published reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fechadia.functions.figures import MetricNames
from fechadia.jobs.checks import require_same_rows, require_disjoint_paths
from fechadia.operators.reconciliation import compute_daily_control_totals
from fechadia.operators.register import get_late_registered_names
from fechadia.operators.summaries import build_customer_summary
from fechadia.schemas import BOOLEAN, LONG, customer_summary_schema, record
from fechadia.storage.datasets import (
    OverwriteMode,
    get_day_partitions,
    collect_partition_names,
    publish,
    publish_empty_folders,
    read_published,
)
from fechadia.storage.filesystem import Location
from fechadia.storage.revisions import RevisedTable, recover_interrupted_revisions
from fechadia.storage.workspace import checkpoint_to_workspace


def backfill_customer_summary(
    sales: DataFrame,
    register: DataFrame,
    summary_path: str,
    first_day: date,
    last_day: date,
    file_format: str = "parquet",
) -> None:
    """Recompute the partitions from ``first_day`` to ``last_day``, leaving all others untouched.

    An existing partition in the range that no longer has sales is emptied.
    """
    spark = sales.sparkSession
    partitions = get_day_partitions(first_day, last_day)
    recover_interrupted_revisions(spark, summary_path)
    in_range = sales.filter(F.col("data_venda").between(first_day, last_day))
    summary = build_customer_summary(in_range, register)
    publish(summary, summary_path, file_format, replace=OverwriteMode.WRITTEN_FOLDERS)
    stale_partitions = partitions.intersection(
        Location(spark, summary_path).names()
    ) - collect_partition_names(in_range)
    publish_empty_folders(
        spark, summary_path, stale_partitions, summary.schema, file_format
    )


def relabel_customer_summary(
    summary_path: str, register: DataFrame, changes: DataFrame, id_type: DataType = LONG
) -> DataFrame:
    """Backfill the names of late-registered customers in the published summary and return it.

    Updates the Parquet report directly and rewrites only partitions with a changed row. These gain
    a ``relabelled`` column, which is read as false in all other partitions.
    """
    schema = record(*customer_summary_schema(id_type), relabelled=BOOLEAN)
    table = RevisedTable(register.sparkSession, summary_path, schema)
    table.begin()
    late_names = checkpoint_to_workspace(
        get_late_registered_names(register, changes).toDF("cliente_id", "late_name")
    )

    def read_summary(partitions: set[str] | None = None) -> DataFrame:
        return table.read(partitions).fillna({"relabelled": False})

    is_stale = ~F.col("relabelled") | (F.col("nome") != F.col("late_name"))
    stale_partitions = collect_partition_names(
        read_summary().join(late_names, "cliente_id").filter(is_stale)
    )
    if stale_partitions:
        updates = {
            "nome": F.coalesce("late_name", "nome"),
            "relabelled": F.col("relabelled") | F.col("late_name").isNotNull(),
        }
        table.revise(
            read_summary(stale_partitions)
            .join(late_names, "cliente_id", "left")
            .withColumns(updates)
        )
    return read_summary()


def convert_report_to_parquet(
    spark: SparkSession,
    csv_path: str,
    parquet_path: str,
    schema: StructType,
    names: MetricNames,
) -> None:
    """Copy a CSV report to Parquet with the same partitions; fail if daily control totals differ."""
    require_disjoint_paths(spark, [csv_path], [parquet_path])
    source = read_published(spark, csv_path, schema, "csv")
    publish(source, parquet_path)
    target = read_published(spark, parquet_path, schema)
    control_totals = compute_daily_control_totals(
        source, names
    ), compute_daily_control_totals(target, names)
    require_same_rows(*control_totals, "the Parquet copy differs from the CSV report")
