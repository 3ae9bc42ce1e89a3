"""Daily job that publishes the customer summary and product balance, partitioned by sale date."""

import logging
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.errors import RunStopped
from fechadia.functions.layout import SALES_LAYOUT, FixedWidthLayout
from fechadia.jobs.checks import require_empty, require_disjoint_paths
from fechadia.operators.quality import find_duplicate_register_ids
from fechadia.operators.reconciliation import reconcile_reports
from fechadia.operators.summaries import (
    build_daily_reports,
    build_customer_summary,
    build_product_balance,
)
from fechadia.sources.register_files import read_register_files, validate_register
from fechadia.sources.sales_files import (
    parse_valid_sales,
    read_sales_files,
    get_rejected_lines,
)
from fechadia.storage.datasets import publish
from fechadia.storage.filesystem import Location

log = logging.getLogger(__name__)


def run_daily_reports(
    spark: SparkSession,
    register_path: str,
    sales_path: str,
    summary_path: str,
    balance_path: str,
    file_format: str = "csv",
    require_unique_ids: bool = False,
) -> None:
    """Rebuild and overwrite both reports from the customer CSV and the fixed-width sales files.

    Unparseable fields become null. A duplicate register id duplicates that customer's sales in the
    summary; set ``require_unique_ids`` to fail the run instead. That failure and missing inputs
    are detected before any output is modified.
    """
    require_disjoint_paths(
        spark, [register_path, sales_path], [summary_path, balance_path]
    )
    register = read_register_files(spark, register_path)
    sales = read_sales_files(spark, sales_path)
    if require_unique_ids:
        require_empty(
            find_duplicate_register_ids(register), "the register repeats customer ids"
        )
    summary, balance = build_daily_reports(sales, register)
    publish(summary, summary_path, file_format)
    publish(balance, balance_path, file_format)


def run_customer_summary(
    spark: SparkSession,
    register_path: str,
    sales_path: str,
    summary_path: str,
    file_format: str = "parquet",
) -> None:
    """Publish only the customer summary from the customer CSV and the fixed-width sales files."""
    require_disjoint_paths(spark, [register_path, sales_path], [summary_path])
    register = read_register_files(spark, register_path)
    sales = read_sales_files(spark, sales_path)
    publish(build_customer_summary(sales, register), summary_path, file_format)


def run_product_balance(
    spark: SparkSession,
    sales_path: str,
    balance_path: str,
    file_format: str = "parquet",
) -> None:
    """Publish only the product balance from the fixed-width sales files."""
    require_disjoint_paths(spark, [sales_path], [balance_path])
    publish(
        build_product_balance(read_sales_files(spark, sales_path)),
        balance_path,
        file_format,
    )


def run_validated_reports(
    register_lines: DataFrame,
    sales_lines: DataFrame,
    summary_path: str,
    balance_path: str,
    quarantine_path: str,
    file_format: str = "parquet",
    layout: FixedWidthLayout = SALES_LAYOUT,
) -> None:
    """Publish both reports from valid records; write nothing unless they reconcile for every day.

    ``register_lines`` must include ``linha_id``, which selects the last line for each customer id.
    Rejected lines and their reasons go to ``vendas`` and ``clientes`` under ``quarantine_path``.
    """
    require_disjoint_paths(
        sales_lines.sparkSession, [], [summary_path, balance_path, quarantine_path]
    )
    register, rejected_customers = validate_register(register_lines)
    summary, balance = build_daily_reports(
        parse_valid_sales(sales_lines, layout=layout), register
    )
    reconciliation = reconcile_reports(summary, balance)
    require_empty(reconciliation.filter(~F.col("balanced")), "the reports differ")
    publish(get_rejected_lines(sales_lines, layout), f"{quarantine_path}/vendas")
    publish(rejected_customers, f"{quarantine_path}/clientes")
    publish(summary, summary_path, file_format)
    publish(balance, balance_path, file_format)


def run_restartable_reports(
    sales: DataFrame,
    register: DataFrame,
    summary_path: str,
    balance_path: str,
    run_id: str,
    should_stop: Callable[[], bool] = lambda: False,
) -> None:
    """Publish both reports from parsed sales as Parquet; rerun with the same ``run_id`` to resume.

    ``run_id`` identifies an input snapshot, such as the business date, so new data needs a new id.
    For graceful shutdown, ``should_stop`` is called before each report is written, and
    ``RunStopped`` is raised if it returns true.
    """
    require_disjoint_paths(sales.sparkSession, [], [summary_path, balance_path])
    reports = {
        summary_path: build_customer_summary(sales, register),
        balance_path: build_product_balance(sales),
    }
    for path, report in reports.items():
        if is_published_by(sales.sparkSession, path, run_id):
            log.info("run %s has already published %s", run_id, path)
            continue
        if should_stop():
            raise RunStopped(f"run {run_id} stopped before publishing {path}")
        publish(report, path)
        _run_marker(sales.sparkSession, path, run_id).touch()


def is_published_by(spark: SparkSession, path: str, run_id: str) -> bool:
    """Return whether the report at ``path`` was fully published by run ``run_id``."""
    return _run_marker(spark, path, run_id).exists()


def _run_marker(spark: SparkSession, path: str, run_id: str) -> Location:
    """Return the location of the run's completion marker.

    The marker is stored in the report directory, so overwriting the report also removes it.
    """
    return Location(spark, f"{path}/_RUN_{quote(run_id, safe='')}")
