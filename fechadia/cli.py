"""Command-line interface for schedulers: one subcommand per job, with exit status 1 on failure.

Each subcommand is a function in this module. Its parameters after ``spark`` become its options,
and the first line of its docstring becomes its help text.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from fechadia.errors import DataCheckError
from fechadia.functions.figures import CUSTOMER_METRICS, PRODUCT_METRICS
from fechadia.functions.layout import sales_layout
from fechadia.jobs.checks import (
    require_empty,
    require_path_exists,
    require_disjoint_paths,
)
from fechadia.jobs.daily_reports import run_daily_reports, run_validated_reports
from fechadia.jobs.erasure import CustomerStores
from fechadia.jobs.incremental import IncrementalReports
from fechadia.jobs.ledger import SalesLedger
from fechadia.jobs.period_close import PeriodJournal
from fechadia.jobs.quarantine_replay import QuarantinedBalance
from fechadia.jobs.report_upkeep import (
    backfill_customer_summary,
    convert_report_to_parquet,
)
from fechadia.jobs.retention import TieredSales
from fechadia.jobs.stored_register import StoredRegister
from fechadia.operators.reconciliation import diff_reports
from fechadia.plans.catalog import discover_queries
from fechadia.schemas import (
    ADJUSTMENT_SCHEMA,
    RECEIVED_SALE_SCHEMA,
    customer_summary_schema,
    product_balance_schema,
)
from fechadia.session import get_session
from fechadia.sources.lines import read_lines, read_numbered_lines
from fechadia.sources.register_files import read_register_files
from fechadia.sources.sales_files import read_sales_files
from fechadia.storage.datasets import FORMATS, publish, read_published
from fechadia.streaming.ingest import start_file_ingest
from fechadia.streaming.landing import await_all, stream_lines

_REPORT_SPECS = {
    "summary": (customer_summary_schema(), CUSTOMER_METRICS),
    "balance": (product_balance_schema(), PRODUCT_METRICS),
}

_OPTIONS = {
    "register": {"help": "customer CSV: a file, folder or name pattern"},
    "sales": {"help": "positional sales text: a file, folder or name pattern"},
    "summary": {"help": "folder of the customer summary"},
    "balance": {"help": "folder of the product balance"},
    "quarantine": {"help": "folder for the rejected lines"},
    "state": {"help": "folder that remembers the files taken in"},
    "file_format": {"choices": FORMATS},
    "require_unique_ids": {
        "action": "store_true",
        "help": "fail if the register repeats an id",
    },
    "refunds": {"action": "store_true", "help": "accept lines with a negative amount"},
    "first_day": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "last_day": {"type": date.fromisoformat, "help": "YYYY-MM-DD, included"},
    "report": {"choices": list(_REPORT_SPECS)},
    "source": {"help": "folder to read"},
    "out": {"help": "folder to write"},
    "before": {"help": "folder of the earlier edition"},
    "after": {"help": "folder of the later edition"},
    "before_format": {"choices": FORMATS},
    "after_format": {"choices": FORMATS},
    "every": {"help": "keep running and look this often, such as '5 minutes'"},
    "ledger": {"help": "folder of the stored sales"},
    "load": {"type": int, "help": "number of the load; offering it again does nothing"},
    "adjustments": {"help": "corrections and cancellations in Parquet"},
    "journal": {"help": "folder of the journal"},
    "open_month": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD in the first month left open",
    },
    "store": {"help": "folder of the job's stored tables"},
    "first_kept": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD, the first day that stays",
    },
    "name": {"help": "a name that the command 'queries' lists"},
    "data": {"help": "folder of the Parquet tables"},
}


def daily_reports(
    spark: SparkSession,
    register: str,
    sales: str,
    summary: str,
    balance: str,
    file_format: str = "csv",
    require_unique_ids: bool = False,
) -> None:
    """Publish both daily reports from the customer CSV and the fixed-width sales files."""
    run_daily_reports(
        spark, register, sales, summary, balance, file_format, require_unique_ids
    )


def validated_reports(
    spark: SparkSession,
    register: str,
    sales: str,
    summary: str,
    balance: str,
    quarantine: str,
    file_format: str = "parquet",
    refunds: bool = False,
) -> None:
    """Publish both reports from valid records only, and quarantine invalid records."""
    require_disjoint_paths(spark, [register, sales], [summary, balance, quarantine])
    lines = read_numbered_lines(spark, register), read_lines(spark, sales)
    layout = sales_layout(refunds=refunds)
    run_validated_reports(*lines, summary, balance, quarantine, file_format, layout)


def incremental_reports(
    spark: SparkSession,
    register: str,
    sales: str,
    summary: str,
    balance: str,
    state: str,
    refunds: bool = False,
) -> None:
    """Ingest new sales files and refresh the affected report partitions."""
    require_disjoint_paths(spark, [register, sales], [summary, balance, state])
    reports = IncrementalReports(
        spark, state, summary, balance, sales_layout(refunds=refunds)
    )
    load_id = reports.load_files(sales, read_register_files(spark, register))
    print("no new files" if load_id is None else f"published load {load_id}")


def backfill(
    spark: SparkSession,
    register: str,
    sales: str,
    summary: str,
    first_day: date,
    last_day: date,
    file_format: str,
) -> None:
    """Recompute a range of days in the customer summary that daily-reports published."""
    require_disjoint_paths(spark, [register, sales], [summary])
    inputs = read_sales_files(spark, sales), read_register_files(spark, register)
    backfill_customer_summary(*inputs, summary, first_day, last_day, file_format)


def convert_report(spark: SparkSession, report: str, source: str, out: str) -> None:
    """Convert a CSV report to Parquet and verify that the daily metrics match."""
    convert_report_to_parquet(spark, source, out, *_REPORT_SPECS[report])


def compare_reports(
    spark: SparkSession,
    report: str,
    before: str,
    after: str,
    before_format: str = "csv",
    after_format: str = "csv",
) -> None:
    """Fail if two published versions of a report differ in any row."""
    schema, metric_names = _REPORT_SPECS[report]
    before_df = read_published(spark, before, schema, before_format)
    after_df = read_published(spark, after, schema, after_format)
    require_empty(
        diff_reports(before_df, after_df, metric_names), "the editions differ"
    )
    print("the editions are equal")


def ingest(
    spark: SparkSession,
    sales: str,
    out: str,
    quarantine: str,
    every: str | None = None,
    refunds: bool = False,
) -> None:
    """Ingest each new sales line exactly once, as a parsed sale or a quarantined record."""
    require_disjoint_paths(spark, [sales], [out, quarantine])
    layout = sales_layout(refunds=refunds)
    await_all(
        *start_file_ingest(stream_lines(spark, sales), out, quarantine, every, layout)
    )


def ledger_load(spark: SparkSession, ledger: str, source: str, load: int) -> None:
    """Append a batch of parsed sales from Parquet to the sales ledger."""
    sales = read_published(spark, source, RECEIVED_SALE_SCHEMA)
    if not SalesLedger(spark, ledger).append(sales, load):
        print(f"load {load} was added before")


def ledger_adjust(spark: SparkSession, ledger: str, source: str) -> None:
    """Merge corrections and cancellations from Parquet into the sales ledger."""
    require_path_exists(spark, ledger)
    SalesLedger(spark, ledger).merge_adjustments(
        read_published(spark, source, ADJUSTMENT_SCHEMA)
    )


def ledger_compact(spark: SparkSession, ledger: str) -> None:
    """Compact small files in the sales ledger's date partitions."""
    require_path_exists(spark, ledger)
    SalesLedger(spark, ledger).compact()


def close_periods(
    spark: SparkSession, source: str, adjustments: str, journal: str, open_month: date
) -> None:
    """Close open arrival months using parsed sales and their adjustments."""
    require_disjoint_paths(spark, [source, adjustments], [journal])
    sales = read_published(spark, source, RECEIVED_SALE_SCHEMA)
    adjustments_df = read_published(spark, adjustments, ADJUSTMENT_SCHEMA)
    closed_months = PeriodJournal(spark, journal).close(
        sales, adjustments_df, open_month
    )
    print(
        f"closed {', '.join(f'{month:%Y-%m}' for month in closed_months) or 'nothing'}"
    )


def erase_customers(spark: SparkSession, store: str) -> None:
    """Erase deleted customers from the stored sales, summary, register and change log."""
    require_path_exists(spark, f"{store}/changes")
    print(f"erased {CustomerStores(spark, store).erase_deleted()} customers")


def replay_quarantine(spark: SparkSession, store: str) -> None:
    """Replay parseable quarantined lines into the product balance in the same store."""
    require_path_exists(spark, f"{store}/quarantine")
    QuarantinedBalance(spark, store).replay()


def expire_sales(spark: SparkSession, store: str, first_kept: date) -> None:
    """Expire old sales partitions and archive them as monthly aggregates."""
    require_path_exists(spark, f"{store}/store")
    print(f"expired {len(TieredSales(spark, store).expire(first_kept))} days")


def register_compact(spark: SparkSession, store: str) -> None:
    """Drop superseded customer states from a stored register."""
    require_path_exists(spark, store)
    StoredRegister(spark, store).compact()


def query(
    spark: SparkSession,
    name: str,
    data: str,
    out: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a predefined query and write the result to a directory, or show its first rows."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    if out is None:
        queries[name](spark, data).show()
    else:
        require_disjoint_paths(spark, [data], [out])
        publish(queries[name](spark, data), out, file_format, folder_column=None)


_COMMANDS = (
    daily_reports,
    validated_reports,
    incremental_reports,
    backfill,
    convert_report,
    compare_reports,
    ingest,
    ledger_load,
    ledger_adjust,
    ledger_compact,
    close_periods,
    erase_customers,
    replay_quarantine,
    expire_sales,
    register_compact,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command given in ``argv`` and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    if "command" not in options:
        for name, query_func in sorted(discover_queries().items()):
            print(f"{name}: {_get_docstring_summary(query_func)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fechadia").setLevel(logging.INFO)
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    try:
        command(get_session(f"fechadia {command.__name__}", spark_conf), **options)
    except (DataCheckError, ValueError, PySparkException, Py4JJavaError) as exc:
        print(f"fechadia: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fechadia", description="Daily sales reporting on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in _COMMANDS:
        help_text = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            kwargs = {"required": True} if required else {"default": parameter.default}
            flag = f"--{_to_kebab_case(parameter.name)}"
            subparser.add_argument(flag, **kwargs, **_OPTIONS[parameter.name])
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            metavar="KEY=VALUE",
            help="a Spark setting; may be repeated",
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
