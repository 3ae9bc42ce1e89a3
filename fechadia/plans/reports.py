"""The daily reports, and the jobs that build and publish them."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.errors import RunStopped
from fechadia.functions.dates import received_before
from fechadia.functions.figures import CUSTOMER_METRICS, PRODUCT_METRICS
from fechadia.jobs import daily_reports
from fechadia.jobs.incremental import LOADED_SUMMARY, IncrementalReports
from fechadia.operators import summaries
from fechadia.operators.reconciliation import compute_daily_control_totals
from fechadia.operators.skew import lookup_join
from fechadia.plans.common_sql import (
    PARSED_LINES_SQL,
    REGISTER_RECORDS_SQL,
    UNIDENTIFIED_SQL,
    VALID_LINES_SQL,
    balance_sql,
    metrics_sql,
    money_sql,
    summary_sql,
)
from fechadia.schemas import (
    INT,
    SALE_SCHEMA,
    customer_summary_schema,
    product_balance_schema,
)
from fechadia.sources.register_files import parse_register
from fechadia.sources.replay import replay_as_files
from fechadia.sources.sales_files import parse_sales
from fechadia.sources.tables import read_table
from fechadia.storage.datasets import publish, read_if_published, read_published
from fechadia.storage.workspace import checkpoint_to_workspace, new_workspace_path

# Dataset names of the two published reports.
SUMMARY = "resumo_clientes"
BALANCE = "balanco_produtos"


def sales_enrich_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with customer names, keeping unmatched sales with a placeholder name."""
    sales = read_table(spark, data_dir, "vendas").select(SALE_SCHEMA.names)
    return summaries.attach_names(sales, read_table(spark, data_dir, "clientes"))


SALES_ENRICH_NAMES_SQL = f"""
SELECT s.* EXCLUDE (recebido_em), coalesce(r.nome, {UNIDENTIFIED_SQL}) AS nome
FROM vendas s LEFT JOIN clientes r ON s.cliente_id = r.cliente_id
"""


def customer_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer name, sales total, count and average ticket per customer and day."""
    sales = read_table(spark, data_dir, "vendas")
    return summaries.build_customer_summary(
        sales, read_table(spark, data_dir, "clientes")
    )


CUSTOMER_DAY_SUMMARY_SQL = f"SELECT * FROM {summary_sql()}"


def product_day_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales total, count and average ticket per product and day."""
    return summaries.build_product_balance(read_table(spark, data_dir, "vendas"))


PRODUCT_DAY_BALANCE_SQL = f"SELECT * FROM {balance_sql()}"


def daily_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the source files and read back both CSV reports."""
    register_path = replay_as_files(read_table(spark, data_dir, "clientes_csv"))
    sales_path = replay_as_files(read_table(spark, data_dir, "vendas_txt"))
    out_dir = new_workspace_path(spark, "reports")
    daily_reports.run_daily_reports(
        spark, register_path, sales_path, f"{out_dir}/{SUMMARY}", f"{out_dir}/{BALANCE}"
    )
    return _union_reports(spark, out_dir, "csv")


def _union_reports(spark: SparkSession, out_dir: str, file_format: str) -> DataFrame:
    """Read both published reports and union them under common column names."""
    common_cols = ("total", "quantidade", "ticket_medio")
    summary, balance = (
        read_published(spark, f"{out_dir}/{report}", schema, file_format)
        .withColumnsRenamed(dict(zip(metric_cols, common_cols)))
        .withColumn("report", F.lit(report))
        for report, schema, metric_cols in (
            (SUMMARY, customer_summary_schema(INT), CUSTOMER_METRICS),
            (BALANCE, product_balance_schema(INT), PRODUCT_METRICS),
        )
    )
    combined_df = summary.unionByName(balance, allowMissingColumns=True)
    return combined_df.select(
        "report", "cliente_id", "nome", "produto_id", "data_venda", *common_cols
    )


def _union_reports_sql(sales: str, register: str) -> str:
    return f"""
    SELECT '{SUMMARY}' AS report, cliente_id, nome, NULL AS produto_id, data_venda,
           total_vendas AS total, quantidade_vendas AS quantidade, ticket_medio
    FROM {summary_sql(sales, register)}
    UNION ALL
    SELECT '{BALANCE}', NULL, NULL, * FROM {balance_sql(sales)}
    """


DAILY_REPORTS_JOB_SQL = _union_reports_sql(PARSED_LINES_SQL, REGISTER_RECORDS_SQL)


def customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer summary of the source files as Parquet and read it back."""
    register_path = replay_as_files(read_table(spark, data_dir, "clientes_csv"))
    sales_path = replay_as_files(read_table(spark, data_dir, "vendas_txt"))
    out_dir = new_workspace_path(spark, SUMMARY)
    daily_reports.run_customer_summary(spark, register_path, sales_path, out_dir)
    return read_published(spark, out_dir, customer_summary_schema(INT))


CUSTOMER_SUMMARY_JOB_SQL = (
    f"SELECT * FROM {summary_sql(PARSED_LINES_SQL, REGISTER_RECORDS_SQL)}"
)


def product_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product balance of the source files as Parquet and read it back."""
    sales_path = replay_as_files(read_table(spark, data_dir, "vendas_txt"))
    out_dir = new_workspace_path(spark, BALANCE)
    daily_reports.run_product_balance(spark, sales_path, out_dir)
    return read_published(spark, out_dir, product_balance_schema(INT))


PRODUCT_BALANCE_JOB_SQL = f"SELECT * FROM {balance_sql(PARSED_LINES_SQL)}"


def daily_reports_validated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, quarantining invalid records, and read back both reports."""
    out_dir = new_workspace_path(spark, "validated-reports")
    daily_reports.run_validated_reports(
        read_table(spark, data_dir, "clientes_csv"),
        read_table(spark, data_dir, "vendas_txt"),
        f"{out_dir}/{SUMMARY}",
        f"{out_dir}/{BALANCE}",
        f"{out_dir}/quarantine",
    )
    return _union_reports(spark, out_dir, "parquet")


DAILY_REPORTS_VALIDATED_JOB_SQL = _union_reports_sql(
    VALID_LINES_SQL,
    f"""(FROM {REGISTER_RECORDS_SQL} WHERE field_count = 3
         QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY linha_id DESC) = 1)""",
)


def daily_reports_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the mid-year reports with a run that stops after the first report and restarts.

    Returns the control totals per report and day, computed from the published files.
    """
    sales = read_table(spark, data_dir, "vendas")
    register = read_table(spark, data_dir, "clientes")
    out_dir = new_workspace_path(spark, "restarted-reports")
    paths = summary_path, balance_path = f"{out_dir}/{SUMMARY}", f"{out_dir}/{BALANCE}"
    run_reports = daily_reports.run_restartable_reports

    def is_summary_published() -> bool:
        return daily_reports.is_published_by(spark, summary_path, "year-end")

    run_reports(
        sales.filter(received_before(date(2023, 7, 1))), register, *paths, "mid-year"
    )
    with suppress(RunStopped):
        run_reports(
            sales, register, *paths, "year-end", should_stop=is_summary_published
        )
    run_reports(sales, register, *paths, "year-end")

    summary = read_published(spark, summary_path, customer_summary_schema())
    balance = read_published(spark, balance_path, product_balance_schema())
    summary_totals = compute_daily_control_totals(summary, CUSTOMER_METRICS).withColumn(
        "report", F.lit(SUMMARY)
    )
    balance_totals = compute_daily_control_totals(balance, PRODUCT_METRICS).withColumn(
        "report", F.lit(BALANCE)
    )
    control_totals = summary_totals.union(balance_totals)
    return control_totals.select(
        "report", "data_venda", "report_rows", "total", "quantidade"
    )


DAILY_REPORTS_RESTART_SQL = f"""
SELECT report, data_venda, count(*) AS report_rows, {money_sql("sum(total)")} AS total,
       sum(quantidade)::BIGINT AS quantidade
FROM ({_union_reports_sql("vendas", "clientes")}) GROUP BY ALL
"""


def daily_reports_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load files received before December, then all files; return the summary."""
    lines = read_table(spark, data_dir, "vendas_txt")
    register = parse_register(read_table(spark, data_dir, "clientes_csv"))
    initial_lines = lines.filter(received_before(date(2023, 12, 1)))
    initial_files = checkpoint_to_workspace(initial_lines.select("arquivo").distinct())
    out_dir = new_workspace_path(spark, "incremental-reports")
    reports = IncrementalReports(
        spark, f"{out_dir}/state", f"{out_dir}/{SUMMARY}", f"{out_dir}/{BALANCE}"
    )
    reports.load_lines(
        lookup_join(lines, initial_files, "arquivo", "semi"), register, load=1
    )
    reports.load_lines(lines, register, load=2)
    return read_if_published(spark, reports.summary_path, LOADED_SUMMARY)


DAILY_REPORTS_INCREMENTAL_SQL = f"""
WITH loads AS (
    SELECT arquivo, if(min(recebido_em) < '2023-12-01', 1, 2) AS load_no FROM vendas_txt GROUP BY 1
), days AS (
    SELECT data_venda, max(load_no) AS last_load
    FROM {VALID_LINES_SQL} JOIN loads USING (arquivo) GROUP BY 1
)
SELECT * FROM {summary_sql(VALID_LINES_SQL, REGISTER_RECORDS_SQL)} JOIN days USING (data_venda)
"""


def consolidated_product_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a single daily product balance across both channels and read it back."""
    file_sales = parse_sales(read_table(spark, data_dir, "vendas_txt"))
    balance = summaries.consolidated_balance(
        file_sales, read_table(spark, data_dir, "vendas")
    )
    out_dir = new_workspace_path(spark, "consolidated-balance")
    publish(balance, out_dir)
    return read_published(spark, out_dir, balance.schema)


CONSOLIDATED_PRODUCT_BALANCE_SQL = f"""
SELECT produto_id, data_venda, {metrics_sql("_produto")},
       {money_sql("coalesce(sum(valor) FILTER (channel = 'file'), 0)")} AS file_total,
       {money_sql("coalesce(sum(valor) FILTER (channel = 'typed'), 0)")} AS typed_total
FROM (SELECT 'typed' AS channel, venda_id, produto_id, valor, data_venda FROM vendas
      UNION ALL SELECT 'file', venda_id, produto_id, valor, data_venda FROM {PARSED_LINES_SQL})
GROUP BY 1, 2
"""
