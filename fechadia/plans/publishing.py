"""Report publishing and maintenance: overwrites, backfills and format conversion."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.functions.dates import received_before
from fechadia.functions.figures import CUSTOMER_METRICS, PRODUCT_METRICS
from fechadia.jobs import report_tables, report_upkeep
from fechadia.operators.reconciliation import reconcile_reports, diff_reports
from fechadia.operators.summaries import (
    aggregate_balance_by_product,
    build_customer_summary,
    compute_customer_totals,
    build_product_balance,
)
from fechadia.plans.common_sql import (
    LATEST_CHANGES_SQL,
    MONTH_SQL,
    balance_sql,
    metrics_sql,
    money_sql,
    summary_sql,
)
from fechadia.schemas import customer_summary_schema, product_balance_schema
from fechadia.sources.tables import read_table
from fechadia.storage.datasets import (
    OverwriteMode,
    get_day_partitions,
    publish,
    read_published,
)
from fechadia.storage.workspace import new_workspace_path, materialize_as_parquet

_MID_YEAR = date(2023, 7, 1)


def partition_overwrite_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the balance, then overwrite all partitions using the distinct 2023 sales rows."""
    sales = read_table(spark, data_dir, "vendas")
    output_path = new_workspace_path(spark, "balance")
    sales_2023 = sales.filter(
        F.col("data_venda").between(date(2023, 1, 1), date(2023, 12, 31))
    )
    publish(build_product_balance(sales), output_path, "csv")
    publish(
        build_product_balance(sales_2023.distinct()),
        output_path,
        "csv",
        replace=OverwriteMode.EVERYTHING,
    )
    return read_published(spark, output_path, product_balance_schema(), "csv")


PARTITION_OVERWRITE_STATIC_SQL = f"""
SELECT * FROM {balance_sql("(SELECT DISTINCT * FROM vendas WHERE year(data_venda) = 2023)")}
"""


def partition_overwrite_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the balance, then overwrite November and null-date partitions from distinct rows."""
    sales = read_table(spark, data_dir, "vendas")
    output_path = new_workspace_path(spark, "balance")
    sale_date = F.col("data_venda")
    batch = sales.filter(
        sale_date.isNull() | sale_date.between(date(2023, 11, 1), date(2023, 11, 30))
    )
    publish(build_product_balance(sales), output_path)
    publish(
        build_product_balance(batch.distinct()),
        output_path,
        replace=OverwriteMode.WRITTEN_FOLDERS,
    )
    return read_published(spark, output_path, product_balance_schema())


PARTITION_OVERWRITE_DYNAMIC_SQL = f"""
WITH marked AS (SELECT *, coalesce({MONTH_SQL} = '2023-11-01', true) AS rewritten FROM vendas),
kept AS (SELECT DISTINCT * FROM marked WHERE rewritten UNION ALL FROM marked WHERE NOT rewritten)
SELECT * FROM {balance_sql("kept")}
"""


def partition_pruned_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the balance, then aggregate Black Friday week by reading only its partitions."""
    output_path = new_workspace_path(spark, "balance")
    publish(build_product_balance(read_table(spark, data_dir, "vendas")), output_path)
    partitions = get_day_partitions(date(2023, 11, 20), date(2023, 11, 26))
    return aggregate_balance_by_product(
        read_published(spark, output_path, product_balance_schema(), folders=partitions)
    )


PARTITION_PRUNED_READ_SQL = f"""
SELECT produto_id, count(DISTINCT data_venda) AS sale_days, {money_sql("sum(valor)")} AS total,
       count(venda_id) AS quantidade
FROM vendas WHERE data_venda BETWEEN '2023-11-20' AND '2023-11-26' GROUP BY 1
"""


def customer_totals_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all-time customer totals as unpartitioned CSV, since they have no daily grain."""
    totals = compute_customer_totals(read_table(spark, data_dir, "vendas"))
    output_path = new_workspace_path(spark, "totals")
    publish(totals, output_path, "csv")
    return read_published(spark, output_path, totals.schema, "csv")


CUSTOMER_TOTALS_UNPARTITIONED_SQL = f"""
SELECT cliente_id, {metrics_sql()}, min(data_venda) AS first_sale, max(data_venda) AS last_sale
FROM vendas GROUP BY 1
"""


def customer_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary as of mid-year, then backfill June and July from all sales."""
    sales = read_table(spark, data_dir, "vendas")
    register = read_table(spark, data_dir, "clientes")
    output_path = new_workspace_path(spark, "summary")
    publish(
        build_customer_summary(sales.filter(received_before(_MID_YEAR)), register),
        output_path,
    )
    first_day = date(2023, 6, 1)
    last_day = date(2023, 7, 31)
    report_upkeep.backfill_customer_summary(
        sales, register, output_path, first_day, last_day
    )
    return read_published(spark, output_path, customer_summary_schema())


CUSTOMER_SUMMARY_BACKFILL_SQL = f"""
WITH shown AS (
    FROM vendas WHERE recebido_em < '2023-07-01' OR data_venda BETWEEN '2023-06-01' AND '2023-07-31'
)
SELECT * FROM {summary_sql("shown")}
"""


def customer_summary_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary, then fill in the names of customers found only in the change log."""
    register = read_table(spark, data_dir, "clientes")
    output_path = new_workspace_path(spark, "summary")
    publish(
        build_customer_summary(read_table(spark, data_dir, "vendas"), register),
        output_path,
    )
    changes = read_table(spark, data_dir, "clientes_alteracoes")
    return report_upkeep.relabel_customer_summary(output_path, register, changes)


CUSTOMER_SUMMARY_RELABEL_SQL = f"""
WITH late AS (
    SELECT cliente_id, nome FROM {LATEST_CHANGES_SQL} ANTI JOIN clientes USING (cliente_id)
    WHERE operacao <> 'D'
)
SELECT s.* REPLACE (coalesce(late.nome, s.nome) AS nome), late.nome IS NOT NULL AS relabelled
FROM {summary_sql()} s LEFT JOIN late ON s.cliente_id = late.cliente_id
"""


def report_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary as CSV, convert those files to Parquet and return the Parquet rows."""
    sales = read_table(spark, data_dir, "vendas")
    register = read_table(spark, data_dir, "clientes")
    output_path = new_workspace_path(spark, "summary")
    schema = customer_summary_schema()
    publish(build_customer_summary(sales, register), f"{output_path}/csv", "csv")
    report_upkeep.convert_report_to_parquet(
        spark, f"{output_path}/csv", f"{output_path}/parquet", schema, CUSTOMER_METRICS
    )
    return read_published(spark, f"{output_path}/parquet", schema)


REPORT_CSV_TO_PARQUET_SQL = f"SELECT * FROM {summary_sql()}"


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports, read them back, and reconcile daily revenue and sale counts."""
    sales = read_table(spark, data_dir, "vendas")
    register = read_table(spark, data_dir, "clientes")
    output_path = new_workspace_path(spark, "reports")
    publish(build_customer_summary(sales, register), f"{output_path}/summary")
    publish(build_product_balance(sales), f"{output_path}/balance")
    return reconcile_reports(
        read_published(spark, f"{output_path}/summary", customer_summary_schema()),
        read_published(spark, f"{output_path}/balance", product_balance_schema()),
    )


REPORT_RECONCILIATION_SQL = f"""
WITH customers AS (
    SELECT data_venda, {money_sql("coalesce(sum(valor), 0)")} AS total, count(venda_id) AS sales
    FROM vendas LEFT JOIN clientes USING (cliente_id) GROUP BY 1
), products AS (
    SELECT data_venda, {money_sql("coalesce(sum(valor), 0)")} AS total, count(venda_id) AS sales
    FROM vendas GROUP BY 1
)
SELECT c.data_venda, c.total AS customer_total, p.total AS product_total,
       c.sales AS customer_count, p.sales AS product_count,
       {money_sql("c.total - p.total")} AS difference,
       c.total = p.total AND c.sales = p.sales AS balanced
FROM customers c JOIN products p ON c.data_venda IS NOT DISTINCT FROM p.data_venda
"""


def report_table_monthly_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a balance table through November, add the other partitions, and query it by month."""
    sales = read_table(spark, data_dir, "vendas")
    output_path = new_workspace_path(spark, "balance")
    table_name = f"balanco_produtos_{uuid.uuid4().hex}"
    sale_date = F.col("data_venda")
    december_start = date(2023, 12, 1)
    publish(
        build_product_balance(sales.filter(sale_date < december_start)), output_path
    )
    report_tables.create_report_table(
        spark, table_name, output_path, product_balance_schema()
    )
    try:
        remaining_balance = build_product_balance(
            sales.filter(sale_date.isNull() | (sale_date >= december_start))
        )
        publish(remaining_balance, output_path, replace=OverwriteMode.WRITTEN_FOLDERS)
        report_tables.refresh_report_partitions(spark, table_name)
        return materialize_as_parquet(
            report_tables.monthly_balance(spark, table_name), "monthly-balance"
        )
    finally:
        report_tables.drop_report_table(spark, table_name)


REPORT_TABLE_MONTHLY_SQL_SQL = f"""
SELECT produto_id, {MONTH_SQL} AS month_start, {money_sql("sum(total_vendas_produto)")} AS total,
       sum(quantidade_vendas_produto)::BIGINT AS quantidade, count(data_venda) AS sale_days,
       first(data_venda ORDER BY total_vendas_produto DESC, data_venda)
           FILTER (total_vendas_produto IS NOT NULL) AS best_day
FROM {balance_sql()} GROUP BY 1, 2
"""


def report_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the mid-year snapshot of the published balance against the final version."""
    sales = read_table(spark, data_dir, "vendas")
    output_path = new_workspace_path(spark, "balance-editions")
    schema = product_balance_schema()
    publish(
        build_product_balance(sales.filter(received_before(_MID_YEAR))),
        f"{output_path}/mid-year",
        "csv",
    )
    publish(build_product_balance(sales), f"{output_path}/final")
    return diff_reports(
        read_published(spark, f"{output_path}/mid-year", schema, "csv"),
        read_published(spark, f"{output_path}/final", schema),
        PRODUCT_METRICS,
    )


_BOTH_EDITIONS_SQL = ", ".join(
    f"b.{metric} AS {metric}_before, a.{metric} AS {metric}_after"
    for metric in PRODUCT_METRICS
)

REPORT_EDITION_DIFF_SQL = f"""
SELECT a.produto_id, a.data_venda,
       if(b.quantidade_vendas_produto IS NULL, 'added', 'changed') AS change, {_BOTH_EDITIONS_SQL}
FROM {balance_sql()} a
LEFT JOIN {balance_sql("(FROM vendas WHERE recebido_em < '2023-07-01')")} b
       ON a.produto_id IS NOT DISTINCT FROM b.produto_id
      AND a.data_venda IS NOT DISTINCT FROM b.data_venda
WHERE a IS DISTINCT FROM b
"""
