"""Streaming jobs that run until all rows of the input tables are processed."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.functions.money import sales_total
from fechadia.jobs.running_reports import open_balance, open_summary
from fechadia.jobs.stored_register import StoredRegister
from fechadia.plans.common_sql import (
    LATEST_CHANGES_SQL,
    PARSED_LINES_SQL,
    balance_sql,
    money_sql,
    summary_sql,
)
from fechadia.schemas import FILE_SALE_SCHEMA, INT, STRING, record
from fechadia.sources.replay import replay_as_files
from fechadia.sources.sales_files import parse_sales
from fechadia.sources.tables import read_table
from fechadia.storage.datasets import read_if_published
from fechadia.storage.workspace import new_workspace_path
from fechadia.streaming import (
    adjustment_match,
    day_close,
    ingest,
    reports,
    spend_alerts,
)
from fechadia.streaming.landing import await_all, stream_lines, stream_table


def stream_sales_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales files as they land; return line counts and totals per outcome and sale date."""
    lines = stream_lines(
        spark, replay_as_files(read_table(spark, data_dir, "vendas_txt"))
    )
    out_dir = new_workspace_path(spark, "ingest")
    await_all(
        *ingest.start_file_ingest(lines, f"{out_dir}/sales", f"{out_dir}/quarantine")
    )

    accepted = read_if_published(spark, f"{out_dir}/sales", FILE_SALE_SCHEMA)
    rejected = read_if_published(spark, f"{out_dir}/quarantine", record(reason=STRING))
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy(F.coalesce("reason", F.lit("accepted")).alias("outcome"), "data_venda")
        .agg(F.count("*").alias("line_count"), sales_total().alias("total"))
    )


STREAM_SALES_FILE_INGEST_SQL = f"""
SELECT coalesce(reason, 'accepted') AS outcome, if(reason IS NULL, data_venda, NULL) AS data_venda,
       count(*) AS line_count, {money_sql("sum(valor) FILTER (reason IS NULL)")} AS total
FROM {PARSED_LINES_SQL} GROUP BY 1, 2
"""


def stream_product_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the product balance from a stream of fixed-width lines and return it."""
    lines = stream_table(spark, data_dir, "vendas_txt")
    out_dir = new_workspace_path(spark, "balance")
    await_all(reports.start_product_balance(parse_sales(lines), out_dir))
    return open_balance(spark, out_dir, INT).read().drop("last_load")


STREAM_PRODUCT_BALANCE_SQL = f"SELECT * FROM {balance_sql(PARSED_LINES_SQL)}"


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the customer summary from a sales stream and a static register, and return it."""
    register = read_table(spark, data_dir, "clientes")
    out_dir = new_workspace_path(spark, "summary")
    sales = stream_table(spark, data_dir, "vendas")
    await_all(reports.start_customer_summary(sales, register, out_dir))
    return open_summary(spark, out_dir).read().drop("last_load")


STREAM_CUSTOMER_SUMMARY_SQL = f"SELECT * FROM {summary_sql()}"


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream, however late the duplicates arrive, and return the result."""
    sales = stream_table(spark, data_dir, "vendas")
    out_dir = new_workspace_path(spark, "passed-sales")
    await_all(ingest.start_sales_dedup(sales, out_dir))
    return ingest.read_deduplicated_sales(spark, out_dir)


STREAM_SALES_DEDUP_SQL = """
SELECT DISTINCT * EXCLUDE (recebido_em) FROM vendas WHERE venda_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (recebido_em) FROM vendas WHERE venda_id IS NULL
"""


def stream_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an out-of-order change stream and return each changed customer's current state."""
    out_dir = new_workspace_path(spark, "register")
    changes = stream_table(spark, data_dir, "clientes_alteracoes")
    await_all(reports.start_register_upsert(changes, out_dir))
    return StoredRegister(spark, out_dir).states()


STREAM_REGISTER_UPSERT_SQL = f"""
SELECT cliente_id, if(operacao = 'D', NULL, nome) AS nome,
       if(operacao = 'D', NULL, data_nascimento) AS data_nascimento,
       operacao = 'D' AS deleted, alteracao_id, alterado_em
FROM {LATEST_CHANGES_SQL}
"""


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each sale date after a two-day grace period; return its on-time and late metrics."""
    sales = stream_table(spark, data_dir, "vendas")
    out_dir = new_workspace_path(spark, "day-close")
    paths = f"{out_dir}/closed", f"{out_dir}/late"
    await_all(*day_close.start_day_close(sales, *paths, grace_days=2))
    return day_close.read_day_close(spark, *paths)


STREAM_DAY_CLOSE_SQL = f"""
SELECT data_venda, count(*) FILTER (on_time) AS closed_rows,
       {money_sql("coalesce(sum(valor) FILTER (on_time), 0)")} AS closed_total,
       count(*) FILTER (NOT on_time) AS late_rows,
       {money_sql("coalesce(sum(valor) FILTER (NOT on_time), 0)")} AS late_total
FROM (SELECT *, coalesce(recebido_em < data_venda + INTERVAL 3 DAY, false) AS on_time FROM vendas)
GROUP BY 1
"""


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each customer and day whose running spend reaches 2,000.00."""
    sales = stream_table(spark, data_dir, "vendas")
    out_dir = new_workspace_path(spark, "spend-alerts")
    await_all(spend_alerts.start_spend_alerts(sales, out_dir, limit=Decimal("2000.00")))
    return spend_alerts.read_spend_alerts(spark, out_dir)


STREAM_SPEND_ALERTS_SQL = f"""
WITH running AS (
    SELECT cliente_id, data_venda, recebido_em, sum(valor) OVER w AS spent, count(*) OVER w AS seen
    FROM vendas WHERE cliente_id IS NOT NULL AND data_venda IS NOT NULL AND valor > 0
    WINDOW w AS (PARTITION BY cliente_id, data_venda ORDER BY recebido_em)
)
SELECT cliente_id, data_venda, min(recebido_em) AS reached_at,
       {money_sql("min(spent)")} AS total_then, min(seen) AS rows_then
FROM running WHERE spent >= 2000 GROUP BY 1, 2
"""


def stream_adjustment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each streamed adjustment to its sale's rows received within a week of it."""
    adjustments = stream_table(spark, data_dir, "vendas_ajustes")
    sales = stream_table(spark, data_dir, "vendas")
    out_dir = new_workspace_path(spark, "adjustment-matches")
    await_all(
        adjustment_match.start_adjustment_match(
            adjustments, sales, out_dir, timedelta(weeks=1)
        )
    )
    return adjustment_match.read_adjustment_matches(spark, out_dir)


STREAM_ADJUSTMENT_MATCH_SQL = """
SELECT a.ajuste_id, a.venda_id, a.operacao, a.valor AS new_valor, s.valor AS sale_valor,
       s.recebido_em AS sale_received
FROM (SELECT DISTINCT * FROM vendas_ajustes) a
LEFT JOIN vendas s ON s.venda_id = a.venda_id
 AND s.recebido_em BETWEEN a.recebido_em - INTERVAL 168 HOUR AND a.recebido_em + INTERVAL 168 HOUR
"""
