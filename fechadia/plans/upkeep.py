"""Maintenance jobs: period close, erasure, quarantine replay, star schema loads and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fechadia.functions.dates import arrival_period_filters
from fechadia.jobs.erasure import CustomerStores
from fechadia.jobs.period_close import PeriodJournal
from fechadia.jobs.quarantine_replay import QuarantinedBalance
from fechadia.jobs.retention import TieredSales
from fechadia.jobs.star_schema import SalesWarehouse
from fechadia.plans.common_sql import (
    LATEST_CHANGES_SQL,
    MONTH_SQL,
    PARSED_LINES_SQL,
    REGISTER_RECORDS_SQL,
    UNIDENTIFIED_SQL,
    VALID_LINES_SQL,
    metrics_sql,
    money_sql,
    summary_sql,
)
from fechadia.sources.register_files import parse_register
from fechadia.sources.sales_files import parse_valid_sales
from fechadia.sources.tables import read_table
from fechadia.storage.workspace import new_workspace_path

_MID_YEAR = date(2023, 7, 1)


def period_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the months through June, then the remaining months, and return the full journal."""
    source_dfs = read_table(spark, data_dir, "vendas"), read_table(
        spark, data_dir, "vendas_ajustes"
    )
    journal = PeriodJournal(spark, new_workspace_path(spark, "journal"))
    journal.close(*source_dfs, before=_MID_YEAR)
    journal.close(*source_dfs)
    return journal.read()


PERIOD_CLOSE_JOB_SQL = f"""
WITH periods AS (
    SELECT DISTINCT date_trunc('month', recebido_em)::DATE AS period_start
    FROM (SELECT recebido_em FROM vendas UNION SELECT recebido_em FROM vendas_ajustes)
), sales AS (
    FROM periods JOIN vendas ON recebido_em < period_start + INTERVAL 1 MONTH
    QUALIFY venda_id IS NULL OR row_number() OVER (
        PARTITION BY period_start, venda_id
        ORDER BY recebido_em DESC, valor DESC NULLS LAST, data_venda DESC NULLS LAST,
                 cliente_id DESC NULLS LAST, produto_id DESC NULLS LAST) = 1
), decisions AS (
    FROM periods JOIN vendas_ajustes ON recebido_em < period_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY period_start, venda_id ORDER BY ajustado_em DESC, ajuste_id DESC) = 1
), booked AS (
    SELECT period_start, produto_id, venda_id, coalesce(a.valor, s.valor) AS valor,
           date_trunc('month', coalesce(a.data_venda, s.data_venda))::DATE AS month_start
    FROM sales s LEFT JOIN decisions a USING (period_start, venda_id)
    WHERE a.operacao IS DISTINCT FROM 'D'
), closes AS (
    SELECT period_start, produto_id, month_start, count(venda_id) AS count_after,
           {money_sql("coalesce(sum(valor), 0)")} AS total_after
    FROM (FROM booked UNION ALL BY NAME
          FROM periods, (SELECT DISTINCT produto_id, month_start FROM booked))
    GROUP BY 1, 2, 3
)
SELECT period_start, produto_id, month_start,
       {money_sql("total_after - lag(total_after, 1, 0) OVER w")} AS total_change,
       count_after - lag(count_after, 1, 0) OVER w AS count_change, total_after, count_after,
       coalesce(month_start < period_start, false) AS prior_period
FROM closes WINDOW w AS (PARTITION BY produto_id, month_start ORDER BY period_start)
QUALIFY total_change <> 0 OR count_change <> 0
"""


def customer_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all customer data, erase the deleted customers, and return the summary."""
    stores = CustomerStores(spark, new_workspace_path(spark, "customer-stores"))
    table_names = "vendas", "clientes", "clientes_alteracoes"
    stores.store(*[read_table(spark, data_dir, name) for name in table_names])
    stores.erase_deleted()
    return stores.summary.read()


CUSTOMER_ERASURE_JOB_SQL = f"""
WITH anonymous AS (
    SELECT s.* REPLACE (if(c.operacao = 'D', NULL, s.cliente_id) AS cliente_id)
    FROM vendas s LEFT JOIN {LATEST_CHANGES_SQL} c ON s.cliente_id = c.cliente_id
)
SELECT * FROM {summary_sql("anonymous")}
"""


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the balance of valid lines, add recoverable quarantined lines, and return it."""
    balance_store = QuarantinedBalance(
        spark, new_workspace_path(spark, "quarantined-balance")
    )
    balance_store.take_in(read_table(spark, data_dir, "vendas_txt"), load=1)
    balance_store.replay()
    return balance_store.balance()


QUARANTINE_REPLAY_JOB_SQL = f"""
SELECT produto_id, data_venda, {metrics_sql("_produto")}, count(reason) AS recovered_rows,
       {money_sql("coalesce(sum(valor) FILTER (reason IS NOT NULL), 0)")} AS recovered_total
FROM {PARSED_LINES_SQL}
WHERE produto_id IS NOT NULL AND valor IS NOT NULL AND data_venda IS NOT NULL GROUP BY 1, 2
"""


def sales_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both channels into a star schema in two batches; return sales per dimension member."""
    typed_sales = read_table(spark, data_dir, "vendas")
    lines = read_table(spark, data_dir, "vendas_txt")
    registers = {
        "typed": read_table(spark, data_dir, "clientes"),
        "file": parse_register(read_table(spark, data_dir, "clientes_csv")),
    }
    warehouse = SalesWarehouse(spark, new_workspace_path(spark, "warehouse"))
    for load_id, in_period in enumerate(arrival_period_filters(_MID_YEAR), start=1):
        sales = {
            "typed": typed_sales.filter(in_period),
            "file": parse_valid_sales(lines.filter(in_period)),
        }
        warehouse.load(load_id, sales, registers if load_id == 1 else {})
    return warehouse.sales_per_member()


SALES_PER_MEMBER_WITHOUT_KEYS_SQL = f"""
WITH facts AS (
    SELECT 'typed' AS channel, cliente_id, valor, recebido_em FROM vendas
    UNION ALL SELECT 'file', cliente_id, valor, recebido_em FROM {VALID_LINES_SQL}
), registers AS (
    SELECT 'typed' AS channel, cliente_id, nome AS listed_name, true AS listed FROM clientes
    UNION ALL SELECT 'file', cliente_id, nome, true FROM {REGISTER_RECORDS_SQL}
)
SELECT channel, cliente_id, coalesce(max(listed_name), {UNIDENTIFIED_SQL}) AS nome,
       count(listed) = 0 AS placeholder,
       if(NOT placeholder OR min(recebido_em) < '2023-07-01', 1, 2) AS first_load,
       count(recebido_em) AS sale_rows, {money_sql("coalesce(sum(valor), 0)")} AS total
FROM (FROM facts UNION ALL BY NAME FROM registers WHERE cliente_id IS NOT NULL) GROUP BY 1, 2
"""


def ledger_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two loads, archive old dates after each, and return monthly metrics for both tiers."""
    sales = read_table(spark, data_dir, "vendas")
    tiers = TieredSales(spark, new_workspace_path(spark, "tiered-sales"))
    steps = zip(
        arrival_period_filters(date(2023, 10, 1)),
        (date(2023, 9, 15), date(2023, 11, 15)),
    )
    for load_id, (in_period, retention_cutoff) in enumerate(steps, start=1):
        tiers.append(sales.filter(in_period), load_id)
        tiers.expire(before=retention_cutoff)
    return tiers.monthly_figures()


LEDGER_RETENTION_JOB_SQL = f"""
SELECT if(data_venda < '2023-11-15', 'archive', 'store') AS tier, produto_id,
       {MONTH_SQL} AS month_start, count(*) AS sale_rows, {metrics_sql()}
FROM vendas GROUP BY 1, 2, 3
"""
