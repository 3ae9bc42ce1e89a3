"""Sales ledger queries: loading, compaction, deduplication and adjustments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fechadia.functions.dates import arrival_period_filters
from fechadia.jobs.ledger import SalesLedger
from fechadia.jobs.running_reports import open_balance
from fechadia.operators import corrections
from fechadia.operators.summaries import aggregate_by_product_day
from fechadia.plans.common_sql import (
    ADJUSTED_SALES_SQL,
    LATEST_ADJUSTMENTS_SQL,
    LOAD_NUMBER_SQL,
    MONTH_SQL,
    metrics_sql,
    money_sql,
)
from fechadia.schemas import SALE_SCHEMA
from fechadia.sources.tables import read_table
from fechadia.storage.workspace import new_workspace_path


def _split_into_three_loads(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Split sales into loads by arrival time: through April, May through August, and later."""
    sales = read_table(spark, data_dir, "vendas")
    period_filters = arrival_period_filters(date(2023, 5, 1), date(2023, 9, 1))
    return {
        load_id: sales.filter(period_filter)
        for load_id, period_filter in enumerate(period_filters, start=1)
    }


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales partitioned by day with a bounded file count; return partition statistics."""
    ledger = SalesLedger(spark, new_workspace_path(spark, "ledger"))
    ledger.append(read_table(spark, data_dir, "vendas"), load=1)
    return ledger.inventory().drop("loads")


PARTITION_INVENTORY_WITHOUT_FILES_SQL = f"""
SELECT 'data_venda=' || coalesce(data_venda::VARCHAR, '__HIVE_DEFAULT_PARTITION__') AS folder,
       data_venda, count(*) AS row_count, {money_sql("sum(valor)")} AS total
FROM vendas GROUP BY data_venda
"""


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three loads and compact small files from late arrivals; return daily file counts."""
    ledger = SalesLedger(spark, new_workspace_path(spark, "ledger"))
    for load_id, sales in _split_into_three_loads(spark, data_dir).items():
        ledger.append(sales, load_id)
    columns = [
        "data_venda",
        "row_count",
        "total",
        "loads",
        "files_before",
        "files_after",
    ]
    return ledger.compact().select(columns)


LEDGER_COMPACTION_WITHOUT_FILES_SQL = f"""
SELECT data_venda, count(*) AS row_count, {money_sql("sum(valor)")} AS total,
       count(DISTINCT {LOAD_NUMBER_SQL})::INT AS loads
FROM vendas GROUP BY data_venda
"""


def sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and revised rows, keeping the latest version of each sale."""
    return corrections.get_latest_sale_versions(read_table(spark, data_dir, "vendas"))


SALES_DEDUP_SQL = """
SELECT *, if(venda_id IS NULL, 1, count(*) OVER (PARTITION BY venda_id)) AS copies
FROM vendas
QUALIFY venda_id IS NULL OR row_number() OVER (
    PARTITION BY venda_id
    ORDER BY recebido_em DESC, valor DESC NULLS LAST, data_venda DESC NULLS LAST,
             cliente_id DESC NULLS LAST, produto_id DESC NULLS LAST) = 1
"""


def sales_adjustments_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sales, merge the corrections and cancellations, and return the updated ledger."""
    ledger = SalesLedger(spark, new_workspace_path(spark, "ledger"))
    ledger.append(read_table(spark, data_dir, "vendas"), load=1)
    ledger.merge_adjustments(read_table(spark, data_dir, "vendas_ajustes"))
    return ledger.read().select(*SALE_SCHEMA.names, "ajuste_id")


SALES_ADJUSTMENTS_MERGE_SQL = f"SELECT * FROM {ADJUSTED_SALES_SQL}"


def product_balance_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily product metrics changed by corrections and cancellations, with deltas."""
    sales = read_table(spark, data_dir, "vendas")
    return corrections.compute_balance_restatement(
        sales, read_table(spark, data_dir, "vendas_ajustes")
    )


PRODUCT_BALANCE_RESTATEMENT_SQL = f"""
SELECT produto_id, data_venda,
       {money_sql("coalesce(sum(valor) FILTER (NOT adjusted), 0)")} AS total_before,
       {money_sql("coalesce(sum(valor) FILTER (adjusted), 0)")} AS total_after,
       count(venda_id) FILTER (NOT adjusted) AS count_before,
       count(venda_id) FILTER (adjusted) AS count_after,
       {money_sql("total_after - total_before")} AS difference
FROM (SELECT *, false AS adjusted FROM vendas
      UNION ALL BY NAME SELECT *, true AS adjusted FROM {ADJUSTED_SALES_SQL})
GROUP BY 1, 2 HAVING difference <> 0 OR count_before <> count_after
"""


def product_balance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three loads, replaying the second to exercise idempotency; return the balance."""
    loads = _split_into_three_loads(spark, data_dir)
    balance = open_balance(spark, new_workspace_path(spark, "balance"))
    for load_id in (1, 2, 2, 3):
        balance.add(load_id, aggregate_by_product_day(loads[load_id]))
    return balance.read()


PRODUCT_BALANCE_UPSERT_SQL = f"""
SELECT produto_id, data_venda, {metrics_sql("_produto")}, max({LOAD_NUMBER_SQL}) AS last_load
FROM vendas GROUP BY 1, 2
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly received revenue to settled revenue, itemizing resends and adjustments."""
    sales = read_table(spark, data_dir, "vendas")
    return corrections.build_revenue_bridge(
        sales, read_table(spark, data_dir, "vendas_ajustes")
    )


_BRIDGE_STEPS_SQL = ", ".join(
    f"{money_sql(f'coalesce(sum({step}), 0)')} AS {step}"
    for step in ("received", "resent", "cancelled", "corrected", "redated", "settled")
)

REVENUE_BRIDGE_SQL = f"""
WITH decided AS (
    SELECT s.data_venda, coalesce(a.data_venda, s.data_venda) AS new_day,
           coalesce(s.valor, 0) AS old_valor, a.operacao IS NOT DISTINCT FROM 'D' AS gone,
           if(gone, 0, coalesce(a.valor, s.valor, 0)) AS new_valor
    FROM ({SALES_DEDUP_SQL}) s LEFT JOIN {LATEST_ADJUSTMENTS_SQL} a ON s.venda_id = a.venda_id
), bookings AS (
    SELECT data_venda, valor AS received, -valor AS resent FROM vendas
    UNION ALL BY NAME
    SELECT data_venda, old_valor AS resent, if(gone, -old_valor, 0) AS cancelled,
           if(gone, 0, new_valor - old_valor) AS corrected, -new_valor AS redated
    FROM decided
    UNION ALL BY NAME
    SELECT new_day AS data_venda, new_valor AS redated, new_valor AS settled FROM decided
)
SELECT {MONTH_SQL} AS month_start, {_BRIDGE_STEPS_SQL} FROM bookings GROUP BY 1
"""
