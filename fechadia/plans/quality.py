"""Data quality checks for sales and the customer register."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from fechadia.operators import quality
from fechadia.operators.estimates import sample_sales_by_day
from fechadia.plans.common_sql import MONTH_SQL, average_sql, money_sql
from fechadia.plans.ledger import SALES_DEDUP_SQL
from fechadia.sources.tables import read_table


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per day and compare the average ticket with revenue per sale id."""
    return quality.compute_daily_completeness(read_table(spark, data_dir, "vendas"))


DAILY_COMPLETENESS_SQL = f"""
SELECT data_venda, count(*) AS row_count, count(venda_id) AS with_id,
       count(cliente_id) AS with_customer, count(produto_id) AS with_product,
       count(valor) AS with_amount,
       {average_sql("sum(valor)", "count(valor)")} AS ticket_medio,
       {average_sql("sum(valor)", "count(venda_id)", 21)} AS total_per_id
FROM vendas GROUP BY 1
"""


def register_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids and the revenue their join fan-out adds to the summary."""
    register = read_table(spark, data_dir, "clientes")
    return quality.compute_duplicate_id_overstatement(
        register, read_table(spark, data_dir, "vendas")
    )


REGISTER_DUPLICATE_KEYS_SQL = f"""
WITH repeated AS (
    SELECT cliente_id, count(*) AS register_rows, count(DISTINCT nome) AS distinct_names
    FROM clientes WHERE cliente_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
)
SELECT cliente_id, register_rows, distinct_names, count(recebido_em) AS sale_rows,
       {money_sql("(register_rows - 1) * coalesce(sum(valor), 0)")} AS overstated
FROM repeated LEFT JOIN vendas USING (cliente_id) GROUP BY 1, 2, 3
"""


def unidentified_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose sales are reported as unidentified, with the reason and revenue."""
    sales = read_table(spark, data_dir, "vendas")
    return quality.find_unidentified_buyers(
        sales, read_table(spark, data_dir, "clientes")
    )


UNIDENTIFIED_CUSTOMERS_SQL = f"""
WITH judged AS (
    SELECT *,
           CASE WHEN cliente_id IS NULL THEN 'no_id'
                WHEN NOT EXISTS (FROM clientes r WHERE r.cliente_id = s.cliente_id)
                THEN 'unregistered'
                WHEN EXISTS (FROM clientes r WHERE r.cliente_id = s.cliente_id AND r.nome IS NULL)
                THEN 'no_name' END AS reason
    FROM vendas s
)
SELECT cliente_id, reason, count(*) AS sale_rows, {money_sql("sum(valor)")} AS total,
       min(data_venda) AS first_sale, max(data_venda) AS last_sale
FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges with the same customer, product, date and amount but different sale ids."""
    return quality.find_double_charges(read_table(spark, data_dir, "vendas"))


SUSPECTED_DOUBLE_CHARGES_SQL = f"""
SELECT cliente_id, produto_id, data_venda, valor, count(DISTINCT venda_id) AS charges,
       min(venda_id) AS first_id, max(venda_id) AS last_id,
       {money_sql("(charges - 1) * valor")} AS excess
FROM vendas
WHERE valor > 0 AND cliente_id IS NOT NULL AND produto_id IS NOT NULL AND data_venda IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING charges > 1
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays by sale month to help size the lookback window for each run."""
    return quality.profile_arrival_delays(read_table(spark, data_dir, "vendas"))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH placed AS (
    SELECT {MONTH_SQL} AS month_start, (recebido_em::DATE - data_venda)::INT AS delay_days, valor,
           cume_dist() OVER (PARTITION BY month_start ORDER BY delay_days) AS share
    FROM vendas WHERE data_venda IS NOT NULL
)
SELECT month_start, delay_days, count(*) AS row_count,
       {money_sql("coalesce(sum(valor), 0)")} AS total, max(share) AS arrived_share
FROM placed GROUP BY 1, 2
"""


def ticket_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts at least 20 times the product's median, e.g. from a misplaced decimal point."""
    return quality.find_ticket_outliers(
        read_table(spark, data_dir, "vendas"), factor=20
    )


TICKET_OUTLIERS_SQL = """
WITH taken AS (FROM vendas WHERE produto_id IS NOT NULL AND valor > 0), medians AS (
    SELECT produto_id, list(valor ORDER BY valor)[(count(*) + 1) // 2] AS median_valor
    FROM taken GROUP BY 1
)
SELECT venda_id, cliente_id, produto_id, valor, data_venda, median_valor,
       (valor * 100)::BIGINT / (median_valor * 100)::BIGINT AS ratio
FROM taken JOIN medians USING (produto_id) WHERE valor >= 20 * median_valor
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% random sample of sale ids, stratified by day, for auditing."""
    return sample_sales_by_day(
        read_table(spark, data_dir, "vendas"), rate=Fraction(1, 100), seed=42
    )


def refunds_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds where a customer's cumulative refunds for a product exceed payments to date."""
    return quality.find_excess_refunds(read_table(spark, data_dir, "vendas"))


REFUNDS_WITHOUT_PURCHASE_SQL = f"""
WITH sales AS ({SALES_DEDUP_SQL}), refunds AS (
    SELECT cliente_id, produto_id, data_venda, {money_sql("-sum(valor)")} AS refunded
    FROM sales WHERE valor < 0 GROUP BY 1, 2, 3
)
SELECT r.*, {money_sql("sum(greatest(-valor, 0))")} AS refunded_so_far,
       {money_sql("sum(greatest(valor, 0))")} AS paid_so_far
FROM refunds r JOIN sales s
  ON s.cliente_id = r.cliente_id AND s.produto_id = r.produto_id AND s.data_venda <= r.data_venda
GROUP BY 1, 2, 3, 4 HAVING refunded_so_far > paid_so_far
"""


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose on-time row count is under half or over twice the weekday baseline."""
    return quality.detect_volume_anomalies(read_table(spark, data_dir, "vendas"))


DAILY_VOLUME_ALERTS_SQL = """
WITH counted AS (
    SELECT data_venda AS sold, count(*) AS n FROM vendas
    WHERE recebido_em::DATE - data_venda <= 2 GROUP BY 1
), days AS (
    SELECT data_venda, coalesce(max(n) FILTER (sold = data_venda), 0) AS on_time_rows,
           median(n::DOUBLE) FILTER (sold < data_venda) AS usual_rows
    FROM (SELECT DISTINCT sold + unnest([0, 7, 14, 21, 28]) AS data_venda FROM counted)
    JOIN counted ON data_venda - sold IN (0, 7, 14, 21, 28) GROUP BY 1
)
SELECT *, CASE WHEN on_time_rows < usual_rows / 2 THEN 'low'
               WHEN on_time_rows > usual_rows * 2 THEN 'high' END AS alert
FROM days WHERE on_time_rows > 0 OR data_venda <= (SELECT max(recebido_em)::DATE FROM vendas)
"""
