"""Customer analytics queries: rankings, RFM scores, cohorts and age bands."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fechadia.operators import customers
from fechadia.plans.common_sql import (
    MONTH_SQL,
    UNIDENTIFIED_SQL,
    metrics_sql,
    money_sql,
)
from fechadia.sources.tables import read_table


def top_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten customers by revenue, with their names."""
    sales = read_table(spark, data_dir, "vendas")
    return customers.get_top_customers_per_month(
        sales, read_table(spark, data_dir, "clientes"), k=10
    )


TOP_CUSTOMERS_PER_MONTH_SQL = f"""
WITH totals AS (
    SELECT {MONTH_SQL} AS month_start, cliente_id, {money_sql("sum(valor)")} AS total,
           count(*) AS sale_rows
    FROM vendas WHERE cliente_id IS NOT NULL AND data_venda IS NOT NULL AND valor IS NOT NULL
    GROUP BY 1, 2
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY total DESC, cliente_id))::INT AS place,
       cliente_id,
       (SELECT coalesce(max(nome), {UNIDENTIFIED_SQL})
        FROM clientes r WHERE r.cliente_id = t.cliente_id) AS nome,
       total, sale_rows
FROM totals t QUALIFY place <= 10
"""


def customer_abc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and classify them as A, B or C by cumulative share."""
    return customers.compute_abc_curve(read_table(spark, data_dir, "vendas"))


CUSTOMER_ABC_CURVE_SQL = f"""
WITH totals AS (
    SELECT cliente_id, {money_sql("sum(valor)")} AS total
    FROM vendas WHERE cliente_id IS NOT NULL GROUP BY 1 HAVING total > 0
)
SELECT cliente_id, row_number() OVER w AS place, total,
       {money_sql("sum(total) OVER w")} AS running_total,
       CASE WHEN running_total - total < 0.80 * sum(total) OVER () THEN 'A'
            WHEN running_total - total < 0.95 * sum(total) OVER () THEN 'B' ELSE 'C' END AS abc
FROM totals WINDOW w AS (ORDER BY total DESC, cliente_id)
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value at the end of 2023."""
    return customers.compute_rfm_scores(
        read_table(spark, data_dir, "vendas"), as_of=date(2024, 1, 1)
    )


CUSTOMER_RFM_SCORES_SQL = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT cliente_id, (DATE '2024-01-01' - max(data_venda))::INT AS recency_days,
           count(DISTINCT data_venda) AS frequency,
           {money_sql("coalesce(sum(valor), 0)")} AS monetary
    FROM vendas WHERE cliente_id IS NOT NULL AND data_venda < '2024-01-01' GROUP BY 1
)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    return customers.compute_cohort_retention(read_table(spark, data_dir, "vendas"))


COHORT_RETENTION_SQL = f"""
WITH placed AS (
    SELECT *, min({MONTH_SQL}) OVER (PARTITION BY cliente_id) AS cohort
    FROM vendas WHERE cliente_id IS NOT NULL AND data_venda IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT cliente_id) AS cohort_size FROM placed GROUP BY 1)
SELECT cohort, date_diff('month', cohort, data_venda)::INT AS months_since,
       count(DISTINCT cliente_id) AS buyers, cohort_size, buyers / cohort_size AS retention,
       {money_sql("coalesce(sum(valor), 0)")} AS total
FROM placed JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size
"""


def age_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and average ticket by the customer's age band on the sale date."""
    sales = read_table(spark, data_dir, "vendas")
    return customers.aggregate_sales_by_age_band(
        sales, read_table(spark, data_dir, "clientes")
    )


AGE_BAND_SALES_SQL = f"""
WITH births AS (
    SELECT cliente_id, min(try_cast(data_nascimento AS DATE)) AS born FROM clientes
    WHERE regexp_full_match(data_nascimento, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND data_nascimento NOT LIKE '0000%'
    GROUP BY 1
), aged AS (
    SELECT *,
           strftime(data_venda, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT AS digits_apart,
           floor(digits_apart / 10000) AS age
    FROM vendas LEFT JOIN births USING (cliente_id)
)
SELECT {MONTH_SQL} AS month_start,
       CASE WHEN age BETWEEN 0 AND 24 THEN '0-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 59 THEN '45-59'
            WHEN age BETWEEN 60 AND 110 THEN '60-110' ELSE 'unknown' END AS age_band,
       {metrics_sql()}
FROM aged GROUP BY 1, 2
"""
