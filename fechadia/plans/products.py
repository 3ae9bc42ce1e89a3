"""Product queries: trends, best sellers and market basket analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from fechadia.operators import baskets, trends
from fechadia.operators.frequent_sets import find_frequent_itemsets
from fechadia.plans.common_sql import MONTH_SQL, average_sql, metrics_sql, money_sql
from fechadia.sources.tables import read_table

_PRICED_SQL = """(
    FROM vendas WHERE produto_id IS NOT NULL AND data_venda IS NOT NULL AND valor IS NOT NULL)"""

_BASKET_ENTRIES_SQL = """(
    SELECT DISTINCT dense_rank() OVER (ORDER BY cliente_id, data_venda) AS basket, produto_id
    FROM vendas
    WHERE cliente_id IS NOT NULL AND data_venda IS NOT NULL AND produto_id IS NOT NULL)"""


def product_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily running balance."""
    return trends.compute_running_balance(read_table(spark, data_dir, "vendas"))


PRODUCT_RUNNING_BALANCE_SQL = f"""
WITH running AS (
    SELECT produto_id, data_venda, valor, sum(valor) OVER w AS money, count(venda_id) OVER w AS ids,
           count(valor) OVER w AS amounts
    FROM vendas WHERE data_venda IS NOT NULL
    WINDOW w AS (PARTITION BY produto_id ORDER BY data_venda)
)
SELECT produto_id, data_venda, {money_sql("coalesce(sum(valor), 0)")} AS day_total,
       {money_sql("coalesce(money, 0)")} AS running_total, ids AS running_count,
       {average_sql("money", "amounts")} AS running_ticket
FROM running GROUP BY produto_id, data_venda, money, ids, amounts
"""


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly close metrics per product and month, with subtotals and a grand total."""
    return trends.compute_monthly_rollup(read_table(spark, data_dir, "vendas"))


PERIOD_ROLLUP_SQL = f"""
SELECT grain, if(grain LIKE 'product%', produto_id, NULL) AS produto_id,
       if(grain LIKE '%month', {MONTH_SQL}, NULL) AS month_start,
       {metrics_sql()}, count(DISTINCT cliente_id) AS buyers
FROM (SELECT *, unnest(['product_month', 'product', 'month', 'all']) AS grain FROM vendas)
GROUP BY 1, 2, 3
"""


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five products by revenue, with their share of daily revenue."""
    return trends.get_top_products_per_day(read_table(spark, data_dir, "vendas"), k=5)


TOP_PRODUCTS_PER_DAY_SQL = f"""
WITH totals AS (
    SELECT data_venda, produto_id, sum(valor) AS total,
           sum(sum(valor)) OVER (PARTITION BY data_venda) AS day_total
    FROM {_PRICED_SQL} GROUP BY 1, 2
)
SELECT data_venda,
       (row_number() OVER (PARTITION BY data_venda ORDER BY total DESC, produto_id))::INT AS place,
       produto_id, {money_sql("total")} AS total,
       if(day_total > 0, (total * 100)::BIGINT / (day_total * 100)::BIGINT, NULL) AS day_share
FROM totals QUALIFY place <= 5
"""


def product_moving_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day revenue and average ticket by product, including days without sales."""
    return trends.compute_rolling_week(read_table(spark, data_dir, "vendas"))


PRODUCT_MOVING_WEEK_SQL = f"""
SELECT produto_id, data_venda + ahead::INT AS week_end,
       {money_sql("coalesce(sum(valor) FILTER (ahead = 0), 0)")} AS day_total,
       {money_sql("sum(valor)")} AS week_total, count(*) AS week_rows,
       {average_sql("sum(valor)", "count(*)")} AS week_ticket
FROM (SELECT *, unnest(range(7)) AS ahead FROM {_PRICED_SQL}) GROUP BY 1, 2
"""


def product_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly revenue and its growth over the previous calendar month."""
    return trends.compute_monthly_growth(read_table(spark, data_dir, "vendas"))


PRODUCT_MONTH_GROWTH_SQL = f"""
WITH months AS (
    SELECT produto_id, {MONTH_SQL} AS month_start, {money_sql("sum(valor)")} AS total,
           (sum(valor) * 100)::BIGINT AS cents
    FROM {_PRICED_SQL} GROUP BY 1, 2
)
SELECT m.produto_id, m.month_start, m.total, p.total AS previous_total,
       if(p.cents > 0, (m.cents - p.cents) / p.cents, NULL) AS growth
FROM months m LEFT JOIN months p
  ON p.produto_id = m.produto_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products (same customer, same day)."""
    return baskets.get_top_related_products(
        read_table(spark, data_dir, "vendas"), k=5, min_together=2
    )


PRODUCT_AFFINITY_SQL = f"""
WITH entries AS {_BASKET_ENTRIES_SQL},
holding AS (SELECT produto_id, count(*) AS baskets FROM entries GROUP BY 1),
pairs AS (
    SELECT a.produto_id, b.produto_id AS other_id, count(*) AS together
    FROM entries a JOIN entries b ON a.basket = b.basket AND a.produto_id <> b.produto_id
    GROUP BY 1, 2 HAVING together >= 2
)
SELECT p.produto_id,
       (row_number() OVER (PARTITION BY p.produto_id ORDER BY together DESC, other_id))::INT
           AS place,
       other_id, together, together / own.baskets AS confidence,
       confidence / (other.baskets / (SELECT max(basket) FROM entries)) AS lift
FROM pairs p
JOIN holding own ON own.produto_id = p.produto_id
JOIN holding other ON other.produto_id = p.other_id
QUALIFY place <= 5
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bundles: itemsets of 2-4 products with at least five baskets and 0.1% support."""
    sales = read_table(spark, data_dir, "vendas")
    return find_frequent_itemsets(
        sales, max_size=4, min_baskets=5, min_support=Fraction(1, 1000)
    )


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE entries AS {_BASKET_ENTRIES_SQL},
held(basket, members) AS (
    SELECT basket, [produto_id] FROM entries
    UNION ALL
    SELECT basket, list_append(members, produto_id) AS longer
    FROM held JOIN entries USING (basket) WHERE produto_id > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY longer) * 1000
            >= greatest(5000, (SELECT max(basket) FROM entries))
)
SELECT members[1] AS produto_1, members[2] AS produto_2, members[3] AS produto_3,
       members[4] AS produto_4, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM entries) AS support
FROM held WHERE len(members) > 1 GROUP BY members
"""
