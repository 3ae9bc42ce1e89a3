"""Product metrics over time.

Sales are pre-aggregated to one row per product and day or month, so each product's window partition
is bounded by the date range, regardless of its sales volume.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fechadia.functions.dates import sale_month
from fechadia.functions.figures import (
    PARTIAL_AGG_COLUMNS,
    merge_partial_aggs,
    finalize_metrics,
    partial_sales_aggs,
)
from fechadia.functions.money import average_amount, from_cents, sale_cents, sum_or_zero
from fechadia.operators.ordered import get_top_k_per_group
from fechadia.operators.summaries import aggregate_by_product_day

# Grouping keys for each grain of the monthly rollup.
_GRAINS = {
    "product_month": ["produto_id", "month_start"],
    "product": ["produto_id"],
    "month": ["month_start"],
    "all": [],
}


def compute_running_balance(sales: DataFrame) -> DataFrame:
    """Compute the daily total and cumulative metrics per product and sale date."""
    daily_aggs = aggregate_by_product_day(sales.dropna(subset=["data_venda"])).fillna(
        {"cents": 0}
    )
    running_window = Window.partitionBy("produto_id").orderBy("data_venda")
    running_cents = F.sum("cents").over(running_window)
    return daily_aggs.select(
        "produto_id",
        "data_venda",
        from_cents(F.col("cents")).alias("day_total"),
        from_cents(running_cents).alias("running_total"),
        F.sum("ids").over(running_window).alias("running_count"),
        average_amount(running_cents, F.sum("amounts").over(running_window)).alias(
            "running_ticket"
        ),
    )


def compute_rolling_week(sales: DataFrame) -> DataFrame:
    """Compute trailing seven-day metrics per product and ``week_end``, omitting empty windows."""
    daily_aggs = aggregate_by_product_day(_drop_incomplete_sales(sales))
    exploded = daily_aggs.withColumn("days_later", F.explode(F.lit(list(range(7)))))
    week_end = F.date_add("data_venda", "days_later").alias("week_end")
    last_day_cents = F.when(F.col("days_later") == 0, F.col("cents"))
    return exploded.groupBy("produto_id", week_end).agg(
        from_cents(sum_or_zero(last_day_cents)).alias("day_total"),
        from_cents(F.sum("cents")).alias("week_total"),
        F.sum("amounts").alias("week_rows"),
        average_amount(F.sum("cents"), F.sum("amounts")).alias("week_ticket"),
    )


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute each product's monthly total and its growth over the previous calendar month."""
    grouped = _drop_incomplete_sales(sales).groupBy("produto_id", sale_month())
    monthly_totals = grouped.agg(F.sum(sale_cents()).alias("cents"))
    product_window = Window.partitionBy("produto_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(product_window) == F.add_months(
        "month_start", -1
    )
    cents = F.col("cents")
    previous_cents = F.col("previous")
    return monthly_totals.withColumn(
        "previous", F.when(is_consecutive, F.lag(cents).over(product_window))
    ).select(
        "produto_id",
        "month_start",
        from_cents(cents).alias("total"),
        from_cents(previous_cents).alias("previous_total"),
        F.when(previous_cents > 0, (cents - previous_cents) / previous_cents).alias(
            "growth"
        ),
    )


def compute_monthly_rollup(sales: DataFrame) -> DataFrame:
    """Compute metrics and exact distinct buyer counts per product and month.

    Includes subtotals and a grand total. Partial aggregates roll up from the finest grain. Distinct
    counts are not additive, so each grain computes its own from the key columns alone. A cube would
    make a task hold aggregation state for each of its buyers at all four grains.
    """
    partial_aggs = sales.groupBy("produto_id", sale_month()).agg(*partial_sales_aggs())
    purchases = sales.select("cliente_id", "produto_id", sale_month())
    grain_dfs = []
    for grain, keys in _GRAINS.items():
        group_cols = [F.lit(grain).alias("grain"), *keys]
        grain_dfs.append(partial_aggs.select(*group_cols, *PARTIAL_AGG_COLUMNS))
        grain_dfs.append(
            purchases.groupBy(group_cols).agg(
                F.count_distinct("cliente_id").alias("buyers")
            )
        )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), grain_dfs
    )
    rollup_keys = ["grain", "produto_id", "month_start"]
    rollup = unioned.groupBy(rollup_keys).agg(
        *merge_partial_aggs(), sum_or_zero("buyers").alias("buyers")
    )
    return rollup.select(*rollup_keys, *finalize_metrics(), "buyers")


def get_top_products_per_day(sales: DataFrame, k: int) -> DataFrame:
    """Return each day's top ``k`` products by revenue, with their share of the daily total."""
    product_aggs = aggregate_by_product_day(_drop_incomplete_sales(sales))
    daily_totals = product_aggs.groupBy("data_venda").agg(
        F.sum("cents").alias("day_cents")
    )
    top_products = get_top_k_per_group(
        product_aggs, "data_venda", [F.desc("cents"), "produto_id"], k
    )
    return top_products.join(daily_totals, "data_venda").select(
        "data_venda",
        "place",
        "produto_id",
        from_cents(F.col("cents")).alias("total"),
        F.when(F.col("day_cents") > 0, F.col("cents") / F.col("day_cents")).alias(
            "day_share"
        ),
    )


def _drop_incomplete_sales(sales: DataFrame) -> DataFrame:
    return sales.dropna(subset=["produto_id", "data_venda", "valor"])
