"""Daily customer summary and product balance reports, and their customer name lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.functions.figures import (
    CUSTOMER_METRICS,
    PRODUCT_METRICS,
    PARTIAL_AGG_COLUMNS,
    finalize_metrics,
    partial_sales_aggs,
)
from fechadia.functions.money import sales_total_or_zero
from fechadia.operators.skew import lookup_join
from fechadia.schemas import SALE_SCHEMA, TOTAL
from fechadia.storage.workspace import checkpoint_to_workspace

# Fallback name shown in reports when the customer is unknown or has a null name.
UNIDENTIFIED = "Não Identificado"

SUMMARY_KEYS = ["cliente_id", "nome", "data_venda"]
BALANCE_KEYS = ["produto_id", "data_venda"]


def reported_name(name: Column | str = "nome") -> Column:
    """Return ``name`` as ``nome``, or ``UNIDENTIFIED`` if null. Empty and blank names are kept."""
    return F.coalesce(name, F.lit(UNIDENTIFIED)).alias("nome")


def attach_names(sales: DataFrame, register: DataFrame) -> DataFrame:
    """Left join the customer's ``nome`` to each sale, repeating it per matching register row."""
    with_names = lookup_join(sales, register.select("cliente_id", "nome"), "cliente_id")
    return with_names.select(*sales.columns, reported_name())


def aggregate_by_customer_day(sales: DataFrame) -> DataFrame:
    """Compute partial sales aggregates per customer and day."""
    return sales.groupBy("cliente_id", "data_venda").agg(*partial_sales_aggs())


def aggregate_by_product_day(sales: DataFrame) -> DataFrame:
    """Compute partial sales aggregates per product and day."""
    return sales.groupBy(BALANCE_KEYS).agg(*partial_sales_aggs())


def aggregate_for_reports(sales: DataFrame) -> DataFrame:
    """Compute both reports' partial aggregates at once; ``of_customer`` flags the customer rows."""
    customer = F.col("cliente_id")
    product = F.col("produto_id")
    day = F.col("data_venda")
    grouped = sales.groupingSets(
        [[customer, day], [product, day]], customer, product, day
    )
    return grouped.agg(
        (F.grouping(customer) == 0).alias("of_customer"), *partial_sales_aggs()
    )


def count_register_names(register: DataFrame) -> DataFrame:
    """Count register rows per customer id and reported name, as ``matches``."""
    return register.groupBy("cliente_id", reported_name()).agg(
        F.count("*").alias("matches")
    )


def join_register_names(partial_aggs: DataFrame, register: DataFrame) -> DataFrame:
    """Run ``join_names`` against a register, measuring its size unaggregated to avoid a shuffle."""
    size_proxy = register.select(
        "cliente_id", reported_name(), F.lit(1).alias("matches")
    )
    return join_names(
        partial_aggs, count_register_names(register), sized_like=size_proxy
    )


def join_names(
    partial_aggs: DataFrame, name_counts: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Join the output of ``count_register_names`` to partial customer aggregates.

    Equivalent to joining each sale to the register: a sale counts once per matching register row,
    so aggregates are multiplied by ``matches``. Aggregating before the join leaves even a hot
    customer with one row per day, and an id with many names is spread across tasks.
    """
    weighted_aggs = {
        name: F.col(name) * F.coalesce("matches", F.lit(1))
        for name in PARTIAL_AGG_COLUMNS
    }
    with_names = lookup_join(
        partial_aggs, name_counts, "cliente_id", even_rows=True, sized_like=sized_like
    )
    return with_names.withColumns(weighted_aggs | {"nome": reported_name()}).drop(
        "matches"
    )


def build_customer_summary(sales: DataFrame, register: DataFrame) -> DataFrame:
    """Compute total, sale count and average ticket per customer, name and day. Keeps null keys."""
    with_names = join_register_names(aggregate_by_customer_day(sales), register)
    return with_names.select(*SUMMARY_KEYS, *finalize_metrics(CUSTOMER_METRICS))


def build_product_balance(sales: DataFrame) -> DataFrame:
    """Compute total, sale count and average ticket per product and day. Keeps null keys."""
    return aggregate_by_product_day(sales).select(
        *BALANCE_KEYS, *finalize_metrics(PRODUCT_METRICS)
    )


def build_daily_reports(
    sales: DataFrame, register: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the customer summary and the product balance in a single pass over ``sales``.

    Use this when sales are expensive to read, such as parsed text. The partial aggregates are
    checkpointed, so both reports reflect the same sales and neither rescans the input.
    """
    partial_aggs = checkpoint_to_workspace(aggregate_for_reports(sales))
    with_names = join_register_names(
        partial_aggs.filter(F.col("of_customer")), register
    )
    return (
        with_names.select(*SUMMARY_KEYS, *finalize_metrics(CUSTOMER_METRICS)),
        partial_aggs.filter(~F.col("of_customer")).select(
            *BALANCE_KEYS, *finalize_metrics(PRODUCT_METRICS)
        ),
    )


def consolidated_balance(file_sales: DataFrame, typed_sales: DataFrame) -> DataFrame:
    """Build the product balance across both channels, with a subtotal for each channel."""
    from_files = F.col("from_files")
    all_sales = typed_sales.select(
        *SALE_SCHEMA.names, F.lit(False).alias("from_files")
    ).unionByName(
        file_sales.select(*SALE_SCHEMA.names, F.lit(True).alias("from_files"))
    )
    partial_aggs = all_sales.groupBy(BALANCE_KEYS).agg(
        *partial_sales_aggs(),
        sales_total_or_zero(from_files).alias("file_total"),
        sales_total_or_zero(~from_files).alias("typed_total"),
    )
    return partial_aggs.select(
        *BALANCE_KEYS, *finalize_metrics(PRODUCT_METRICS), "file_total", "typed_total"
    )


def compute_customer_totals(sales: DataFrame) -> DataFrame:
    """Compute each customer's metrics over the whole period, with first and last sale dates."""
    partial_aggs = sales.groupBy("cliente_id").agg(
        *partial_sales_aggs(),
        F.min("data_venda").alias("first_sale"),
        F.max("data_venda").alias("last_sale"),
    )
    return partial_aggs.select(
        "cliente_id", *finalize_metrics(CUSTOMER_METRICS), "first_sale", "last_sale"
    )


def aggregate_balance_by_product(balance: DataFrame) -> DataFrame:
    """Roll up the daily product balance to one row per product."""
    return balance.groupBy("produto_id").agg(
        F.count("*").alias("sale_days"),
        F.sum(PRODUCT_METRICS.total).cast(TOTAL).alias("total"),
        F.sum(PRODUCT_METRICS.sales).alias("quantidade"),
    )
