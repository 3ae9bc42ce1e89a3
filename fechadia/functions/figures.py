"""The three metrics in every report: sales total, sales count and average ticket.

Metrics are computed in two steps. A *partial aggregate* holds the sum in ``cents`` and the non-null
counts ``ids`` and ``amounts``. Partial aggregates can be merged across loads, days and channels.
The final metrics are derived last, which avoids taking an average of averages.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fechadia.functions.money import average_amount, from_cents, sale_cents

PARTIAL_AGG_COLUMNS = ("cents", "ids", "amounts")


class MetricNames(NamedTuple):
    """Column names for a report's three metrics."""

    total: str
    sales: str
    ticket: str


# Metric column names in the two published reports.
CUSTOMER_METRICS = MetricNames("total_vendas", "quantidade_vendas", "ticket_medio")
PRODUCT_METRICS = MetricNames(
    "total_vendas_produto", "quantidade_vendas_produto", "ticket_medio_produto"
)


def partial_sales_aggs() -> list[Column]:
    """Return expressions that compute partial aggregates from sales rows."""
    return [
        F.sum(sale_cents()).alias("cents"),
        F.count("venda_id").alias("ids"),
        F.count("valor").alias("amounts"),
    ]


def merge_partial_aggs() -> list[Column]:
    """Return expressions that merge partial aggregates."""
    return [F.sum(name).alias(name) for name in PARTIAL_AGG_COLUMNS]


def finalize_metrics(metric_names: MetricNames = CUSTOMER_METRICS) -> list[Column]:
    """Derive the final metrics from a partial aggregate.

    The sales count uses non-null ids, while the average ticket uses non-null amounts.
    """
    return [
        from_cents(F.col("cents")).alias(metric_names.total),
        F.col("ids").alias(metric_names.sales),
        average_amount(F.col("cents"), F.col("amounts")).alias(metric_names.ticket),
    ]
