"""Control totals, reconciliation and diffs for reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.functions.figures import CUSTOMER_METRICS, PRODUCT_METRICS, MetricNames
from fechadia.functions.money import sum_or_zero
from fechadia.schemas import TOTAL


def compute_daily_control_totals(
    report: DataFrame, metric_names: MetricNames
) -> DataFrame:
    """Compute a report's daily control totals: row count, total amount and sale count."""
    return report.groupBy("data_venda").agg(
        F.count("*").alias("report_rows"),
        F.sum(metric_names.total).cast(TOTAL).alias("total"),
        F.sum(metric_names.sales).alias("quantidade"),
    )


def reconcile_reports(summary: DataFrame, balance: DataFrame) -> DataFrame:
    """Compare daily totals and sale counts between the customer summary and the product balance."""

    def select_metrics(
        report: DataFrame, metric_names: MetricNames, prefix: str
    ) -> DataFrame:
        return report.select(
            "data_venda",
            F.col(metric_names.total).alias(f"{prefix}_total"),
            F.col(metric_names.sales).alias(f"{prefix}_count"),
        )

    combined = select_metrics(summary, CUSTOMER_METRICS, "customer").unionByName(
        select_metrics(balance, PRODUCT_METRICS, "product"), allowMissingColumns=True
    )
    daily_totals = combined.groupBy("data_venda").agg(
        sum_or_zero("customer_total").cast(TOTAL).alias("customer_total"),
        sum_or_zero("product_total").cast(TOTAL).alias("product_total"),
        sum_or_zero("customer_count").alias("customer_count"),
        sum_or_zero("product_count").alias("product_count"),
    )
    difference = (F.col("customer_total") - F.col("product_total")).cast(TOTAL)
    is_balanced = (difference == 0) & (
        F.col("customer_count") == F.col("product_count")
    )
    return daily_totals.withColumns({"difference": difference, "balanced": is_balanced})


def diff_reports(
    before: DataFrame, after: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return rows that differ between two report versions, with old and new ``value_columns``.

    All other columns form the key, matched with null-safe equality. ``change`` is 'added',
    'removed', 'changed', or 'repeated' if the key is duplicated in either version.
    """
    keys = [name for name in before.columns if name not in value_columns]
    old, new = F.col("before"), F.col("after")
    combined = before.select(
        *keys, F.struct(*value_columns).alias("before")
    ).unionByName(
        after.select(*keys, F.struct(*value_columns).alias("after")),
        allowMissingColumns=True,
    )
    paired = combined.groupBy(keys).agg(
        F.max(old).alias("before"),
        F.max(new).alias("after"),
        F.greatest(F.count(old), F.count(new)).alias("copies"),
    )
    change_type = (
        F.when(F.col("copies") > 1, "repeated")
        .when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    values = [
        F.col(side)[n].alias(f"{n}_{side}")
        for n in value_columns
        for side in ("before", "after")
    ]
    return paired.select(*keys, change_type.alias("change"), *values).dropna(
        subset=["change"]
    )
