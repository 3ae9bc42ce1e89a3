"""Customer rankings, scores and cohorts."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fechadia.functions.dates import age_in_years, parse_iso_date, sale_month
from fechadia.functions.figures import merge_partial_aggs, finalize_metrics
from fechadia.functions.money import from_cents, sale_cents, sum_or_zero
from fechadia.operators.ordered import (
    compute_exact_quantiles,
    add_global_running_sums,
    get_top_k_per_group,
)
from fechadia.operators.register import get_name_per_customer
from fechadia.operators.skew import lookup_join
from fechadia.operators.summaries import aggregate_by_customer_day, reported_name
from fechadia.storage.workspace import checkpoint_to_workspace

AGE_BANDS = ((0, 24), (25, 34), (35, 44), (45, 59), (60, 110))
RFM_LEVELS = 5


def get_top_customers_per_month(
    sales: DataFrame, register: DataFrame, k: int
) -> DataFrame:
    """Return each month's top ``k`` customers by sales total, looking up names only for those."""
    valid_sales = sales.dropna(subset=["cliente_id", "data_venda", "valor"])
    totals = valid_sales.groupBy(sale_month(), "cliente_id").agg(
        F.sum(sale_cents()).alias("cents"), F.count("*").alias("sale_rows")
    )
    top_k = checkpoint_to_workspace(
        get_top_k_per_group(totals, "month_start", [F.desc("cents"), "cliente_id"], k)
    )
    names = get_name_per_customer(
        lookup_join(register, top_k.select("cliente_id"), "cliente_id", "semi")
    )
    return top_k.join(names, "cliente_id", "left").select(
        "month_start",
        "place",
        "cliente_id",
        reported_name(),
        from_cents(F.col("cents")).alias("total"),
        "sale_rows",
    )


def compute_abc_curve(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers with a positive total and assign each an ABC class.

    The class depends on the cumulative revenue share of all higher-ranked customers.
    """
    totals = sales.groupBy("cliente_id").agg(F.sum(sale_cents()).alias("cents"))
    ranked = add_global_running_sums(
        totals.filter(F.col("cliente_id").isNotNull() & (F.col("cents") > 0)),
        [F.desc("cents"), "cliente_id"],
        {"place": F.lit(1), "running": F.col("cents")},
    )
    preceding_total_x100 = from_cents(F.col("running") - F.col("cents")) * 100
    grand_total = from_cents(F.col("running_overall"))
    return ranked.select(
        "cliente_id",
        "place",
        from_cents(F.col("cents")).alias("total"),
        from_cents(F.col("running")).alias("running_total"),
        F.when(preceding_total_x100 < grand_total * a_percent, "A")
        .when(preceding_total_x100 < grand_total * b_percent, "B")
        .otherwise("C")
        .alias("abc"),
    )


def compute_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score customers by exact recency, frequency and monetary quintile for sales before ``as_of``.

    A customer strictly outranks at least a fifth of all customers if and only if their value is
    above the first quintile cutoff. Twelve cutoffs therefore give all scores without a full ranking.
    """
    eligible_sales = sales.filter(
        F.col("cliente_id").isNotNull() & (F.col("data_venda") < as_of)
    )
    customers = checkpoint_to_workspace(
        aggregate_by_customer_day(eligible_sales)
        .groupBy("cliente_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("data_venda")).alias("recency_days"),
            F.count("*").alias("frequency"),
            sum_or_zero("cents").alias("cents"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("cents"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quantiles = {
        f"cut_{level}": Fraction(level, RFM_LEVELS) for level in range(1, RFM_LEVELS)
    }
    cutoffs = {
        score: values
        for score, *values in compute_exact_quantiles(
            unpivoted, ["score"], "merit", quantiles
        ).collect()
    }

    def assign_quintile(score: str) -> Column:
        return sum(
            (
                (metrics[score] > cutoff).cast("int")
                for cutoff in cutoffs.get(score, [])
            ),
            F.lit(1),
        )

    return customers.select(
        "cliente_id",
        "recency_days",
        "frequency",
        from_cents(F.col("cents")).alias("monetary"),
        *[assign_quintile(score).alias(score) for score in metrics],
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute buyers, retention and revenue by first-purchase month and months elapsed since."""
    valid_sales = sales.dropna(subset=["cliente_id", "data_venda"])
    customer_months = valid_sales.groupBy("cliente_id", sale_month()).agg(
        F.sum(sale_cents()).alias("cents")
    )
    first_month = F.min("month_start").over(Window.partitionBy("cliente_id"))
    customer_months = customer_months.withColumn("cohort", first_month)
    months_since = (
        F.months_between("month_start", "cohort").cast("int").alias("months_since")
    )
    cohort_months = customer_months.groupBy("cohort", months_since).agg(
        F.count("*").alias("buyers"), from_cents(sum_or_zero("cents")).alias("total")
    )
    # Every cohort member buys in the first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    return cohort_months.select(
        "cohort",
        "months_since",
        "buyers",
        cohort_size.alias("cohort_size"),
        (F.col("buyers") / cohort_size).alias("retention"),
        "total",
    )


def aggregate_sales_by_age_band(sales: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate monthly sales metrics by the buyer's age band on the sale date.

    Ages that are missing or outside ``AGE_BANDS`` are grouped as 'unknown'.
    """
    birth_date = F.min(parse_iso_date(F.col("data_nascimento"))).alias("born")
    birth_dates = register.groupBy("cliente_id").agg(birth_date)
    sales_with_age = (
        aggregate_by_customer_day(sales)
        .join(birth_dates, "cliente_id", "left")
        .withColumn("age", age_in_years(F.col("born"), F.col("data_venda")))
    )
    bands = [
        F.when(F.col("age").between(low, high), f"{low}-{high}")
        for low, high in AGE_BANDS
    ]
    band = F.coalesce(*bands, F.lit("unknown")).alias("age_band")
    aggregated = sales_with_age.groupBy(sale_month(), band).agg(*merge_partial_aggs())
    return aggregated.select("month_start", "age_band", *finalize_metrics())
