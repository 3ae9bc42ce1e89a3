"""Data quality checks that explain and quantify possible errors in the daily reports."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fechadia.functions.dates import arrival_delay, sale_month
from fechadia.functions.figures import partial_sales_aggs
from fechadia.functions.money import (
    average_amount,
    from_cents,
    sale_cents,
    sales_total,
    sales_total_or_zero,
    sum_or_zero,
)
from fechadia.operators.corrections import get_latest_sale_versions
from fechadia.operators.ordered import compute_exact_quantiles
from fechadia.operators.skew import lookup_join
from fechadia.schemas import AMOUNT, SALE_SCHEMA, TOTAL
from fechadia.storage.workspace import checkpoint_to_workspace


def compute_daily_completeness(sales: DataFrame) -> DataFrame:
    """Return daily non-null counts per field, and two averages that nulls can cause to diverge."""
    daily_stats = sales.groupBy("data_venda").agg(
        *partial_sales_aggs(),
        F.count("*").alias("row_count"),
        F.count("cliente_id").alias("with_customer"),
        F.count("produto_id").alias("with_product"),
    )
    return daily_stats.select(
        "data_venda",
        "row_count",
        F.col("ids").alias("with_id"),
        "with_customer",
        "with_product",
        F.col("amounts").alias("with_amount"),
        average_amount(F.col("cents"), F.col("amounts")).alias("ticket_medio"),
        average_amount(F.col("cents"), F.col("ids"), TOTAL).alias("total_per_id"),
    )


def find_duplicate_register_ids(register: DataFrame) -> DataFrame:
    """Find duplicate customer IDs in the register, with their row and distinct name counts."""
    name_counts = (
        register.dropna(subset=["cliente_id"]).groupBy("cliente_id", "nome").count()
    )
    id_counts = name_counts.groupBy("cliente_id").agg(
        F.sum("count").alias("register_rows"), F.count("nome").alias("distinct_names")
    )
    return id_counts.filter(F.col("register_rows") > 1)


def compute_duplicate_id_overstatement(
    register: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute how much each ID from ``find_duplicate_register_ids`` inflates the customer summary."""
    buyers = sales.groupBy("cliente_id").agg(
        F.count("*").alias("sale_rows"), F.sum(sale_cents()).alias("cents")
    )
    duplicate_ids = find_duplicate_register_ids(register).join(
        buyers, "cliente_id", "left"
    )
    overstated = from_cents((F.col("register_rows") - 1) * F.col("cents"))
    return (
        duplicate_ids.fillna(0, ["sale_rows", "cents"])
        .withColumn("overstated", overstated)
        .drop("cents")
    )


def find_unidentified_buyers(sales: DataFrame, register: DataFrame) -> DataFrame:
    """Find buyers reported without a name; ``reason`` is 'no_id', 'unregistered' or 'no_name'."""
    buyers = sales.groupBy("cliente_id").agg(
        F.count("*").alias("sale_rows"),
        sales_total().alias("total"),
        F.min("data_venda").alias("first_sale"),
        F.max("data_venda").alias("last_sale"),
    )
    registered = register.groupBy("cliente_id").agg(
        F.bool_or(F.isnull("nome")).alias("nameless")
    )
    reason = (
        F.when(F.isnull("cliente_id"), "no_id")
        .when(F.isnull("nameless"), "unregistered")
        .when(F.col("nameless"), "no_name")
    )
    return (
        buyers.join(registered, "cliente_id", "left")
        .select("cliente_id", reason.alias("reason"), *buyers.columns[1:])
        .dropna(subset=["reason"])
    )


def find_double_charges(sales: DataFrame) -> DataFrame:
    """Find charges with the same customer, product, date and amount but different sale IDs."""
    charge_keys = ["cliente_id", "produto_id", "data_venda", "valor"]
    distinct_sales = (
        sales.filter(F.col("valor") > 0).select(SALE_SCHEMA.names).dropna().distinct()
    )
    charge_counts = distinct_sales.groupBy(charge_keys).agg(
        F.count("*").alias("charges"),
        F.min("venda_id").alias("first_id"),
        F.max("venda_id").alias("last_id"),
    )
    excess = from_cents((F.col("charges") - 1) * sale_cents())
    return charge_counts.filter(F.col("charges") > 1).withColumn("excess", excess)


def profile_arrival_delays(sales: DataFrame) -> DataFrame:
    """Count rows by sale month and arrival delay, with the cumulative share received by then."""
    valid_sales = sales.dropna(subset=["data_venda"])
    delays = valid_sales.groupBy(sale_month(), arrival_delay()).agg(
        F.count("*").alias("row_count"), sales_total_or_zero().alias("total")
    )
    month_window = Window.partitionBy("month_start")
    running_count = F.sum("row_count").over(month_window.orderBy("delay_days"))
    return delays.withColumn(
        "arrived_share", running_count / F.sum("row_count").over(month_window)
    )


def find_ticket_outliers(sales: DataFrame, factor: int) -> DataFrame:
    """Find sales of at least ``factor`` times their product's exact median positive amount."""
    valid_sales = sales.filter(F.col("valor") > 0).dropna(subset=["produto_id"])
    valid_sales = valid_sales.select(*SALE_SCHEMA.names, sale_cents().alias("cents"))
    medians = compute_exact_quantiles(
        valid_sales, ["produto_id"], "cents", {"median": Fraction(1, 2)}
    )
    sales_with_median = lookup_join(
        valid_sales, checkpoint_to_workspace(medians), "produto_id", "inner"
    )
    return sales_with_median.filter(F.col("cents") >= factor * F.col("median")).select(
        *SALE_SCHEMA.names,
        from_cents(F.col("median"), AMOUNT).alias("median_valor"),
        (F.col("cents") / F.col("median")).alias("ratio"),
    )


def find_excess_refunds(sales: DataFrame) -> DataFrame:
    """Find refund days where a customer's cumulative refunds for a product exceed payments to date.

    Resent sales are deduplicated to their latest version. Only customer-product pairs with a refund
    are processed, aggregated to one row per day.
    """
    keys = ["cliente_id", "produto_id"]
    cents = sale_cents()
    latest_sales = (
        get_latest_sale_versions(sales).select(*keys, "data_venda", "valor").dropna()
    )
    refunded_keys = checkpoint_to_workspace(
        sales.filter(F.col("valor") < 0).select(keys).distinct()
    )
    daily_totals = (
        lookup_join(latest_sales, refunded_keys, keys, "semi")
        .groupBy(*keys, "data_venda")
        .agg(
            sum_or_zero(F.when(cents > 0, cents)).alias("paid"),
            sum_or_zero(F.when(cents < 0, -cents)).alias("refund"),
        )
    )
    running_window = Window.partitionBy(keys).orderBy("data_venda")
    running_totals = daily_totals.select(
        *keys,
        "data_venda",
        from_cents(F.col("refund")).alias("refunded"),
        from_cents(F.sum("refund").over(running_window)).alias("refunded_so_far"),
        from_cents(F.sum("paid").over(running_window)).alias("paid_so_far"),
    )
    exceeds_payments = F.col("refunded_so_far") > F.col("paid_so_far")
    return running_totals.filter((F.col("refunded") > 0) & exceeds_payments)


def detect_volume_anomalies(
    sales: DataFrame,
    first_day: date | None = None,
    grace_days: int = 2,
    lookback_weeks: int = 4,
    factor: int = 2,
) -> DataFrame:
    """Compare each day's count of rows received within the grace period to its weekday baseline.

    The baseline is the median for that weekday over the previous ``lookback_weeks``, ignoring days
    with no on-time rows. ``alert`` is 'low' or 'high' when the count is off by more than a factor
    of ``factor``. Days with no rows are included if they have a baseline and any data has arrived
    since. If ``first_day`` is set, earlier days are excluded.
    """
    day = F.col("data_venda")
    row_count = F.col("count")
    weeks_later = F.col("weeks_later")
    if first_day:
        sales = sales.filter(day >= first_day - timedelta(weeks=lookback_weeks))
    last_arrival = sales.agg(F.max("recebido_em").cast("date")).scalar()
    daily_counts = sales.filter(arrival_delay() <= grace_days).groupBy(day).count()
    daily_stats = (
        daily_counts.withColumn(
            "weeks_later", F.explode(F.lit(list(range(lookback_weeks + 1))))
        )
        .groupBy(F.date_add(day, 7 * weeks_later).alias("data_venda"))
        .agg(
            sum_or_zero(F.when(weeks_later == 0, row_count)).alias("on_time_rows"),
            F.median(F.when(weeks_later > 0, row_count)).alias("usual_rows"),
        )
    )
    on_time = F.col("on_time_rows")
    baseline = F.col("usual_rows")
    alert = F.when(on_time * factor < baseline, "low").when(
        on_time > baseline * factor, "high"
    )
    with_alerts = daily_stats.filter((on_time > 0) | (day <= last_arrival)).withColumn(
        "alert", alert
    )
    return with_alerts.filter(day >= first_day) if first_day else with_alerts
