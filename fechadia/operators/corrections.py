"""Resolve the current state of sales: deduplicate resent rows, apply corrections and cancellations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fechadia.functions.dates import sale_month
from fechadia.functions.money import from_cents, sale_cents, sum_or_zero, to_cents
from fechadia.operators.skew import lookup_join
from fechadia.operators.summaries import BALANCE_KEYS
from fechadia.schemas import DELETE, RECEIVED_SALE_SCHEMA, TOTAL
from fechadia.session import get_shuffle_partitions
from fechadia.storage.workspace import checkpoint_to_workspace


def get_latest_sale_versions(sales: DataFrame) -> DataFrame:
    """Return each sale's last received row and its number of ``copies``, keeping all null-id rows."""
    null_id_sales = sales.filter(F.isnull("venda_id")).select(
        *RECEIVED_SALE_SCHEMA.names, F.lit(1)
    )
    return _deduplicate_by_sale_id(sales).union(null_id_sales)


def _deduplicate_by_sale_id(sales: DataFrame) -> DataFrame:
    """Keep the latest row for each non-null ``venda_id``.

    Uses an aggregation rather than a window, so each task shuffles one row per sale regardless of
    the number of duplicates.
    """
    return (
        sales.filter(F.col("venda_id").isNotNull())
        .groupBy("venda_id")
        .agg(
            F.max(_sale_version_struct()).alias("version"), F.count("*").alias("copies")
        )
        .select("venda_id", "version.*", "copies")
        .select(*RECEIVED_SALE_SCHEMA.names, "copies")
    )


def get_latest_adjustments(adjustments: DataFrame) -> DataFrame:
    """Return each sale's latest adjustment, with its ``cancels`` flag, ``new_valor`` and ``new_day``."""
    latest = adjustments.groupBy("venda_id").agg(
        F.max(_adjustment_struct()).alias("latest")
    )
    return latest.select("venda_id", "latest.*")


def compute_balance_restatement(sales: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Return before and after totals and counts for each product and day changed by adjustments.

    Sales are pre-aggregated by original and adjusted date, so only the aggregates are exploded
    and booked on both dates.
    """
    latest_adjustments = checkpoint_to_workspace(get_latest_adjustments(adjustments))
    with_adjustments = lookup_join(
        sales, latest_adjustments, "venda_id", few_matches=True
    )
    movements = with_adjustments.groupBy(
        *BALANCE_KEYS, F.coalesce("new_day", "data_venda").alias("to_day")
    ).agg(
        F.sum(sale_cents()).alias("cents_before"),
        F.sum(F.when(_is_not_cancelled(), _adjusted_cents())).alias("cents_after"),
        F.count("venda_id").alias("count_before"),
        F.count(F.when(_is_not_cancelled(), F.col("venda_id"))).alias("count_after"),
    )

    is_after = F.col("after")
    bookings = movements.withColumn("after", F.explode(F.lit([False, True])))
    booking_date = (
        F.when(is_after, F.col("to_day"))
        .otherwise(F.col("data_venda"))
        .alias("data_venda")
    )
    daily_balances = bookings.groupBy("produto_id", booking_date).agg(
        from_cents(sum_or_zero(F.when(~is_after, F.col("cents_before")))).alias(
            "total_before"
        ),
        from_cents(sum_or_zero(F.when(is_after, F.col("cents_after")))).alias(
            "total_after"
        ),
        sum_or_zero(F.when(~is_after, F.col("count_before"))).alias("count_before"),
        sum_or_zero(F.when(is_after, F.col("count_after"))).alias("count_after"),
    )
    difference = (F.col("total_after") - F.col("total_before")).cast(TOTAL)
    has_changed = (difference != 0) | (F.col("count_before") != F.col("count_after"))
    return daily_balances.filter(has_changed).withColumn("difference", difference)


def build_revenue_bridge(sales: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Reconcile each month's ``received`` revenue to its ``settled`` revenue as signed deltas.

    ``resent`` removes all but the latest version of each sale. Adjustments then cancel sales,
    correct their amounts, and move them between months (``redated``).
    """
    # Both sides have one row per sale and are already partitioned by the join key.
    latest_adjustments = get_latest_adjustments(adjustments)
    keyed_sales = _deduplicate_by_sale_id(sales).join(
        latest_adjustments, "venda_id", "left"
    )
    with_adjustments = keyed_sales.unionByName(
        sales.filter(F.isnull("venda_id")), allowMissingColumns=True
    )
    to_month = F.trunc(F.coalesce("new_day", "data_venda"), "month").alias("to_month")
    movements = checkpoint_to_workspace(
        with_adjustments.groupBy(sale_month(), to_month).agg(
            F.sum(sale_cents()).alias("latest"),
            F.sum(F.when(_is_not_cancelled(), sale_cents())).alias("standing"),
            F.sum(F.when(_is_not_cancelled(), _adjusted_cents())).alias("adjusted"),
        )
    )
    stage_amounts = (
        sales.select(sale_month(), sale_cents().alias("all"))
        .unionByName(movements.drop("to_month"), allowMissingColumns=True)
        .unionByName(
            movements.select("to_month", "adjusted").toDF("month_start", "moved"),
            allowMissingColumns=True,
        )
    )

    def compute_delta(before: str, after: str) -> Column:
        return from_cents(sum_or_zero(after) - sum_or_zero(before))

    return stage_amounts.groupBy("month_start").agg(
        from_cents(sum_or_zero("all")).alias("received"),
        compute_delta("all", "latest").alias("resent"),
        compute_delta("latest", "standing").alias("cancelled"),
        compute_delta("standing", "adjusted").alias("corrected"),
        compute_delta("adjusted", "moved").alias("redated"),
        from_cents(sum_or_zero("moved")).alias("settled"),
    )


def compute_bookings_by_period(
    sales: DataFrame, adjustments: DataFrame, period: Column
) -> DataFrame:
    """Return signed ``cents`` and ``ids`` entries by ``period_start``, product and sale month.

    Summed up to any arrival ``period``, the entries match the latest sale versions with the latest
    adjustments as of that period. Each update to a sale reverses its previous state and books the
    new one. Sales are first deduplicated to one version and one adjustment per period, so the
    number of periods limits the size of each window partition.

    ``period`` must be non-decreasing in ``recebido_em``. An update with nothing to book produces a
    row that is null except for its period, so that no period is missing.
    """
    period = period.alias("period_start")
    has_id = F.isnotnull("venda_id")
    period_adjustments = adjustments.groupBy("venda_id", period).agg(
        F.max(_adjustment_struct()).alias("decision")
    )
    events = _get_versions_by_period(sales, period).unionByName(
        period_adjustments, allowMissingColumns=True
    )
    # These rows compress well, so coalescing partitions by size would give each task more to sort.
    events = events.repartition(
        get_shuffle_partitions(sales.sparkSession), "venda_id", "pool"
    )
    sale_window = Window.partitionBy("venda_id", "pool").orderBy("period_start")
    latest_columns = {
        "version": F.last("version", ignorenulls=True),
        "decision": F.max("decision"),
    }
    forward_filled = events.withColumns(
        {name: value.over(sale_window) for name, value in latest_columns.items()}
    )

    def build_entry(sign: int) -> Column:
        month = F.trunc(F.coalesce("new_day", "data_venda"), "month").alias(
            "month_start"
        )
        cents = _adjusted_cents(F.col("cents"))
        id_count = has_id.cast("int")
        deltas = (sign * cents).alias("cents"), (sign * id_count).alias("ids")
        return F.when(
            F.isnotnull("version") & _is_not_cancelled(),
            F.struct("produto_id", month, *deltas),
        )

    reversal = F.lag(F.when(has_id, build_entry(-1))).over(sale_window)
    entries = F.array_compact(F.array(build_entry(1), reversal)).alias("entries")
    states = forward_filled.select("*", "version.*", "decision.*")
    return states.select("period_start", entries).select(
        "period_start", F.inline_outer("entries")
    )


def _get_versions_by_period(sales: DataFrame, period: Column) -> DataFrame:
    """Return the latest ``version`` (product, date and cents) of each sale in each period.

    Rows with a null id are not deduplicated. The same aggregation sums them into one ``pool`` per
    product and month.
    """
    has_null_id = F.isnull("venda_id")
    pool_key = F.when(has_null_id, F.struct("produto_id", sale_month())).alias("pool")
    latest = sales.groupBy("venda_id", pool_key, period).agg(
        F.max(_sale_version_struct()).alias("latest"),
        F.sum(F.when(has_null_id, sale_cents())).alias("pooled"),
    )
    cents = F.coalesce("pooled", sale_cents()).alias("cents")
    version = F.struct("produto_id", "data_venda", cents).alias("version")
    return latest.select("*", "latest.*").select(
        "venda_id", "pool", "period_start", version
    )


def _sale_version_struct() -> Column:
    """Return a sale struct with fields ordered so that ``max`` selects the latest version."""
    return F.struct("recebido_em", "valor", "data_venda", "cliente_id", "produto_id")


def _adjustment_struct() -> Column:
    """Return an adjustment struct with fields ordered so that ``max`` selects the latest one."""
    return F.struct(
        "ajustado_em",
        "ajuste_id",
        (F.col("operacao") == DELETE).alias("cancels"),
        F.col("valor").alias("new_valor"),
        F.col("data_venda").alias("new_day"),
    )


def _is_not_cancelled() -> Column:
    return ~F.col("cancels").eqNullSafe(True)


def _adjusted_cents(original_cents: Column | None = None) -> Column:
    original_cents = sale_cents() if original_cents is None else original_cents
    return F.coalesce(to_cents(F.col("new_valor")), original_cents)
