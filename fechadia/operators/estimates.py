"""Approximate aggregates from bounded-size sketches, and deterministic sampling."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fechadia.functions.dates import sale_month
from fechadia.functions.money import from_cents, sale_cents
from fechadia.operators.ordered import add_running_sums, ceil_share
from fechadia.schemas import AMOUNT, DATE, LONG, record
from fechadia.session import get_shuffle_partitions

BUYER_SKETCH_SCHEMA = record(
    produto_id=LONG, data_venda=DATE, sale_rows=LONG, buyers=BinaryType()
)

# 2^13 registers give a standard error of about 1.1% in at most 8 KiB (far less at low cardinality).
_SKETCH_LOG_SIZE = 13
_TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_NULL_DATE_SENTINEL = -(2**31)


def build_daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Count sales and build a HyperLogLog sketch of buyers per product and day."""
    valid_sales = sales.select("produto_id", "data_venda", "cliente_id").dropna()
    return valid_sales.groupBy("produto_id", "data_venda").agg(
        F.count("*").alias("sale_rows"),
        F.hll_sketch_agg("cliente_id", _SKETCH_LOG_SIZE).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each product's distinct buyers per month and overall."""
    product = F.col("produto_id")
    month = F.col("month_start")
    sketches_with_month = sketches.select("*", sale_month())
    grouped = sketches_with_month.groupingSets(
        [[product, month], [product]], product, month
    )
    merged = grouped.agg(
        F.sum("sale_rows").alias("sale_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return merged.select(
        F.when(month.isNull(), "all").otherwise("month").alias("grain"), "*"
    )


def estimate_ticket_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each product's p50, p90 and p99 sale amount to within ``rank_error`` in rank."""
    quantiles = F.percentile_approx(
        sale_cents(), list(_TICKET_QUANTILES.values()), round(1 / rank_error)
    )
    product_stats = (
        sales.dropna(subset=["valor"])
        .groupBy("produto_id")
        .agg(F.count("*").alias("amounts"), quantiles.alias("cents"))
    )
    quantile_columns = [
        from_cents(F.col("cents")[index], AMOUNT).alias(name)
        for index, name in enumerate(_TICKET_QUANTILES)
    ]
    return product_stats.select("produto_id", "amounts", *quantile_columns)


def sample_sales_by_day(sales: DataFrame, rate: Fraction, seed: int) -> DataFrame:
    """Uniformly sample exactly ``rate`` of each day's distinct sale IDs, rounded up.

    IDs are selected in seeded hash order, so the sample is independent of row order and duplicates.
    Hashes are split into ranges, and only ranges that contribute to the sample are sorted.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"rate must be above 0 and at most 1, not {rate}")
    day = F.coalesce(F.unix_date("data_venda"), F.lit(_NULL_DATE_SENTINEL)).alias("day")
    sale_ids = sales.dropna(subset=["venda_id"]).select("data_venda", day, "venda_id")
    sample_hash = F.xxhash64(F.lit(seed), "day", "venda_id")

    # Use enough ranges that even a single day's sample fills every shuffle partition.
    range_bits = int(get_shuffle_partitions(sales.sparkSession) / rate).bit_length()
    population = F.col("draw_no_overall")
    sample_size = ceil_share(population, rate)
    ranked = add_running_sums(
        sale_ids,
        keys=["day"],
        order=[sample_hash, "venda_id"],
        block=F.shiftright(sample_hash, 64 - range_bits),
        sums={"draw_no": F.lit(1)},
        wanted_blocks=F.col("draw_no_before") < sample_size,
        distinct=True,
    )
    return ranked.filter(F.col("draw_no") <= sample_size).select(
        "data_venda", "draw_no", "venda_id", population.alias("population")
    )
