"""Daily demand forecast per product: baseline daily volume times the product's average daily share.

The full history is used, with exponentially decaying weights. The baseline is a weighted median
and product sales are normalized by each day's volume, so a spike has no more influence than an
ordinary day. Days without sales are treated as closed and ignored.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fechadia.functions.money import sum_or_zero
from fechadia.schemas import INT, record
from fechadia.storage.datasets import create_literal_df
from fechadia.storage.workspace import checkpoint_to_workspace

# Shares are summed as fixed-point integers to make the forecast deterministic.
_FIXED_POINT_SCALE = 2**52
_DAY_WEIGHT_SCHEMA = record(day=INT, parts_per_sale=DoubleType())


def forecast_demand(
    sales: DataFrame, cutoff: date, horizon_days: int, half_life_days: int = 28
) -> DataFrame:
    """Forecast daily sale counts from ``cutoff`` onward for each product sold before it.

    Each row has the ``forecast``, the ``actual`` count and a seasonal ``naive`` forecast that
    repeats the last week. Sales on or after the cutoff affect only ``actual``.
    """
    day, demand = F.col("day"), F.col("count")
    daily_counts = checkpoint_to_workspace(
        sales.dropna(subset=["produto_id"])
        .filter(F.col("data_venda") < cutoff + timedelta(horizon_days))
        .groupBy("produto_id", F.datediff("data_venda", F.lit(cutoff)).alias("day"))
        .count()
    )
    # Totals and weights have one small row per day, so they are safe to collect and broadcast.
    daily_totals = dict(
        sorted(daily_counts.filter(day < 0).groupBy(day).agg(F.sum(demand)).collect())
    )
    weekly_baseline, sale_weights = _estimate_weekly_baseline(
        daily_totals or {-1: 1}, half_life_days
    )
    weights = create_literal_df(
        sales.sparkSession, zip(daily_totals, sale_weights), _DAY_WEIGHT_SCHEMA
    )

    demand_by_day = [
        sum_or_zero(F.when(day == n, demand)) for n in range(-7, horizon_days)
    ]
    product_stats = (
        daily_counts.join(F.broadcast(weights), "day", "left")
        .groupBy("produto_id")
        .agg(
            (
                F.sum(F.floor(demand * F.col("parts_per_sale"))) / _FIXED_POINT_SCALE
            ).alias("share"),
            F.array(demand_by_day).alias("from_last_week"),
        )
        .dropna(subset=["share"])
    )
    forecast_grid = product_stats.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    return forecast_grid.select(
        "produto_id",
        F.date_add(F.lit(cutoff), day).alias("data_venda"),
        F.col("from_last_week")[day + 7].alias("actual"),
        F.col("from_last_week")[day % 7].alias("naive"),
        (F.col("share") * F.lit(weekly_baseline)[day % 7]).alias("forecast"),
    )


def _estimate_weekly_baseline(
    sizes: Mapping[int, int], half_life_days: int
) -> tuple[list[float], list[float]]:
    """Return baseline volumes for the seven days from the cutoff, and each past day's weight per sale."""
    days, volumes = np.array(list(sizes.items())).T
    decay = 0.5 ** ((days.max() - days) / half_life_days)
    seasonality = np.array(
        [
            np.median(samples) if len(samples := volumes[days % 7 == n]) else 0
            for n in range(7)
        ]
    )
    levels = volumes / seasonality[days % 7]
    sort_order = np.argsort(levels)
    median_level = levels[
        sort_order[np.searchsorted(np.cumsum(decay[sort_order]), decay.sum() / 2)]
    ]
    weights = decay * seasonality[days % 7]
    return (median_level * seasonality).tolist(), (
        _FIXED_POINT_SCALE * weights / weights.sum() / volumes
    ).tolist()
