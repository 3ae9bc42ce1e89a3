"""Minimum covariance determinant (MCD) estimates for nested groups, computed without sampling.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(1999). Starting from the medians, each concentration step replaces a group's estimate with the
mean and scatter matrix of its nearest rows. Each step is a single aggregation: rows are summed
into narrow distance bins (``shell``), and only the bins are sorted. A group's rows are never
collected, regardless of its size.

A row's weight, from 0 to 1, is its measurement precision: its scatter is the group's scatter
divided by the weight. Coordinates must be scaled so that a variance of 1 is negligible. Every
scatter matrix is regularized by adding the identity, so a constant coordinate or many identical
rows can't make it singular.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.llm.text import null_safe_join_key
from fechadia.operators.skew import lookup_join
from fechadia.storage.workspace import materialize_as_parquet

_ESTIMATE_SCHEMA = (
    "stratum string, size long, center array<double>, scatter array<double>,"
    " precision array<double>, log_det double, progress double"
)
_SHELLS_PER_DOUBLING = 8
_MAX_STEPS = 20
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def robust_distances(
    df: DataFrame,
    group_cols: Sequence[str],
    dimensions: int,
    fitted: Column,
    support: float = 0.75,
    prior_rows: int = 100,
) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of ``point`` from its group's center.

    ``df`` must have a ``point`` array and a ``weight``; ``group_cols`` defines the nested groups.
    Estimates use the nearest ``support`` fraction of the distinct points that satisfy ``fitted``.
    Groups with no such points get null distances. Each group's estimate is shrunk toward its
    parent's, with equal weights at ``prior_rows`` rows, so small groups rely mostly on the parent
    estimate and large groups on their own.
    """
    strata = F.array(
        *[
            null_safe_join_key(*group_cols[:depth])
            for depth in range(len(group_cols) + 1)
        ]
    )
    distinct_points = (
        df.filter(fitted).select(strata.alias("strata"), "point", "weight").distinct()
    )
    points = materialize_as_parquet(distinct_points, "points")
    stratum_points = points.select(
        F.explode("strata").alias("stratum"), "point", "weight"
    )
    estimates = fit_mcd_estimates(stratum_points, dimensions, support)
    blended_estimates = _blend_estimates(
        points.select("strata").distinct(), estimates, prior_rows
    )
    with_estimates = lookup_join(
        df.withColumn("stratum", null_safe_join_key(*group_cols)),
        blended_estimates,
        "stratum",
    )
    return with_estimates.select(
        *df.columns, _squared_mahalanobis_distance(dimensions).alias("distance")
    )


def fit_mcd_estimates(points: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Return ``size``, ``center`` and a row-major ``scatter`` matrix for each ``stratum``.

    Iterates until no determinant changes by more than 0.5% plus a small-sample tolerance, for at
    most ``_MAX_STEPS`` iterations.
    """
    # The initial estimate ignores correlations, so use only the nearest half to exclude outliers.
    medians = materialize_as_parquet(_median_estimates(points, dimensions), "estimates")
    estimates = _concentration_step(points, medians, dimensions, support=0.5)
    for _ in range(_MAX_STEPS):
        estimates = _concentration_step(points, estimates, dimensions, support)
        if estimates.filter("progress > 1").isEmpty():
            break
    return estimates


def _concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    pairs = list(combinations_with_replacement(range(dimensions), 2))
    products = ["1", *[f"point[{i}]" for i in range(dimensions)]]
    products += [f"point[{i}] * point[{j}]" for i, j in pairs]
    moments = F.expr(
        f"array({', '.join(f'sum(weight * {product})' for product in products)})"
    )
    distance_bin = F.floor(
        F.log2(1 + _squared_mahalanobis_distance(dimensions)) * _SHELLS_PER_DOUBLING
    ).alias("shell")
    # Correct for the variance lost by truncating a normal sample to its nearest points.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )

    def update_estimate(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("shell")
        counts = bins["rows"].to_numpy()
        bin_fractions = np.clip(
            (support * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1
        )
        total_weight, *sums = bin_fractions @ np.array(bins["moments"].to_pylist())
        center = np.array(sums[:dimensions]) / total_weight
        second_moments = np.zeros((dimensions, dimensions))
        upper = np.triu_indices(dimensions)
        second_moments[upper] = second_moments.T[upper] = sums[dimensions:]
        covariance = (second_moments - total_weight * np.outer(center, center)) / (
            bin_fractions @ counts
        )
        scatter = consistency_factor * covariance + np.eye(dimensions)
        log_det = np.linalg.slogdet(scatter)[1]
        tolerance = 0.005 + 2 * dimensions / counts.sum()
        estimate = {
            "stratum": bins["stratum"][0].as_py(),
            "size": counts.sum(),
            "center": center,
            "scatter": scatter.ravel(),
            "precision": np.linalg.inv(scatter).ravel(),
            "log_det": log_det,
            "progress": abs(log_det - bins["log_det"][0].as_py()) / tolerance,
        }
        return pa.Table.from_pylist([estimate])

    current_estimates = estimates.select("stratum", "center", "precision", "log_det")
    bins = (
        lookup_join(points, current_estimates, "stratum", "inner")
        .groupBy("stratum", "log_det", distance_bin)
        .agg(F.count("*").alias("rows"), moments.alias("moments"))
    )
    return materialize_as_parquet(
        bins.groupBy("stratum").applyInArrow(update_estimate, _ESTIMATE_SCHEMA),
        "estimates",
    )


def chi_square_cdf(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the power series of the lower incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    powers = range(int(value) + 100)
    log_terms = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1) for k in powers
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, degrees: int) -> float:
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, degrees) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _squared_mahalanobis_distance(dimensions: int) -> Column:
    deviations = [f"(point[{i}] - center[{i}])" for i in range(dimensions)]
    terms = [
        f"{1 + (i < j)} * precision[{i * dimensions + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return F.expr(f"weight * ({' + '.join(terms)})")


def _median_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Compute initial estimates from each coordinate's median and IQR-based variance."""
    axes = range(dimensions)
    quartiles = points.groupBy("stratum").agg(
        *[
            F.expr(f"percentile_approx(point[{i}], array(0.25, 0.5, 0.75), 500) q{i}")
            for i in axes
        ]
    )
    variances = [f"(1 + pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2))" for i in axes]
    precision = [f"1 / {variances[i]}" if i == j else "0" for i in axes for j in axes]
    return quartiles.selectExpr(
        "stratum",
        f"array({', '.join(f'q{i}[1]' for i in axes)}) center",
        f"array({', '.join(precision)}) precision",
        f"ln({' * '.join(variances)}) log_det",
    )


def _blend_estimates(
    paths: DataFrame, estimates: DataFrame, prior_rows: int
) -> DataFrame:
    """Return each leaf stratum's ``center`` and ``precision``, shrunk toward its ancestors."""

    def blend_hierarchy(hierarchy: list[dict]) -> dict:
        center = np.array(hierarchy[0]["center"])
        scatter = np.array(hierarchy[0]["scatter"])
        # The root has no parent to shrink toward, so inflate its scatter for small samples instead.
        scatter *= 1 + prior_rows / hierarchy[0]["size"]
        for child in hierarchy[1:]:
            child_weight = 1 / (1 + (prior_rows / child["size"]) ** 2)
            shift = child["center"] - center
            between_scatter = (
                child_weight * (1 - child_weight) * np.outer(shift, shift).ravel()
            )
            scatter += child_weight * (child["scatter"] - scatter) + between_scatter
            center += child_weight * shift
        return {
            "center": center,
            "precision": np.linalg.inv(scatter.reshape(len(center), -1)).ravel(),
        }

    def blend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"stratum": row["leaf"], **blend_hierarchy(row["chain"])}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    leaf = F.element_at("strata", -1).alias("leaf")
    levels = paths.select(leaf, F.posexplode("strata").alias("depth", "stratum"))
    hierarchy = F.sort_array(
        F.collect_list(F.struct("depth", "size", "center", "scatter"))
    )
    level_estimates = lookup_join(levels, estimates, "stratum", "inner")
    hierarchies = level_estimates.groupBy("leaf").agg(hierarchy.alias("chain"))
    schema = "stratum string, center array<double>, precision array<double>"
    return materialize_as_parquet(
        hierarchies.mapInArrow(blend_batches, schema), "blended-estimates"
    )
