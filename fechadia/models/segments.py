"""Customer segmentation: k-means on purchase frequency, average amount and items per purchase day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fechadia.operators.summaries import aggregate_by_customer_day
from fechadia.schemas import INT, record
from fechadia.storage.datasets import create_literal_df, publish, read_published

FEATURE_COLUMNS = ("sale_days", "mean_valor", "rows_per_day")

# A segment's centroid in log-feature space, and the weights that standardize each feature.
SEGMENT_SCHEMA = record(
    segment=INT, centre=ArrayType(DoubleType()), weights=ArrayType(DoubleType())
)


def build_customer_features(sales: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each customer with at least one dated purchase."""
    purchases = sales.filter(F.col("valor") > 0).dropna(
        subset=["cliente_id", "data_venda"]
    )
    return (
        aggregate_by_customer_day(purchases)
        .groupBy("cliente_id")
        .agg(
            F.count("*").alias("sale_days"),
            (F.sum("cents") / (100 * F.sum("amounts"))).alias("mean_valor"),
            (F.sum("amounts") / F.count("*")).alias("rows_per_day"),
        )
    )


def train_segments(
    features: DataFrame, model_path: str, segments: int = 5, seed: int = 0
) -> None:
    """Fit up to ``segments`` clusters and publish one ``SEGMENT_SCHEMA`` row per cluster."""
    log_features = _log_features()
    # Rounding error can give a constant feature a tiny nonzero stddev, and therefore a huge weight.
    stddev_columns = [
        F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0.0)
        for x in log_features
    ]
    stats = features.agg(
        F.count("*"), F.array(*map(F.avg, log_features)), F.array(stddev_columns)
    )
    customer_count, means, stddevs = stats.first()
    model_rows = []
    if customer_count:
        weights = [1 / stddev if stddev else 0.0 for stddev in stddevs]
        standardized = F.array(
            [
                (x - mean) * weight
                for x, mean, weight in zip(log_features, means, weights)
            ]
        )
        # The block solver fails when there are fewer distinct points than clusters.
        estimator = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, solver="row")
        model = estimator.fit(
            features.select(array_to_vector(standardized).alias("features"))
        )
        model_rows = [
            (segment, (centroid * stddevs + means).tolist(), weights)
            for segment, centroid in enumerate(model.clusterCenters())
        ]
    publish(
        create_literal_df(features.sparkSession, model_rows, SEGMENT_SCHEMA), model_path
    )


def assign_segments(features: DataFrame, model_path: str) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid, including for customers unseen in training."""
    model_rows = sorted(
        read_published(features.sparkSession, model_path, SEGMENT_SCHEMA).collect()
    )
    squared_distances = [
        sum(
            (((x - c) * w) ** 2 for x, c, w in zip(_log_features(), centroid, weights)),
            F.lit(0.0),
        )
        for _, centroid, weights in model_rows
    ]
    distance_array = F.array(squared_distances).cast("array<double>")
    nearest_segment = F.array_position(distance_array, F.array_min(distance_array)) - 1
    return features.withColumn("segment", nearest_segment.cast("int"))


def _log_features() -> list[Column]:
    return [F.log1p(name) for name in FEATURE_COLUMNS]
