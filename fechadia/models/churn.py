"""Churn prediction: logistic regression on whether a customer buys nothing within the horizon.

Peak days such as Black Friday attract even customers who have otherwise churned. Rather than
special-casing those dates, purchases on busy days are down-weighted, and the model learns how much
a period's traffic peaks (the ``crowding`` feature) reduce its churn rate.
"""

import math
from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce
from statistics import mean, median

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.functions.money import sum_or_zero
from fechadia.storage.workspace import checkpoint_to_workspace

_LOOKBACK_DAYS = {"activity_30": 30, "activity_90": 90}
_FEATURES = ["recency_days", *_LOOKBACK_DAYS]
# Day weights are quantized to integers so that activity sums, and thus the model, are deterministic.
_DAY_QUANTIZATION_SCALE = 16
# Offsets of the training snapshots before the cutoff, in multiples of the horizon.
_TRAINING_CUTOFF_HORIZONS = (1, 1.5, 2)


def get_purchase_days(sales: DataFrame) -> DataFrame:
    """Return the distinct dates on which each customer has a sale, regardless of amount."""
    return sales.select("cliente_id", "data_venda").dropna().distinct()


def count_daily_buyers(purchase_days: DataFrame, cutoff: date) -> dict[int, int]:
    """Return buyer counts keyed by days before ``cutoff``, collecting only one row per date."""
    days_ago = F.datediff(F.lit(cutoff), "data_venda")
    return dict(purchase_days.filter(days_ago > 0).groupBy(days_ago).count().collect())


def customer_activity(
    purchase_days: DataFrame,
    cutoff: date,
    horizon_days: int,
    daily_buyers: Mapping[int, int],
) -> DataFrame:
    """Return activity features and the ``churned`` label for customers who bought before ``cutoff``.

    A customer has churned if they have no sale in the ``horizon_days`` starting at the cutoff.
    A day with the median ``daily_buyers`` count has a relative weight of 1, and a day with three
    times as many buyers has 1/5.
    """
    median_buyers = median(daily_buyers.values() or [1])
    lookback = range(max(_LOOKBACK_DAYS.values()) + 1)
    weights = [
        round(
            2
            * _DAY_QUANTIZATION_SCALE
            / (1 + (daily_buyers.get(n, 0) / median_buyers) ** 2)
        )
        for n in lookback
    ]
    days_ago = F.datediff(F.lit(cutoff), "data_venda")
    day_weight = F.expr(f"array{tuple(weights)}")[days_ago]
    activity_columns = [
        sum_or_zero(F.when(days_ago.between(1, window_days), day_weight)).alias(name)
        for name, window_days in _LOOKBACK_DAYS.items()
    ]
    return (
        purchase_days.filter(F.col("data_venda") < cutoff + timedelta(horizon_days))
        .groupBy("cliente_id")
        .agg(
            F.min(F.when(days_ago > 0, days_ago)).alias("recency_days"),
            (F.min(days_ago) > 0).alias("churned"),
            *activity_columns,
        )
        .dropna(subset=["recency_days"])
    )


def build_training_examples(
    purchase_days: DataFrame,
    cutoff: date,
    horizon_days: int,
    daily_buyers: Mapping[int, int],
) -> DataFrame:
    """Union ``customer_activity`` snapshots at earlier cutoffs whose labels are known by ``cutoff``.

    ``crowding`` is the log ratio of mean to median daily buyers in the label window.
    """

    def build_snapshot(offset_days: int) -> DataFrame:
        snapshot_cutoff = cutoff - timedelta(offset_days)
        shifted_buyers = {
            days_ago - offset_days: n for days_ago, n in daily_buyers.items()
        }
        horizon_buyers = [
            n for days_ago, n in shifted_buyers.items() if -horizon_days < days_ago <= 0
        ] or [1]
        crowding = F.lit(math.log(mean(horizon_buyers) / median(horizon_buyers))).alias(
            "crowding"
        )
        activity = customer_activity(
            purchase_days, snapshot_cutoff, horizon_days, shifted_buyers
        )
        return activity.select("*", F.lit(snapshot_cutoff).alias("cutoff"), crowding)

    return reduce(
        DataFrame.union,
        [build_snapshot(round(n * horizon_days)) for n in _TRAINING_CUTOFF_HORIZONS],
    )


def train_churn(examples: DataFrame, model_path: str) -> None:
    """Fit the churn model on the output of ``build_training_examples`` and save it.

    Identical examples are aggregated into one weighted row, so the cost of fitting is roughly
    independent of the number of customers.
    """
    weighted_examples = examples.groupBy(*_FEATURES, "crowding", "churned").count()
    # One pseudo-example per class keeps the fit well defined when a class is missing from the data.
    prior = examples.sparkSession.range(2).select(
        *[F.lit(0) for _ in _FEATURES], F.lit(0.0), F.col("id") == 1, F.lit(1)
    )
    # Sorting fixes the summation order, which makes the coefficients reproducible.
    training_data = checkpoint_to_workspace(
        weighted_examples.union(prior).orderBy(weighted_examples.columns)
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.001, standardization=False, tol=1e-5
    )
    label = F.col("churned").cast("double").alias("label")
    model = estimator.fit(
        training_data.select(_feature_vector(F.col("crowding")), label, "count")
    )
    model.write().overwrite().save(model_path)


def predict_churn(
    activity: DataFrame, model_path: str, crowding: float = 0.0
) -> DataFrame:
    """Add ``churn_probability`` from the saved model, assuming the given ``crowding`` for the period."""
    with_features = activity.select("*", _feature_vector(F.lit(crowding)))
    predictions = LogisticRegressionModel.load(model_path).transform(with_features)
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return predictions.select(*activity.columns, probability.alias("churn_probability"))


def _feature_vector(crowding: Column) -> Column:
    log_activity = [
        F.log1p(F.col(name) / _DAY_QUANTIZATION_SCALE) for name in _LOOKBACK_DAYS
    ]
    return array_to_vector(
        F.array(crowding, F.log1p("recency_days"), *log_activity)
    ).alias("features")
