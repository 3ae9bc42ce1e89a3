"""Recommendations by alternating least squares on implicit feedback (Hu et al., ICDM 2008).

The model holds a vector of latent ``factors`` for every customer and product, trained on the full
history. Product pairs are never materialized, and every product is scored for every customer.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from fechadia.models.alternation import CONFIDENCE, REG_PARAM, fit_als, equation_bytes
from fechadia.operators.ordered import add_global_running_sums, get_top_k_per_group
from fechadia.operators.skew import lookup_join, measure_hash_table_bytes
from fechadia.schemas import LONG, record
from fechadia.session import get_shuffle_partitions
from fechadia.storage.datasets import create_empty_df, publish, read_published
from fechadia.storage.workspace import checkpoint_to_workspace

_FACTOR_SCHEMAS = {
    key: record(**{key: LONG}, factors=ArrayType(FloatType()))
    for key in ("cliente_id", "produto_id")
}
_RECOMMENDATION_SCHEMA = "cliente_id long, produto_id long, score double"
_PURCHASES_PER_BLOCK = 100_000
_SCORES_PER_BATCH = 2_000_000


def purchase_history(sales: DataFrame) -> DataFrame:
    """Count ``purchases`` per customer and product."""
    valid_sales = sales.dropna(subset=["cliente_id", "produto_id"])
    return valid_sales.groupBy("cliente_id", "produto_id").agg(
        F.count("*").alias("purchases")
    )


def train_recommender(
    history: DataFrame,
    model_path: str,
    rank: int = 16,
    steps: int = 8,
    task_bytes: int = 64 << 20,
) -> None:
    """Fit ``rank`` latent factors per customer and per product, and publish them as two tables.

    If the products' normal equations fit in ``task_bytes``, iterations shuffle no per-customer
    data. A larger catalogue is partitioned into blocks, and each iteration shuffles a customer's
    factors to every block they purchased from. Both strategies produce the same model.
    """
    spark = history.sparkSession
    row_count = history.count()
    if not row_count:
        for key, schema in _FACTOR_SCHEMAS.items():
            publish(create_empty_df(spark, schema), f"{model_path}/{key}")
        return

    # Spark ALS requires 32-bit ids, so map customers and products to sequential integers first.
    id_mappings = {key: _assign_integer_ids(history, key) for key in _FACTOR_SCHEMAS}

    def restore_ids(factors: DataFrame, key: str) -> DataFrame:
        return factors.join(id_mappings[key], "id").select(
            key, F.col("features").alias("factors")
        )

    ratings = history.withColumn("rating", F.log1p("purchases"))
    estimator = ALS(
        rank=rank, implicitPrefs=True, alpha=CONFIDENCE, regParam=REG_PARAM, seed=0
    )
    estimator.setNumBlocks(
        min(row_count // _PURCHASES_PER_BLOCK + 2, get_shuffle_partitions(spark))
    )
    if (
        steps > 0
        and equation_bytes(id_mappings["produto_id"].count(), rank) <= task_bytes
    ):
        initial_factors = restore_ids(
            _initial_factors(estimator, id_mappings["cliente_id"]), "cliente_id"
        )
        factor_tables = fit_als(ratings, initial_factors, rank, steps)
    else:
        for key, als_column in zip(_FACTOR_SCHEMAS, ("user", "item")):
            ratings = lookup_join(
                ratings, id_mappings[key].toDF(key, als_column), key, "inner"
            )
        model = estimator.setMaxIter(steps).fit(ratings)
        factor_tables = [
            restore_ids(model.userFactors, "cliente_id"),
            restore_ids(model.itemFactors, "produto_id"),
        ]
    for key, factors in zip(_FACTOR_SCHEMAS, factor_tables):
        publish(factors, f"{model_path}/{key}")


def recommend(
    history: DataFrame, model_path: str, k: int, slice_bytes: int = 64 << 20
) -> DataFrame:
    """Return up to ``k`` unpurchased products per customer, ranked by ``score``.

    The product factor table is measured and sent to tasks in slices of about ``slice_bytes``.
    Tasks emit only each customer's top ``k`` per slice.
    """
    spark = history.sparkSession
    customer_factors, product_factors = (
        read_published(spark, f"{model_path}/{key}", schema)
        for key, schema in _FACTOR_SCHEMAS.items()
    )
    n_slices = measure_hash_table_bytes(product_factors) // slice_bytes + 1
    candidates = []
    for slice_index in range(n_slices):
        in_slice = F.pmod(F.xxhash64("produto_id"), n_slices) == slice_index
        # The slice size limits each customer's collected list, even for the walk-in account.
        purchased = (
            history.filter(in_slice)
            .groupBy("cliente_id")
            .agg(F.collect_list("produto_id"))
        )
        customers = customer_factors.join(
            purchased.toDF("cliente_id", "bought"), "cliente_id", "left"
        )
        candidates.append(
            _top_k_in_slice(customers, product_factors.filter(in_slice).toArrow(), k)
        )
    order_by = [F.desc("score"), "produto_id"]
    top_k = get_top_k_per_group(
        reduce(DataFrame.union, candidates), "cliente_id", order_by, k
    )
    return top_k.select("cliente_id", "place", "produto_id", "score")


def _assign_integer_ids(history: DataFrame, key: str) -> DataFrame:
    indexed = add_global_running_sums(
        history.select(key).distinct(), [key], {"id": F.lit(1)}
    )
    return checkpoint_to_workspace(indexed.select(key, F.col("id").cast("int")))


def _initial_factors(estimator: ALS, customers: DataFrame) -> DataFrame:
    """Return the estimator's random initial user factors, which are independent of purchase history."""
    dummy_ratings = customers.select("id", "id", F.lit(1.0)).toDF(
        "user", "item", "rating"
    )
    return estimator.fit(dummy_ratings, {estimator.maxIter: 0}).userFactors


def _top_k_in_slice(customers: DataFrame, products: pa.Table, k: int) -> DataFrame:
    products = products.sort_by("produto_id")
    product_ids = products["produto_id"].to_numpy()
    product_factors = np.array(products["factors"].to_pylist())
    k = min(k, len(product_ids))

    def select_top_k(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Round so that floating-point noise does not break ties.
        scores = (np.stack(batch["factors"].to_numpy(False)) @ product_factors.T).round(
            6
        )
        purchased_ids = batch["bought"].flatten().to_numpy()
        positions = np.minimum(
            np.searchsorted(product_ids, purchased_ids), len(product_ids) - 1
        )
        matched = product_ids[positions] == purchased_ids
        scores[
            batch["bought"].value_parent_indices().to_numpy()[matched],
            positions[matched],
        ] = -np.inf
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        above = scores > kth_score
        tied = scores == kth_score
        top_k_mask = above | tied & (
            np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)
        )
        row_idx, col_idx = np.nonzero(top_k_mask & np.isfinite(scores))
        columns = [
            batch["cliente_id"].take(row_idx),
            product_ids[col_idx],
            scores[row_idx, col_idx],
        ]
        return pa.record_batch(columns, ["cliente_id", "produto_id", "score"])

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _SCORES_PER_BATCH // (len(product_ids) + 1) + 1
        for batch in batches:
            yield from (
                select_top_k(batch.slice(i, chunk_size))
                for i in range(0, len(batch), chunk_size)
                if k
            )

    return customers.mapInArrow(score_partition, _RECOMMENDATION_SCHEMA)
