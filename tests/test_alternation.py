"""Tests for training the ALS recommender without shuffling customer factors."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from fechadia.models.recommendations import purchase_history, train_recommender
from fechadia.session import session_setting
from fechadia.storage.workspace import checkpoint_to_workspace


def generate_purchase_history(spark, n_sales):
    """Generate synthetic purchases of 150 products with 64-bit IDs, with 10% from customer 1."""
    customer_id = F.when(F.col("id") % 10 == 0, 1).otherwise(
        F.xxhash64(F.col("id") % 4001)
    )
    product_id = F.xxhash64(F.pmod(F.hash("id"), F.lit(150)))
    purchases_df = (
        spark.range(n_sales)
        .select(customer_id, product_id)
        .toDF("cliente_id", "produto_id")
    )
    return checkpoint_to_workspace(purchase_history(purchases_df))


def test_small_catalogue_skips_block_als_iterations(spark, tmp_path):
    with mock.patch.object(
        ALS, "_fit", autospec=True, side_effect=ALS._fit
    ) as als_fit_spy:
        train_recommender(generate_purchase_history(spark, 300), str(tmp_path), steps=2)
    assert sum(call.args[0].getMaxIter() for call in als_fit_spy.call_args_list) == 0


@pytest.mark.parametrize(("sales", "partitions"), [(20_000, 3), (500_000, 1)])
def test_aggregated_normal_equations_match_mllib_als(
    spark, tmp_path, sales, partitions
):
    history_df = generate_purchase_history(spark, sales)
    with session_setting(spark, "spark.sql.shuffle.partitions", partitions):
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            train_recommender(history_df, f"{tmp_path}/sums", steps=3)
            train_recommender(history_df, f"{tmp_path}/blocks", steps=3, task_bytes=0)
    for key in ("cliente_id", "produto_id"):
        actual, expected = (
            spark.read.parquet(f"{tmp_path}/{strategy}/{key}")
            .toArrow()
            .sort_by(key)
            .to_pydict()
            for strategy in ("sums", "blocks")
        )
        assert actual[key] == expected[key]
        np.testing.assert_allclose(actual["factors"], expected["factors"], atol=1e-6)
