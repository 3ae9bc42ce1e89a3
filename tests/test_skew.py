from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fechadia.operators.baskets import split_large_baskets
from fechadia.operators.skew import (
    BROADCAST_LIMIT,
    lookup_join,
    many_to_one_join,
    measure_hash_table_bytes,
    salted_join,
)
from fechadia.operators.summaries import build_customer_summary
from fechadia.session import session_setting
from fechadia.streaming.adjustment_match import join_within_window
from tests.support import (
    NOON,
    assert_rows,
    get_physical_plan,
    make_register_df,
    collect_row_counts,
    make_sale,
    make_sales_df,
)

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def plans_as_for_large_inputs(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            yield


@pytest.fixture
def rows(spark):
    """Return skewed rows: one third have key 7 and one third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    """Return two rows per key below 1,000 plus a null key, using int rather than long keys."""
    key = F.when(F.col("id") < 2000, F.col("id") % 1000).cast("int")
    return spark.range(2001).select(key.alias("key"), F.col("id").alias("found"))


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("hot_side", ["rows", "lookup"])
def test_lookup_and_salted_joins_match_plain_join(rows, lookup, hot_side, how):
    left, right = (rows, lookup) if hot_side == "rows" else (lookup, rows)
    expected = collect_row_counts(left.join(right, "key", how))
    assert_rows(lookup_join(left, right, "key", how), expected)
    assert_rows(salted_join(left, right, ["key"], how), expected)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    ("limit", "key_type"), [(1, "long"), (30_000, "long"), (30_000, "int")]
)
def test_prefiltering_unmatched_rows_preserves_join_result(
    spark, rows, lookup, limit, key_type, how
):
    lookup = lookup.withColumn("key", F.col("key").cast(key_type))
    with session_setting(spark, BROADCAST_LIMIT, limit):
        joined = lookup_join(rows, lookup, "key", how, few_matches=True)
    assert_rows(joined, collect_row_counts(rows.join(lookup, "key", how)))


def test_lookup_is_broadcast_only_within_size_limit(spark, rows, lookup):
    size_bytes = measure_hash_table_bytes(lookup.dropna())
    with session_setting(spark, BROADCAST_LIMIT, size_bytes):
        assert "Broadcast" in get_physical_plan(lookup_join(rows, lookup, "key"))
    with session_setting(spark, BROADCAST_LIMIT, size_bytes - 1):
        assert "Broadcast" not in get_physical_plan(lookup_join(rows, lookup, "key"))


def test_hash_table_size_includes_string_bytes(spark):
    assert (
        measure_hash_table_bytes(make_register_df(spark, (1, "é" * 50_000))) > 100_000
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(rows, lookup):
    partition_sizes = count_rows_per_partition(
        salted_join(rows, lookup.filter("found < 1000"), ["key"], "left")
    )
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 3


def test_hot_non_utf8_binary_key_is_spread_across_partitions(rows):
    digests = rows.select(
        "id", F.unhex(F.md5(F.col("key").cast("string"))).alias("key")
    ).dropna()
    partition_sizes = count_rows_per_partition(
        many_to_one_join(digests, digests.select("key").distinct(), "key")
    )
    assert (
        sum(partition_sizes) == 2 * NUM_ROWS // 3
        and max(partition_sizes) < NUM_ROWS / 3
    )


def test_salted_join_spreads_right_side_hot_key_across_partitions(rows, lookup):
    partition_sizes = count_rows_per_partition(
        salted_join(lookup.filter("found = 7"), rows, ["key"], "left")
    )
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_salted_join_distinguishes_null_key_from_hot_empty_string(spark):
    left = make_register_df(spark, (1, None), (2, ""))
    right = spark.range(2000).withColumn("nome", F.lit(""))
    expected = collect_row_counts(left.join(right, "nome", "left"))
    assert_rows(salted_join(left, right, ["nome"], "left"), expected)


def test_customer_id_with_many_names_is_spread_across_partitions(spark, rows):
    register = rows.selectExpr("key AS cliente_id", "string(id) AS nome")
    with session_setting(spark, BROADCAST_LIMIT, 0):
        partition_sizes = count_rows_per_partition(
            build_customer_summary(
                make_sales_df(spark, make_sale(customer=7)), register
            )
        )
    assert (
        sum(partition_sizes) == NUM_ROWS // 3 + 1
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_sale_id_skewed_on_both_sides_is_spread_across_partitions(spark, rows):
    noon = F.lit(str(NOON)).cast("timestamp_ntz")
    sales = rows.select(
        "id", F.col("key").alias("venda_id"), noon.alias("sale_received")
    )
    adjustments = sales.filter("id < 300").toDF("ajuste_id", "venda_id", "recebido_em")
    with session_setting(spark, BROADCAST_LIMIT, 0):
        partition_sizes = count_rows_per_partition(
            join_within_window(adjustments, sales, timedelta(weeks=1))
        )
    assert (
        sum(partition_sizes) == 101 * (NUM_ROWS // 3 + 1) + 99
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_large_basket_is_split_across_partitions(spark):
    basket = spark.range(1).select(F.sequence(F.lit(1), F.lit(4000)).alias("products"))
    assert count_rows_per_partition(split_large_baskets(basket, leading=250)) == [2] * 8
