import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fechadia.functions.money import average_amount, from_cents, sale_cents
from fechadia.schemas import AMOUNT, LONG, record
from fechadia.storage.datasets import create_literal_df
from tests.support import assert_rows


def test_cents_conversion_is_exact_across_amount_range(spark):
    cents_df = spark.range(-9_999_999_999, 10**10, 99_991).union(
        spark.range(-20_000, 20_000)
    )
    amounts_df = cents_df.withColumn("valor", from_cents(F.col("id"), AMOUNT))
    assert amounts_df.filter(sale_cents() != F.col("id")).isEmpty()


def test_averages_round_once_and_half_away_from_zero(spark):
    rng = random.Random(0)
    cases = [(rng.randint(-999, 999), rng.randint(1, 8)) for _ in range(300)]
    # The first case would give 0.01 if rounded to six decimal places first, as ``avg`` does.
    cases += [
        (49_999, 100_000),
        (50_000, 100_000),
        (-50_000, 100_000),
        (10**18 + 5 * 10**8, 10**9),
    ]
    df = create_literal_df(spark, cases, record(cents=LONG, count=LONG))
    assert_rows(
        df.select("*", average_amount(F.col("cents"), F.col("count"))),
        [(c, n, (Decimal(c) / n).quantize(1, ROUND_HALF_UP) / 100) for c, n in cases],
    )


def test_average_is_null_when_count_is_zero(spark):
    df = create_literal_df(spark, [(None, 0), (500, 0)], record(cents=LONG, count=LONG))
    assert_rows(
        df.select(average_amount(F.col("cents"), F.col("count"))), [(None,), (None,)]
    )
