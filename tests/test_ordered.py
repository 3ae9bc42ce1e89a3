"""Test the block-wise operators against pure Python reference implementations."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import functions as F

from fechadia.operators.ordered import (
    accumulate_steps,
    compute_exact_quantiles,
    add_global_running_sums,
)
from fechadia.operators.sale_numbers import find_sequence_gaps, unwrap_sale_numbers
from fechadia.schemas import LONG, STRING, record
from fechadia.session import session_setting
from fechadia.storage.datasets import create_literal_df
from tests.support import assert_rows


def generate_block_boundary_values(rng, count):
    """Return sorted, distinct integers clustered around the block boundaries at every level."""
    boundaries = [
        sign * 2**bits for sign in (1, -1) for bits in (0, 6, 16, 17, 40, 41, 61)
    ]
    return sorted({rng.choice(boundaries) + rng.randint(-70, 70) for _ in range(count)})


def test_steps_accumulate_across_blocks_at_every_level(spark):
    rng, rows, expected = random.Random(0), [], []
    for key, count in enumerate([1, 12, 900]):
        positions = generate_block_boundary_values(rng, count)
        values = [rng.randint(-9, 9) for _ in positions]
        running_sums = accumulate(
            3 * previous - value for previous, value in pairwise([100, *values])
        )
        expected += [(key, *row) for row in zip(positions, values, running_sums)]
    rows = [row[:3] for row in rng.sample(expected, len(expected))]

    def compute_step(previous, value):
        return 3 * F.coalesce(previous, F.lit(100)) - value

    df = create_literal_df(spark, rows, record(key=LONG, place=LONG, value=LONG))
    assert_rows(
        accumulate_steps(df, "key", "place", F.col("value"), compute_step, "sum"),
        expected,
    )


def test_running_sums_continue_across_range_partitions(spark):
    df = spark.range(2000).withColumn("value", F.col("id") * 7919 % 101)
    sorted_rows = sorted((-(row_id * 7919 % 101), row_id) for row_id in range(2000))
    expected_sums = list(accumulate(-value for value, _ in sorted_rows))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        running_sums_df = add_global_running_sums(
            df, [F.desc("value"), "id"], {"sum": F.col("value")}
        )
    assert_rows(
        running_sums_df.select("id", "sum", "sum_overall"),
        [
            (row_id, total, expected_sums[-1])
            for (_, row_id), total in zip(sorted_rows, expected_sums)
        ],
    )


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng, groups = random.Random(1), defaultdict(list)
    for key, count in enumerate([1, 2, 5, 10, 999]):
        groups[key] = sorted(
            rng.choices(generate_block_boundary_values(rng, count), k=count)
        )
    quantiles = {"fifth": Fraction(1, 5), "half": Fraction(1, 2), "last": Fraction(1)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_literal_df(spark, rows, record(key=LONG, value=LONG))
    assert_rows(
        compute_exact_quantiles(df, ["key"], "value", quantiles),
        [
            (key, *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()))
            for key, values in groups.items()
        ],
    )


def test_finds_sequence_gaps_within_and_between_blocks(spark):
    rng, rows, expected = random.Random(2), [], []
    for key, count in enumerate([1, 30, 9000]):
        numbers = generate_block_boundary_values(rng, count)
        rows += [(key, number) for number in numbers + numbers[:3]]
        expected += [
            (key, a + 1, b - 1, b - a - 1) for a, b in pairwise(numbers) if b > a + 1
        ]
    df = create_literal_df(spark, rows, record(key=LONG, number=LONG))
    assert_rows(find_sequence_gaps(df, "key", "number"), expected)


def test_late_record_keeps_original_cycle_after_sequence_wraparound(spark):
    raw_sale_numbers = ["99998", "00001", "9999x", "99998", "00002", "50002", "00002"]
    rows = [(line_id, 1, text) for line_id, text in enumerate(raw_sale_numbers)]
    lines_df = create_literal_df(
        spark, rows, record(linha_id=LONG, origem_id=LONG, texto=STRING)
    )
    unwrapped = unwrap_sale_numbers(lines_df).orderBy("linha_id").collect()
    assert [row.long_id for row in unwrapped] == [
        99998,
        100001,
        99998,
        100002,
        150002,
        100002,
    ]
