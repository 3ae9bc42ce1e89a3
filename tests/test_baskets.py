"""Tests for market basket analysis against brute-force itemset enumeration in Python."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from fechadia.operators.baskets import daily_baskets, count_product_pairs
from fechadia.operators.frequent_sets import CELLS_PER_PART, find_frequent_itemsets
from tests.support import assert_rows, make_sale, make_sales_df

RNG = random.Random(0)
BASKETS = [sorted(RNG.sample(range(12), RNG.randint(1, 7))) for _ in range(150)]


def make_basket_sales_df(spark, baskets):
    purchases = [
        (customer, product)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    return make_sales_df(
        spark, *[make_sale(None, *purchase) for purchase in purchases + purchases[::3]]
    )


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize(
    ("entries_per_tally", "leading"), [(1, 256), (10**6, 256), (10**6, 2)]
)
def test_pair_counts_are_exact_for_any_batch_size(spark, entries_per_tally, leading):
    baskets_df = daily_baskets(make_basket_sales_df(spark, BASKETS)).repartition(5)
    expected = [(*pair, count) for pair, count in count_itemsets(BASKETS, 2).items()]
    assert_rows(count_product_pairs(baskets_df, entries_per_tally, leading), expected)


@pytest.mark.parametrize(
    ("min_baskets", "cells_per_part"),
    [(5, CELLS_PER_PART), (5, 30), (18, CELLS_PER_PART), (1000, CELLS_PER_PART)],
)
def test_finds_all_frequent_itemsets_with_full_catalogue_basket(
    spark, min_baskets, cells_per_part
):
    sales_df = make_basket_sales_df(spark, [*BASKETS, range(1500)])
    expected = [
        (*itemset, *[None] * (4 - size), count + 1, (count + 1) / (len(BASKETS) + 1))
        for size in (2, 3, 4)
        for itemset, count in count_itemsets(BASKETS, size).items()
        if count + 1 >= min_baskets
    ]
    assert_rows(
        find_frequent_itemsets(
            sales_df, 4, min_baskets, Fraction(1, 1000), cells_per_part
        ),
        expected,
    )
