"""Tests for approximate aggregates against exact results, and for audit sampling guarantees."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction
from statistics import mean

import pytest

from fechadia.operators.estimates import sample_sales_by_day
from fechadia.plans import estimates
from fechadia.plans.common_sql import MONTH_SQL
from fechadia.plans.quality import audit_sample
from fechadia.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    DAY_1,
    DAY_2,
    collect_row_counts,
    make_sale,
    run_duckdb_query,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with more distinct buyers and amounts than any sketch can store exactly."""
    sales = [
        make_sale(
            n, n % 100 if n % 3 == 0 else n // 2, n % 2, f"{n * 7919 % 90_001}.00", day
        )
        for n, day in enumerate([DAY_1, DAY_1, DAY_2, DAY_2, DAY_2] * 30_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        generate_edge_case_tables() | {"vendas": sales},
    )


@pytest.fixture(params=["awkward_dir", "larger_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT produto_id, {MONTH_SQL} AS month, count(*), count(DISTINCT cliente_id) FROM vendas
        WHERE COLUMNS(['produto_id', 'cliente_id', 'data_venda']) IS NOT NULL
        GROUP BY produto_id, ROLLUP (month)"""
    expected = {row[:2]: row[2:] for row in run_duckdb_query(data_dir, exact_sql)}
    actual = estimates.approx_distinct_buyers(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        sale_rows, exact_buyers = expected[row.produto_id, row.month_start]
        assert (row.grain, row.sale_rows) == (
            "month" if row.month_start else "all",
            sale_rows,
        )
        assert abs(row.approx_buyers - exact_buyers) <= max(2, 0.05 * exact_buyers)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    exact_sql = """
        SELECT produto_id, list(valor ORDER BY valor) FROM vendas
        WHERE valor IS NOT NULL GROUP BY 1"""
    amounts_by_product = dict(run_duckdb_query(data_dir, exact_sql))
    actual = estimates.approx_ticket_quantiles(spark, data_dir).collect()
    assert len(actual) == len(amounts_by_product)
    for product, count, *quantiles in actual:
        amounts = amounts_by_product[product]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip([0.5, 0.9, 0.99], quantiles):
            lower_rank = bisect_left(amounts, amount)
            upper_rank = bisect_right(amounts, amount)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count
                and upper_rank >= (probability - 0.005) * count
            )


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    actual = estimates.approx_heavy_keys(spark, data_dir).collect()
    for column in ("cliente_id", "produto_id"):
        exact_sql = f"SELECT {column}, count(*) FROM vendas WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(run_duckdb_query(data_dir, exact_sql))
        total = sum(counts.values())
        heavy_hitters = {
            row.key_value: row for row in actual if row.key_column == column
        }
        assert {key for key, count in counts.items() if count >= 0.002 * total} <= set(
            heavy_hitters
        )
        for key, row in heavy_hitters.items():
            assert counts[key] >= 0.001 * total and row.column_rows == total
            assert abs(row.approx_rows - counts[key]) <= 0.001 * total


def test_audit_sample_selects_one_percent_per_day_uniformly(spark, data_dir):
    sale_ids_sql = """
        SELECT data_venda, list(DISTINCT venda_id ORDER BY venda_id) FROM vendas
        WHERE venda_id IS NOT NULL GROUP BY 1"""
    ids_by_day = dict(run_duckdb_query(data_dir, sale_ids_sql))
    samples_by_day = defaultdict(dict)
    percentile_ranks = []
    for day, draw_no, sale_id, population in audit_sample(spark, data_dir).collect():
        assert population == len(ids_by_day[day])
        samples_by_day[day][sale_id] = draw_no
        percentile_ranks.append((ids_by_day[day].index(sale_id) + 0.5) / population)
    for day, population in ids_by_day.items():
        assert sorted(samples_by_day[day].values()) == list(
            range(1, math.ceil(len(population) / 100) + 1)
        )
    assert abs(mean(percentile_ranks) - 0.5) <= 1.5 / math.sqrt(len(percentile_ranks))


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, "vendas")
    rate = Fraction(1, 4)
    sampled_rows = collect_row_counts(sample_sales_by_day(sales_df, rate, seed=42))
    assert (
        collect_row_counts(
            sample_sales_by_day(sales_df.union(sales_df).repartition(5), rate, seed=42)
        )
        == sampled_rows
    )
    assert (
        collect_row_counts(sample_sales_by_day(sales_df, rate, seed=43)) != sampled_rows
    )
