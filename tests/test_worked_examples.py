"""Test the analysis operators on small synthetic datasets with hand-calculated results."""

from datetime import date, datetime, timedelta

from fechadia.operators import (
    corrections,
    customers,
    deliveries,
    quality,
    register,
    trends,
)
from fechadia.operators.summaries import UNIDENTIFIED
from fechadia.schemas import ADJUSTMENT_SCHEMA, CUSTOMER_SCHEMA
from fechadia.storage.datasets import create_literal_df
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    assert_rows,
    change,
    make_changes_df,
    make_lines_df,
    money,
    make_register_df,
    make_sale,
    make_sales_df,
    make_sales_line,
)

MARCH, APRIL, JUNE = (date(2023, month, 1) for month in (3, 4, 6))
LATER = NOON + timedelta(hours=1)


def test_abc_curve_assigns_class_b_to_customer_starting_at_exactly_80_percent(spark):
    totals = {
        1: "50.00",
        2: "30.00",
        4: "7.50",
        3: "7.50",
        5: "5.00",
        6: "-9.00",
        None: "99.00",
    }
    sales = [
        make_sale(customer=customer, amount=total) for customer, total in totals.items()
    ]
    curve_df = customers.compute_abc_curve(make_sales_df(spark, *sales)).select(
        "place", "cliente_id", "abc"
    )
    assert_rows(
        curve_df, [(1, 1, "A"), (2, 2, "A"), (3, 3, "B"), (4, 4, "B"), (5, 5, "C")]
    )


def test_tied_customers_share_the_lower_rfm_score(spark):
    amounts = ["1.00", "2.00", "2.00", "2.00", "3.00"]
    sales = [
        make_sale(n, n, amount=amount, day=DAY_1 + timedelta(n))
        for n, amount in enumerate(amounts)
    ]
    scores_df = customers.compute_rfm_scores(
        make_sales_df(spark, *sales, make_sale(9, 0, day=APRIL)), as_of=APRIL
    )
    expected = [
        (31, 1, 1, 1),
        (30, 2, 1, 2),
        (29, 3, 1, 2),
        (28, 4, 1, 2),
        (27, 5, 1, 5),
    ]
    assert_rows(
        scores_df.select("recency_days", "r_score", "f_score", "m_score"), expected
    )


def test_age_band_treats_leap_day_birthday_as_march_1_in_non_leap_year(spark):
    customers_df = create_literal_df(
        spark, [(1, "Ana", "1988-02-29"), (2, "Bia", "1989-02-29")], CUSTOMER_SCHEMA
    )
    sales_df = make_sales_df(
        spark, make_sale(day=date(2023, 2, 28)), make_sale(), make_sale(customer=2)
    )
    age_bands_df = customers.aggregate_sales_by_age_band(sales_df, customers_df).select(
        "month_start", "age_band"
    )
    assert_rows(
        age_bands_df,
        [(date(2023, 2, 1), "25-34"), (MARCH, "35-44"), (MARCH, "unknown")],
    )


def test_cohort_retention_spans_months_without_sales(spark):
    sales_df = make_sales_df(
        spark,
        make_sale(),
        make_sale(customer=2),
        make_sale(day=JUNE),
        make_sale(customer=3, day=JUNE),
    )
    retention_df = customers.compute_cohort_retention(sales_df).drop("total")
    assert_rows(
        retention_df,
        [(MARCH, 0, 2, 2, 1.0), (MARCH, 3, 1, 2, 0.5), (JUNE, 0, 1, 1, 1.0)],
    )


def test_monthly_growth_is_null_without_previous_calendar_month(spark):
    sales_df = make_sales_df(
        spark, make_sale(), make_sale(amount="15.00", day=APRIL), make_sale(day=JUNE)
    )
    growth_df = trends.compute_monthly_growth(sales_df).select(
        "month_start", "previous_total", "growth"
    )
    assert_rows(
        growth_df,
        [(MARCH, None, None), (APRIL, money("10.00"), 0.5), (JUNE, None, None)],
    )


def test_rolling_week_includes_each_sale_for_seven_days(spark):
    rolling_df = trends.compute_rolling_week(
        make_sales_df(
            spark, make_sale(), make_sale(amount="0.01", day=date(2023, 3, 7))
        )
    )
    totals = ["10.00"] * 6 + ["10.01"] + ["0.01"] * 6
    expected = [(DAY_1 + timedelta(n), money(total)) for n, total in enumerate(totals)]
    assert_rows(rolling_df.select("week_end", "week_total"), expected)


def test_monthly_rollup_counts_distinct_customers_and_separates_null_keys_from_subtotals(
    spark,
):
    sales_df = make_sales_df(
        spark,
        make_sale(),
        make_sale(product=None, amount="0.01"),
        make_sale(None, None, amount=None),
    )
    rollup_df = trends.compute_monthly_rollup(sales_df).drop("total_vendas")
    assert_rows(
        rollup_df,
        [
            ("product_month", 10, MARCH, 1, money("10.00"), 1),
            ("product_month", None, MARCH, 1, money("0.01"), 1),
            ("product", 10, None, 1, money("10.00"), 1),
            ("product", None, None, 1, money("0.01"), 1),
            ("month", None, MARCH, 2, money("5.01"), 1),
            ("all", None, None, 2, money("5.01"), 1),
        ],
    )


def test_ticket_outliers_use_lower_median_for_even_row_count(spark):
    sales = [
        make_sale(n, amount=amount)
        for n, amount in enumerate(["1.00", "2.00", "19.99", "20.00"])
    ]
    outliers_df = quality.find_ticket_outliers(make_sales_df(spark, *sales), factor=10)
    assert_rows(
        outliers_df.select("venda_id", "median_valor", "ratio"),
        [(3, money("2.00"), 10.0)],
    )


def test_excess_refund_detection_ignores_duplicate_rows(spark):
    valid_refund_rows = [
        make_sale(1, amount="50.00"),
        make_sale(2, amount="-50.00"),
        make_sale(2, amount="-50.00", received=LATER),
    ]
    excess_refund_rows = [make_sale(3, 2, amount="30.00")] * 2 + [
        make_sale(4, 2, amount="-50.00", day=DAY_2)
    ]
    refunds_df = quality.find_excess_refunds(
        make_sales_df(spark, *valid_refund_rows, *excess_refund_rows)
    )
    assert_rows(
        refunds_df, [(2, 10, DAY_2, money("50.00"), money("50.00"), money("30.00"))]
    )


def test_double_charge_requires_distinct_sale_ids(spark):
    charges_df = quality.find_double_charges(
        make_sales_df(
            spark, make_sale(1), make_sale(1), make_sale(7), *[make_sale(3, 2)] * 2
        )
    )
    assert_rows(charges_df, [(1, 10, DAY_1, money("10.00"), 2, 1, 7, money("10.00"))])


def test_detects_volume_anomalies_in_any_year_up_to_latest_received_date(spark):
    days = [date(2031, 1, 6) + timedelta(weeks=n) for n in range(4)]
    sale_dates = [
        day for day, row_count in zip(days, [4, 4, 0, 9]) for _ in range(row_count)
    ]
    sales = [
        make_sale(day=day, received=datetime.combine(day, NOON.time()))
        for day in sale_dates
    ]
    expected = zip(
        days, [4, 4, 0, 9], [None, 4.0, 4.0, 4.0], [None, None, "low", "high"]
    )
    assert_rows(quality.detect_volume_anomalies(make_sales_df(spark, *sales)), expected)


def test_detects_files_truncated_at_line_boundary_or_mid_line(spark):
    complete_lines = [make_sales_line(sale_id) for sale_id in range(8)]
    files = {
        "whole": complete_lines,
        "between": complete_lines[:3],
        "inside": [*complete_lines[:5], complete_lines[5][:12]],
        "inside the last": [*complete_lines[:7], complete_lines[7][:30]],
        "other ending": [*complete_lines[:5], "00009"],
        "other middle": [complete_lines[0], complete_lines[2], complete_lines[2][:9]],
    }
    expected = [
        ("between", 3, "whole", 8),
        ("inside", 6, "whole", 8),
        ("inside the last", 8, "whole", 8),
    ]
    assert_rows(deliveries.find_truncated_files(make_lines_df(spark, files)), expected)


def test_redelivery_requires_same_lines_in_same_order(spark):
    files = {"first": ["a", "b"], "again": ["a", "b"], "swapped": ["b", "a"]}
    assert_rows(
        deliveries.find_redelivered_files(make_lines_df(spark, files)),
        [("again", "first", 2)],
    )


def test_file_is_quarantined_only_above_bad_line_threshold(spark):
    files = {
        "at": [""] + [make_sales_line()] * 9,
        "beyond": [""] + [make_sales_line()] * 8,
    }
    scores_df = deliveries.score_file_quality(
        make_lines_df(spark, files), max_bad_percent=10
    )
    expected = [("at", False, money("90.00")), ("beyond", True, money("0.00"))]
    assert_rows(scores_df.select("arquivo", "held", "released_total"), expected)


def test_revenue_bridge_reconciles_received_and_settled_totals(spark):
    sales_df = make_sales_df(
        spark,
        make_sale(1, amount="99.00"),
        make_sale(1, received=LATER),
        make_sale(2),
        make_sale(3),
    )
    adjustments = [
        (1, 2, "D", None, None, NOON, NOON),
        (2, 3, "D", None, None, NOON, NOON),
        (3, 3, "U", money("7.00"), APRIL, NOON, NOON),
    ]
    bridge_df = corrections.build_revenue_bridge(
        sales_df, create_literal_df(spark, adjustments, ADJUSTMENT_SCHEMA)
    )
    assert_rows(
        bridge_df, [(MARCH, 129, -99, -10, -3, -7, 10), (APRIL, 0, 0, 0, 0, 7, 7)]
    )


def test_reinsert_after_delete_starts_new_validity_period_even_with_same_name(spark):
    changes = [
        change(1, 1, "U", "Ana"),
        change(2, 1, "D"),
        change(3, 1, "I", "Ana"),
        change(4, 1, "U", "Bia"),
    ]
    change_timestamps = [entry[-2] for entry in changes]
    history_df = register.name_history(
        make_register_df(spark, (1, "Ana")), make_changes_df(spark, *changes)
    )
    expected = [
        (1, "Ana", None, change_timestamps[1]),
        (2, "Ana", *change_timestamps[2:]),
        (3, "Bia", change_timestamps[3], None),
    ]
    assert_rows(history_df.drop("cliente_id"), expected)


def test_as_of_summary_uses_customer_name_at_end_of_day(spark):
    sales_df = make_sales_df(
        spark, *[make_sale(day=day) for day in (DAY_1, DAY_2, DAY_3)]
    )
    changes_df = make_changes_df(spark, change(35, 1, "U", "Bia"), change(36, 1, "D"))
    summary_df = register.build_summary_as_of(
        sales_df, make_register_df(spark, (1, "Ana")), changes_df
    )
    expected = [(DAY_1, "Ana"), (DAY_2, "Bia"), (DAY_3, UNIDENTIFIED)]
    assert_rows(summary_df.select("data_venda", "nome"), expected)
