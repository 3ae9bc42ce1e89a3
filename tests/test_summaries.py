from fechadia.operators.skew import BROADCAST_LIMIT
from fechadia.operators.summaries import (
    UNIDENTIFIED,
    attach_names,
    build_daily_reports,
    build_customer_summary,
    build_product_balance,
)
from fechadia.plans.reports import SALES_ENRICH_NAMES_SQL
from fechadia.schemas import SALE_SCHEMA
from fechadia.session import session_setting
from fechadia.sources.tables import read_table
from tests.support import (
    DAY_1,
    DAY_2,
    assert_matches_sql,
    assert_rows,
    money,
    make_register_df,
    collect_row_counts,
    make_sale,
    make_sales_df,
)


def test_customer_summary_aggregates_by_day_and_labels_unknown_customers(spark):
    sales = make_sales_df(
        spark,
        make_sale(1, amount="150.00"),
        make_sale(2, amount="50.00"),
        make_sale(3, customer=999, amount="100.00", day=DAY_2),
    )
    assert_rows(
        build_customer_summary(sales, make_register_df(spark, (1, "Ana"))),
        [
            (1, "Ana", DAY_1, money("200.00"), 2, money("100.00")),
            (999, "Não Identificado", DAY_2, money("100.00"), 1, money("100.00")),
        ],
    )


def test_null_names_and_ids_are_unidentified_but_empty_names_are_preserved(spark):
    sales = make_sales_df(
        spark, make_sale(customer=1), make_sale(customer=2), make_sale(customer=None)
    )
    register = make_register_df(spark, (1, None), (2, ""), (None, "Nobody"))
    expected = [(1, UNIDENTIFIED), (2, ""), (None, UNIDENTIFIED)]
    assert_rows(
        build_customer_summary(sales, register).select("cliente_id", "nome"), expected
    )
    assert_rows(attach_names(sales, register).select("cliente_id", "nome"), expected)


def test_sale_is_counted_once_per_matching_register_row(spark):
    register = make_register_df(spark, (1, "Ana"), (1, "Ana"), (1, "ANA"))
    assert_rows(
        build_customer_summary(make_sales_df(spark, make_sale()), register),
        [
            (1, "Ana", DAY_1, money("20.00"), 2, money("10.00")),
            (1, "ANA", DAY_1, money("10.00"), 1, money("10.00")),
        ],
    )


def test_sale_count_ignores_null_ids_and_average_ignores_null_amounts(spark):
    sales = make_sales_df(
        spark,
        make_sale(1, amount="10.00"),
        make_sale(None, amount="20.00"),
        make_sale(2, product=None, amount=None, day=None),
    )
    assert_rows(
        build_product_balance(sales),
        [(10, DAY_1, money("30.00"), 1, money("15.00")), (None, None, None, 1, None)],
    )


def test_single_pass_reports_match_separately_built_reports(spark, awkward_dir):
    sales, register = (
        read_table(spark, awkward_dir, name) for name in ("vendas", "clientes")
    )
    summary, balance = build_daily_reports(sales, register)
    assert_rows(summary, collect_row_counts(build_customer_summary(sales, register)))
    assert_rows(balance, collect_row_counts(build_product_balance(sales)))


def test_attach_names_matches_sql_when_register_exceeds_broadcast_limit(
    spark, larger_dir
):
    sales = read_table(spark, larger_dir, "vendas").select(SALE_SCHEMA.names)
    with session_setting(spark, BROADCAST_LIMIT, 1000):
        enriched = attach_names(sales, read_table(spark, larger_dir, "clientes"))
    assert_matches_sql(enriched, larger_dir, SALES_ENRICH_NAMES_SQL)
