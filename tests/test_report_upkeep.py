import pytest

from fechadia.errors import DataCheckError
from fechadia.functions.figures import CUSTOMER_METRICS, PRODUCT_METRICS
from fechadia.jobs import report_tables, report_upkeep
from fechadia.operators.reconciliation import diff_reports
from fechadia.operators.summaries import (
    UNIDENTIFIED,
    build_customer_summary,
    build_product_balance,
)
from fechadia.schemas import (
    CUSTOMER_CHANGE_SCHEMA,
    customer_summary_schema,
    product_balance_schema,
)
from fechadia.storage.datasets import (
    FORMATS,
    OverwriteMode,
    create_literal_df,
    publish,
    read_published,
)
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    assert_rows,
    list_data_files,
    money,
    make_register_df,
    find_rewritten_folders,
    make_sale,
    make_sales_df,
)

SALES = [
    make_sale(1, 1, day=DAY_1),
    make_sale(2, 2, day=DAY_2),
    make_sale(3, 3, day=DAY_3),
]


@pytest.fixture
def register(spark):
    return make_register_df(spark, (1, "Ana"))


@pytest.fixture
def summary(spark, register):
    return build_customer_summary(make_sales_df(spark, *SALES), register)


@pytest.mark.parametrize("file_format", FORMATS)
def test_backfill_overwrites_exactly_the_requested_date_range(
    spark, tmp_path, register, summary, file_format
):
    path = str(tmp_path)
    publish(summary, path, file_format)
    files_before = list_data_files(path)
    revised_sales = make_sales_df(
        spark, make_sale(amount="1.00", day=DAY_1), make_sale(amount="2.00", day=DAY_2)
    )
    for _ in range(2):
        report_upkeep.backfill_customer_summary(
            revised_sales, register, path, DAY_2, DAY_3, file_format
        )
        published = read_published(spark, path, customer_summary_schema(), file_format)
        expected = [(DAY_1, money("10.00")), (DAY_2, money("2.00"))]
        assert_rows(published.select("data_venda", "total_vendas"), expected)
    assert f"data_venda={DAY_1}" not in find_rewritten_folders(
        files_before, list_data_files(path)
    )


def test_backfill_rejects_reversed_date_range(spark, tmp_path, register):
    sales = make_sales_df(spark, *SALES)
    with pytest.raises(ValueError, match="after the last"):
        report_upkeep.backfill_customer_summary(
            sales, register, str(tmp_path), DAY_2, DAY_1
        )


def test_relabelling_rewrites_only_changed_partitions(
    spark, tmp_path, register, summary
):
    change_rows = [
        (1, 1, "U", "Renamed"),
        (2, 2, "I", "Bia"),
        (3, 3, "I", "Caio"),
        (4, 3, "D", None),
    ]
    changes = create_literal_df(
        spark, [(*row, None, NOON, NOON) for row in change_rows], CUSTOMER_CHANGE_SCHEMA
    )
    publish(summary, str(tmp_path))
    for expected_partitions in ({f"data_venda={DAY_2}"}, set()):
        files_before = list_data_files(tmp_path)
        relabelled = report_upkeep.relabel_customer_summary(
            str(tmp_path), register, changes
        )
        assert_rows(
            relabelled.select("cliente_id", "nome", "relabelled"),
            [(1, "Ana", False), (2, "Bia", True), (3, UNIDENTIFIED, False)],
        )
        assert (
            find_rewritten_folders(files_before, list_data_files(tmp_path))
            == expected_partitions
        )


def test_parquet_conversion_fails_on_row_loss(spark, tmp_path, summary, monkeypatch):
    publish(summary, f"{tmp_path}/csv", "csv")
    monkeypatch.setattr(
        report_upkeep, "publish", lambda df, path: publish(df.limit(2), path)
    )
    with pytest.raises(DataCheckError, match="differs"):
        report_upkeep.convert_report_to_parquet(
            spark,
            f"{tmp_path}/csv",
            f"{tmp_path}/parquet",
            summary.schema,
            CUSTOMER_METRICS,
        )


def test_external_table_refreshes_partitions_and_keeps_files_on_drop(spark, tmp_path):
    def publish_partitions(*sales):
        balance = build_product_balance(make_sales_df(spark, *sales))
        publish(balance, str(tmp_path), replace=OverwriteMode.WRITTEN_FOLDERS)

    def read_monthly_balance():
        return report_tables.monthly_balance(spark, "balance").select(
            "total", "best_day"
        )

    publish_partitions(make_sale())
    report_tables.create_report_table(
        spark, "balance", str(tmp_path), product_balance_schema()
    )
    assert_rows(read_monthly_balance(), [(money("10.00"), DAY_1)])
    publish_partitions(make_sale(amount="1.00"), make_sale(amount="2.00", day=DAY_2))
    report_tables.refresh_report_partitions(spark, "balance")
    assert_rows(read_monthly_balance(), [(money("3.00"), DAY_2)])
    spark.sql("DROP TABLE balance")
    assert len(list_data_files(tmp_path)) == 2


def test_diff_reports_compares_by_key_with_null_safe_equality(spark):
    def make_balance(*products):
        sales = [
            make_sale(product=product, amount=amount, day=None)
            for product, amount in products
        ]
        return build_product_balance(make_sales_df(spark, *sales))

    before = make_balance((None, None), (1, "1.00"), (2, "1.00"), (3, "1.00"))
    after = make_balance((None, None), (2, None), (3, "1.00"), (4, "1.00")).union(
        make_balance((3, "1.00"))
    )
    assert_rows(
        diff_reports(before, after, PRODUCT_METRICS).select("produto_id", "change"),
        [(1, "removed"), (2, "changed"), (3, "repeated"), (4, "added")],
    )
