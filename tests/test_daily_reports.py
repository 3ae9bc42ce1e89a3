"""End-to-end tests for the daily reports job. Customers and malformed lines are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from fechadia.errors import DataCheckError, RunStopped
from fechadia.jobs import daily_reports
from fechadia.jobs.daily_reports import (
    is_published_by,
    run_daily_reports,
    run_restartable_reports,
    run_validated_reports,
)
from fechadia.operators.summaries import build_customer_summary, build_product_balance
from fechadia.schemas import customer_summary_schema, product_balance_schema
from fechadia.sources.lines import read_lines, read_numbered_lines
from fechadia.sources.register_files import HEADER, parse_register
from fechadia.storage.datasets import read_published
from tests.support import (
    DAY_2,
    DAY_3,
    assert_rows,
    crash_at,
    list_data_files,
    folders,
    make_register_df,
    collect_row_counts,
    make_sale,
    make_sales_df,
    make_sales_line,
    write_lines,
)

REGISTER = [HEADER, "1,João Prado,1980-05-17"]
SALES = [
    make_sales_line(1, cents=15050),
    make_sales_line(2, cents=4950),
    make_sales_line(3, 999, day=DAY_2),
    "",
]


@pytest.fixture
def inputs(tmp_path):
    return write_lines(tmp_path / "c.csv", REGISTER), write_lines(
        tmp_path / "v.txt", SALES
    )


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def outputs(out):
    return f"{out}/summary", f"{out}/balance"


def texts(path):
    return {
        file.parent.name: file.read_text("utf-8").splitlines()
        for file in path.rglob("*.csv")
    }


def test_publishes_both_reports_as_date_partitioned_csv(spark, inputs, out, outputs):
    run_daily_reports(spark, *inputs, *outputs)
    header = "cliente_id,nome,total_vendas,quantidade_vendas,ticket_medio"
    assert texts(out / "summary") == {
        "data_venda=2023-03-01": [header, "1,João Prado,200.00,2,100.00"],
        "data_venda=2023-03-02": [header, "999,Não Identificado,10.00,1,10.00"],
        "data_venda=__HIVE_DEFAULT_PARTITION__": [header, ",Não Identificado,,0,"],
    }
    assert texts(out / "balance")["data_venda=2023-03-01"] == [
        "produto_id,total_vendas_produto,quantidade_vendas_produto,ticket_medio_produto",
        "10,200.00,2,100.00",
    ]


def test_rerun_fully_overwrites_both_reports(spark, tmp_path, inputs, out, outputs):
    run_daily_reports(spark, *inputs, *outputs)
    write_lines(tmp_path / "v.txt", [make_sales_line(day=DAY_3)])
    run_daily_reports(spark, *inputs, *outputs, file_format="parquet")
    assert folders(out) == {
        f"summary/data_venda={DAY_3}": 1,
        f"balance/data_venda={DAY_3}": 1,
    }


def test_invalid_inputs_and_arguments_fail_before_modifying_output(
    spark, tmp_path, inputs, out, outputs
):
    register_path, sales_path = inputs
    duplicates_path = write_lines(tmp_path / "repeated.csv", REGISTER * 2)
    run_daily_reports(spark, *inputs, *outputs)
    files_before = list_data_files(tmp_path)

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_daily_reports(spark, f"{tmp_path}/none.csv", sales_path, *outputs)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_daily_reports(spark, register_path, f"{tmp_path}/none*", *outputs)
    with pytest.raises(DataCheckError, match="repeats customer ids"):
        run_daily_reports(
            spark, duplicates_path, sales_path, *outputs, require_unique_ids=True
        )
    with pytest.raises(ValueError, match="file format"):
        run_daily_reports(spark, *inputs, *outputs, file_format="json")
    for summary_path in (tmp_path, out, outputs[1]):
        with pytest.raises(ValueError, match="would replace"):
            run_daily_reports(spark, *inputs, str(summary_path), outputs[1])
    assert list_data_files(tmp_path) == files_before


def run_reports_with_validation(spark, input_paths, out, output_paths):
    line_dfs = read_numbered_lines(spark, input_paths[0]), read_lines(
        spark, input_paths[1]
    )
    run_validated_reports(*line_dfs, *output_paths, f"{out}/quarantine")


def test_quarantines_invalid_rows_and_clean_rerun_clears_quarantine(
    spark, tmp_path, inputs, out, outputs
):
    def read_quarantine():
        return spark.read.schema("texto string, reason string").parquet(
            f"{out}/quarantine/*"
        )

    write_lines(tmp_path / "c.csv", ["1,Superseded,", "x,Bia,", *REGISTER])
    run_reports_with_validation(spark, inputs, out, outputs)
    assert_rows(
        read_quarantine(),
        [("1,Superseded,", "duplicate"), ("x,Bia,", "id"), ("", "length")],
    )

    write_lines(tmp_path / "c.csv", REGISTER)
    write_lines(tmp_path / "v.txt", SALES[:1])
    run_reports_with_validation(spark, inputs, out, outputs)
    assert_rows(read_quarantine(), [])


def test_reconciliation_failure_prevents_publishing(
    spark, tmp_path, inputs, out, outputs, monkeypatch
):
    def parse_without_deduplication(lines_df):
        return parse_register(lines_df), lines_df

    write_lines(tmp_path / "c.csv", REGISTER * 2)
    monkeypatch.setattr(daily_reports, "validate_register", parse_without_deduplication)
    with pytest.raises(DataCheckError, match="the reports differ"):
        run_reports_with_validation(spark, inputs, out, outputs)
    assert not out.exists()


def test_interrupted_run_resumes_from_unfinished_report(spark, out, outputs):
    register_df = make_register_df(spark, (1, "Ana"))
    sales_df = make_sales_df(spark, make_sale(2, day=DAY_2), make_sale(3, day=DAY_3))
    run_restartable_reports(
        make_sales_df(spark, make_sale(1)), register_df, *outputs, "2023/03/01"
    )

    with pytest.raises(RunStopped):
        run_restartable_reports(
            sales_df, register_df, *outputs, "next", iter([False, True]).__next__
        )
    summary_files = list_data_files(outputs[0])
    with crash_at(daily_reports, "publish", afterwards=True):
        run_restartable_reports(sales_df, register_df, *outputs, "next")
    assert [is_published_by(spark, path, "next") for path in outputs] == [True, False]
    write_lines(
        out / "balance" / f"data_venda={DAY_2}" / "part-9.parquet", ["half written"]
    )

    run_restartable_reports(sales_df, register_df, *outputs, "next")
    assert list_data_files(outputs[0]) == summary_files
    summary_df = read_published(spark, outputs[0], customer_summary_schema())
    assert_rows(
        summary_df, collect_row_counts(build_customer_summary(sales_df, register_df))
    )
    balance_df = read_published(spark, outputs[1], product_balance_schema())
    assert_rows(balance_df, collect_row_counts(build_product_balance(sales_df)))
