"""Tests for CLI commands in the shared Spark session. Customers and malformed lines are synthetic."""

import shlex

import pytest

from fechadia.cli import main
from fechadia.plans.ledger import SALES_ADJUSTMENTS_MERGE_SQL
from fechadia.plans.reports import PRODUCT_DAY_BALANCE_SQL
from fechadia.schemas import SALE_SCHEMA
from fechadia.sources.register_files import HEADER
from tests.support import (
    DAY_1,
    DAY_2,
    assert_matches_sql,
    folders,
    make_sales_line,
    write_lines,
)

INPUT_ARGS = "--register ~/register.csv --sales ~/landing"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the exit code."""
    write_lines(tmp_path / "register.csv", [HEADER, "1,Ana,"])
    write_lines(
        tmp_path / "landing" / "1.txt",
        [make_sales_line(1), make_sales_line(2, day=DAY_2)],
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_report_commands_produce_identical_summaries(run, tmp_path):
    write_lines(tmp_path / "landing" / "2.txt", [make_sales_line(3, cents=-250)])
    assert run(f"daily-reports {INPUT_ARGS} --summary ~/daily --balance ~/b1") == 0
    for command in (
        f"validated-reports {INPUT_ARGS} --summary ~/valid --balance ~/b2 --quarantine ~/q --refunds",
        f"incremental-reports {INPUT_ARGS} --summary ~/loaded --balance ~/b3 --state ~/s --refunds",
        "convert-report --report summary --source ~/daily --out ~/converted",
    ):
        assert run(command) == 0
    for output_dir in ("valid", "loaded", "converted"):
        compare_args = f"--before ~/daily --after ~/{output_dir} --after-format parquet"
        assert run(f"compare-reports --report summary {compare_args}") == 0


def test_backfill_reconciles_late_arriving_file(run, tmp_path, capsys):
    compare_command = "compare-reports --report summary --before ~/early --after ~/full"
    run(f"daily-reports {INPUT_ARGS} --summary ~/early --balance ~/balance")
    write_lines(tmp_path / "landing" / "2.txt", [make_sales_line(3)])
    run(f"daily-reports {INPUT_ARGS} --summary ~/full --balance ~/balance")
    assert run(compare_command) == 1
    assert "the editions differ" in capsys.readouterr().err

    date_args = f"--first-day {DAY_1} --last-day {DAY_1}"
    assert (
        run(f"backfill {INPUT_ARGS} --summary ~/early {date_args} --file-format csv")
        == 0
    )
    assert run(compare_command) == 0


def test_ingest_stores_sales_and_quarantines_invalid_lines(run, spark, tmp_path):
    write_lines(tmp_path / "landing" / "2.txt", ["too short"])
    assert run("ingest --sales ~/landing --out ~/sales --quarantine ~/quarantine") == 0
    assert set(folders(tmp_path / "sales")) == {
        f"data_venda={DAY_1}",
        f"data_venda={DAY_2}",
    }
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_ledger_load_adjust_and_compact(run, spark, tmp_path, awkward_dir):
    load_command = (
        f"ledger-load --ledger ~/ledger --source {awkward_dir}/vendas.parquet --load 1"
    )
    adjust_command = (
        f"ledger-adjust --ledger ~/ledger --source {awkward_dir}/vendas_ajustes.parquet"
    )
    for command in (
        load_command,
        load_command,
        adjust_command,
        "ledger-compact --ledger ~/ledger",
    ):
        assert run(command) == 0
    ledger_df = spark.read.option("mergeSchema", True).parquet(f"{tmp_path}/ledger")
    merged_df = ledger_df.select(*SALE_SCHEMA.names, "ajuste_id")
    assert_matches_sql(merged_df, awkward_dir, SALES_ADJUSTMENTS_MERGE_SQL)


def test_close_periods_is_idempotent(run, sample_dir, capsys):
    sales_prefix = f"{sample_dir}/vendas"
    source_args = (
        f"--source {sales_prefix}.parquet --adjustments {sales_prefix}_ajustes.parquet"
    )
    for closed_periods in ("2023-01, 2023-02", "nothing"):
        assert (
            run(
                f"close-periods {source_args} --journal ~/journal --open-month 2023-03-15"
            )
            == 0
        )
        assert capsys.readouterr().out == f"closed {closed_periods}\n"


def test_lists_queries_and_runs_query_by_name(
    run, spark, tmp_path, awkward_dir, capsys
):
    assert run("queries") == 0
    assert "product_day_balance: Total" in capsys.readouterr().out
    assert (
        run(f"query --name product_day_balance --data {awkward_dir} --out ~/result")
        == 0
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(result_df, awkward_dir, PRODUCT_DAY_BALANCE_SQL)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "daily-reports --register ~/none --sales ~/landing --summary ~/s --balance ~/b",
            "none",
        ),
        (
            f"daily-reports {INPUT_ARGS} --summary ~/landing --balance ~/b",
            "would replace",
        ),
        (
            f"daily-reports {INPUT_ARGS} --summary ~/landing/s --balance ~/b",
            "would change the input",
        ),
        ("ledger-compact --ledger ~/mistyped", "does not exist"),
        ("query --name mistyped --data ~", "no query 'mistyped'"),
    ],
)
def test_failure_returns_exit_code_1_and_prints_error(run, capsys, command, message):
    assert run(command) == 1
    assert message in capsys.readouterr().err
