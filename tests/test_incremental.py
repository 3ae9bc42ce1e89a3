import pytest

from fechadia.jobs import incremental
from fechadia.jobs.incremental import LOADED_BALANCE, LOADED_SUMMARY, IncrementalReports
from fechadia.jobs.running_reports import open_balance
from fechadia.operators.summaries import aggregate_by_product_day
from fechadia.storage import revisions
from fechadia.storage.datasets import read_published
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows,
    crash_at,
    list_data_files,
    money,
    make_register_df,
    find_rewritten_folders,
    make_sale,
    make_sales_df,
    make_sales_line,
    write_lines,
)

EXPECTED_AFTER_BOTH_LOADS = [
    (DAY_1, money("10.01"), 2, money("5.01"), 2),
    (DAY_2, money("10.00"), 1, money("10.00"), 1),
    (DAY_3, money("10.00"), 1, money("10.00"), 2),
]


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that loads a landing directory with one ingested file and one new file."""
    reports = IncrementalReports(
        spark, *(f"{tmp_path}/{name}" for name in ("state", "s", "b"))
    )

    def run_load(load_id=1):
        return reports.load_files(
            f"{tmp_path}/landing", make_register_df(spark, (1, "Ana")), load_id
        )

    write_lines(
        tmp_path / "landing" / "first.txt",
        [make_sales_line(1), make_sales_line(2, day=DAY_2), ""],
    )
    assert run_load() == 1
    late_and_new_lines = [make_sales_line(3, cents=1), make_sales_line(4, day=DAY_3)]
    write_lines(tmp_path / "landing" / "second [100%].txt", late_and_new_lines)
    return run_load


def assert_both_loads_are_published(spark, tmp_path):
    summary_df = read_published(spark, f"{tmp_path}/s", LOADED_SUMMARY)
    assert_rows(summary_df, [(1, "Ana", *row) for row in EXPECTED_AFTER_BOTH_LOADS])
    balance_df = read_published(spark, f"{tmp_path}/b", LOADED_BALANCE)
    assert_rows(balance_df, [(10, *row) for row in EXPECTED_AFTER_BOTH_LOADS])


def test_load_rewrites_only_partitions_affected_by_new_files(spark, tmp_path, load):
    write_lines(tmp_path / "landing" / "first.txt", [make_sales_line(9, day=DAY_2)])
    files_before = list_data_files(tmp_path / "s")
    assert load() == 2
    rewritten_partitions = find_rewritten_folders(
        files_before, list_data_files(tmp_path / "s")
    )
    assert rewritten_partitions == {f"data_venda={DAY_1}", f"data_venda={DAY_3}"}
    assert_both_loads_are_published(spark, tmp_path)

    all_files = list_data_files(tmp_path)
    assert load() is None
    assert list_data_files(tmp_path) == all_files


def test_deduplicates_file_names_and_splits_backlog_across_loads(spark, tmp_path):
    for name in ("a/v.txt", "b/v.txt", "a/w.txt", "b/x.txt"):
        write_lines(tmp_path / "landing" / name, [make_sales_line()])
    paths = (f"{tmp_path}/{name}" for name in ("state", "s", "b"))
    reports = IncrementalReports(spark, *paths, files_per_load=2)
    assert reports.load_files(f"{tmp_path}/landing/*", make_register_df(spark)) == 2
    balance_df = read_published(spark, f"{tmp_path}/b", LOADED_BALANCE)
    assert_rows(balance_df, [(10, DAY_1, money("30.00"), 3, money("10.00"), 2)])


@pytest.mark.parametrize("write", [1, 2, 3], ids=["file names", "summary", "balance"])
def test_next_load_recovers_from_crash_after_any_write(spark, tmp_path, load, write):
    with crash_at(incremental, "publish", write, afterwards=True):
        load()
    load()
    assert_both_loads_are_published(spark, tmp_path)


def test_failed_load_output_is_ignored_when_its_id_is_skipped(spark, tmp_path, load):
    with crash_at(incremental, "publish"):
        load(2)
    assert load(3) == 3
    balance_df = read_published(spark, f"{tmp_path}/b", LOADED_BALANCE)
    assert_rows(
        balance_df.drop("last_load"),
        [(10, *row[:-1]) for row in EXPECTED_AFTER_BOTH_LOADS],
    )


@pytest.mark.parametrize("afterwards", [False, True], ids=["staged", "copied in"])
def test_load_is_applied_exactly_once_after_crash_during_merge(
    spark, tmp_path, afterwards
):
    def merge_load(load_id, *sales):
        aggregates_df = aggregate_by_product_day(make_sales_df(spark, *sales))
        return open_balance(spark, str(tmp_path)).add(load_id, aggregates_df)

    second_load = make_sale(3, amount="0.01"), make_sale(4, day=DAY_3)
    assert merge_load(1, make_sale(1), make_sale(2, day=DAY_2))
    with crash_at(revisions, "publish", afterwards=afterwards):
        merge_load(2, *second_load)
    assert not merge_load(2, *second_load)
    assert_rows(
        open_balance(spark, str(tmp_path)).read(),
        [(10, *row) for row in EXPECTED_AFTER_BOTH_LOADS],
    )
