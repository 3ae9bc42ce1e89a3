import random
from datetime import timedelta
from unittest import mock

import pytest

from fechadia.errors import DataCheckError
from fechadia.jobs.ledger import SalesLedger
from fechadia.operators import skew
from fechadia.operators.corrections import compute_balance_restatement
from fechadia.plans.ledger import SALES_ADJUSTMENTS_MERGE_SQL
from fechadia.schemas import ADJUSTMENT_SCHEMA, RECEIVED_SALE_SCHEMA, SALE_SCHEMA
from fechadia.session import session_setting
from fechadia.sources.tables import read_table
from fechadia.storage import revisions
from fechadia.storage.datasets import create_literal_df, publish
from tests.awkward import generate_edge_case_tables
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    assert_matches_sql,
    assert_rows,
    crash_at,
    list_data_files,
    folders,
    money,
    find_rewritten_folders,
    collect_row_counts,
    make_sale,
    make_sales_df,
)

STORED_SALES = [make_sale(1), make_sale(2, day=DAY_2)]


@pytest.fixture
def ledger(spark, tmp_path):
    sales_ledger = SalesLedger(spark, str(tmp_path))
    sales_ledger.append(make_sales_df(spark, *STORED_SALES), load=1)
    return sales_ledger


def make_adjustment(spark, adjustment_id, operation, amount=None, day=None):
    """Build a one-row adjustment DataFrame for sale 1. Higher IDs get later timestamps."""
    row = (
        adjustment_id,
        1,
        operation,
        money(amount),
        day,
        NOON + timedelta(hours=adjustment_id),
        NOON,
    )
    return create_literal_df(spark, [row], ADJUSTMENT_SCHEMA)


def assert_ledger_rows(ledger, expected):
    assert_rows(ledger.read().select(RECEIVED_SALE_SCHEMA.names), expected)


def test_load_is_applied_exactly_once_when_retried_after_crash(spark, ledger):
    second_load_df = make_sales_df(spark, make_sale(3))
    with crash_at(revisions, "publish", afterwards=True):
        ledger.append(second_load_df, load=2)
    with pytest.raises(DataCheckError, match="unfinished"):
        ledger.merge_adjustments(make_adjustment(spark, 1, "D"))
    assert ledger.append(second_load_df, load=2)
    assert not ledger.append(second_load_df, load=2)
    assert_ledger_rows(ledger, [*STORED_SALES, make_sale(3)])


def test_next_load_does_not_commit_orphaned_task_output(spark, tmp_path, ledger):
    orphaned_task_dir = tmp_path / "_temporary" / "0" / "task_1_0001_m_000000"
    publish(make_sales_df(spark, make_sale(9)), str(orphaned_task_dir))
    ledger.append(make_sales_df(spark, make_sale(3)), load=2)
    assert_ledger_rows(ledger, [*STORED_SALES, make_sale(3)])


def test_read_includes_staged_changes_without_modifying_files(spark, tmp_path, ledger):
    with crash_at(revisions, "publish"):
        ledger.merge_adjustments(make_adjustment(spark, 1, "D"))
    files_before = list_data_files(tmp_path)
    assert_ledger_rows(SalesLedger(spark, str(tmp_path)), STORED_SALES[1:])
    assert list_data_files(tmp_path) == files_before


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path, ledger):
    ledger.append(make_sales_df(spark, make_sale(1)), load=2)
    files_before = list_data_files(tmp_path)
    file_counts_df = ledger.compact().select(
        "data_venda", "files_before", "files_after"
    )
    assert_rows(file_counts_df, [(DAY_1, 2, 1), (DAY_2, 1, 1)])
    assert find_rewritten_folders(files_before, list_data_files(tmp_path)) == {
        f"data_venda={DAY_1}"
    }
    assert_ledger_rows(ledger, [*STORED_SALES, make_sale(1)])


def test_compaction_crash_during_file_swap_loses_no_rows(spark, tmp_path, ledger):
    ledger.append(make_sales_df(spark, make_sale(3)), load=2)
    with crash_at(revisions, "publish"):
        ledger.compact()
    for old_file in (tmp_path / f"data_venda={DAY_1}").iterdir():
        old_file.unlink()
    assert_ledger_rows(ledger, [*STORED_SALES, make_sale(3)])

    ledger.append(make_sales_df(spark, make_sale(4)), load=3)
    assert_ledger_rows(ledger, [*STORED_SALES, make_sale(3), make_sale(4)])
    SalesLedger(spark, str(tmp_path)).compact()
    assert_ledger_rows(ledger, [*STORED_SALES, make_sale(3), make_sale(4)])
    assert set(folders(tmp_path).values()) == {1}


def test_date_adjustment_moves_sale_to_new_partition_and_is_idempotent(
    spark, tmp_path, ledger
):
    files_before = list_data_files(tmp_path)
    ledger.merge_adjustments(make_adjustment(spark, 1, "U", day=DAY_3))
    assert_ledger_rows(ledger, [make_sale(1, day=DAY_3), STORED_SALES[1]])
    files_after = list_data_files(tmp_path)
    assert find_rewritten_folders(files_before, files_after) == {
        f"data_venda={DAY_1}",
        f"data_venda={DAY_3}",
    }

    ledger.merge_adjustments(make_adjustment(spark, 1, "U", day=DAY_3))
    assert list_data_files(tmp_path) == files_after


def test_latest_adjustment_applies_to_original_sale_even_after_cancellation(
    spark, ledger
):
    ledger.merge_adjustments(make_adjustment(spark, 1, "U", "1.00", DAY_3))
    ledger.merge_adjustments(make_adjustment(spark, 3, "D"))
    ledger.merge_adjustments(make_adjustment(spark, 2, "U", "2.00"))
    assert_ledger_rows(ledger, STORED_SALES[1:])
    ledger.merge_adjustments(make_adjustment(spark, 4, "U", "4.00"))
    assert_ledger_rows(ledger, [make_sale(1, amount="4.00"), STORED_SALES[1]])


def test_incremental_merges_match_single_merge(spark, tmp_path, awkward_dir):
    ledger = SalesLedger(spark, str(tmp_path))
    ledger.append(read_table(spark, awkward_dir, "vendas"), load=1)
    adjustments = generate_edge_case_tables()["vendas_ajustes"]
    random.Random(1).shuffle(adjustments)
    for batch_index in range(3):
        ledger.merge_adjustments(
            create_literal_df(spark, adjustments[batch_index::3], ADJUSTMENT_SCHEMA)
        )
    merged_df = ledger.read().select(*SALE_SCHEMA.names, "ajuste_id")
    assert_matches_sql(merged_df, awkward_dir, SALES_ADJUSTMENTS_MERGE_SQL)


def test_adjustments_over_broadcast_limit_avoid_shuffling_unaffected_sales(
    spark, tmp_path
):
    sales = [make_sale(None), *[make_sale(sale_id) for sale_id in range(2001)]]
    updated_ids = range(0, 2001, 100)
    cancelled_ids = range(50, 2001, 100)
    adjustments = [(n, n, "U", None, DAY_2, NOON, NOON) for n in updated_ids]
    adjustments += [(n, n, "D", None, None, NOON, NOON) for n in cancelled_ids]
    sales_df = make_sales_df(spark, *sales)
    adjustments_df = create_literal_df(spark, adjustments, ADJUSTMENT_SCHEMA)
    expected_restatement = collect_row_counts(
        compute_balance_restatement(sales_df, adjustments_df)
    )
    ledger = SalesLedger(spark, str(tmp_path))
    ledger.append(sales_df, load=1)
    shuffled_row_counts = []
    original_salted_join = skew.salted_join

    def salted_join_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return original_salted_join(df, *args)

    with session_setting(spark, skew.BROADCAST_LIMIT, 1000):
        with mock.patch.object(skew, "salted_join", salted_join_spy):
            ledger.merge_adjustments(adjustments_df)
            assert_rows(
                compute_balance_restatement(sales_df, adjustments_df),
                expected_restatement,
            )
    assert len(adjustments) <= max(shuffled_row_counts) < len(sales) / 10
    unaffected_sales = [
        row for row in sales if row[0] not in {*updated_ids, *cancelled_ids}
    ]
    assert_ledger_rows(
        ledger,
        [
            *unaffected_sales,
            *[make_sale(sale_id, day=DAY_2) for sale_id in updated_ids],
        ],
    )
