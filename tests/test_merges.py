"""Test that merge cost scales with the size of the changes rather than the target table."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fechadia.cli import main
from fechadia.jobs.running_reports import open_balance
from fechadia.jobs.stored_register import StoredRegister
from fechadia.operators.summaries import aggregate_by_product_day
from fechadia.schemas import SALE_SCHEMA
from fechadia.session import session_setting
from fechadia.storage import batch_log, revisions
from fechadia.storage.batch_log import BatchLog
from fechadia.storage.workspace import materialize_as_parquet
from fechadia.streaming.ingest import filter_unseen_sales
from fechadia.streaming.spend_alerts import find_groups_at_limit
from tests.support import (
    DAY_1,
    DAY_2,
    assert_rows,
    change,
    make_changes_df,
    crash_at,
    list_data_files,
    make_sale,
    make_sales_df,
)


def stored_rows_are_joined_before_any_shuffle(df):
    def find_scan_paths(node):
        if node.nodeName().startswith("Scan parquet"):
            return [[]]
        children = [node.children().apply(n) for n in range(node.children().size())]
        return [
            [*path, node.nodeName()]
            for child in children
            for path in find_scan_paths(child)
        ]

    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        paths = find_scan_paths(df._jdf.queryExecution().executedPlan())
    first_join_or_exchange = {
        next(n for n in path if n in ("Exchange", "BroadcastHashJoin"))
        for path in paths
    }
    return first_join_or_exchange == {"BroadcastHashJoin"}


def test_merge_into_large_register_does_not_rewrite_base_files(spark, tmp_path):
    register = StoredRegister(spark, str(tmp_path))
    register.seed(
        spark.range(200_000).selectExpr(
            "id cliente_id", "'Ana' nome", "'' data_nascimento"
        )
    )
    base_files = list_data_files(tmp_path)
    changes_df = make_changes_df(
        spark, *[change(n, n * 1000, "UD"[n % 2], "Bia") for n in range(150)]
    )
    register.merge_changes(changes_df)
    files_after_merge = list_data_files(tmp_path)
    assert (
        base_files.items() < files_after_merge.items()
        and len(files_after_merge) == len(base_files) + 1
    )
    register.merge_changes(changes_df)
    assert list_data_files(tmp_path) == files_after_merge

    expected_name_counts = [("Ana", 199_850), ("Bia", 75)]
    assert_rows(register.customers().groupBy("nome").count(), expected_name_counts)
    assert main(["register-compact", "--store", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 200_000
    register.merge_changes(
        make_changes_df(spark, change(0, 1000, "U", "Older than the delete"))
    )
    assert_rows(register.customers().groupBy("nome").count(), expected_name_counts)


def test_only_stored_rows_matching_batch_keys_are_shuffled(spark, tmp_path):
    existing_df = make_sales_df(spark, make_sale(1), make_sale(2, 2, 20))
    batch_df = make_sales_df(spark, make_sale(1), make_sale(3))
    stored_df = materialize_as_parquet(
        existing_df.withColumn("cents", F.lit(100)), "passed"
    )
    balance = open_balance(spark, str(tmp_path))
    balance.add(1, aggregate_by_product_day(existing_df))
    for result_df in (
        filter_unseen_sales(batch_df.select(SALE_SCHEMA.names), stored_df),
        find_groups_at_limit(stored_df, batch_df, 100),
        balance.merged_days(
            aggregate_by_product_day(batch_df).withColumn("last_load", F.lit(2))
        ),
    ):
        assert stored_rows_are_joined_before_any_shuffle(result_df)


def test_initial_load_skips_staging_and_overwrites_failed_attempt(spark, tmp_path):
    balance = open_balance(spark, str(tmp_path))
    with crash_at(revisions, "publish", afterwards=True):
        balance.add(
            1,
            aggregate_by_product_day(
                make_sales_df(spark, make_sale(1), make_sale(2, day=DAY_2))
            ),
        )
    assert not (tmp_path / "_staged").exists()
    assert balance.add(1, aggregate_by_product_day(make_sales_df(spark, make_sale(1))))
    assert_rows(
        balance.read().select("data_venda", "quantidade_vendas_produto"), [(DAY_1, 1)]
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_compacted_log_preserves_rows_without_reading_old_batch_files(
    spark, tmp_path, monkeypatch, stopped
):
    monkeypatch.setattr(batch_log, "BATCHES_PER_COMPACTION", 2)
    log = BatchLog(spark, str(tmp_path), SALE_SCHEMA)
    days = [DAY_1, None, date(2023, 4, 1), DAY_1, DAY_2]
    for batch_id, day in enumerate(days):
        if stopped and batch_id == 4:
            with crash_at(revisions, "publish", afterwards=True):
                log.compact(before=batch_id)
        else:
            log.compact(before=batch_id)
        log.write(batch_id, make_sales_df(spark, make_sale(batch_id, day=day)))
    assert_rows(log.read().select("batch", "data_venda"), enumerate(days))
    assert_rows(log.read([str(DAY_1), None]).select("batch"), [(0,), (1,), (3,)])
    assert all(
        "_settled" in file or "batch=4" in file for file in log.read().inputFiles()
    )
