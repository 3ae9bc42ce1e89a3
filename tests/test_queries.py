"""Check each catalog query against its reference SQL."""

import sys

import pytest
from pyspark.sql import functions as F

from fechadia.operators.skew import BROADCAST_LIMIT
from fechadia.plans import ledger
from fechadia.plans.catalog import discover_queries
from fechadia.session import session_setting
from tests.support import assert_matches_sql, assert_rows, collect_row_counts

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITH_SQL = [name for name in QUERIES if SQL_BY_QUERY[name]]
QUERIES_WITH_LOOKUPS = [
    "audit_sample",
    "customer_csv_rejects",
    "customer_identity_clusters",
    "cut_deliveries",
    "daily_reports_incremental",
    "delivery_quality_gate",
    "frequent_product_sets",
    "product_balance_restatement",
    "product_recommendations",
    "redelivered_files",
    "refunds_without_purchase",
    "sale_anomaly_scores",
    "sales_adjustments_merge",
    "sales_enrich_names",
    "stream_spend_alerts",
    "ticket_outliers",
    "top_customers_per_month",
]


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_lookups_too_large_to_broadcast_give_the_same_result(spark, awkward_dir, name):
    def run_query():
        df = QUERIES[name](spark, awkward_dir)
        columns_to_round = [
            column
            for column, dtype in df.dtypes
            if dtype == "double" and not SQL_BY_QUERY[name]
        ]
        return df.withColumns(
            {column: F.round(column, 6) for column in columns_to_round}
        )

    with session_setting(spark, BROADCAST_LIMIT, 0):
        salted = run_query()
    if SQL_BY_QUERY[name]:
        assert_matches_sql(salted, awkward_dir, SQL_BY_QUERY[name])
    else:
        assert_rows(salted, collect_row_counts(run_query()))


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_inventory_lists_one_file_per_small_partition(spark, data_dir):
    partitions = ledger.partition_inventory(spark, data_dir)
    expected = ledger.PARTITION_INVENTORY_WITHOUT_FILES_SQL
    assert_matches_sql(partitions.drop("file_count"), data_dir, expected)
    assert partitions.filter("file_count <> 1").isEmpty()


def test_compaction_leaves_one_file_per_small_partition(spark, data_dir):
    partitions = ledger.ledger_compaction(spark, data_dir)
    expected = ledger.LEDGER_COMPACTION_WITHOUT_FILES_SQL
    assert_matches_sql(
        partitions.drop("files_before", "files_after"), data_dir, expected
    )
    assert partitions.filter("files_before <> loads OR files_after <> 1").isEmpty()
    assert not partitions.filter("files_before > 1").isEmpty()
