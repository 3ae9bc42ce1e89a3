"""Test streaming queries across multiple micro-batches with out-of-order rows and restarts.

Each stream is restarted after every batch. The second batch is also replayed to simulate a
failure between writing its output and committing the checkpoint. The third batch arrives in
files last modified 60 days ago and runs after the logs have been compacted.
"""

import os
import time
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fechadia.jobs.running_reports import open_balance, open_summary
from fechadia.jobs.stored_register import StoredRegister
from fechadia.plans import streams
from fechadia.plans.common_sql import PARSED_LINES_SQL, VALID_LINES_SQL
from fechadia.schemas import FILE_SALE_SCHEMA, INT, RECEIVED_SALE_SCHEMA
from fechadia.sources.sales_files import parse_sales
from fechadia.sources.tables import TABLE_SCHEMAS, read_table
from fechadia.storage import batch_log
from fechadia.storage.datasets import read_published
from fechadia.streaming import (
    adjustment_match,
    day_close,
    ingest,
    reports,
    spend_alerts,
)
from fechadia.streaming.landing import (
    await_all,
    start_foreach_batch,
    stream_lines,
    stream_table,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    DAY_1,
    NOON,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    money,
    make_sale,
    write_lines,
)

NUM_BATCHES = 3


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture
def stream(spark, tmp_path):
    return lambda table_name: stream_table(spark, str(tmp_path), table_name)


def write_input_batch(tmp_path, table_name, batch_id, rows):
    (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table_name]),
        tmp_path / f"{table_name}.parquet/{batch_id}.parquet",
    )


@pytest.fixture
def run_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "BATCHES_PER_COMPACTION", 2)

    def run(start_queries):
        tables = generate_edge_case_tables()
        for batch_id in range(NUM_BATCHES):
            for table_name, rows in tables.items():
                write_input_batch(
                    tmp_path, table_name, batch_id, rows[batch_id::NUM_BATCHES]
                )
            lines = [row[-1] for row in tables["vendas_txt"][batch_id::NUM_BATCHES]]
            write_lines(tmp_path / "text" / f"{batch_id}.txt", lines)
            for file in tmp_path.glob("*/2.*"):
                os.utime(file, (time.time() - timedelta(days=60).total_seconds(),) * 2)
            await_all(*start_queries())
            if batch_id == 1:
                commit_files = list(tmp_path.glob("out/**/_checkpoint/commits/*1*"))
                assert commit_files
                for commit_file in commit_files:
                    commit_file.unlink()
                await_all(*start_queries())

    return run


def test_file_ingest(spark, tmp_path, out, run_in_batches, awkward_dir):
    def start_queries():
        lines = stream_lines(spark, f"{tmp_path}/text")
        return ingest.start_file_ingest(lines, f"{out}/sales", f"{out}/quarantine")

    run_in_batches(start_queries)
    sales = read_published(spark, f"{out}/sales", FILE_SALE_SCHEMA)
    expected = f"SELECT {', '.join(sales.columns)} FROM {VALID_LINES_SQL}"
    assert_matches_sql(sales, awkward_dir, expected)
    rejected = spark.read.parquet(f"{out}/quarantine").drop("arquivo")
    expected = f"SELECT texto, reason FROM {PARSED_LINES_SQL} WHERE reason IS NOT NULL"
    assert_matches_sql(rejected, awkward_dir, expected)


def test_product_balance(spark, stream, out, run_in_batches, awkward_dir):
    run_in_batches(
        lambda: [reports.start_product_balance(parse_sales(stream("vendas_txt")), out)]
    )
    balance = open_balance(spark, out, INT).read().drop("last_load")
    assert_matches_sql(balance, awkward_dir, streams.STREAM_PRODUCT_BALANCE_SQL)


def test_customer_summary(spark, stream, out, run_in_batches, awkward_dir):
    register = read_table(spark, awkward_dir, "clientes")
    run_in_batches(
        lambda: [reports.start_customer_summary(stream("vendas"), register, out)]
    )
    summary = open_summary(spark, out).read().drop("last_load")
    assert_matches_sql(summary, awkward_dir, streams.STREAM_CUSTOMER_SUMMARY_SQL)


def test_sales_dedup(spark, stream, out, run_in_batches, awkward_dir):
    run_in_batches(lambda: [ingest.start_sales_dedup(stream("vendas"), out)])
    deduplicated = ingest.read_deduplicated_sales(spark, out)
    assert_matches_sql(deduplicated, awkward_dir, streams.STREAM_SALES_DEDUP_SQL)


def test_register_upsert(spark, stream, out, run_in_batches, awkward_dir):
    run_in_batches(
        lambda: [reports.start_register_upsert(stream("clientes_alteracoes"), out)]
    )
    states = StoredRegister(spark, out).states()
    assert_matches_sql(states, awkward_dir, streams.STREAM_REGISTER_UPSERT_SQL)


def test_day_close(spark, stream, out, run_in_batches, awkward_dir):
    paths = f"{out}/closed", f"{out}/late"
    run_in_batches(
        lambda: day_close.start_day_close(stream("vendas"), *paths, grace_days=2)
    )
    days = day_close.read_day_close(spark, *paths)
    assert_matches_sql(days, awkward_dir, streams.STREAM_DAY_CLOSE_SQL)


def test_spend_alerts(spark, stream, out, run_in_batches, awkward_dir):
    run_in_batches(
        lambda: [spend_alerts.start_spend_alerts(stream("vendas"), out, Decimal(2000))]
    )
    alerts = spend_alerts.read_spend_alerts(spark, out)
    assert_matches_sql(alerts, awkward_dir, streams.STREAM_SPEND_ALERTS_SQL)


def test_adjustment_match(spark, stream, out, run_in_batches, awkward_dir):
    def start_queries():
        input_streams = stream("vendas_ajustes"), stream("vendas")
        return [
            adjustment_match.start_adjustment_match(
                *input_streams, out, timedelta(weeks=1)
            )
        ]

    run_in_batches(start_queries)
    matches = adjustment_match.read_adjustment_matches(spark, out)
    assert_matches_sql(matches, awkward_dir, streams.STREAM_ADJUSTMENT_MATCH_SQL)


def test_spend_alert_is_emitted_immediately_and_updated_by_late_row(
    spark, tmp_path, stream, out
):
    hour = timedelta(hours=1)
    write_input_batch(
        tmp_path,
        "vendas",
        0,
        [make_sale(amount="60.00"), make_sale(amount="50.00", received=NOON + hour)],
    )
    query = spend_alerts.start_spend_alerts(
        stream("vendas"), out, Decimal(100), every="1 second"
    )
    try:
        query.processAllAvailable()
        alert = (1, DAY_1, NOON + hour, money("110.00"), 2)
        assert_rows(spend_alerts.read_spend_alerts(spark, out), [alert])

        late_batch = make_arrow_table(
            [make_sale(amount="40.00", received=NOON - hour)], RECEIVED_SALE_SCHEMA
        )
        pq.write_table(late_batch, tmp_path / "arriving")
        (tmp_path / "arriving").rename(tmp_path / "vendas.parquet" / "1.parquet")
        query.processAllAvailable()
        alert = (1, DAY_1, NOON, money("100.00"), 2)
        assert_rows(spend_alerts.read_spend_alerts(spark, out), [alert])
    finally:
        query.stop()


def test_query_failure_stops_other_queries(tmp_path, stream, out):
    def raise_sink_error(batch_df, batch_id):
        raise RuntimeError("the sink is gone")

    write_input_batch(tmp_path, "vendas", 0, [make_sale()])
    healthy_query = start_foreach_batch(
        stream("vendas"), lambda *args: None, f"{out}/a", every="1 second"
    )
    failing_query = start_foreach_batch(
        stream("vendas"), raise_sink_error, f"{out}/b", every="1 second"
    )
    with pytest.raises(StreamingQueryException, match="the sink is gone"):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive
