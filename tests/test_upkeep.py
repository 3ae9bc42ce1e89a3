"""Test period close, erasure, quarantine replay, star schema and retention on synthetic data."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from fechadia.cli import main
from fechadia.errors import DataCheckError
from fechadia.jobs import erasure, retention
from fechadia.jobs.erasure import CustomerStores
from fechadia.jobs.period_close import PeriodJournal
from fechadia.jobs.quarantine_replay import QuarantinedBalance
from fechadia.jobs.retention import TieredSales
from fechadia.jobs.star_schema import SalesWarehouse
from fechadia.operators.skew import BROADCAST_LIMIT
from fechadia.operators.summaries import UNIDENTIFIED
from fechadia.plans import upkeep
from fechadia.schemas import ADJUSTMENT_SCHEMA
from fechadia.session import session_setting
from fechadia.storage import revisions
from fechadia.storage.datasets import create_literal_df
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_matches_sql,
    assert_rows,
    change,
    make_changes_df,
    with_read_counter,
    crash_at,
    list_data_files,
    make_lines_df,
    money,
    make_register_df,
    find_rewritten_folders,
    make_sale,
    make_sales_df,
    make_sales_line,
)

MARCH, APRIL, MAY = (date(2023, month, 1) for month in (3, 4, 5))
IN_APRIL = datetime(2023, 4, 30, 23, 59, 59)
IN_MAY = datetime(2023, 5, 1)


def test_late_sales_and_corrections_are_posted_to_later_period(spark, tmp_path):
    sales = [
        make_sale(1),
        make_sale(2),
        make_sale(None),
        make_sale(1, amount="12.00", received=IN_APRIL),
    ]
    adjustment_rows = [
        (1, 2, "U", None, APRIL, IN_APRIL, IN_APRIL),
        (2, 1, "D", None, None, IN_MAY, IN_MAY),
        (3, 9, "D", None, None, IN_MAY, IN_MAY),
    ]
    adjustments = create_literal_df(spark, adjustment_rows, ADJUSTMENT_SCHEMA)
    journal = PeriodJournal(spark, str(tmp_path))
    assert journal.close(
        make_sales_df(spark, *sales), adjustments, date(2023, 5, 20)
    ) == [MARCH, APRIL]
    files_before = list_data_files(tmp_path)

    backdated = make_sales_df(spark, *sales, make_sale(3, product=20, day=None))
    assert journal.close(backdated, adjustments) == [MAY]
    assert_rows(
        journal.read(),
        [
            (MARCH, 10, MARCH, money("30.00"), 2, money("30.00"), 2, False),
            (APRIL, 10, MARCH, money("-8.00"), -1, money("22.00"), 1, True),
            (APRIL, 10, APRIL, money("10.00"), 1, money("10.00"), 1, False),
            (MAY, 10, MARCH, money("-12.00"), -1, money("10.00"), 0, True),
            (MAY, 20, None, money("10.00"), 1, money("10.00"), 1, False),
        ],
    )
    files_after = list_data_files(tmp_path)
    assert find_rewritten_folders(files_before, files_after) == {f"period_start={MAY}"}
    assert (
        journal.close(backdated, adjustments) == []
        and list_data_files(tmp_path) == files_after
    )


def test_period_close_reads_each_sale_and_adjustment_once(spark, tmp_path):
    sales, sale_reads = with_read_counter(
        make_sales_df(spark, make_sale(1), make_sale(2), make_sale(None))
    )
    cancellation = create_literal_df(
        spark, [(1, 2, "D", None, None, IN_MAY, IN_MAY)], ADJUSTMENT_SCHEMA
    )
    adjustments, adjustment_reads = with_read_counter(cancellation)
    assert PeriodJournal(spark, str(tmp_path)).close(sales, adjustments) == [MARCH, MAY]
    assert (sale_reads.value, adjustment_reads.value) == (3, 1)


def test_period_close_includes_all_null_id_sales_and_closes_empty_periods(
    spark, tmp_path
):
    journal = PeriodJournal(spark, str(tmp_path))
    assert (
        journal.close(
            make_sales_df(spark), create_literal_df(spark, [], ADJUSTMENT_SCHEMA)
        )
        == []
    )

    sales = [
        make_sale(None),
        make_sale(None),
        make_sale(None, day=DAY_2),
        make_sale(None, None, None, None, None),
    ]
    unmatched_rows = [(1, 9, "U", money("5.00"), MARCH), (2, None, "D", None, None)]
    adjustments = create_literal_df(
        spark, [(*row, IN_MAY, IN_MAY) for row in unmatched_rows], ADJUSTMENT_SCHEMA
    )
    assert journal.close(make_sales_df(spark, *sales), adjustments, APRIL) == [MARCH]

    june = date(2023, 6, 1)
    backdated = [make_sale(1, product=None, amount=None)] * 2
    sales += [*backdated, make_sale(None, amount="1.00", received=datetime(2023, 6, 9))]
    assert journal.close(make_sales_df(spark, *sales), adjustments) == [MAY, june]
    assert_rows(
        journal.read(),
        [
            (MARCH, 10, MARCH, money("30.00"), 0, money("30.00"), 0, False),
            (MAY, None, MARCH, money("0.00"), 1, money("0.00"), 1, True),
            (june, 10, MARCH, money("1.00"), 0, money("31.00"), 0, True),
        ],
    )


@pytest.fixture
def stores(spark, tmp_path):
    """Seed customers 1 (deleted), 2 (deleted, then reinserted) and 3 (deleted, never registered)."""
    customer_stores = CustomerStores(spark, str(tmp_path))
    customer_stores.store(
        make_sales_df(
            spark,
            make_sale(1, 1),
            make_sale(2, None),
            make_sale(3, 2, day=DAY_2),
            make_sale(4, 3, day=None),
        ),
        make_register_df(spark, (1, "Ana"), (1, "Ana"), (2, "Bia")),
        make_changes_df(
            spark,
            change(1, 1, "D"),
            change(2, 2, "D"),
            change(3, 2, "I"),
            change(4, 3, "D"),
        ),
    )
    return customer_stores


@pytest.mark.parametrize("stop", [1, 2, 4], ids=["sales", "summary", "log"])
def test_interrupted_erasure_resumes_and_removes_customers_from_all_files(
    tmp_path, stores, stop
):
    files_before = list_data_files(tmp_path / "sales")
    with crash_at(revisions, "publish", stop):
        stores.erase_deleted()
    assert main(["erase-customers", "--store", str(tmp_path)]) == 0
    amount = money("10.00")
    expected = [
        (None, UNIDENTIFIED, DAY_1, 2 * amount, 2, amount),
        (None, UNIDENTIFIED, None, amount, 1, amount),
    ]
    assert_rows(
        stores.summary.read(), [*expected, (2, "Bia", DAY_2, amount, 1, amount)]
    )
    assert f"data_venda={DAY_2}" not in find_rewritten_folders(
        files_before, list_data_files(tmp_path / "sales")
    )
    for file in tmp_path.rglob("*.parquet"):
        assert set(pq.ParquetFile(file).read()["cliente_id"].to_pylist()) <= {None, 2}

    files_after = list_data_files(tmp_path)
    assert stores.erase_deleted() == 0 and list_data_files(tmp_path) == files_after


def test_erasure_aborts_without_changes_on_row_loss(tmp_path, stores, monkeypatch):
    def lossy_join(df, lookup, key, how="inner"):
        return df.join(lookup, key, how)

    files_before = list_data_files(tmp_path)
    monkeypatch.setattr(erasure, "lookup_join", lossy_join)
    with pytest.raises(DataCheckError, match="would change sales"):
        stores.erase_deleted()
    assert list_data_files(tmp_path) == files_before


def test_erasure_avoids_redundant_scans_of_partitions_found_in_summary(
    stores, monkeypatch
):
    read_counters = []

    def instrument_reader(read_fn):
        def read_with_counter(spark, path, *args, **kwargs):
            df = read_fn(spark, path, *args, **kwargs)
            if path.startswith(stores.sales.path):
                df, counter = with_read_counter(df)
                read_counters.append(counter)
            return df

        return read_with_counter

    for reader_name in ("read_published", "read_if_published"):
        monkeypatch.setattr(
            revisions, reader_name, instrument_reader(getattr(revisions, reader_name))
        )
    assert stores.erase_deleted() == 2
    # One sale is scanned for deleted IDs. Three are aggregated, staged, validated, copied and summarized.
    assert sum(counter.value for counter in read_counters) == 1 + 3 * 5


@pytest.mark.parametrize("limit", [1_000_000, 0], ids=["broadcast", "shuffled"])
def test_erasure_finds_unreported_sales_and_preserves_nulls_and_duplicates(
    spark, tmp_path, limit
):
    null_sale = make_sale(None, None, None, None, None)
    other_customers = [(None, "Caio"), (2, None), (2, None)]
    stores = CustomerStores(spark, str(tmp_path))
    stores.store(
        make_sales_df(spark, make_sale(1, 1), make_sale(1, 1), null_sale),
        make_register_df(spark, (1, "Ana"), *other_customers),
        make_changes_df(spark, change(1, 1, "D"), change(1, 1, "D")),
    )
    stores.sales.append(
        make_sales_df(spark, make_sale(2, 1, day=DAY_2), make_sale(3, 2, day=DAY_3))
    )
    files_before = list_data_files(tmp_path / "sales")
    with session_setting(spark, BROADCAST_LIMIT, limit):
        assert stores.erase_deleted() == 1

    anonymized = [make_sale(1, None), make_sale(1, None), make_sale(2, None, day=DAY_2)]
    assert_rows(
        stores.sales.read(), [*anonymized, null_sale, make_sale(3, 2, day=DAY_3)]
    )
    rewritten = find_rewritten_folders(
        files_before, list_data_files(tmp_path / "sales")
    )
    assert rewritten == {f"data_venda={DAY_1}", f"data_venda={DAY_2}"}
    assert_rows(
        stores.summary.read(),
        [
            (None, UNIDENTIFIED, DAY_1, money("20.00"), 2, money("10.00")),
            (None, UNIDENTIFIED, None, None, 0, None),
        ],
    )
    assert_rows(stores.register.read().select("cliente_id", "nome"), other_customers)
    assert stores.changes.read().isEmpty()


@pytest.mark.parametrize("stop", [1, 2], ids=["balance", "quarantine"])
def test_interrupted_replay_applies_each_parseable_line_exactly_once(
    spark, tmp_path, stop
):
    refund_line = make_sales_line(3, cents=-301)
    invalid_id_line = "xxxxx" + make_sales_line(cents=2)[5:]
    store = QuarantinedBalance(spark, str(tmp_path))
    first_load = [
        make_sales_line(1),
        make_sales_line(2, day=DAY_2),
        refund_line,
        invalid_id_line,
        "unreadable",
    ]
    store.take_in(make_lines_df(spark, {"a": first_load}), load=1)
    files_before = list_data_files(tmp_path / "balance")
    with crash_at(revisions, "publish", stop, afterwards=True):
        store.replay()
    store.take_in(
        make_lines_df(spark, {"b": [make_sales_line(5, day=DAY_3) + " "]}), load=2
    )
    for _ in range(2):
        assert main(["replay-quarantine", "--store", str(tmp_path)]) == 0
    assert_rows(
        store.balance(),
        [
            (10, DAY_1, money("7.01"), 2, money("2.34"), 2, money("-2.99")),
            (10, DAY_2, money("10.00"), 1, money("10.00"), 0, money("0.00")),
            (10, DAY_3, money("10.00"), 1, money("10.00"), 1, money("10.00")),
        ],
    )
    assert_rows(store.quarantine(), [(4, "a", "unreadable", "length", 1)])
    assert f"data_venda={DAY_2}" not in find_rewritten_folders(
        files_before, list_data_files(tmp_path / "balance")
    )

    (tmp_path / "delivered" / "3").write_text("1")
    with pytest.raises(
        DataCheckError, match="of 7 lines, 5 are booked and 1 quarantined"
    ):
        store.replay()


def test_later_loads_preserve_surrogate_keys_and_existing_facts(spark, tmp_path):
    warehouse = SalesWarehouse(spark, str(tmp_path))
    initial_sales = {
        "shop": make_sales_df(spark, make_sale(1, 5), make_sale(2, None)),
        "web": make_sales_df(spark, make_sale(1, 5)),
    }
    warehouse.load(
        1,
        initial_sales,
        {"shop": make_register_df(spark, (5, "Ana"), (5, "Bia"), (None, "Caio"))},
    )
    fact_files = list_data_files(tmp_path / "sales")

    second_load = {"shop": make_sales_df(spark, make_sale(3, 1), make_sale(4, 5))}, {
        "web": make_register_df(spark, (5, "Dora"))
    }
    with crash_at(revisions, "publish", 2, afterwards=False):
        warehouse.load(2, *second_load)
    warehouse.load(2, *second_load)
    assert_rows(
        warehouse.sales_per_member(),
        [
            ("shop", None, 1, UNIDENTIFIED, True, 1, 1, money("10.00")),
            ("shop", 5, 2, "Bia", False, 1, 2, money("20.00")),
            ("web", 5, 3, "Dora", False, 1, 1, money("10.00")),
            ("shop", 1, 4, UNIDENTIFIED, True, 2, 1, money("10.00")),
        ],
    )
    assert fact_files.items() <= list_data_files(tmp_path / "sales").items()
    files_before_rerun = list_data_files(tmp_path)
    warehouse.load(2, *second_load)
    assert list_data_files(tmp_path) == files_before_rerun


def test_load_reads_sales_once_for_dimension_and_once_for_facts(spark, tmp_path):
    sales, sale_reads = with_read_counter(
        make_sales_df(spark, make_sale(1, 5), make_sale(2, 6, day=DAY_2))
    )
    SalesWarehouse(spark, str(tmp_path)).load(1, {"shop": sales}, {})
    assert sale_reads.value == 2 * 2


def test_dimension_has_one_row_per_customer_despite_empty_loads_duplicates_and_nulls(
    spark, tmp_path
):
    warehouse = SalesWarehouse(spark, str(tmp_path))
    null_sale = make_sale(None, None, None, None, None)
    sales = make_sales_df(
        spark,
        null_sale,
        null_sale,
        make_sale(1, 5),
        make_sale(1, 5),
        make_sale(2, 6, day=None),
    )
    warehouse.load(1, {"shop": make_sales_df(spark)}, {})
    warehouse.load(
        2, {"shop": sales}, {"shop": make_register_df(spark, (7, None), (7, None))}
    )
    warehouse.load(
        3, {}, {"shop": make_register_df(spark, (5, None), (6, ""), (7, "Ana"))}
    )
    assert_rows(
        warehouse.sales_per_member(),
        [
            ("shop", None, 1, UNIDENTIFIED, True, 2, 2, money("0.00")),
            ("shop", 5, 2, UNIDENTIFIED, False, 2, 2, money("20.00")),
            ("shop", 6, 3, "", False, 2, 1, money("10.00")),
            ("shop", 7, 4, UNIDENTIFIED, False, 2, 0, money("0.00")),
        ],
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_star_schema_matches_sql_and_has_unique_surrogate_keys(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    members = upkeep.sales_star_schema_job(spark, data_dir)
    assert_matches_sql(
        members.drop("customer_key"), data_dir, upkeep.SALES_PER_MEMBER_WITHOUT_KEYS_SQL
    )
    assert members.select("customer_key").dropna().distinct().count() == members.count()


@pytest.mark.parametrize(
    "stop", [(retention, "publish"), (revisions, "publish_empty_folders")]
)
def test_interrupted_or_repeated_expiry_does_not_lose_or_duplicate_sales(
    spark, tmp_path, stop
):
    tiers = TieredSales(spark, str(tmp_path))
    tiers.append(
        make_sales_df(
            spark,
            make_sale(1),
            make_sale(2),
            make_sale(3, day=DAY_2),
            make_sale(4, day=None),
        ),
        load=1,
    )
    files_before = list_data_files(tmp_path / "store")
    with crash_at(*stop, afterwards=True):
        tiers.expire(before=DAY_2)
    assert sum(row.sale_rows for row in tiers.monthly_figures().collect()) == 4

    tiers.append(make_sales_df(spark, make_sale(None, amount="0.01")), load=2)
    assert (
        main(["expire-sales", "--store", str(tmp_path), "--first-kept", str(DAY_2)])
        == 0
    )
    assert tiers.expire(before=DAY_2) == set()
    assert_rows(
        tiers.monthly_figures(),
        [
            ("archive", 10, MARCH, 3, money("20.01"), 2, money("6.67")),
            ("store", 10, MARCH, 1, money("10.00"), 1, money("10.00")),
            ("store", 10, None, 1, money("10.00"), 1, money("10.00")),
        ],
    )
    assert find_rewritten_folders(
        files_before, list_data_files(tmp_path / "store")
    ) == {f"data_venda={DAY_1}"}
    assert spark.read.parquet(f"{tmp_path}/store/data_venda={DAY_1}").isEmpty()
