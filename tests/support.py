"""Test helpers for building small inputs and inspecting results and output files."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fechadia.schemas import (
    CUSTOMER_SCHEMA,
    CUSTOMER_CHANGE_SCHEMA,
    RECEIVED_SALE_SCHEMA,
    SALES_LINE_SCHEMA,
)
from fechadia.sources.tables import TABLE_SCHEMAS
from fechadia.storage.datasets import create_literal_df

DAY_1, DAY_2, DAY_3 = (date(2023, 3, day) for day in (1, 2, 3))
NOON = datetime(2023, 3, 1, 12)


def money(amount):
    return None if amount is None else Decimal(amount)


def make_sale(
    sale_id=1, customer=1, product=10, amount="10.00", day=DAY_1, received=NOON
):
    return sale_id, customer, product, money(amount), day, received


def make_sales_line(sale_id=1, customer=1, product=10, cents=1000, day=DAY_1):
    return f"{sale_id:05}{customer:05}{product:05}{cents:08}{day.isoformat().replace('-', '')}"


def make_sales_df(spark, *sales):
    return create_literal_df(spark, sales, RECEIVED_SALE_SCHEMA)


def make_register_df(spark, *customers):
    """Build a customer register DataFrame from ``(id, name)`` pairs."""
    return create_literal_df(
        spark, [(*customer, None) for customer in customers], CUSTOMER_SCHEMA
    )


def change(sequence_number, customer, operation, name=None):
    """Build a customer change record effective ``sequence_number`` hours after ``NOON``."""
    return (
        sequence_number,
        customer,
        operation,
        name,
        None,
        NOON + timedelta(hours=sequence_number),
        NOON,
    )


def make_changes_df(spark, *changes):
    return create_literal_df(spark, changes, CUSTOMER_CHANGE_SCHEMA)


def make_lines_df(spark, lines_by_file):
    """Build a DataFrame from a mapping of file name to lines, numbering rows in input order."""
    lines = [
        (1, name, NOON, text) for name, texts in lines_by_file.items() for text in texts
    ]
    return create_literal_df(
        spark, [(n, *line) for n, line in enumerate(lines)], SALES_LINE_SCHEMA
    )


def make_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_lines(path, lines, line_ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def collect_row_counts(df):
    """Collect the rows of ``df`` as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df, expected):
    actual = collect_row_counts(df)
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}, missing: {expected - actual}"


def load_duckdb_tables(data_dir):
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def run_duckdb_query(data_dir, sql):
    return load_duckdb_tables(data_dir).sql(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, types and row multisets exactly match the DuckDB query result."""
    conn = load_duckdb_tables(data_dir)
    conn.register("found", df.toArrow())
    conn.execute(f"CREATE TABLE expected AS {sql}")

    def get_schema(table):
        return [column[:2] for column in conn.sql(f"DESCRIBE {table}").fetchall()]

    def find_extra_rows(left, right):
        diff_sql = f"SELECT COLUMNS(*)::VARCHAR FROM (FROM {left} EXCEPT ALL FROM {right}) LIMIT 5"
        return conn.sql(diff_sql).fetchall()

    assert get_schema("found") == get_schema("expected"), (
        get_schema("found"),
        get_schema("expected"),
    )
    unexpected = find_extra_rows("found", "expected")
    missing = find_extra_rows("expected", "found")
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}, missing: {missing}"


def list_data_files(path):
    """Map the relative path of each file Spark would read under ``path`` to its mtime."""
    files = (file.relative_to(path) for file in Path(path).rglob("*") if file.is_file())
    return {
        str(file): Path(path, file).stat().st_mtime_ns
        for file in files
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }


def folders(path):
    """Count the data files in each directory under ``path``."""
    return Counter(str(Path(file).parent) for file in list_data_files(path))


def find_rewritten_folders(before, after):
    """Return the directories that differ between two ``list_data_files`` snapshots."""
    return {str(Path(file).parent) for file, _ in before.items() ^ after.items()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return an instrumented ``df`` and an accumulator counting rows read from it by all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    return df.rdd.coalesce(1).map(count_row).toDF(df.schema), rows_read


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_at(owner, name, call=1, afterwards=False):
    """Inject and expect a crash on the ``call``-th call to ``owner.name``.

    If ``afterwards`` is true, that call completes before the crash is raised.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, name, inject_crash), pytest.raises(SimulatedCrash):
        yield
