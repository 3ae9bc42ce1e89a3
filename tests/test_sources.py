"""Tests for the source file readers, using synthetic customers and malformed records."""

import gzip

import pytest

from fechadia.session import session_setting
from fechadia.sources.lines import read_numbered_lines
from fechadia.sources.register_files import (
    HEADER,
    read_register_files,
    validate_register,
)
from fechadia.sources.sales_files import read_sales_files
from tests.support import assert_rows, make_sales_line, write_lines


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_register_fields_are_read_by_position_with_explicit_schema(
    spark, tmp_path, end
):
    lines = [
        "﻿" + HEADER,
        "1,Ana,1980-05-17",
        '+02,"Lima, ""Zé""",',
        "",
        "x, Bia ",
        HEADER,
    ]
    register = read_register_files(
        spark, write_lines(tmp_path / "c.csv", [*lines, "3,,a,b"], end)
    )
    assert [dtype for _, dtype in register.dtypes] == ["int", "string", "string"]
    assert_rows(
        register,
        [
            (1, "Ana", "1980-05-17"),
            (2, 'Lima, "Zé"', None),
            (None, " Bia ", None),
            (3, None, "a"),
        ],
    )


def test_register_keeps_last_valid_line_per_id_across_files(spark, tmp_path):
    write_lines(tmp_path / "a.csv", [HEADER, "1,First,", "2,Kept,", " 3,Spaced,"])
    write_lines(tmp_path / "b.csv", [HEADER, "01,Last,", "2,Short"])
    register, rejected = validate_register(read_numbered_lines(spark, str(tmp_path)))
    assert_rows(register, [(1, "Last", None), (2, "Kept", None)])
    assert_rows(
        rejected.select("linha_id", "arquivo", "reason"),
        [(2, "a.csv", "duplicate"), (4, "a.csv", "id"), (7, "b.csv", "fields")],
    )


def test_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    write_lines(tmp_path / "a.txt", map(str, range(1, 301)))
    write_lines(tmp_path / "b.txt", map(str, range(301, 1001)))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines = read_numbered_lines(spark, str(tmp_path))
        assert_rows(
            lines.select("linha_id", "texto"), [(n, str(n)) for n in range(1, 1001)]
        )


def test_reads_sales_from_file_directory_or_glob(spark, tmp_path):
    first_file = write_lines(tmp_path / "mov_1.txt", [make_sales_line(1), ""], "\r\n")
    write_lines(tmp_path / "mov_2.txt", [make_sales_line(2)], "")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(make_sales_line(3).encode()))
    for path, expected_ids in {
        first_file: [1, None],
        f"{tmp_path}/mov_*": [1, None, 2],
        str(tmp_path): [1, None, 2, 3],
    }.items():
        assert_rows(read_sales_files(spark, path).select("venda_id"), zip(expected_ids))
