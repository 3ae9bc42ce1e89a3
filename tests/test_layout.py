"""Test parsing, validating and writing fixed-width records. Malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fechadia.functions.layout import (
    SALES_LAYOUT,
    DateField,
    FixedWidthLayout,
    NumberField,
    sales_layout,
)
from fechadia.schemas import FILE_SALE_SCHEMA, STRING, record
from fechadia.sources.sales_files import (
    parse_valid_sales,
    parse_sales,
    get_rejected_lines,
)
from fechadia.storage.datasets import create_literal_df
from tests.support import DAY_1, assert_rows, money, make_sale, make_sales_df

VALID_LINE = "0000100002100010001505020260701"
JULY_1 = date(2026, 7, 1)


def make_lines_df(spark, *lines):
    return create_literal_df(spark, [(line,) for line in lines], record(texto=STRING))


def with_amount(text):
    return VALID_LINE[:15] + text + VALID_LINE[23:]


def test_parses_valid_line_into_typed_columns(spark):
    parsed_df = parse_sales(make_lines_df(spark, VALID_LINE))
    assert parsed_df.schema == FILE_SALE_SCHEMA
    assert_rows(parsed_df, [(1, 2, 10001, money("150.50"), JULY_1)])


@pytest.mark.parametrize(
    ("text", "amount"),
    [
        ("-0001500", "-15.00"),
        ("+0001500", "15.00"),
        ("  1500  ", "15.00"),
        ("99999999", "999999.99"),
        ("0150.500", None),
        ("1E3     ", None),
        ("15 00   ", None),
        ("        ", None),
        ("\t0001500", None),
        ("ç0001500", None),
        ("٠٠٠٠١٥٠٠", None),
    ],
)
def test_malformed_field_does_not_affect_other_fields(spark, text, amount):
    parsed_df = parse_sales(make_lines_df(spark, with_amount(text)))
    assert_rows(parsed_df, [(1, 2, 10001, money(amount), JULY_1)])


def test_parses_short_lines_partially_and_ignores_trailing_characters(spark):
    assert_rows(
        parse_sales(make_lines_df(spark, "", VALID_LINE[:21], VALID_LINE + "more")),
        [
            (None,) * 5,
            (1, 2, 10001, money("1.50"), None),
            (1, 2, 10001, money("150.50"), JULY_1),
        ],
    )


def test_rejection_reason_is_first_failed_check(spark):
    expected_reasons = {
        "": "length",
        None: "length",
        VALID_LINE + " ": "length",
        with_amount("-0001500"): "digits",
        with_amount("0001505ç"): "digits",
        "x" + VALID_LINE[1:23] + "20230231": "digits",
        VALID_LINE[:23] + "20230231": "date",
    }
    lines_df = make_lines_df(spark, VALID_LINE, *expected_reasons)
    assert_rows(get_rejected_lines(lines_df), expected_reasons.items())
    assert parse_valid_sales(lines_df).count() == 1


def test_layout_with_refunds_accepts_negative_amounts(spark):
    lines_df = make_lines_df(
        spark, *map(with_amount, ["-0001500", "+0001500", "-0000000"])
    )
    valid_df = parse_valid_sales(lines_df, layout=sales_layout(refunds=True))
    assert_rows(valid_df.select("valor"), [(money("-15.00"),)])


def test_parses_all_valid_dates_and_no_invalid_dates(spark):
    yyyymmdd = F.expr("id div 462 * 10000 + id % 462 div 33 * 100 + id % 33")
    candidates_df = spark.range(10_000 * 14 * 33).select(
        F.lpad(yyyymmdd, 8, "0").alias("text")
    )
    dates_df = candidates_df.select(
        "text", *FixedWidthLayout(DateField("day")).read(F.col("text"))
    ).dropna()
    matches_input = F.replace(F.col("day").cast("string"), F.lit("-")) == F.col("text")
    assert_rows(
        dates_df.agg(F.count("*"), F.every(matches_input)),
        [(date.max.toordinal(), True)],
    )


def test_filters_on_valid_sales_never_evaluate_invalid_dates(spark, tmp_path):
    make_lines_df(spark, VALID_LINE, VALID_LINE[:23] + "20231399").write.parquet(
        f"{tmp_path}/lines"
    )
    valid_df = parse_valid_sales(spark.read.parquet(f"{tmp_path}/lines"))
    assert valid_df.dropna(subset=["data_venda"]).count() == 1
    assert valid_df.filter(F.col("data_venda").isNotNull()).count() == 1
    assert valid_df.filter(F.col("data_venda") > DAY_1).count() == 1


def test_reports_overflow_and_missing_values_without_truncating(spark):
    sales_df = make_sales_df(
        spark,
        make_sale(99_999, -9_999, 0, "-15.00"),
        make_sale(100_000),
        make_sale(customer=-10_000),
        make_sale(amount="1000000.00"),
        make_sale(100_000, day=None),
    )
    assert_rows(
        sales_df.select(SALES_LAYOUT.write(), SALES_LAYOUT.misfit()),
        [
            ("99999-999900000-000150020230301", None),
            *[(None, "overflow")] * 3,
            (None, "missing"),
        ],
    )


def test_amount_exceeding_field_scale_is_not_rounded(spark):
    layout = FixedWidthLayout(NumberField("valor", 8, scale=1))
    sales_df = make_sales_df(spark, make_sale(amount="1.50"), make_sale(amount="1.55"))
    assert_rows(sales_df.select(layout.write()), [("00000015",), (None,)])


def test_rejects_numeric_field_exceeding_max_width():
    with pytest.raises(ValueError, match="width"):
        sales_layout(id_width=19)
