"""Test the output files of the intake and export jobs."""

from fechadia.functions.layout import sales_layout
from fechadia.jobs import exports, intake
from fechadia.plans import files
from fechadia.plans.common_sql import (
    PARSED_LINES_SQL,
    REGISTER_RECORDS_SQL,
    VALID_LINES_SQL,
)
from fechadia.schemas import SALE_SCHEMA
from fechadia.sources.lines import read_lines
from fechadia.sources.sales_files import read_sales_files
from fechadia.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, collect_row_counts

SALE_COLUMNS = ", ".join(SALE_SCHEMA.names)


def test_valid_lines_are_stored_as_typed_sales_and_counted(
    spark, tmp_path, awkward_dir
):
    lines_df = read_table(spark, awkward_dir, "vendas_txt")
    counts = intake.split_sales_lines(
        lines_df, f"{tmp_path}/sales", f"{tmp_path}/quarantine"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/sales").select(
        "linha_id", *SALE_SCHEMA.names
    )
    expected_sql = f"SELECT linha_id, {SALE_COLUMNS} FROM {VALID_LINES_SQL}"
    assert_matches_sql(stored_df, awkward_dir, expected_sql)
    assert counts == (stored_df.count(), lines_df.count() - stored_df.count())


def test_file_validation_accepts_or_quarantines_every_line(
    spark, tmp_path, awkward_dir
):
    lines_df = read_table(spark, awkward_dir, "vendas_txt")
    intake.validate_sales_files(lines_df, f"{tmp_path}/sales", f"{tmp_path}/quarantine")
    combined_df = spark.read.schema("linha_id long, reason string").parquet(
        f"{tmp_path}/*"
    )
    expected_sql = f"""
        SELECT linha_id, coalesce(reason, if(held, 'held', NULL)) AS reason
        FROM {PARSED_LINES_SQL} JOIN ({files.DELIVERY_QUALITY_GATE_SQL}) USING (arquivo)"""
    assert_matches_sql(combined_df, awkward_dir, expected_sql)
    assert not combined_df.filter("reason = 'held'").isEmpty()


def test_register_contains_all_non_rejected_records(spark, tmp_path, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "clientes_csv")
    intake.split_register_lines(
        lines_df, f"{tmp_path}/register", f"{tmp_path}/quarantine"
    )
    register_df = spark.read.parquet(f"{tmp_path}/register")
    expected_sql = f"""
        SELECT cliente_id, nome, data_nascimento
        FROM {REGISTER_RECORDS_SQL} ANTI JOIN ({files.CUSTOMER_CSV_REJECTS_SQL}) USING (linha_id)"""
    assert_matches_sql(register_df, awkward_dir, expected_sql)
    assert register_df.select("cliente_id").distinct().count() == register_df.count()


def test_exported_and_quarantined_records_reconcile_with_input(
    spark, tmp_path, awkward_dir
):
    sales_df = read_table(spark, awkward_dir, "vendas")
    layout = sales_layout(id_width=10)
    exports.export_sales(
        sales_df, f"{tmp_path}/records", f"{tmp_path}/quarantine", layout
    )
    exported_df = read_sales_files(spark, f"{tmp_path}/records", layout)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("reason")
    assert not exported_df.isEmpty() and not quarantined_df.isEmpty()
    assert_rows(
        exported_df.union(quarantined_df),
        collect_row_counts(sales_df.select(SALE_SCHEMA.names)),
    )


def test_normalization_writes_records_and_is_idempotent(spark, tmp_path, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "vendas_txt")
    records_df = (
        exports.normalize_sales_lines(lines_df, f"{tmp_path}/once")
        .select("record")
        .dropna()
    )
    written_df = read_lines(spark, f"{tmp_path}/once")
    assert_rows(written_df.select("texto"), collect_row_counts(records_df))
    second_pass_df = exports.normalize_sales_lines(written_df, f"{tmp_path}/twice")
    assert_rows(second_pass_df.select("status").distinct(), [("same",)])
