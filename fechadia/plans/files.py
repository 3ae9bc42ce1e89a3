"""Read, validate and export the source files: fixed-width sales and the customer register CSV."""

from pyspark.sql import DataFrame, SparkSession

from fechadia.functions.layout import sales_layout
from fechadia.jobs import exports, intake
from fechadia.operators import deliveries
from fechadia.operators.sale_numbers import find_sequence_gaps, unwrap_sale_numbers
from fechadia.plans.common_sql import (
    PARSED_LINES_SQL,
    REGISTER_RECORDS_SQL,
    VALID_LINES_SQL,
    balance_sql,
    money_sql,
    record_sql,
)
from fechadia.schemas import CUSTOMER_SCHEMA, LONG, REGISTER_LINE_SCHEMA, STRING, record
from fechadia.sources.register_files import read_register_files
from fechadia.sources.replay import replay_as_files
from fechadia.sources.sales_files import parse_sales
from fechadia.sources.tables import read_table
from fechadia.storage.datasets import read_published
from fechadia.storage.workspace import new_workspace_path


def customer_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer CSV with an explicit schema; malformed records are kept with nulls."""
    return read_register_files(
        spark, replay_as_files(read_table(spark, data_dir, "clientes_csv"))
    )


CUSTOMER_CSV_READ_SQL = (
    f"SELECT cliente_id, nome, data_nascimento FROM {REGISTER_RECORDS_SQL}"
)


def customer_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the customer CSV into valid and quarantined records; return the quarantined ones."""
    output_path = new_workspace_path(spark, "register-intake")
    lines = read_table(spark, data_dir, "clientes_csv")
    intake.split_register_lines(
        lines, f"{output_path}/register", f"{output_path}/quarantine"
    )
    return read_published(
        spark, f"{output_path}/quarantine", record(*REGISTER_LINE_SCHEMA, reason=STRING)
    )


CUSTOMER_CSV_REJECTS_SQL = f"""
SELECT linha_id, texto,
       CASE WHEN field_count <> 3 THEN 'fields'
            WHEN cliente_id IS NULL THEN 'id'
            WHEN linha_id < max(linha_id) OVER (PARTITION BY cliente_id, field_count)
            THEN 'duplicate' END AS reason
FROM {REGISTER_RECORDS_SQL} QUALIFY reason IS NOT NULL
"""


def customer_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed customer register as CSV and read it back."""
    output_path = new_workspace_path(spark, "register-export")
    exports.export_register(read_table(spark, data_dir, "clientes"), output_path)
    return read_published(spark, output_path, CUSTOMER_SCHEMA, "csv")


CUSTOMER_CSV_EXPORT_SQL = """
SELECT cliente_id, nullif(nome, '') AS nome, nullif(data_nascimento, '') AS data_nascimento
FROM clientes
"""


def fixed_width_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fixed-width line into typed columns, with nulls for unparseable fields."""
    return parse_sales(read_table(spark, data_dir, "vendas_txt"), "linha_id")


FIXED_WIDTH_PARSE_SQL = f"""
SELECT linha_id, venda_id, cliente_id, produto_id, valor, data_venda FROM {PARSED_LINES_SQL}
"""


def fixed_width_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split fixed-width lines into typed sales and quarantined lines; return the latter."""
    output_path = new_workspace_path(spark, "sales-intake")
    lines = read_table(spark, data_dir, "vendas_txt")
    intake.split_sales_lines(lines, f"{output_path}/sales", f"{output_path}/quarantine")
    schema = record(linha_id=LONG, arquivo=STRING, texto=STRING, reason=STRING)
    return read_published(spark, f"{output_path}/quarantine", schema)


FIXED_WIDTH_REJECTS_SQL = f"""
SELECT linha_id, arquivo, texto, reason FROM {PARSED_LINES_SQL} WHERE reason IS NOT NULL
"""


def fixed_width_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize parseable lines to the fixed-width layout; return each line's record and status."""
    lines = read_table(spark, data_dir, "vendas_txt")
    records = exports.normalize_sales_lines(
        lines, new_workspace_path(spark, "normalized-sales")
    )
    return records.select("linha_id", "record", "status")


FIXED_WIDTH_NORMALIZE_SQL = f"""
SELECT linha_id, {record_sql(5)} AS record,
       CASE WHEN record IS NULL THEN 'unusable' WHEN record = texto THEN 'same'
            ELSE 'repaired' END AS status
FROM {PARSED_LINES_SQL}
"""


def fixed_width_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fixed-width sales with ten-digit ids; return each sale's record or reject reason."""
    output_path = new_workspace_path(spark, "sales-export")
    sales = read_table(spark, data_dir, "vendas")
    return exports.export_sales(
        sales, f"{output_path}/records", f"{output_path}/quarantine", sales_layout(10)
    )


FIXED_WIDTH_EXPORT_SQL = f"""
WITH judged AS (
    SELECT * EXCLUDE (recebido_em),
           CASE WHEN venda_id IS NULL OR cliente_id IS NULL OR produto_id IS NULL
                  OR valor IS NULL OR data_venda IS NULL THEN 'missing'
                WHEN length({record_sql(10)}) <> 46 OR year(data_venda) NOT BETWEEN 1 AND 9999
                THEN 'overflow' END AS reason
    FROM vendas
)
SELECT * EXCLUDE (reason), CASE WHEN reason IS NULL THEN {record_sql(10)} END AS record, reason
FROM judged
"""


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine files with over 10% invalid lines and load the rest; return per-file metrics."""
    output_path = new_workspace_path(spark, "quality-gate")
    lines = read_table(spark, data_dir, "vendas_txt")
    return intake.validate_sales_files(
        lines, f"{output_path}/sales", f"{output_path}/quarantine", max_bad_percent=10
    )


DELIVERY_QUALITY_GATE_SQL = f"""
SELECT arquivo, count(*) AS line_count,
       count(*) FILTER (reason = 'length') AS bad_length,
       count(*) FILTER (reason = 'digits') AS bad_digits,
       count(*) FILTER (reason = 'date') AS bad_date,
       count(reason) * 10 > count(*) AS held,
       {money_sql("if(held, 0, coalesce(sum(valor) FILTER (reason IS NULL), 0))")} AS released_total
FROM {PARSED_LINES_SQL} GROUP BY arquivo
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another name and would be double-counted."""
    return deliveries.find_redelivered_files(read_table(spark, data_dir, "vendas_txt"))


REDELIVERED_FILES_SQL = """
WITH files AS (
    SELECT arquivo, list(texto ORDER BY linha_id) AS content, count(*) AS line_count,
           min(recebido_em) AS arrived, min(linha_id) AS first_line
    FROM vendas_txt GROUP BY arquivo
)
SELECT arquivo,
       first(arquivo) OVER (PARTITION BY content ORDER BY arrived, first_line) AS original,
       line_count
FROM files QUALIFY arquivo <> original
"""


def sale_id_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap each line's five-digit sale id into a long id that is unique per sender."""
    unwrapped = unwrap_sale_numbers(read_table(spark, data_dir, "vendas_txt"))
    return unwrapped.select("linha_id", "origem_id", "venda_id", "long_id")


SALE_ID_UNWRAP_SQL = """
WITH jumps AS (
    SELECT linha_id, origem_id, substr(texto, 1, 5)::INT AS venda_id,
           venda_id - lag(venda_id) OVER (PARTITION BY origem_id ORDER BY linha_id) AS jump
    FROM vendas_txt WHERE regexp_matches(texto, '^[0-9]{5}')
)
SELECT linha_id, origem_id, venda_id,
       (venda_id + 100000 * sum(CASE WHEN jump < -50000 THEN 1 WHEN jump > 50000 THEN -1 ELSE 0 END)
           OVER (PARTITION BY origem_id ORDER BY linha_id))::BIGINT AS long_id
FROM jumps
"""


def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sender's sale id sequence, accounting for counter wraparound."""
    unwrapped = unwrap_sale_numbers(read_table(spark, data_dir, "vendas_txt"))
    return find_sequence_gaps(unwrapped, "origem_id", "long_id")


SALE_ID_GAPS_SQL = f"""
SELECT origem_id, long_id + 1 AS gap_start,
       lead(long_id) OVER (PARTITION BY origem_id ORDER BY long_id) - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing
FROM ({SALE_ID_UNWRAP_SQL}) QUALIFY missing > 0
"""


def cut_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truncated files: prefixes of a longer file, whose sales are double-counted."""
    return deliveries.find_truncated_files(read_table(spark, data_dir, "vendas_txt"))


CUT_DELIVERIES_SQL = """
WITH files AS (
    SELECT arquivo, list(texto ORDER BY linha_id) AS content, count(*) AS lines
    FROM vendas_txt GROUP BY arquivo
)
SELECT cut.arquivo, cut.lines AS line_count, whole.arquivo AS completed_by,
       whole.lines AS completed_lines
FROM files cut JOIN files whole ON cut.content[1] = whole.content[1]
WHERE cut.content <> whole.content
  AND starts_with(array_to_string(whole.content, chr(10)), array_to_string(cut.content, chr(10)))
QUALIFY row_number() OVER (
    PARTITION BY cut.arquivo ORDER BY whole.lines DESC, whole.arquivo DESC) = 1
"""


def line_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects by sender, field and defect type, with an example line id for each."""
    return deliveries.count_defects_per_sender(
        read_table(spark, data_dir, "vendas_txt")
    )


LINE_DEFECT_PROFILE_SQL = f"""
WITH fields AS (
    SELECT origem_id, linha_id, data_venda,
           unnest(['venda_id', 'cliente_id', 'produto_id', 'valor', 'data_venda', 'line']) AS field,
           unnest([texto[:5], texto[6:10], texto[11:15], texto[16:23], texto[24:31], texto]) AS part
    FROM {PARSED_LINES_SQL}
)
SELECT origem_id, field,
       CASE WHEN field = 'line' THEN if(length(part) > 31, 'too_long', NULL)
            WHEN length(part) < if(field LIKE '%id', 5, 8) THEN 'cut'
            WHEN part SIMILAR TO '[0-9]+'
            THEN if(field = 'data_venda' AND data_venda IS NULL, 'impossible_date', NULL)
            WHEN trim(part, ' ') = '' THEN 'blank'
            WHEN trim(part, ' ') SIMILAR TO '[0-9]+' THEN 'space_padded'
            WHEN trim(part, ' ') SIMILAR TO '[+-][0-9]+' THEN 'signed'
            WHEN trim(part, ' ') SIMILAR TO '[+-]?[0-9]*[.,][0-9]*' THEN 'decimal_mark'
            ELSE 'other_characters' END AS defect,
       count(*) AS line_count, min(linha_id) AS first_line
FROM fields WHERE defect IS NOT NULL GROUP BY 1, 2, 3
"""


def file_balance_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the files' deduplicated product balance and the amount overstated by duplicates."""
    return deliveries.compute_deduplicated_balance(
        read_table(spark, data_dir, "vendas_txt")
    )


FILE_BALANCE_DEDUPLICATED_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY origem_id, texto) > 1 AS repeated
    FROM {VALID_LINES_SQL}
), repeats AS (
    SELECT produto_id, data_venda, count(*) FILTER (repeated) AS repeated_lines,
           {money_sql("sum(if(repeated, valor, 0))")} AS overstated
    FROM numbered GROUP BY 1, 2
)
SELECT * FROM {balance_sql("(FROM numbered WHERE NOT repeated)")}
JOIN repeats USING (produto_id, data_venda)
"""
