"""Parse the raw customer register: CSV with a header, one record per line.

Lines are read as text and then parsed by Spark's CSV parser. This detects headers at any position,
as in concatenated or split files, and preserves the raw text of rejected lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.operators.skew import lookup_join
from fechadia.schemas import CUSTOMER_SCHEMA
from fechadia.sources.lines import read_lines
from fechadia.storage.workspace import checkpoint_to_workspace

HEADER = ",".join(CUSTOMER_SCHEMA.names)

# ``misshapen`` is the corrupt record column, set when a record doesn't have exactly three fields.
_RAW_RECORD_SCHEMA = (
    "cliente_id string, nome string, data_nascimento string, misshapen string"
)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}
_EXTRA_FIELDS_PATTERN = r'(?s)^((?:(?:"[^"]*+"|[^,"]++)*+,){3}).+'


def parse_register(lines: DataFrame) -> DataFrame:
    """Parse one customer per record. Missing or empty fields and non-integer IDs become null."""
    return _parse_records(lines).select(CUSTOMER_SCHEMA.names)


def read_register_files(spark: SparkSession, path: str) -> DataFrame:
    """Read customers from a CSV file, directory or glob. Malformed records never fail the run."""
    return parse_register(read_lines(spark, path))


def validate_register(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split numbered lines into a register with unique IDs and rejected lines with a ``reason``.

    The reason is 'fields' (not exactly three), 'id' (not a 32-bit integer) or 'duplicate' (a later
    valid line has the same ID).
    """
    parse_error = F.when(F.col("misshapen"), "fields").when(
        F.col("cliente_id").isNull(), "id"
    )
    records = checkpoint_to_workspace(
        _parse_records(lines).withColumn("reason", parse_error)
    )
    records = records.withColumn(
        "sound_id", F.when(F.col("reason").isNull(), F.col("cliente_id"))
    )
    duplicate_ids = (
        records.groupBy("sound_id")
        .agg(F.max("linha_id").alias("last_line"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    duplicate_reason = F.when(F.col("linha_id") < F.col("last_line"), "duplicate")
    validated_df = lookup_join(records, duplicate_ids, "sound_id").withColumn(
        "reason", F.coalesce("reason", duplicate_reason)
    )
    return (
        validated_df.filter(F.col("reason").isNull()).select(CUSTOMER_SCHEMA.names),
        validated_df.filter(F.col("reason").isNotNull()).select(
            *lines.columns, "reason"
        ),
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    line = F.col("texto")
    # Extra fields are dropped anyway, and tens of thousands of them would make the parser fail.
    truncated_line = F.regexp_replace(line, _EXTRA_FIELDS_PATTERN, "$1")
    # Use a generator to parse each line once; otherwise every downstream filter would reparse it.
    fields = F.inline(
        F.array(F.from_csv(truncated_line, _RAW_RECORD_SCHEMA, _CSV_OPTIONS))
    )
    parsed_df = lines.filter((line != HEADER) & (F.trim(line) != "")).select(
        "*", fields
    )
    return parsed_df.withColumns(
        {
            "cliente_id": _parse_strict_integer(F.col("cliente_id")),
            "misshapen": F.isnotnull("misshapen"),
        }
    )


def _parse_strict_integer(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
