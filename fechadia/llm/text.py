"""Column expressions and row filters shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.operators.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Unlike ``lower``, this leaves non-ASCII letters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def null_safe_join_key(*columns: str) -> Column:
    """Build a non-null join key from ``columns`` that distinguishes null from any string."""
    return F.to_json(F.array(*columns).cast("array<string>"))


def select_document_columns(
    documents: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def keep_documents(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``doc_ids``, preserving all columns."""
    return _join_on_doc_id(documents, doc_ids, "semi")


def drop_documents(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``doc_ids``, preserving all columns."""
    return _join_on_doc_id(documents, doc_ids, "anti")


def _join_on_doc_id(documents: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(packed, doc_ids.select("doc_id"), "doc_id", how).select("row.*")
