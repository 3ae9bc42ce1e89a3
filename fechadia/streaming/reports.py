"""Streaming queries that incrementally update the reports and the customer register.

A sale can affect any past day, so running aggregates are stored in the published tables rather than
in Spark's state store, and each micro-batch is merged like a numbered load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fechadia.jobs.running_reports import open_balance, open_summary
from fechadia.jobs.stored_register import StoredRegister
from fechadia.operators.summaries import (
    aggregate_by_customer_day,
    join_names,
    aggregate_by_product_day,
    count_register_names,
)
from fechadia.storage.workspace import materialize_as_parquet
from fechadia.streaming.landing import start_foreach_batch


def start_product_balance(
    sales_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate a sales stream into the product ``RunningReport`` at ``path``."""
    id_type = sales_df.schema["produto_id"].dataType

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        report = open_balance(batch_df.sparkSession, path, id_type)
        report.add(batch_id, aggregate_by_product_day(batch_df))

    return start_foreach_batch(sales_df, merge_batch, path, every)


def start_customer_summary(
    sales_df: DataFrame, register_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate a sales stream into the customer ``RunningReport`` at ``path``."""
    id_type = sales_df.schema["cliente_id"].dataType
    names_df = materialize_as_parquet(count_register_names(register_df), "names")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        report = open_summary(batch_df.sparkSession, path, id_type)
        report.add(batch_id, join_names(aggregate_by_customer_day(batch_df), names_df))

    return start_foreach_batch(sales_df, merge_batch, path, every)


def start_register_upsert(
    changes_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of changes into the ``StoredRegister`` at ``path``."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        StoredRegister(batch_df.sparkSession, path).merge_changes(batch_df)

    return start_foreach_batch(changes_df, upsert_batch, path, every)
