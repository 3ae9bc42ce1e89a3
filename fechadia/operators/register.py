"""Customer register history, built from the initial snapshot and the change log."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fechadia.functions.dates import epoch_micros, parse_iso_date
from fechadia.functions.figures import finalize_metrics
from fechadia.functions.text import clean_name
from fechadia.operators.ordered import accumulate_steps
from fechadia.operators.summaries import aggregate_by_customer_day, reported_name
from fechadia.schemas import (
    CUSTOMER_SCHEMA,
    DELETE,
    BOOLEAN,
    TIMESTAMP_NTZ,
    LONG,
    record,
)
from fechadia.storage.workspace import checkpoint_to_workspace

# A customer record plus the change that produced it. Deletes are kept as tombstones so that an
# older, late-arriving change can't restore the customer.
CUSTOMER_STATE_SCHEMA = record(
    *CUSTOMER_SCHEMA, deleted=BOOLEAN, alteracao_id=LONG, alterado_em=TIMESTAMP_NTZ
)

_INITIAL_STATE_SENTINEL = -(2**63)
# Changes are sorted in blocks of 2^26 microseconds (about one minute).
_TIMESTAMP_BLOCK_BITS = 26

# Placeholder entered when a birth date is required but unknown.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"


def standardize_register(register: DataFrame, as_of: date) -> DataFrame:
    """Clean ``nome`` and parse ``data_nascimento`` as a date, keeping every register row.

    ``birth_status`` is 'ok' or 'reformatted' (from dd/MM/yyyy) for valid dates. Otherwise it gives
    the reason the date is null: 'missing', 'unreadable', 'filler' or 'future' (after ``as_of``).
    """
    date_text = F.trim("data_nascimento")
    iso_text = F.regexp_replace(
        date_text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"
    )
    birth_date = F.col("born")
    status = (
        F.when(date_text.isNull() | (date_text == ""), "missing")
        .when(birth_date.isNull(), "unreadable")
        .when(iso_text == PLACEHOLDER_BIRTH_DATE, "filler")
        .when(birth_date > as_of, "future")
        .when(iso_text != date_text, "reformatted")
        .otherwise("ok")
    )
    validated = register.withColumn("born", parse_iso_date(iso_text)).withColumn(
        "birth_status", status
    )
    return validated.select(
        "cliente_id",
        clean_name(F.col("nome")).alias("nome"),
        F.when(F.col("birth_status").isin("ok", "reformatted"), birth_date).alias(
            "data_nascimento"
        ),
        "birth_status",
    )


def get_name_per_customer(register: DataFrame) -> DataFrame:
    """Return the maximum ``nome`` per customer id, which is null only if all its names are null."""
    with_id = register.dropna(subset=["cliente_id"])
    return with_id.groupBy("cliente_id").agg(F.max("nome").alias("nome"))


def register_to_states(register: DataFrame) -> DataFrame:
    """Convert register rows to initial states that sort before every change."""
    with_id = register.dropna(subset=["cliente_id"])
    return with_id.withColumn("deleted", F.lit(False)).to(CUSTOMER_STATE_SCHEMA)


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert change log entries to the customer states they produce."""
    is_delete = F.col("operacao") == DELETE
    attributes = {
        name: F.when(~is_delete, F.col(name)) for name in ("nome", "data_nascimento")
    }
    return changes.withColumns(attributes | {"deleted": is_delete}).select(
        CUSTOMER_STATE_SCHEMA.names
    )


def get_latest_states(states: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return each customer's latest state, breaking initial-row ties by max name and birth date."""
    state = F.struct(
        "alterado_em", "alteracao_id", "nome", "data_nascimento", "deleted"
    )
    latest = states.groupBy("cliente_id", *extra_keys).agg(F.max(state).alias("state"))
    return latest.select("cliente_id", "state.*").select(CUSTOMER_STATE_SCHEMA.names)


def get_late_registered_names(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current names of customers that appear only in the change log."""
    latest_names = get_latest_states(changes_to_states(changes)).dropna(subset=["nome"])
    registered_ids = register.select("cliente_id").distinct()
    return latest_names.join(registered_ids, "cliente_id", "anti").select(
        "cliente_id", "nome"
    )


def name_history(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history, with one row per customer and validity period.

    ``valid_from`` is null for the initial register name; ``valid_to`` is null for an open period.
    """

    def starts_new_period(previous: Column, current: Column) -> Column:
        return (~current["deleted"] & ~current.eqNullSafe(previous)).cast("int")

    states = get_latest_states(
        changes_to_states(changes), F.col("alterado_em")
    ).unionByName(
        get_name_per_customer(register).withColumn("deleted", F.lit(False)),
        allowMissingColumns=True,
    )
    change_micros = F.coalesce(
        epoch_micros(F.col("alterado_em")), F.lit(_INITIAL_STATE_SENTINEL)
    )
    states = states.select(
        "cliente_id", "nome", "deleted", "alterado_em", change_micros.alias("moment")
    )
    numbered_states = accumulate_steps(
        checkpoint_to_workspace(states),
        key="cliente_id",
        position="moment",
        value=F.struct("deleted", "nome"),
        step=starts_new_period,
        name="periods_so_far",
        level_bits=[_TIMESTAMP_BLOCK_BITS],
    )

    # An active state belongs to the current period and follows the previous one; a delete follows
    # the current period. A period runs from its first state to the first state that follows it.
    current_period = F.col("periods_so_far").cast("int")
    affected_periods = F.when(F.col("deleted"), F.array(current_period)).otherwise(
        F.array(current_period, current_period - 1)
    )
    in_period = ~F.col("deleted") & (F.col("period_no") == current_period)
    return (
        numbered_states.withColumn("period_no", F.explode(affected_periods))
        .filter(F.col("period_no") > 0)
        .groupBy("cliente_id", "period_no")
        .agg(
            F.max(F.when(in_period, F.col("nome"))).alias("nome"),
            F.min_by("alterado_em", F.when(in_period, F.col("moment"))).alias(
                "valid_from"
            ),
            F.min(F.when(~in_period, F.col("alterado_em"))).alias("valid_to"),
        )
    )


def build_summary_as_of(
    sales: DataFrame, register: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the daily customer summary using each customer's name as of the end of that day.

    Name changes and sales aggregates are unioned into one timeline per customer, and the name is
    forward-filled. Both are first reduced to one row per day, so the date range bounds window size.
    """
    change_day = F.col("alterado_em").cast("date")
    names = (
        get_latest_states(changes_to_states(changes), change_day)
        .select("cliente_id", change_day.alias("data_venda"), "nome")
        .unionByName(get_name_per_customer(register), allowMissingColumns=True)
        .select("cliente_id", "data_venda", F.struct("nome").alias("naming"))
    )
    timeline = aggregate_by_customer_day(sales).unionByName(
        names, allowMissingColumns=True
    )
    is_sales_row = F.isnull("naming")
    fill_window = (
        Window.partitionBy("cliente_id")
        .orderBy(F.asc_nulls_first("data_venda"), is_sales_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_names = timeline.withColumn(
        "nome", F.last("naming", ignorenulls=True).over(fill_window)["nome"]
    )
    return with_names.filter(is_sales_row).select(
        "cliente_id", reported_name(), "data_venda", *finalize_metrics()
    )
