"""Date and time expressions, independent of the session time zone and date parser policy."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_month() -> Column:
    """Truncate ``data_venda`` to the first day of its month, aliased as ``month_start``."""
    return F.trunc("data_venda", "month").alias("month_start")


def arrival_month() -> Column:
    """Truncate ``recebido_em`` to the first day of its month, aliased as ``period_start``."""
    return F.trunc(F.col("recebido_em").cast("date"), "month").alias("period_start")


def received_before(day: date) -> Column:
    """Return whether ``recebido_em`` is before the start of ``day``."""
    return F.col("recebido_em") < F.lit(day).cast("timestamp_ntz")


def arrival_period_filters(*cutoffs: date) -> list[Column]:
    """Return ``recebido_em`` filters that split rows into periods at the ascending ``cutoffs``."""
    before_cutoff = [F.lit(False), *map(received_before, cutoffs), F.lit(True)]
    return [~start & end for start, end in zip(before_cutoff, before_cutoff[1:])]


def arrival_delay() -> Column:
    """Return the number of days from sale date to arrival date, aliased as ``delay_days``."""
    return F.datediff(F.col("recebido_em").cast("date"), "data_venda").alias(
        "delay_days"
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to microseconds since the Unix epoch."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def age_in_years(birth_date: Column, day: Column) -> Column:
    """Return the age on ``day``. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(value: Column) -> Column:
        return F.month(value) * 100 + F.dayofmonth(value)

    is_before_birthday = to_month_day(day) < to_month_day(birth_date)
    return F.year(day) - F.year(birth_date) - is_before_birthday.cast("int")
