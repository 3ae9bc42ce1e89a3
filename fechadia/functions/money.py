"""Exact money arithmetic.

Amounts are decimals on input and output, and integer cents internally: Spark sums 64-bit integers
several times faster than wide decimals, and integer division rounds an average once, whereas
``avg`` rounds it twice. Sums above 9.2e16 currency units overflow and fail the job in ANSI mode.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fechadia.schemas import TICKET, TOTAL


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def sale_cents() -> Column:
    """Convert a sale's ``valor`` to cents.

    Ten digits fit well within a double's fifteen digits of precision, so rounding to the nearest
    integer is exact and much cheaper than a decimal multiplication.
    """
    return F.rint(F.col("valor").cast("double") * 100).cast("long")


def to_cents(amount: Column) -> Column:
    """Convert a decimal of any precision, such as a stored total, to cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column, data_type: DecimalType = TOTAL) -> Column:
    """Convert cents to a decimal amount."""
    return (cents * F.lit(Decimal("0.01"))).cast(data_type)


def average_amount(
    cents: Column, count: Column, data_type: DecimalType = TICKET
) -> Column:
    """Return ``cents / count`` as an amount rounded half away from zero; null if ``count`` is 0."""
    half_count = F.shiftright(count, 1)
    adjusted_cents = F.when(cents < 0, cents - half_count).otherwise(cents + half_count)
    return F.when(
        count > 0, from_cents(integer_divide(adjusted_cents, count), data_type)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum an integer column, returning 0 if all values are null."""
    return F.coalesce(F.sum(value), F.lit(0))


def sales_total() -> Column:
    """Sum ``valor``, returning null if there are no non-null amounts."""
    return from_cents(F.sum(sale_cents()))


def sales_total_or_zero(condition: Column | None = None) -> Column:
    """Sum ``valor`` over rows matching ``condition``, returning 0 if there are no amounts."""
    cents = sale_cents() if condition is None else F.when(condition, sale_cents())
    return from_cents(sum_or_zero(cents))
