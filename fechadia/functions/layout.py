"""Declarative fixed-width layouts that generate expressions to parse, validate and write records.

Text is matched against a regex before it is cast. This is stricter than a cast, which accepts
``1E3`` as a number, and faster on malformed input, because Spark throws and catches an exception
for each failed ``try_cast``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from fechadia.schemas import INT, LONG

_INT_DIGITS = 9
_LONG_DIGITS = 18

# Patterns for valid yyyyMMdd dates in the Gregorian calendar.
_DAYS_UP_TO_28_PATTERN = "(?:0[1-9]|1[0-2])(?:[01][1-9]|[12][0-8])"
_DAYS_AFTER_28_PATTERN = "(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR_PATTERN = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_VALID_DATE_PATTERN = f"(?!0000)(?:[0-9]{{4}}(?:{_DAYS_UP_TO_28_PATTERN}|{_DAYS_AFTER_28_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229)"

# Patterns that classify invalid, untruncated fields; the first match determines the defect type.
_DEFECT_PATTERNS = {
    "blank": " +",
    "space_padded": " *[0-9]+ *",
    "signed": " *[+-][0-9]+ *",
    "decimal_mark": " *[+-]?[0-9]*[.,][0-9]* *",
}


@dataclass(frozen=True)
class NumberField:
    """A zero-padded numeric field with ``scale`` implied decimal places.

    Parsing always accepts a sign and surrounding spaces. ``signed`` also allows negative numbers
    in strict validation, for source systems that send refunds.
    """

    name: str
    width: int
    scale: int = 0
    signed: bool = False

    readable_pattern = " *[+-]?[0-9]+ *"

    def __post_init__(self) -> None:
        if not 1 <= self.width <= _LONG_DIGITS:
            raise ValueError(
                f"{self.name}: width must be 1 to {_LONG_DIGITS}, not {self.width}"
            )

    @property
    def valid_pattern(self) -> str:
        unsigned = f"[0-9]{{{self.width}}}"
        n_digits = self.width - 1
        return (
            f"(?:{unsigned}|-(?!0{{{n_digits}}})[0-9]{{{n_digits}}})"
            if self.signed
            else unsigned
        )

    digits_pattern = valid_pattern

    @property
    def data_type(self) -> DataType:
        return (
            DecimalType(self.width + self.scale, self.scale)
            if self.scale
            else self._whole_type
        )

    @property
    def _whole_type(self) -> DataType:
        return INT if self.width <= _INT_DIGITS else LONG

    @property
    def _unit(self) -> Decimal | int:
        return Decimal(1).scaleb(-self.scale) if self.scale else 1

    def convert(self, text: Column) -> Column:
        return (text.try_cast(self._whole_type) * F.lit(self._unit)).cast(
            self.data_type
        )

    def fits(self, value: Column) -> Column:
        min_unscaled = 1 - 10 ** (self.width - 1)
        max_unscaled = 10**self.width - 1
        in_range = value.between(
            F.lit(min_unscaled * self._unit), F.lit(max_unscaled * self._unit)
        )
        return in_range & (value == value.try_cast(self.data_type))

    def render(self, value: Column) -> Column:
        unscaled = (value * 10**self.scale).cast(LONG)
        padded = F.lpad(F.abs(unscaled).cast("string"), self.width, "0")
        return F.when(value < 0, F.overlay(padded, F.lit("-"), 1)).otherwise(padded)


@dataclass(frozen=True)
class DateField:
    """A yyyyMMdd date field supporting years 1 to 9999."""

    name: str

    width = 8
    digits_pattern = "[0-9]{8}"
    readable_pattern = valid_pattern = _VALID_DATE_PATTERN

    def convert(self, text: Column) -> Column:
        date_int = text.try_cast(INT)
        year = (date_int / 10_000).cast(INT)
        month = (date_int / 100).cast(INT) % 100
        return F.make_date(year, month, date_int % 100)

    def fits(self, value: Column) -> Column:
        min_date, max_date = (
            F.lit(day.isoformat()).cast("date") for day in (date.min, date.max)
        )
        return value.between(min_date, max_date)

    def render(self, value: Column) -> Column:
        date_int = F.year(value) * 10_000 + F.month(value) * 100 + F.dayofmonth(value)
        return F.lpad(date_int.cast("string"), self.width, "0")


Field = NumberField | DateField


class FixedWidthLayout:
    """A sequence of contiguous fields with no delimiters. Widths are in characters, not bytes."""

    def __init__(self, *fields: Field) -> None:
        self.fields = fields
        self.names = [field.name for field in fields]
        self.width = sum(field.width for field in fields)

    def read(self, line: Column) -> list[Column]:
        """Parse ``line`` into one typed column per field, with null for unparseable fields.

        Extra trailing characters are ignored, and a truncated field is parsed from the characters
        available. Valid lines, the common case, are matched once and skip per-field validation.
        """
        is_valid = self.is_valid(line)
        columns = []
        for (field, text), (_, ascii_text) in zip(
            self._cut(line), self._cut_ascii(line)
        ):
            is_parseable = _matches(text, [field.readable_pattern])
            validated_text = F.when(is_valid, ascii_text).when(is_parseable, text)
            columns.append(field.convert(validated_text).alias(field.name))
        return columns

    def read_valid(self, line: Column) -> list[Column]:
        """Parse lines already filtered by ``is_valid`` into one typed column per field."""
        return [
            field.convert(text).alias(field.name)
            for field, text in self._cut_ascii(line)
        ]

    def is_valid(self, line: Column) -> Column:
        """Return whether the line has the exact length, well-formed numbers and valid dates."""
        return line.isNotNull() & _matches(
            line, (field.valid_pattern for field in self.fields)
        )

    def is_readable(self, line: Column) -> Column:
        """Return whether ``read`` produces a non-null value for every field."""
        checks = (
            _matches(text, [field.readable_pattern]) for field, text in self._cut(line)
        )
        return self.is_valid(line) | reduce(and_, checks, line.isNotNull())

    def fault(self, line: Column) -> Column:
        """Return the first failed check ('length', 'digits' or 'date'), or null if valid."""
        return (
            F.when(self.is_valid(line), F.lit(None))
            .when(~F.length(line).eqNullSafe(self.width), "length")
            .when(
                ~_matches(line, (field.digits_pattern for field in self.fields)),
                "digits",
            )
            .otherwise("date")
        )

    def defects(self, line: Column) -> Column:
        """Map each field name, plus 'line' for the whole record, to its defect type or null."""
        entries = [F.lit("line"), F.when(F.length(line) > self.width, "too_long")]
        for field, text in self._cut(line):
            defect = (
                F.when(_matches(text, [field.valid_pattern]), F.lit(None))
                .when(F.length(text) < field.width, "cut")
                .when(_matches(text, [field.digits_pattern]), "impossible_date")
            )
            for name, pattern in _DEFECT_PATTERNS.items():
                defect = defect.when(_matches(text, [pattern]), name)
            entries += [F.lit(field.name), defect.otherwise("other_characters")]
        return F.create_map(entries)

    def misfit(self) -> Column:
        """Return why a row cannot be serialized ('missing' or 'overflow'), or null if it can."""
        has_nulls = reduce(or_, (F.col(name).isNull() for name in self.names))
        all_fit = reduce(and_, (field.fits(F.col(field.name)) for field in self.fields))
        return F.when(has_nulls, "missing").when(~all_fit, "overflow")

    def write(self) -> Column:
        """Serialize a row as a fixed-width record; return null rather than truncate or round."""
        parts = [field.render(F.col(field.name)) for field in self.fields]
        return F.when(self.misfit().isNull(), F.concat(*parts))

    def _cut(self, line: Column) -> Iterator[tuple[Field, Column]]:
        start = 1
        for field in self.fields:
            yield field, line.substr(start, field.width)
            start += field.width

    def _cut_ascii(self, line: Column) -> Iterator[tuple[Field, Column]]:
        """Slice fields by byte offset to avoid decoding. Safe for valid lines, which are ASCII."""
        return (
            (field, part.cast("string"))
            for field, part in self._cut(line.cast("binary"))
        )


def _matches(text: Column, patterns: Iterable[str]) -> Column:
    return text.rlike(rf"^{''.join(patterns)}\z")


def sales_layout(
    id_width: int = 5, amount_width: int = 8, refunds: bool = False
) -> FixedWidthLayout:
    """Build the sales layout: sale, customer and product ids, amount in cents, and sale date."""
    return FixedWidthLayout(
        NumberField("venda_id", id_width),
        NumberField("cliente_id", id_width),
        NumberField("produto_id", id_width),
        NumberField("valor", amount_width, scale=2, signed=refunds),
        DateField("data_venda"),
    )


# The 31-character record layout used by the source systems.
SALES_LAYOUT = sales_layout()
