"""Strict parsers from strings to typed values. Each returns null for malformed input.

Spark's casts are too lenient for validation: they accept ``NaN`` and ``1d`` as numbers and ``2020-1`` as a date.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

# Accepted number and date formats, as Java regular expressions.
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PARTIAL_DATE = r"(?!0000)[0-9]{4}(?:-[0-9]{2}){0,2}"
_DAY_FIRST_DATE = r"[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"

# Options for Spark's CSV reader: a quote is escaped by doubling it, and there is no other escape character.
RFC_4180_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign, ignoring surrounding spaces."""
    return when(_matches(text, f" *+{_INTEGER} *+"), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite number with an optional decimal point and exponent, ignoring surrounding spaces."""
    value = text.try_cast("double")
    return when(
        (F.abs(value) < float("inf")) & _matches(text, f" *+{_DECIMAL} *+"), value
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring surrounding spaces."""
    return when(_matches(text, f" *+{_ISO_DATE} *+"), text.try_cast("date"))


def parse_partial_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``. A missing month or day defaults to 1."""
    return when(_matches(text, _PARTIAL_DATE), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid ``dd/MM/yyyy`` date, ignoring surrounding spaces."""
    iso_text = array_join(reverse(split(trim(text), "/")), "-")
    return when(_matches(text, f" *+{_DAY_FIRST_DATE} *+"), iso_text.try_cast("date"))


def is_delimited_record(
    line: Column, separator: str, num_fields: int | None = None
) -> Column:
    """Check whether a line follows RFC 4180 quoting and, if ``num_fields`` is given, has that many fields."""
    field_pattern = _field_pattern(separator)
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}+"
    return _matches(
        line, f"{field_pattern}(?:{re.escape(separator)}{field_pattern}){quantifier}"
    )


def split_record(line: Column, separator: str, field_names: Sequence[str]) -> Column:
    """Parse a correctly quoted line into a struct of strings named by ``field_names``. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unescaped).otherwise(field),
        )

    def to_struct(values: Column) -> Column:
        return struct(
            *(values[index].alias(name) for index, name in enumerate(field_names))
        )

    terminated_line = concat(line, lit(separator))
    pattern = f"({_field_pattern(separator)}){re.escape(separator)}"
    regex_parsed = transform(
        array(transform(regexp_extract_all(terminated_line, lit(pattern)), unquote)),
        to_struct,
    )[0]
    csv_parsed = from_csv(
        line,
        ", ".join(f"{name} string" for name in field_names),
        {"sep": separator, **RFC_4180_QUOTING},
    )
    # Spark's CSV parser is faster, but treats U+FFFF as end of input, so those lines fall back to the regex.
    return when(line.contains("\uffff"), regex_parsed).otherwise(csv_parsed)


def _field_pattern(separator: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"|[^"{re.escape(separator)}]*+)'
