"""Parsers for raw values in the election files. Malformed input yields null, even in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.amounts import as_column, exact

# Null sentinels in the source files. Text markers appear in any column, number markers in money columns.
TEXT_MARKERS = ("#NULO", "#NULO#", "#NE")
NUMBER_MARKERS = (-1.0, -3.0)

# These patterns are stricter than Spark's casts, which also accept "NaN", "7d" or tab padding, for example.
_DECIMAL = r"^ *[+-]?(?:[0-9]+(?:[.,][0-9]*)?|[.,][0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def normalize_name(header: str) -> str:
    """Normalize a header field to a column name: ``" NM Candidato "`` becomes ``"nm_candidato"``."""
    return header.strip().lower().replace(" ", "_")


def parse_number(text: Column | str, null_markers: tuple[float, ...] = ()) -> Column:
    """Parse a finite double with a decimal comma or point. Values in ``null_markers`` become null."""
    text = as_column(text)
    return F.when(
        _is_number(text, null_markers),
        _normalize_decimal_separator(text).try_cast("double"),
    )


def parse_money(
    text: Column | str, null_markers: tuple[float, ...] = NUMBER_MARKERS
) -> Column:
    """Parse an amount as a double for the silver layer. Adding zero normalizes ``-0,00`` to ``0,00``."""
    return parse_number(text, null_markers) + 0.0


def parse_exact_money(
    text: Column | str, null_markers: tuple[float, ...] = NUMBER_MARKERS
) -> Column:
    """Parse an amount as an exact decimal, returning null on overflow."""
    return exact_money(text, parse_number(text, null_markers))


def exact_money(text: Column | str, parsed: Column) -> Column:
    """Return the exact decimal for an already parsed amount, casting from the text because a double loses precision."""
    # Use the double to detect tiny and huge values, so that a decimal is never built from an extreme exponent.
    magnitude = F.abs(parsed)
    normalized_text = _normalize_decimal_separator(as_column(text))
    return F.when(magnitude < 1e-5, exact(F.lit(0))).when(
        magnitude < 1e25, exact(normalized_text)
    )


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null if ``data_type`` overflows."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_day(text: Column | str) -> Column:
    """Parse a valid date in strict dd/MM/yyyy format, independently of the session time zone."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(_DAY_FIRST_DATE), iso_date.try_cast("date"))


def _is_number(text: Column, null_markers: tuple[float, ...]) -> Column:
    return text.rlike(_DECIMAL) & ~_normalize_decimal_separator(text).try_cast(
        "double"
    ).isin(math.inf, -math.inf, *null_markers)


def _normalize_decimal_separator(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))
