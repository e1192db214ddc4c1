"""Number parsing for JSON payload text and money arithmetic.

JSON fields are read as text (a number token keeps its literal text), then
converted here, so quoted numbers such as ``"12.5"`` and bare numbers parse
alike while other text becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON-style decimal number, optionally signed, with optional exponent.
NUMBER_PATTERN = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[-+]?[0-9]+\s*$"


def json_double(text: Column) -> Column:
    """Number or quoted number to double; anything else gives null."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def json_long(text: Column) -> Column:
    """Integer (bare or quoted) to long; a whole-valued decimal such as ``3.0`` also counts."""
    as_double = json_double(text)
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("long")).otherwise(
        F.when(as_double == F.floor(as_double), as_double.try_cast("long"))
    )


def json_int(text: Column) -> Column:
    """As :func:`json_long`, narrowed to int."""
    return json_long(text).try_cast("int")


def json_bool(text: Column) -> Column:
    """``true`` / ``false`` (bare or quoted, any case) to boolean; else null."""
    low = F.lower(F.trim(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def finite(x: Column) -> Column:
    """Null for NaN, otherwise the value."""
    return F.when(~F.isnan(x), x)


def size_or_zero(x: Column) -> Column:
    """Null or NaN counts as 0."""
    return F.coalesce(finite(x), F.lit(0.0))


def notional(size: Column, price: Column) -> Column:
    """``size * price``; null when either factor is null or NaN."""
    return finite(size) * finite(price)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; null when the divisor is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def strict_number(text: Column) -> Column:
    """Number or quoted number to double; null stays null, any other text is an error."""
    value = json_double(text)
    return F.when(
        text.isNotNull() & value.isNull(), F.raise_error(F.concat(F.lit("not a number: "), text))
    ).otherwise(value)
