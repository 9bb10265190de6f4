"""Typed values from record fields, strict and lenient.

Money and quantities arrive as text such as ``"0.4500"`` or as JSON numbers.
``""`` means no value. The current tables keep exact decimals and reject any
other text; the history tables keep doubles and turn junk into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import variant as V


#: Decimal or scientific notation; no type suffixes, NaN or infinities.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
#: A calendar date, alone or with a time of day and ``Z`` or an offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
#: A time of day at the end, with no offset after it.
NO_OFFSET = r"[T ][\d:.,]+$"


def as_double(text: Column) -> Column:
    """A number's text as a double; NULL for any other text, such as ``1d`` or ``NaN``, and
    for numbers beyond a double's range, which would be infinite."""
    number = text.try_cast(T.DoubleType())
    return F.when(text.rlike(NUMBER) & (F.abs(number) < float("inf")), number)


def as_time(text: Column) -> Column:
    """ISO-8601 text as an instant; NULL for any other text, such as a time of day alone.

    Without an offset the time is UTC, whatever the session's zone.
    """
    day, minute, rest = F.left(text, F.lit(10)), F.left(text, F.lit(16)), F.substr(text, F.lit(17))
    whole = F.when(rest.startswith(":"), text).when(F.length(text) == 10, F.concat(day, F.lit("T00:00:00"))).otherwise(F.concat(minute, F.lit(":00"), rest))
    utc = F.when(whole.rlike(NO_OFFSET), F.concat(whole, F.lit("Z"))).otherwise(whole)
    return F.when(text.rlike(ISO_TIME), utc.try_cast(T.TimestampType()))


def number_text(v: Column, name: str) -> Column:
    """Text of a numeric field, NULL for an absent key, JSON null or ``""``."""
    t = V.text(v, name)
    return F.when(t != "", t)


def to_decimal(v: Column, name: str, dtype: T.DecimalType) -> Column:
    return number_text(v, name).try_cast(dtype)


def decimal_violation(v: Column, name: str, dtype: T.DecimalType) -> Column:
    """A present, non-empty value that is not a number within the type's precision."""
    t = number_text(v, name)
    return t.isNotNull() & t.try_cast(dtype).isNull()


def to_int_half_up(v: Column, name: str) -> Column:
    """Integer field; fractions round half up, as a numeric column would store them."""
    d = number_text(v, name).try_cast(T.DecimalType(38, 9))
    return F.round(d, 0).try_cast(T.IntegerType())


def int_violation(v: Column, name: str) -> Column:
    t = number_text(v, name)
    return t.isNotNull() & to_int_half_up(v, name).isNull()


def to_double(v: Column, name: str) -> Column:
    """Lenient double: NULL for null, ``""`` or text that is not a number."""
    return as_double(number_text(v, name))


def to_time(v: Column, name: str) -> Column:
    """ISO-8601 text (``Z`` or an offset, with or without fractions) to a UTC instant."""
    return as_time(V.text(v, name))


def time_violation(v: Column, name: str) -> Column:
    """A present, non-null time that does not parse. ``""`` counts as unparseable."""
    t = V.text(v, name)
    return t.isNotNull() & ~V.is_null(v, name) & as_time(t).isNull()


def boolean_violation(v: Column, name: str) -> Column:
    n = V.node(v, name)
    return n.isNotNull() & ~F.is_variant_null(n) & ~V.is_boolean(v, name)


def to_boolean(v: Column, name: str) -> Column:
    return F.when(V.is_boolean(v, name), F.try_variant_get(v, V.path(name), "boolean"))


def utf8(col: Column) -> Column:
    """Bytes to text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(col.cast(T.StringType()))
