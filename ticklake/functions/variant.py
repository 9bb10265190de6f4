"""Column helpers over parsed JSON records.

Records are parsed once into Spark's VARIANT type; every helper here is a
native expression on that value, so projections stay inside the JVM. A key can
be *absent*, a JSON *null*, or hold a value, and the helpers keep the three
apart, because defaults apply only to absent keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path(name: str) -> str:
    """JSON path of a top-level key; ``""`` is the whole value."""
    if not name:
        return "$"
    return "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"


#: Follows the text to be parsed, inside one object with it, and so shows that it was one whole value.
END = "end of text"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_as(text: Column, dtype: str) -> Column:
    """JSON text as ``struct<value: dtype>``; NULL for text that is not one valid JSON value.

    Text that goes on after the value, such as ``{} junk`` or ``{} {}``, is not valid. Parts of
    the value that do not fit ``dtype`` are NULL. VARIANTs inside ``dtype`` are parsed one by
    one, so the size limit of a VARIANT holds for each and not for the whole text. Objects may
    repeat a key (the last value counts) in sessions set up by ``sources.tables``.
    """
    whole = F.concat(F.lit('{"value":['), text, F.lit(f'],"end":"{END}"}}'))
    parsed = F.from_json(whole, f"value array<{dtype}>, end string", STRICT)
    alone = F.filter(F.array(parsed), lambda p: (p["end"] == END) & (F.size(p["value"]) == 1))
    return F.get(F.transform(alone, lambda p: F.struct(F.get(p["value"], F.lit(0)).alias("value"))), F.lit(0))


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL for text that is not one valid JSON value."""
    return parse_as(text, "variant")["value"]


def with_parsed(df, text: str, name: str = "rec"):
    """Add ``name``, the parse of column ``text``, computed exactly once per row.

    The parse goes through a one-element generator. A filter on the parsed value
    cannot be pushed below a generator, so Catalyst does not copy the parse into
    every condition of a later filter, which would re-parse the text once per
    reference.
    """
    return df.select("*", F.explode(F.array(parse(F.col(text)))).alias(name))


def node(v: Column, name: str) -> Column:
    """The value under ``name`` as VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, path(name), "variant")


def absent(v: Column, name: str) -> Column:
    return node(v, name).isNull()


def is_null(v: Column, name: str) -> Column:
    """True when the key is present and holds JSON null."""
    return F.coalesce(F.is_variant_null(node(v, name)), F.lit(False))


def missing(v: Column, name: str) -> Column:
    """Absent or JSON null."""
    n = node(v, name)
    return n.isNull() | F.is_variant_null(n)


def text(v: Column, name: str) -> Column:
    """The value as text: strings as given, other values as their JSON text."""
    return F.try_variant_get(v, path(name), "string")


def json_text(v: Column, name: str) -> Column:
    """The value re-serialised as JSON text; SQL NULL when absent or JSON null."""
    n = node(v, name)
    return F.when(~F.is_variant_null(n), F.to_json(n))


def kind(v: Column, name: str) -> Column:
    """Upper-case type name of the value (OBJECT, ARRAY, STRING, BOOLEAN, ...)."""
    return F.regexp_extract(F.schema_of_variant(node(v, name)), r"^([A-Z_]+)", 1)


def is_boolean(v: Column, name: str) -> Column:
    return F.to_json(node(v, name)).isin("true", "false")


def array(v: Column, name: str) -> Column:
    """The value as ARRAY<VARIANT>; NULL when absent or not an array."""
    return F.try_variant_get(v, path(name), "array<variant>")


def text_array(v: Column, name: str) -> Column:
    return F.try_variant_get(v, path(name), "array<string>")


def as_map(v: Column, name: str) -> Column:
    """An object as MAP<STRING, VARIANT>; NULL when absent or not an object."""
    return F.try_variant_get(v, path(name), "map<string, variant>")
