"""Typed rows for the current tables, and the tag and sports flatteners.

The current tables keep exact decimals and apply defaults only to absent keys.
Every projection is a native expression over the parsed record, so a feed is
typed in one pass with whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import casts as C
from ..functions import variant as V

ARRIVAL = "arrival"


def current_value(rec: Column, f: S.Field) -> Column:
    """The current-table value of one declared field."""
    if f.kind == "text":
        val = V.text(rec, f.name)
    elif f.kind == "time":
        val = C.to_time(rec, f.name)
    elif f.kind in S.DECIMAL_KINDS:
        val = C.to_decimal(rec, f.name, S.DECIMAL_KINDS[f.kind])
    elif f.kind == "boolean":
        val = C.to_boolean(rec, f.name)
    elif f.kind == "int":
        val = C.to_int_half_up(rec, f.name)
    elif f.kind == "tags":
        val = V.text_array(rec, f.name)
    elif f.kind == "json":
        val = V.json_text(rec, f.name)
    else:
        raise ValueError(f.kind)
    if f.default is not None:
        if isinstance(f.default, list):
            default = F.array().cast(S.current_type(f))
        else:
            default = F.lit(f.default).cast(S.current_type(f))
        val = F.when(V.absent(rec, f.name), default).otherwise(val)
    return val.cast(S.current_type(f)).alias(f.name)


def arrival(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols]).alias(ARRIVAL)


def current_rows(records: DataFrame, entity: str, arrival_cols=("poll_id", "page_no", "pos"), keep=()) -> DataFrame:
    """Declared current-table columns of each record, plus ``ingested_at`` (the page's
    fetch time), the ``arrival`` struct used to order merges and the ``keep`` columns."""
    rec = F.col("rec")
    cols = [current_value(rec, f) for f in S.ENTITY_FIELDS[entity]]
    return records.select(
        *cols,
        F.col("fetched_at").alias("ingested_at"),
        arrival(*arrival_cols),
        *keep,
    )


def flatten_tags(docs: DataFrame, rec: str = "rec") -> DataFrame:
    """``{category: [tag, ...]}`` to one row per (category, tag); repeats kept.

    A null, empty or non-list value gives no row.
    """
    m = F.try_variant_get(F.col(rec), "$", "map<string, variant>")
    pairs = docs.select("*", F.explode(m).alias("category", "_tags"))
    tags = F.try_variant_get(F.col("_tags"), "$", "array<string>")
    return pairs.select(
        *[c for c in docs.columns if c != rec],
        "category",
        F.explode(tags).alias("tag"),
    )


def flatten_sports(docs: DataFrame, rec: str = "rec") -> DataFrame:
    """Sports filter documents to (sport, scope, competition) rows; repeats kept.

    Sport-level scopes get competition ``""``; each competition's scopes get its name.
    """
    keep = [c for c in docs.columns if c != rec]
    m = F.try_variant_get(F.col(rec), "$", "map<string, variant>")
    sports = docs.select(*keep, F.explode(m).alias("sport", "_s"))
    top = sports.select(
        *keep,
        "sport",
        F.explode(V.text_array(F.col("_s"), "scopes")).alias("scope"),
        F.lit("").alias("competition"),
    )
    comps = sports.select(
        *keep,
        "sport",
        F.explode(V.as_map(F.col("_s"), "competitions")).alias("competition", "_c"),
    )
    nested = comps.select(
        *keep,
        "sport",
        F.explode(V.text_array(F.col("_c"), "scopes")).alias("scope"),
        "competition",
    )
    return top.unionByName(nested)
