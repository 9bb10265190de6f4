"""History rows: what the append-only tables store for every landed record.

Two writers feed the history tables:

* the *direct* mappers (``map_*``) type records from landed pages leniently:
  junk numbers become NULL and absent key text becomes ``""``;
* the *message* decoders (``decode_*``) type feed messages strictly: a present
  value that does not cast sends the message to the dead letters instead.

Both keep the whole record as JSON text in ``record_metadata``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import casts as C
from ..functions import variant as V

EMPTY_TEXT_KEYS = {"series": ("ticker", "title"), "markets": ("ticker",), "trades": ("trade_id", "ticker")}


def _nonempty_list_json(rec: Column, name: str) -> Column:
    arr = V.array(rec, name)
    return F.when(F.size(arr) > 0, V.json_text(rec, name))


def lenient_value(rec: Column, entity: str, f: S.Field) -> Column:
    """History value of one field as the direct stream writes it."""
    if f.kind in S.NUMBER_KINDS:
        val = C.to_double(rec, f.name)
    elif f.kind == "time":
        val = C.to_time(rec, f.name)
    elif f.kind == "boolean":
        val = F.try_variant_get(rec, V.path(f.name), "boolean")
    elif f.kind == "int":
        val = F.try_variant_get(rec, V.path(f.name), "int")
    elif f.kind in ("tags", "json"):
        val = _nonempty_list_json(rec, f.name)
    else:
        val = V.text(rec, f.name)
        if f.name in EMPTY_TEXT_KEYS.get(entity, ()):
            val = F.when(V.absent(rec, f.name), F.lit("")).otherwise(val)
    return val.cast(S.history_type(f)).alias(f.name)


def map_records(records: DataFrame, entity: str, ingested_at: Column, arrival=("poll_id", "page_no", "pos")) -> DataFrame:
    """Direct-stream history rows for records ``(..., rec)`` of one entity."""
    rec = F.col("rec")
    cols = [lenient_value(rec, entity, f) for f in S.ENTITY_FIELDS[entity]]
    return records.select(
        *cols,
        ingested_at.alias("ingested_at"),
        F.to_json(rec).alias("record_metadata"),
        *[F.col(c) for c in arrival],
    )


def history_rejects(entity: str) -> Column:
    """Records the direct stream does not write: series with a JSON-null ticker or
    title, trades whose created_time is missing, ``""`` or not ISO-8601."""
    rec = F.col("rec")
    if entity == "series":
        return V.is_null(rec, "ticker") | V.is_null(rec, "title")
    if entity == "trades":
        return C.to_time(rec, "created_time").isNull()
    return F.lit(False)


def map_tags(pairs: DataFrame, ingested_at: Column) -> DataFrame:
    return pairs.select(
        "category", "tag", ingested_at.alias("ingested_at"),
        F.to_json(F.struct("category", "tag")).alias("record_metadata"), "poll_id",
    )


def map_sports(triples: DataFrame, ingested_at: Column) -> DataFrame:
    return triples.select(
        "sport", "scope", "competition", ingested_at.alias("ingested_at"),
        F.to_json(F.struct("sport", "scope", "competition")).alias("record_metadata"), "poll_id",
    )


# ---------------------------------------------------------------------------
# Strict decoding of feed messages
# ---------------------------------------------------------------------------

REQUIRED = {
    "series": ("ticker", "title"),
    "markets": ("ticker",),
    "trades": ("trade_id", "ticker", "created_time"),
    "tags": ("category", "tag"),
    "sports": ("sport", "scope"),
}
TEXT_ONLY = {"tags": ("category", "tag"), "sports": ("sport", "scope", "competition")}


def strict_value(rec: Column, f: S.Field) -> tuple[Column, Column]:
    """(value, cast failed) for one field of a decoded message."""
    if f.kind in S.NUMBER_KINDS:
        val = C.as_double(V.text(rec, f.name))
        bad = V.text(rec, f.name).isNotNull() & val.isNull()
    elif f.kind == "time":
        val = C.to_time(rec, f.name)
        bad = C.time_violation(rec, f.name)
    elif f.kind == "boolean":
        val = C.to_boolean(rec, f.name)
        bad = C.boolean_violation(rec, f.name)
    elif f.kind == "int":
        val = C.to_int_half_up(rec, f.name)
        bad = V.text(rec, f.name).isNotNull() & val.isNull()
    elif f.kind in ("tags", "json"):
        val = V.json_text(rec, f.name)
        bad = F.lit(False)
    else:
        val = V.text(rec, f.name)
        bad = F.lit(False)
    return val.cast(S.history_type(f)).alias(f.name), bad


def decode_reason(entity: str, fields) -> Column:
    """Why a message of this entity does not decode, or NULL when it does."""
    rec = F.col("rec")
    not_object = V.as_map(rec, "").isNull()
    reasons = [
        F.when(F.col("value").isNull(), F.lit("null value")),
        F.when(not_object, F.lit("not a JSON object")),
    ]
    for name in REQUIRED[entity]:
        reasons.append(F.when(V.missing(rec, name), F.lit(f"missing {name}")))
    for f, bad in fields:
        reasons.append(F.when(bad, F.lit(f"bad {f}")))
    return F.coalesce(*reasons)


def _decode_fields(entity: str):
    rec = F.col("rec")
    if entity in TEXT_ONLY:
        return [(n, V.text(rec, n).alias(n), F.lit(False)) for n in TEXT_ONLY[entity]]
    out = []
    for f in S.ENTITY_FIELDS[entity]:
        val, bad = strict_value(rec, f)
        out.append((f.name, val, bad))
    return out


def decode_checked(messages: DataFrame, entity: str, ingested_at: Column) -> DataFrame:
    """Parse and type the messages of one topic once; ``reason`` is NULL for rows that
    decode. Split with :func:`decoded_rows` and :func:`dead_rows`."""
    fields = _decode_fields(entity)
    parsed = V.with_parsed(messages, "value")
    reason = decode_reason(entity, [(n, bad) for n, _, bad in fields])
    return parsed.select(
        "topic", "partition", "offset", "value",
        *[val for _, val, _ in fields],
        ingested_at.alias("ingested_at"),
        reason.alias("reason"),
    )


def decoded_rows(checked: DataFrame, entity: str) -> DataFrame:
    names = list(TEXT_ONLY[entity]) if entity in TEXT_ONLY else [f.name for f in S.ENTITY_FIELDS[entity]]
    return checked.filter(F.col("reason").isNull()).select(
        *names, "ingested_at", F.col("value").alias("record_metadata"), "partition", "offset"
    )


def dead_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")


def decode(messages: DataFrame, entity: str, ingested_at: Column) -> tuple[DataFrame, DataFrame]:
    """Decode the messages of one topic; returns (rows, dead letters).

    ``messages`` has ``topic, partition, offset, value`` with value as text.
    """
    checked = decode_checked(messages, entity, ingested_at)
    return decoded_rows(checked, entity), dead_rows(checked)


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)

