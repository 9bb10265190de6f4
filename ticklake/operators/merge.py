"""Keyed merges without a table format.

Plain Parquet has no MERGE, so a merge is a DataFrame computation: the stored
table and the new batch are unioned, and one row per key survives, chosen by
arrival order. Stored rows rank before the batch, so

* ``upsert_last``   lets the last arriving batch row replace a stored row whole,
* ``insert_first``  keeps a stored row and adds only keys not seen before.

Keys absent from the batch stay either way. The choice is a ``row_number``
window filtered to 1, which Spark plans as a partial top-1 per key before the
shuffle, so a key repeated many times is reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = "arrival"
_GEN = "_generation"


def _ranked(target: DataFrame | None, batch: DataFrame, key, order_cols, ascending: bool) -> DataFrame:
    key = [key] if isinstance(key, str) else list(key)
    cols = [c for c in batch.columns]
    parts = batch.withColumn(_GEN, F.lit(1))
    if target is not None:
        stored = target
        for c in order_cols:
            if c not in stored.columns:
                stored = stored.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
        stored = stored.select(*cols).withColumn(_GEN, F.lit(0))
        parts = stored.unionByName(parts)
    order = [F.col(_GEN)] + [F.col(c) for c in order_cols]
    order = [o.asc_nulls_first() for o in order] if ascending else [o.desc_nulls_last() for o in order]
    w = Window.partitionBy(*key).orderBy(*order)
    return parts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", _GEN)


def upsert_last(target: DataFrame | None, batch: DataFrame, key, order_cols=(ARRIVAL,)) -> DataFrame:
    """Per key, the last arriving row wins whole, NULLs included; stored keys absent
    from the batch stay."""
    return _ranked(target, batch, key, order_cols, ascending=False)


def insert_first(target: DataFrame | None, batch: DataFrame, key, order_cols=(ARRIVAL,)) -> DataFrame:
    """Per key, the stored row or else the first arriving row wins; later copies change
    nothing."""
    return _ranked(target, batch, key, order_cols, ascending=True)


def hashed_id(*cols: str) -> Column:
    """Stable 64-bit surrogate id of a natural key."""
    return F.xxhash64(*[F.col(c) for c in cols])
