"""Stable shards by jump consistent hashing.

A key's shard depends on the key and the shard count alone. When one more shard
is appended, the keys that move are those the new shard takes over, about one in
``shards + 1``; no table of ring positions is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import numbered, text_of, with_row

#: Jumps made before asking whether a key is done; a key needs about ln(shards) of them.
FIRST_JUMPS = 24


def _jumps(key: Column, start: Column, shards: int, most: int) -> Column:
    """Follow a key's jumps from ``start`` until they leave ``shards`` or ``most`` are made.

    From bucket b the next one is floor((b + 1) / u), u uniform in (0, 1] and drawn
    from the key and b, so every shard count sees the same sequence of jumps.
    """

    def jump(at: Column, _: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + F.lit(1)) * F.lit(2.0**-53)
        onward = F.floor(F.least((at["next"] + 1) / u, F.lit(float(2**53)))).cast("long")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), onward.alias("next"))).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)


def with_shard(df: DataFrame, key: str, shards: int, shard: str = "shard", grown: str = "grown_shard") -> DataFrame:
    """Add each row's shard among ``shards``, and among one more.

    Null keys share one shard. All other columns stay as they are.
    """
    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    at = _jumps(F.col(key), start, shards, min(shards, FIRST_JUMPS))
    if shards > FIRST_JUMPS:  # the few keys with more jumps go on, to the end if need be
        at = F.when(at["next"] < shards, _jumps(F.col(key), at, shards, shards)).otherwise(at)
    return (
        df.withColumn(shard, at)
        .withColumn(grown, F.when(F.col(shard)["next"] == shards, F.lit(shards)).otherwise(F.col(shard)["shard"]).cast("int"))
        .withColumn(shard, F.col(shard)["shard"].cast("int"))
    )


def shard_manifest(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: where it goes and how large it is.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1 for a separator; a null
    text has none), ``text_crc32``, ``law`` (``key``: the key and the shard count
    decide), ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.
    Repeated keys share a shard and have slots of their own. Other columns are ignored.
    """
    rows = with_row(docs, F.col(key).alias("key"), text_of(text).alias("text"))
    placed = with_shard(rows, "key", shards).select(
        "key",
        (F.octet_length("text").cast("long") + 1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "row",
        "grown_shard",
    )
    return numbered(placed, "shard", "row", "slot").select(
        F.col("key").alias(key), "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
