"""Keyed ingest of landed pages into the current tables.

landed pages -> page cutoff -> record scan -> constraints -> typed rows ->
keyed merge. Only the merge shuffles, on the table key; series and markets keep
the last arrival per key, trades, tags and sports the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import constraints as Q
from ..operators import merge as M
from ..operators import normalize as N
from ..sources import pages as P

CURRENT_COLUMNS = {e: [f.name for f in S.current_schema(e).fields] for e in ("series", "markets", "trades")}


def checked_records(pages: DataFrame, entity: str, cutoff: bool = True, distinct: bool = False) -> DataFrame:
    """Records of one entity with ``reasons`` and ``accepted``; page copies kept
    unless ``distinct``."""
    if entity == "series":
        recs = P.document_records(pages.filter(F.col("endpoint") == "series"), distinct).withColumn(
            "page_no", F.lit(1)
        )
    else:
        recs = P.page_records(pages, cutoff=cutoff, feeds=(entity,), distinct=distinct)
    return Q.check_records(recs, entity)


def constraint_report(pages: DataFrame) -> DataFrame:
    """One row per scanned series, market and trade record: accepted and reasons."""
    cols = ["endpoint", "poll_id", "page_no", "pos", "accepted", "reasons"]
    series = checked_records(pages, "series", distinct=True).select(*cols)
    # markets and trades share one cutoff, one de-duplication and one parse of their pages
    recs = P.page_records(pages, feeds=("markets", "trades"), distinct=True)
    reasons = F.when(F.col("endpoint") == "markets", Q.violations(F.col("rec"), "markets")).otherwise(
        Q.violations(F.col("rec"), "trades")
    )
    paged = recs.select("endpoint", "poll_id", "page_no", "pos", reasons.alias("reasons")).withColumn(
        "accepted", F.size("reasons") == 0
    )
    return series.unionByName(paged.select(*cols))


def quarantine(pages: DataFrame, entity: str) -> DataFrame:
    """Rejected records with their position, reasons and raw JSON."""
    return Q.rejected(checked_records(pages, entity, distinct=True)).drop("fetched_at")


def _arrival(entity: str):
    return ("poll_id", "pos") if entity == "series" else ("poll_id", "page_no", "pos")


def typed_batch(pages: DataFrame, entity: str, cutoff: bool = True) -> DataFrame:
    return N.current_rows(Q.accepted(checked_records(pages, entity, cutoff)), entity, _arrival(entity))


def current_series(pages: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Current series: the last arriving accepted record per ticker replaces the row."""
    merged = M.upsert_last(target, typed_batch(pages, "series"), "ticker")
    return merged.select(*CURRENT_COLUMNS["series"])


def current_markets(pages: DataFrame, target: DataFrame | None = None, cutoff: bool = True) -> DataFrame:
    """Current markets: the last arriving accepted record per ticker replaces the row."""
    merged = M.upsert_last(target, typed_batch(pages, "markets", cutoff), "ticker")
    return merged.select(*CURRENT_COLUMNS["markets"])


def current_trades(pages: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Current trades: the first arriving accepted record per trade_id is kept."""
    merged = M.insert_first(target, typed_batch(pages, "trades"), "trade_id")
    return merged.select(*CURRENT_COLUMNS["trades"])


def tag_pairs(pages: DataFrame) -> DataFrame:
    """Fetched (category, tag) pairs of each tags document, repeats included."""
    docs = P.document_records(pages).filter(F.col("endpoint") == "tags")
    return N.flatten_tags(docs)


def sport_triples(pages: DataFrame) -> DataFrame:
    """Fetched (sport, scope, competition) triples of each sports document."""
    docs = P.document_records(pages).filter(F.col("endpoint") == "sports")
    return N.flatten_sports(docs)


def current_tags(pages: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Current tags: one row per distinct pair, stamped with the first poll that had it."""
    batch = tag_pairs(pages).select(
        "category", "tag", F.col("fetched_at").alias("ingested_at"), N.arrival("poll_id")
    )
    merged = M.insert_first(target, batch, ["category", "tag"])
    return merged.select("category", "tag", "ingested_at")


def current_sports(pages: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Current sports filters with a stable surrogate id per distinct triple."""
    batch = sport_triples(pages).select(
        M.hashed_id("sport", "scope", "competition").alias("filter_id"),
        "sport", "scope", "competition",
        F.col("fetched_at").alias("ingested_at"),
        N.arrival("poll_id"),
    )
    merged = M.insert_first(target, batch, ["sport", "scope", "competition"])
    return merged.select("filter_id", "sport", "scope", "competition", "ingested_at")


def current_tables(pages: DataFrame) -> dict[str, DataFrame]:
    """All five current feed tables from one set of landed pages, starting empty."""
    return {
        "series": current_series(pages),
        "markets": current_markets(pages),
        "trades": current_trades(pages),
        "categories_tags": current_tags(pages),
        "sports_filters": current_sports(pages),
    }
