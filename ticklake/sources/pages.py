"""Landed API pages: page cutoff, record scan and unpaged documents.

A landed page is one response of a feed poll: ``(endpoint, poll_id, page_no,
fetched_at, body)``. Markets and trades are paged; series, tags and sports come
as one document per poll.

A body is split into its records while it is read, and each record becomes a VARIANT of
its own, so a body may be larger than a VARIANT can be. The page cutoff needs a view of a whole
poll, so it runs on a small projection of page metadata and is joined back to
the pages by poll; AQE broadcasts that per-poll extent when it is small and
falls back to a shuffle join when it is not.

Re-landed copies of a page produce identical records with identical arrival
positions. Keyed merges collapse them on their own, so the raw scans keep them;
consumers that need each record once ask for ``distinct=True``, which drops page
copies before the bodies are exploded (:func:`distinct_pages`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import variant as V

PAGE_LIMIT = 1000
PAGE_CAP = 50
PAGE_KEY = ["endpoint", "poll_id", "page_no"]
RECORD_KEY = ["endpoint", "poll_id", "page_no", "pos"]


def spread(pages: DataFrame) -> DataFrame:
    """Pages dealt out over the cluster, copies of a page together.

    A landed file is often a single row group, which one task reads alone; parsing its bodies
    takes far longer than moving them.
    """
    return pages.repartition(*PAGE_KEY)


def _kind(feed: str) -> str:
    return "variant" if feed in ("tags", "sports") else "array<variant>"


def _opened(feeds, more: str = "") -> Column:
    """The collections of ``feeds`` in a page's body; NULL for a body that is not valid JSON."""
    fields = ", ".join(f"{S.COLLECTION[f]}: {_kind(f)}" for f in feeds)
    return V.parse_as(F.col("body"), f"struct<{fields}{more}>")


def opened(pages: DataFrame, *feeds: str, more: str = "") -> DataFrame:
    """Pages of ``feeds`` with ``held`` in place of the body: a struct of the feeds' collections.

    A collection is an array of records, or the tags or sports document; NULL if the page has
    none. ``held`` itself is NULL if the body is not valid JSON, and holds ``value`` otherwise.
    Each body is parsed once (see :func:`variant.with_parsed`).
    """
    rest = [c for c in pages.columns if c != "body"]
    return pages.filter(F.col("endpoint").isin(*feeds)).select(*rest, F.explode(F.array(_opened(feeds, more))).alias("held"))


def records_of(feed: str) -> Column:
    """The collection of ``feed`` in an opened page."""
    return F.col("held.value")[S.COLLECTION[feed]]


def _by_endpoint(value, feeds) -> Column:
    """``value(feed)`` for the feed that a page belongs to."""
    expr = F.when(F.col("endpoint") == feeds[0], value(feeds[0]))
    for feed in feeds[1:]:
        expr = expr.when(F.col("endpoint") == feed, value(feed))
    return expr


def page_meta(pages: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Item count and terminal flag of every markets or trades page."""
    paged = opened(pages.select(*PAGE_KEY, "body"), *S.PAGED_FEEDS, more=", cursor: string")
    items, cursor = F.size(_by_endpoint(records_of, S.PAGED_FEEDS)), F.col("held.value.cursor")
    found = F.coalesce(F.greatest(items, F.lit(0)), F.lit(0))
    return paged.select(*PAGE_KEY, found.alias("items"), (cursor.isNull() | (cursor == "") | (found < limit)).alias("terminal"))


def page_cutoff(pages: DataFrame, limit: int = PAGE_LIMIT, cap: int = PAGE_CAP) -> DataFrame:
    """Pages a paged fetch keeps: 1..k per poll, k the first terminal page, the cap,
    or the last page before a gap, whichever is smallest.

    Returns ``(endpoint, poll_id, page_no, items, terminal)``, one row per kept page.
    """
    meta = (
        page_meta(pages, limit)
        .groupBy(*PAGE_KEY)  # copies count once; pre-aggregated map-side
        .agg(F.max("items").alias("items"), F.max("terminal").alias("terminal"))
    )
    return kept_pages(meta, cap)


def kept_pages(meta: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """The rows of ``meta`` whose pages a paged fetch keeps; one row per page, with ``terminal``."""
    w = Window.partitionBy("endpoint", "poll_id").orderBy("page_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (
        meta.filter(F.col("page_no") >= 1)
        .withColumn("_rank", F.row_number().over(w))
        .withColumn("_ended", F.coalesce(F.max("terminal").over(before), F.lit(False)))
        .filter((F.col("page_no") == F.col("_rank")) & (F.col("page_no") <= cap) & ~F.col("_ended"))
        .drop("_rank", "_ended")
    )


def kept_extent(pages: DataFrame, limit: int = PAGE_LIMIT, cap: int = PAGE_CAP) -> DataFrame:
    """One row per poll with kept pages: ``(endpoint, poll_id, last_page)``."""
    return (
        page_cutoff(pages, limit, cap)
        .groupBy("endpoint", "poll_id")
        .agg(F.max("page_no").alias("last_page"))
    )


def _same_key(left: DataFrame, right: DataFrame, key) -> Column:
    cond = None
    for c in key:
        eq = left[c].eqNullSafe(right[c])
        cond = eq if cond is None else cond & eq
    return cond


def distinct_pages(pages: DataFrame, key=PAGE_KEY) -> DataFrame:
    """One row per page key, dropping re-landed copies.

    Copies are rare, so only they are shuffled: the repeated keys are found from
    the key columns alone (a few bytes per page, aggregated map-side), pages with
    a unique key pass through an anti join, and pages with a repeated key keep
    their smallest ``(fetched_at, body)``, a choice that does not depend on task
    order. AQE broadcasts the repeated keys when their measured size is small and
    shuffles both sides when it is not. NULL keys compare equal, as in a GROUP BY.
    """
    repeated = (
        pages.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1).select(*key)
    )
    single = pages.join(repeated, _same_key(pages, repeated, key), "left_anti")
    copies = pages.join(repeated, _same_key(pages, repeated, key), "left_semi")
    rest = [c for c in pages.columns if c not in key]
    order = [c for c in ("fetched_at", "body") if c in rest] + [c for c in rest if c not in ("fetched_at", "body")]
    chosen = copies.groupBy(*key).agg(F.min(F.struct(*order)).alias("_p")).select(*key, "_p.*")
    return single.unionByName(chosen.select(*pages.columns))


def page_records(pages: DataFrame, cutoff: bool = True, limit: int = PAGE_LIMIT,
                 cap: int = PAGE_CAP, feeds=S.PAGED_FEEDS, distinct: bool = False) -> DataFrame:
    """Every element of the markets or trades array of the (kept) pages.

    Returns ``(endpoint, poll_id, page_no, pos, fetched_at, rec)`` with ``rec`` a
    VARIANT. Copies of a re-landed page appear once per copy, or once when
    ``distinct``.
    """
    paged = pages.filter(F.col("endpoint").isin(*feeds))
    if distinct:
        paged = distinct_pages(paged)
    if cutoff:
        ext = kept_extent(pages.filter(F.col("endpoint").isin(*feeds)), limit, cap)
        cond = (
            (paged.endpoint == ext.endpoint)
            & (paged.poll_id == ext.poll_id)
            & (paged.page_no >= 1)
            & (paged.page_no <= ext.last_page)
        )
        paged = paged.join(ext, cond, "left_semi")
    return opened(paged, *feeds).select(*PAGE_KEY, "fetched_at", F.posexplode(_by_endpoint(records_of, feeds)).alias("pos", "rec"))


def scan_pages(pages: DataFrame, limit: int = PAGE_LIMIT, cap: int = PAGE_CAP) -> DataFrame:
    """One row per market or trade record of the kept pages, with its arrival position."""
    recs = page_records(pages, cutoff=True, limit=limit, cap=cap, distinct=True)
    return recs.select(*RECORD_KEY, F.to_json("rec").alias("record"))


def document_records(pages: DataFrame, distinct: bool = False) -> DataFrame:
    """Unpaged documents of page 1 of each poll: series elements, tags and sports maps.

    Returns ``(endpoint, poll_id, pos, fetched_at, rec)``; copies appear once per
    copy, or once when ``distinct``.
    """
    docs = pages.filter(F.col("endpoint").isin("series", "tags", "sports") & (F.col("page_no") == 1))
    if distinct:
        docs = distinct_pages(docs)
    series = opened(docs, "series").select("endpoint", "poll_id", "fetched_at", F.posexplode(records_of("series")).alias("pos", "rec"))
    document = F.coalesce(_by_endpoint(records_of, ("tags", "sports")), F.parse_json(F.lit("{}")))
    whole = opened(docs, "tags", "sports").filter(F.col("held").isNotNull()).select("endpoint", "poll_id", "fetched_at", F.lit(0).alias("pos"), document.alias("rec"))
    return series.unionByName(whole).select("endpoint", "poll_id", "pos", "fetched_at", "rec")


def scan_documents(pages: DataFrame) -> DataFrame:
    """One row per series element, tags document or sports document, as JSON text."""
    docs = document_records(pages, distinct=True)
    return docs.select("endpoint", "poll_id", "pos", F.to_json("rec").alias("record"))
