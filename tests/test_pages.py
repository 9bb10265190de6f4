"""Page cutoff, record scan and unpaged documents on hand-built pages."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from conftest import page, pages_df

from ticklake import schemas as S
from ticklake.sources import pages as P
from ticklake.sources import tables


def _market_page(poll, no, n, cursor="c", start=0):
    body = {"markets": [{"ticker": f"M{start + i}"} for i in range(n)]}
    if cursor is not None:
        body["cursor"] = cursor
    return page(poll, "markets", no, body)


def kept(df):
    return sorted((r.poll_id, r.page_no) for r in df.collect())


def test_short_page_with_cursor_ends_the_poll(spark):
    rows = [_market_page(1, 1, 2), _market_page(1, 2, 1), _market_page(1, 3, 2)]
    cut = P.page_cutoff(pages_df(spark, rows), limit=2)
    assert kept(cut) == [(1, 1), (1, 2)]
    recs = P.scan_pages(pages_df(spark, rows), limit=2)
    assert recs.count() == 3


def test_cap_of_fifty_pages(spark):
    rows = [_market_page(7, i, 2, start=10 * i) for i in range(1, 52)]
    cut = P.page_cutoff(pages_df(spark, rows), limit=2)
    assert kept(cut) == [(7, i) for i in range(1, 51)]


def test_gap_copies_missing_first_page_and_bad_bodies(spark):
    rows = [
        _market_page(1, 1, 2), _market_page(1, 1, 2),  # a re-landed copy
        _market_page(1, 2, 2), _market_page(1, 4, 2),  # page 3 missing
        _market_page(2, 2, 2),                          # poll without page 1
        _market_page(3, 1, 2), page(3, "markets", 2, '{"markets": [{"ticker"'),  # truncated
        _market_page(3, 3, 2),
        page(4, "markets", 1, {"error": {"code": 500}}),
        _market_page(5, 1, 2, cursor=""), _market_page(5, 2, 2),
    ]
    cut = P.page_cutoff(pages_df(spark, rows), limit=2)
    assert kept(cut) == [(1, 1), (1, 2), (3, 1), (3, 2), (4, 1), (5, 1)]
    items = {(r.poll_id, r.page_no): (r.items, r.terminal) for r in cut.collect()}
    assert items[(3, 2)] == (0, True)
    assert items[(4, 1)] == (0, True)
    scanned = P.scan_pages(pages_df(spark, rows), limit=2)
    assert scanned.count() == 2 + 2 + 2 + 2  # copies of page (1, 1) count once
    assert scanned.select("endpoint", "poll_id", "page_no", "pos").distinct().count() == scanned.count()


def test_scan_keeps_nulls_and_unknown_fields(spark):
    rec = {"ticker": "RAIN-30", "yes_bid_dollars": None, "extra": {"a": [1, 2]}, "n": 0.45}
    rows = [page(1, "markets", 1, {"markets": [rec], "cursor": None})]
    out = P.scan_pages(pages_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].pos == 0
    assert json.loads(out[0].record) == rec


def test_documents(spark):
    rows = [
        page(1, "series", 1, {"series": [{"ticker": "A"}, {"ticker": "B"}]}),
        page(1, "series", 2, {"series": [{"ticker": "C"}]}),
        page(2, "tags", 1, {"tags_by_categories": {"W": ["rain"]}}),
        page(3, "tags", 1, {"other": 1}),
        page(4, "sports", 1, "not json"),
    ]
    docs = {(r.endpoint, r.poll_id, r.pos): r.record for r in P.scan_documents(pages_df(spark, rows)).collect()}
    assert set(docs) == {("series", 1, 0), ("series", 1, 1), ("tags", 2, 0), ("tags", 3, 0)}
    assert json.loads(docs[("tags", 3, 0)]) == {}
    assert json.loads(docs[("tags", 2, 0)]) == {"W": ["rain"]}


def test_distinct_pages_keeps_one_copy_per_key(spark):
    # made-up pages for this test: exact copies, a NULL poll id twice, and a unique page
    body = {"trades": [{"trade_id": "a"}, {"trade_id": "b"}], "cursor": ""}
    rows = [page(1, "trades", 1, body), page(1, "trades", 1, body), page(1, "trades", 1, body),
            page(None, "trades", 1, body), page(None, "trades", 1, body),
            page(2, "trades", 1, {"trades": [{"trade_id": "c"}], "cursor": ""})]
    got = P.distinct_pages(pages_df(spark, rows))
    assert sorted((r.poll_id or 0, r.page_no) for r in got.collect()) == [(0, 1), (1, 1), (2, 1)]
    recs = P.scan_pages(pages_df(spark, rows))
    assert sorted((r.poll_id, r.pos) for r in recs.collect()) == [(1, 0), (1, 1), (2, 0)]


def test_a_body_larger_than_a_variant_keeps_all_records(spark, scratch):
    # made-up series, about 140 MB in one body
    body = json.dumps({"series": [{"ticker": str(i), "title": "x" * 100_000} for i in range(1400)]})
    columns = {"poll_id": [1], "endpoint": ["series"], "page_no": pa.array([1], pa.int32()), "fetched_at": [dt.datetime(2024, 5, 1)], "body": [body]}
    pq.write_table(pa.table(columns), f"{scratch}/pages.parquet")
    pages = spark.read.schema(S.LANDED_PAGES).parquet(f"{scratch}/pages.parquet")
    assert P.document_records(pages).agg(F.count("*"), F.max("pos")).first()[:] == (1400, 1399)


def test_text_after_a_body_spoils_it(spark):
    bodies = ['{"markets": [{"ticker": "A"}]} {"x": 1}', '{"markets": [{"ticker": "A"}]} x}', '{"markets": [{"ticker": "A"}]}  ', '{"markets": {"ticker": "A"}}']
    pages = pages_df(spark, [page(i, "markets", 1, b) for i, b in enumerate(bodies)])
    assert [r.poll_id for r in P.scan_pages(pages).collect()] == [2]
    assert sorted((r.poll_id, r.items) for r in P.page_cutoff(pages).collect()) == [(0, 0), (1, 0), (2, 1), (3, 0)]


def test_a_row_group_of_large_pages_is_read_in_steps(spark, scratch):
    # made-up bodies for this test, mostly blanks; together they exceed what one scan buffer can hold
    rows, size = 3200, 700_000
    made = {"poll_id": range(64), "endpoint": ["markets"] * 64, "page_no": [1] * 64, "fetched_at": [dt.datetime(2024, 5, 1)] * 64, "body": ["{}".ljust(size)] * 64}
    batch = pa.RecordBatch.from_pydict(made, pa.schema([("poll_id", pa.int64()), ("endpoint", pa.string()), ("page_no", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")), ("body", pa.string())]))
    pq.write_table(pa.Table.from_batches([batch] * (rows // 64)), f"{scratch}/landed_pages.parquet", compression="zstd", use_dictionary=False)
    assert pq.ParquetFile(f"{scratch}/landed_pages.parquet").num_row_groups == 1
    read = tables.landed_pages(spark, scratch).agg(F.count("*"), F.sum(F.octet_length("body"))).first()
    assert tuple(read) == (rows, rows * size)
