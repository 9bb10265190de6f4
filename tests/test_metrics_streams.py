"""Metrics without fan-out, streams equal to batch, message round trips and plan shape."""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F
from conftest import page, pages_df

from ticklake import schemas as S
from ticklake import storage
from ticklake.plans import ingest as I
from ticklake.plans import reports as R
from ticklake.sources import pages as P
from ticklake.sources import tables
from ticklake.streaming import feeds as ST

T0 = dt.datetime(2024, 5, 1)


def _row(schema, **kw):
    names = [f.name for f in schema.fields]
    r = dict.fromkeys(names)
    r.update(kw)
    return tuple(r[n] for n in names)


def test_streams_in_several_batches(spark, data_dir, scratch):
    pages = tables.landed_pages(spark, f"{data_dir}/sf0.001")
    pages.repartition(3).write.parquet(f"{scratch}/landing")
    ST.run_publish(spark, f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ck1", max_files=1)
    published = storage.read_batches(spark, f"{scratch}/log")
    assert len(storage.batch_numbers(spark, f"{scratch}/log")) == 3
    assert sorted(published.collect(), key=str) == sorted(ST.messages_of(pages).collect(), key=str)

    messages = tables.feed_messages(spark, f"{data_dir}/sf0.001")
    messages.repartition(2).write.parquet(f"{scratch}/messages")
    ST.run_topics(spark, f"{scratch}/messages", f"{scratch}/out", f"{scratch}/ck2", max_files=1)
    for name, rows in ST.decode_topics(messages).items():
        got = storage.read_batches(spark, f"{scratch}/out/{name}").drop("ingested_at")
        assert sorted(got.collect(), key=str) == sorted(rows.select(*got.columns).collect(), key=str), name


def test_checks_of_the_direct_stream(spark, scratch):
    # made-up pages for this test: a price below 0, a market without price or ticker, no sports
    markets = [{"ticker": "A", "last_price_dollars": "-0.1"}, {"ticker": None}]
    trade = {"trade_id": "t", "ticker": "A", "yes_price_dollars": "0.4", "created_time": "2024-05-01T00:00:00Z"}
    rows = [page(1, "markets", 1, {"markets": markets}), page(2, "trades", 1, {"trades": [trade]}), page(3, "trades", 1, {"trades": [trade]})]
    pages_df(spark, rows).repartition(3, "poll_id").write.parquet(f"{scratch}/landing")
    ST.run_direct(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", max_files=1)
    got = {(r.check, r.table_name): (r.status, r.row_count, r.violations) for r in ST.check_direct(spark, f"{scratch}/out").collect()}
    assert got == {
        ("exists", "series"): ("PASS", 0, None), ("exists", "markets"): ("PASS", 2, None), ("exists", "trades"): ("PASS", 2, None),
        ("exists", "tags"): ("PASS", 0, None), ("exists", "sports"): ("PASS", 0, None),
        ("fresh", "markets"): ("PASS", 2, None), ("fresh", "trades"): ("PASS", 2, None),
        ("not_null_ticker", "series"): ("SKIP", 0, None), ("not_null_ticker", "markets"): ("FAIL", 2, 1), ("not_null_ticker", "trades"): ("PASS", 2, 0),
        ("non_negative", "markets"): ("FAIL", 2, 1), ("non_negative", "trades"): ("PASS", 2, 0),
    }
    later = {r.status for r in ST.check_direct(spark, f"{scratch}/out", as_of="2100-01-01 00:00:00").filter("check = 'fresh'").collect()}
    assert later == {"WARN"}
    missing = ST.check_direct(spark, f"{scratch}/nowhere")
    assert missing.count() == 12 and missing.filter("check = 'exists' and status = 'FAIL'").count() == 5


def test_the_pages_of_one_file_are_parsed_by_several_tasks(spark, scratch):
    # made-up markets for this test, with random titles that hardly compress
    rows = [page(n, "markets", 1, {"markets": [{"ticker": f"M{n}", "title": random.Random(n).randbytes(200_000).hex()}]}) for n in range(32)]
    pages_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing")
    ST.run_direct(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    written = storage.read_batches(spark, f"{scratch}/out/markets").groupBy("_metadata.file_path").count().collect()
    assert len(written) > 1 and sum(r["count"] for r in written) == 32


def test_direct_stream_equals_batch_history(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    ST.run_direct(spark, tables.table_path(folder, tables.LANDED_PAGES), f"{scratch}/out", f"{scratch}/ck")
    batch = ST.direct_history(tables.landed_pages(spark, folder))
    for feed in ST.HISTORY_FEEDS:
        got = storage.read_batches(spark, f"{scratch}/out/{feed}").drop("ingested_at")
        want = batch[feed].drop("ingested_at")
        assert sorted(got.collect()) == sorted(want.select(*got.columns).collect()), feed


def test_publish_then_decode_round_trip(spark, data_dir):
    pages = tables.landed_pages(spark, f"{data_dir}/sf0.001")
    msgs = ST.messages_of(pages)
    as_log = msgs.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
    )
    decoded = ST.decode_topics(as_log)
    hist = ST.direct_history(pages)
    assert decoded["markets"].count() + decoded["dead_letters"].filter("topic = 'feed-markets'").count() == \
        msgs.filter("topic = 'feed-markets'").count()
    assert decoded["tags"].count() == hist["tags"].count()
    assert decoded["sports"].count() == hist["sports"].count()
    one = msgs.filter("topic = 'feed-trades'").first()
    assert json.loads(one.value)["trade_id"] == one.key


def test_plans_stay_in_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pages = tables.landed_pages(spark, folder)
    for df in (I.current_markets(pages), I.current_trades(pages), R.top_markets_by_volume(I.current_markets(pages))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    top = R.top_markets_by_volume(I.current_markets(pages))
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
    hist = spark.read.parquet(tables.table_path(folder, tables.MARKET_HISTORY)).select("ticker", "status").filter(
        "status = 'active'")
    plan = hist._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan
    assert "ReadSchema: struct<ticker:string,status:string>" in plan


def test_plans_reduce_before_they_shuffle(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pages = tables.landed_pages(spark, folder)
    scan = P.scan_pages(pages)._jdf.queryExecution().executedPlan().toString()
    # page copies are dropped per page, so no exchange is keyed on a record's position
    assert "hashpartitioning" in scan and not re.search(r"hashpartitioning\([^)]*\bpos#", scan)
    # first or last arrival per key keeps one row per key and task before the shuffle
    for df in (I.current_trades(pages), I.current_markets(pages)):
        merge = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"WindowGroupLimit .*Partial", merge)
    # volume per category reduces the markets per series key before joining series
    vol = R.volume_by_category(I.current_markets(pages), I.current_series(pages))
    plan = vol._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def _message(offset, value, topic="feed-trades"):
    raw = None if value is None else (value if isinstance(value, str) else json.dumps(value)).encode()
    return (topic, 0, offset, T0, None, raw)


def test_decode_trades_is_strict(spark):
    good = {"trade_id": "a", "ticker": "M", "taker_side": "yes", "yes_price_dollars": "0.40",
            "no_price_dollars": "0.60", "count_fp": "3", "created_time": "2024-05-01T00:00:00Z"}
    # made-up trade messages for this test, some deliberately broken
    rows = [
        _message(0, good),
        _message(1, {**good, "trade_id": "b", "yes_price_dollars": "abc"}),  # junk number
        _message(2, {k: v for k, v in good.items() if k != "created_time"}),  # no time
        _message(3, {**good, "trade_id": "c", "created_time": ""}),  # empty time
        _message(4, "[1, 2]"),  # not an object
        _message(5, None),
        _message(6, {**good, "trade_id": "d", "yes_price_dollars": None, "extra": 1}),  # null price, unknown field
        _message(7, "{\"trade_id\": \"e\", \"ticker\""),  # truncated
    ]
    decoded = ST.decode_topics(spark.createDataFrame(rows, S.FEED_MESSAGES))
    got = {r.trade_id: r for r in decoded["trades"].collect()}
    assert set(got) == {"a", "d"}
    assert got["a"].yes_price_dollars == 0.40 and got["a"].created_time == dt.datetime(2024, 5, 1)
    assert got["d"].yes_price_dollars is None
    dead = {r.offset: r.reason for r in decoded["dead_letters"].collect()}
    assert dead == {1: "bad yes_price_dollars", 2: "missing created_time", 3: "bad created_time",
                    4: "not a JSON object", 5: "null value", 7: "not a JSON object"}


def test_history_trades_is_lenient(spark):
    # made-up trade records for this test, with junk numbers and missing fields
    recs = [
        {"trade_id": "a", "ticker": "M", "yes_price_dollars": "abc", "no_price_dollars": "",
         "count_fp": 2, "created_time": "2024-05-01T00:00:00Z"},
        {"ticker": "M", "created_time": "2024-05-01T01:00:00+00:00"},  # no trade_id
        {"trade_id": "b", "ticker": "M", "created_time": ""},  # left out: empty time
        {"trade_id": "c", "ticker": "M"},  # left out: no time
    ]
    pages = pages_df(spark, [page(1, "trades", 1, {"trades": recs, "cursor": ""}),
                             page(2, "trades", 1, {"trades": recs[:1], "cursor": None})])
    hist = ST.direct_history(pages)
    rows = sorted((r.poll_id, r.trade_id, r.yes_price_dollars, r.no_price_dollars, r.count_fp)
                  for r in hist["trades"].collect())
    assert rows == [(1, "", None, None, None), (1, "a", None, None, 2.0), (2, "a", None, None, 2.0)]
    assert sorted(r.pos for r in hist["trade_rejects"].collect()) == [2, 3]
