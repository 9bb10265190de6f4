"""Candles, calibration, quotes and reconciliation on small made-up rows, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from ticklake import jobs
from ticklake.plans import trading

UTC = dt.timezone.utc
TRADES = "trade_id string, ticker string, taker_side string, yes_price_dollars decimal(10,4), count_fp decimal(20,2), created_time timestamp"


def at(hour, minute=0, second=0):
    return dt.datetime(2024, 5, 1, hour, minute, second, tzinfo=UTC)


def trades(spark, *rows):
    return spark.createDataFrame([(i, t, "yes", None if p is None else D(p), None if n is None else D(n), c) for i, t, p, n, c in rows], TRADES)


def test_candles_in_a_zone_with_half_hours(spark):
    rows = trades(
        spark,
        ("b", "M", "0.40", "1.00", at(9)), ("a", "M", "0.50", None, at(9)), ("c", "M", "0.10", "2.50", at(9, 59, 59)),
        ("d", "M", "0.90", None, at(10)), ("e", "M", None, "9.00", at(11)), ("f", "m", "0.20", "1.00", at(9)),
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = {tuple(r) for r in trading.trade_candles(rows).selectExpr("ticker", "unix_seconds(hour_start)", "open", "high", "low", "close", "volume", "trade_count").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    nine, ten = int(at(9).timestamp()), int(at(10).timestamp())
    assert got == {
        ("M", nine, D("0.5"), D("0.5"), D("0.1"), D("0.1"), D("3.5"), 3),
        ("M", ten, D("0.9"), D("0.9"), D("0.9"), D("0.9"), None, 1),
        ("m", nine, D("0.2"), D("0.2"), D("0.2"), D("0.2"), D("1"), 1),
    }


def test_calibration_counts_a_market_once_per_band(spark):
    prices = [("A", "0.00"), ("A", "0.0999"), ("A", "0.10"), ("B", "0.05"), ("B", "1.00"), ("B", "0.90"), ("A", "-0.01"), ("A", "1.01"), ("A", None), ("C", "0.5"), ("D", "0.5")]
    rows = trades(spark, *[(str(i), t, p, "1", at(1)) for i, (t, p) in enumerate(prices)])
    markets = spark.createDataFrame([("A", "yes"), ("B", "no"), ("C", ""), ("E", "yes")], "ticker string, result string")
    assert {tuple(r) for r in trading.price_calibration(rows, markets).collect()} == {(0, 2, 1, 0.5, 3), (1, 1, 1, 1.0, 1), (9, 1, 0, 0.0, 2)}


def test_quotes_are_never_from_later_and_carry_over_hours(spark):
    quotes = spark.createDataFrame(
        [("M", at(3), "x", 0.3, 0.4), ("M", at(9, 30), "x", 0.5, 0.6), ("M", at(9, 30), "y", None, 0.7), ("", at(1), "x", 0.1, 0.1), ("N", at(9), "x", 0.2, 0.2)],
        "ticker string, ingested_at timestamp, record_metadata string, yes_bid_dollars double, yes_ask_dollars double",
    )
    made = [("before", "M", at(2)), ("same hour", "M", at(3, 1)), ("carried", "M", at(9, 29)), ("tied", "M", at(9, 30)), ("next day", "M", at(23)), ("blank", "", at(5)), ("none", "Z", at(5))]
    got = {r.trade_id: (r.yes_bid_dollars, r.yes_ask_dollars) for r in trading.trade_quotes(trades(spark, *[(i, t, "0.5", "1", c) for i, t, c in made]), quotes).collect()}
    nothing = (None, None)
    assert got == {"before": nothing, "same hour": (0.3, 0.4), "carried": (0.3, 0.4), "tied": (None, 0.7), "next day": (None, 0.7), "blank": nothing, "none": nothing}


def test_reconcile_lists_what_a_route_lacks(spark):
    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "ticker string")

    got = trading.reconcile({"series": (ids("a", "b", "b", ""), ids("a", "B", None), ids("a", "b"))}, {"series": "ticker"})
    assert {tuple(r) for r in got.collect()} == {("series", "b", True, False, True), ("series", "B", False, True, False)}


def test_jobs_cover_every_trade(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        current = jobs.ingest_trades_current(spark, folder)
        assert sum(r.trade_count for r in jobs.trade_candles(spark, folder).collect()) == current.filter("yes_price_dollars is not null").count()
        assert jobs.trade_quotes(spark, folder).count() == jobs.current_trades_from_history(spark, folder).count()
        jobs.price_calibration(spark, folder).collect()
        assert {r.feed for r in jobs.reconcile_paths(spark, folder).collect()} <= set(jobs.FEED_TABLES)
