"""Run-log fold, data-quality verdicts and masking on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ticklake import schemas as S
from ticklake.operators import governance as G
from ticklake.operators import quality as QA

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
AS_OF = "2024-05-01 12:00:00"


def ev(log_id, phase, minutes, status, fetched=0, up=0, err=None, dur=None, endpoint="markets"):
    return (log_id, endpoint, phase, T0 + dt.timedelta(minutes=minutes), status, fetched, up, err, dur)


def test_checks_that_fail(spark):
    series = S.current_schema("series")
    # made-up rows that break each rule
    rows = [("A", None), ("A", "again"), (None, "no ticker")]
    broken = spark.createDataFrame([(t, n, *[None] * (len(series) - 2)) for t, n in rows], series)
    good = broken.filter("title = 'again'")

    def verdicts(found):
        return {(r.table_name, getattr(r, "column_name", r["detail"] if "detail" in r else None)): r.status for r in found.collect() if r.status != "PASS"}

    assert verdicts(QA.check_contract({"series": good.drop("title").withColumn("ticker", F.lit(1))}, {"series": series})) == {("series", "ticker"): "FAIL", ("series", "title"): "FAIL"}
    assert verdicts(QA.check_non_empty({"series": good, "markets": good.limit(0)}, ("series", "markets"))) == {("markets", None): "FAIL"}
    keys = (("series", "ticker"), ("other", "ticker"))
    assert verdicts(QA.check_unique_keys({"series": broken, "other": good}, keys)) == {("series", "ticker"): "FAIL"}
    assert verdicts(QA.check_not_null({"series": broken}, (("series", ("ticker", "title")),))) == {("series", "ticker"): "FAIL", ("series", "title"): "FAIL"}


def trades(spark, pairs):
    schema = S.current_schema("trades")
    rows = [(f"t{i}", "M", "yes", y, n, Decimal("1.00"), T0, T0) for i, (y, n) in enumerate(pairs)]
    return spark.createDataFrame(rows, schema)


def test_price_parity_in_decimals(spark):
    df = trades(spark, [(Decimal("0.50"), Decimal("0.51")), (Decimal("0.50"), Decimal("0.52")),
                        (Decimal("0.50"), None)])
    r = QA.check_price_parity(df).first()
    assert (r.status, r.observed) == ("WARN", 1)


def test_status_domain_and_freshness(spark):
    schema = S.current_schema("markets")
    names = [f.name for f in schema.fields]

    def market(ticker, status, ingested):
        row = dict.fromkeys(names)
        row.update(ticker=ticker, status=status, ingested_at=ingested)
        return tuple(row[n] for n in names)

    df = spark.createDataFrame([market("a", "active", T0 - dt.timedelta(hours=24)),
                                market("b", "paused", T0 - dt.timedelta(hours=25)),
                                market("c", None, T0 - dt.timedelta(hours=30)),
                                market("d", "Active", T0 - dt.timedelta(hours=30))], schema)
    r = QA.check_status_domain(df).first()
    assert (r.status, r.observed, r.detail) == ("WARN", 2, "Active, paused")
    empty = spark.createDataFrame([], S.current_schema("trades"))
    fresh = {r.table_name: (r.status, r.observed) for r in
             QA.check_freshness({"markets": df, "trades": empty}, AS_OF).collect()}
    assert fresh == {"markets": ("WARN", 86400), "trades": ("WARN", None)}
    hist = QA.history_suite(spark.createDataFrame([], S.history_schema("series")),
                            spark.createDataFrame([], S.history_schema("markets")),
                            spark.createDataFrame([], S.history_schema("trades")), AS_OF)
    verdicts = {(r.check, r.table_name): r.status for r in hist.collect()}
    assert verdicts[("freshness", "markets")] == "SKIP" and verdicts[("not_null_ticker", "series")] == "SKIP"
    assert verdicts[("summary", None)] == "PASS"


@pytest.mark.parametrize("roles,price,volume,tid_hashed", [
    (["DATA_ADMIN"], 0.45, 120.0, False),
    (["ANALYST", "OTHER"], 0.5, 120.0, True),
    (["PUBLIC"], None, 0.0, True),
    ([], None, 0.0, True),
])
def test_masks_by_role(spark, roles, price, volume, tid_hashed):
    m_names = [f.name for f in S.history_schema("markets").fields]
    row = dict.fromkeys(m_names)
    row.update(ticker="RAIN-30", last_price_dollars=0.45, volume_fp=120.0, record_metadata="{}")
    markets = spark.createDataFrame([tuple(row[n] for n in m_names)], S.history_schema("markets"))
    got = G.governed(markets, "market_history", roles).first()
    assert got.last_price_dollars == price and got.volume_fp == volume and got.volume_24h_fp == (
        None if volume else 0.0)
    assert (got.record_metadata is None) == (roles != ["DATA_ADMIN"])
    t_names = [f.name for f in S.history_schema("trades").fields]
    trow = dict.fromkeys(t_names)
    trow.update(trade_id="tr-1", ticker="RAIN-30", created_time=T0)
    tr = spark.createDataFrame([tuple(trow[n] for n in t_names)], S.history_schema("trades"))
    tid = G.governed(tr, "trade_history", roles).first().trade_id
    import hashlib
    assert tid == (hashlib.sha256(b"tr-1").hexdigest() if tid_hashed else "tr-1")
    t = G.governed(markets, "market_history", roles, attach_ticker=True).first().ticker
    assert t == ("RAIN-30" if roles and roles[0] in ("DATA_ADMIN", "ANALYST") else G.RESTRICTED)
