"""Typing, defaults, constraints and keyed merges of the current tables."""

from decimal import Decimal

import pytest
from conftest import page, pages_df

from ticklake.plans import ingest as I

SERIES = {"series": [
    {"ticker": "RAIN", "title": "Rain", "category": "Weather", "tags": ["rain", "daily"], "fee_multiplier": 1,
     "settlement_sources": [{"name": "Bureau"}]},
    {"ticker": "BARE"},
    {"ticker": "VOTE", "title": "Vote", "tags": [], "fee_multiplier": None},
    {"ticker": "HALF", "title": None, "fee_multiplier": 2.5},
    {"title": "no key"},
]}


def test_series_defaults_apply_only_to_absent_keys(spark):
    df = pages_df(spark, [page(1, "series", 1, SERIES)])
    rows = {r.ticker: r for r in I.current_series(df).collect()}
    assert set(rows) == {"RAIN", "BARE", "VOTE"}
    bare, vote = rows["BARE"], rows["VOTE"]
    assert (bare.title, bare.tags, bare.fee_multiplier, bare.settlement_sources) == ("", [], 1, "[]")
    assert vote.fee_multiplier is None and vote.tags == []
    report = {r.pos: r.reasons for r in I.constraint_report(df).collect()}
    assert report[3] == ["missing_required"] and report[4] == ["missing_key"]


def test_fee_multiplier_rounds_half_up(spark):
    body = {"series": [{"ticker": "H", "title": "h", "fee_multiplier": 2.5}, {"ticker": "G", "title": "g",
                                                                               "fee_multiplier": "1.4"}]}
    rows = {r.ticker: r.fee_multiplier for r in I.current_series(pages_df(spark, [page(1, "series", 1, body)])).collect()}
    assert rows == {"H": 3, "G": 1}


def test_market_numbers_and_rejects(spark):
    recs = [
        {"ticker": "A", "last_price_dollars": "0.4500", "volume_fp": "120.00", "can_close_early": True,
         "close_time": "2024-02-01T00:00:00Z"},
        {"ticker": "B", "last_price_dollars": 0.45, "volume_fp": "", "close_time": "2024-02-01T00:00:00+00:00"},
        {"ticker": "C", "last_price_dollars": "n/a"},
        {"ticker": "D", "last_price_dollars": "123456789.1"},
        {"ticker": "E", "can_close_early": "yes"},
        {"ticker": "F", "close_time": "yesterday"},
        {"ticker": None},
    ]
    df = pages_df(spark, [page(1, "markets", 1, {"markets": recs, "cursor": None})])
    cur = {r.ticker: r for r in I.current_markets(df).collect()}
    assert set(cur) == {"A", "B"}
    assert cur["A"].last_price_dollars == Decimal("0.4500") and cur["B"].last_price_dollars == Decimal("0.4500")
    assert cur["B"].volume_fp is None and cur["A"].can_close_early is True
    reasons = {r.pos: r.reasons for r in I.constraint_report(df).collect()}
    assert reasons[2] == ["bad_number"] and reasons[3] == ["bad_number"]
    assert reasons[4] == ["bad_boolean"] and reasons[5] == ["bad_time"] and reasons[6] == ["missing_key"]
    assert reasons[0] == [] and reasons[1] == []


def test_last_arrival_replaces_market_whole(spark):
    first = page(1, "markets", 1, {"markets": [{"ticker": "RAIN-30", "last_price_dollars": "0.45",
                                                "updated_time": "2024-02-02T00:00:00Z"}], "cursor": ""})
    later = page(2, "markets", 1, {"markets": [{"ticker": "RAIN-30", "updated_time": "2024-02-01T00:00:00Z"}],
                                   "cursor": ""}, fetched_at="2024-05-02 00:00:00")
    rows = I.current_markets(pages_df(spark, [later, first])).collect()
    assert len(rows) == 1 and rows[0].last_price_dollars is None
    assert str(rows[0].ingested_at) == "2024-05-02 00:00:00"


def test_first_trade_wins_and_replay_changes_nothing(spark):
    t1 = {"trade_id": "tr-1", "ticker": "RAIN-30", "yes_price_dollars": "0.45", "no_price_dollars": "0.55",
          "count_fp": "10.00", "created_time": "2024-01-30T12:00:00.123456Z"}
    t2 = dict(t1, yes_price_dollars="0.60")
    p1 = page(1, "trades", 1, {"trades": [t1], "cursor": None})
    p2 = page(2, "trades", 1, {"trades": [t2, {"trade_id": "tr-2", "ticker": "X"}], "cursor": None})
    once = I.current_trades(pages_df(spark, [p1, p2]))
    rows = once.collect()
    assert [(r.trade_id, r.yes_price_dollars) for r in rows] == [("tr-1", Decimal("0.4500"))]
    again = I.current_trades(pages_df(spark, [p1, p2]), target=once).collect()
    assert sorted(again) == sorted(rows)


def test_upsert_keeps_absent_keys_and_is_idempotent(spark):
    p1 = page(1, "markets", 1, {"markets": [{"ticker": "A", "status": "active"}, {"ticker": "B"}], "cursor": ""})
    p2 = page(2, "markets", 1, {"markets": [{"ticker": "A", "status": "closed"}], "cursor": ""})
    base = I.current_markets(pages_df(spark, [p1]))
    merged = I.current_markets(pages_df(spark, [p2]), target=base)
    got = {r.ticker: r.status for r in merged.collect()}
    assert got == {"A": "closed", "B": None}
    twice = I.current_markets(pages_df(spark, [p2]), target=merged)
    assert sorted(twice.collect()) == sorted(merged.collect())


def test_tags_and_sports_flatten(spark):
    tags = page(1, "tags", 1, {"tags_by_categories": {"Weather": ["rain", "snow", "rain"], "Politics": None,
                                                      "Science": []}})
    sports = page(2, "sports", 1, {"filters_by_sports": {
        "Soccer": {"scopes": ["Games"], "competitions": {"Cup": {"scopes": ["Games", "Futures"]}, "Friendly": {}}},
        "Chess": {}}})
    df = pages_df(spark, [tags, sports])
    assert I.tag_pairs(df).count() == 3
    assert sorted((r.category, r.tag) for r in I.current_tags(df).collect()) == [("Weather", "rain"),
                                                                                  ("Weather", "snow")]
    triples = sorted((r.sport, r.scope, r.competition) for r in I.current_sports(df).collect())
    assert triples == [("Soccer", "Futures", "Cup"), ("Soccer", "Games", ""), ("Soccer", "Games", "Cup")]
    ids = [r.filter_id for r in I.current_sports(df).collect()]
    assert len(set(ids)) == 3
    assert sorted(ids) == sorted(r.filter_id for r in I.current_sports(df).collect())


def test_snapshot_round_trip(spark, data_dir, scratch):
    import os

    from ticklake import jobs
    from ticklake import schemas as S
    from ticklake.plans.warehouse import Warehouse

    folder = f"{data_dir}/odd"
    as_of = "2024-05-16 23:59:59"
    report = {r.table_name: r for r in jobs.snapshot_tables(spark, folder, root=scratch, as_of=as_of).collect()}
    assert set(report) == set(S.CURRENT_TABLE_NAMES)
    stamp = os.listdir(scratch)
    assert stamp == ["20240516_235959"]
    wh = Warehouse(spark, folder)
    for name in S.CURRENT_TABLE_NAMES:
        copy = spark.read.parquet(f"{scratch}/{stamp[0]}/{name}")
        assert sorted(copy.collect(), key=repr) == sorted(wh.table(name).collect(), key=repr), name
        assert report[name].row_count == copy.count() and report[name].bytes > 0, name
    again = {r.table_name: r.row_count for r in jobs.snapshot_tables(spark, folder, root=scratch, as_of=as_of).collect()}
    assert again == {n: r.row_count for n, r in report.items()}
    with pytest.raises(FileExistsError):  # other data at the same second
        jobs.snapshot_tables(spark, f"{data_dir}/sf0.001", root=scratch, as_of=as_of)
