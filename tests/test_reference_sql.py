"""Jobs compared row for row with their reference SQL, run by DuckDB on the same tables."""

import datetime as dt
import json
import math
import os
from decimal import Decimal

import duckdb
import pytest

from ticklake import jobs
from ticklake.plans.reference_sql import BY_QUERY, BY_QUERY_BUT_WRITE_TIME, INGEST_SPORTS_CURRENT_BUT_ID
from ticklake.sources import tables as TB

TABLES = ["landed_pages", "feed_messages", "series_history", "market_history", "trade_history", "run_events"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    return ("v", v)


def _parsed(rows, at):
    def canon(text):
        return None if text is None else json.dumps(json.loads(text), sort_keys=True)
    return [tuple(canon(v) if i == at else v for i, v in enumerate(r)) for r in rows]


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{TB.table_path(folder, t)}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, folder)
    want = duck(folder).execute(BY_QUERY[name]).fetchall()
    rows = got.collect()
    if "record" in got.columns:
        # a record kept as JSON text is compared parsed: key order, spacing and number spelling are open
        at = got.columns.index("record")
        rows, want = _parsed(rows, at), _parsed(want, at)
    assert _rows(rows) == _rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY_BUT_WRITE_TIME))
def test_matches_reference_sql_but_write_time(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, folder).drop("ingested_at")
    cur = duck(folder).execute(BY_QUERY_BUT_WRITE_TIME[name])
    names = [d[0] for d in cur.description]
    assert names == got.columns
    want = cur.fetchall()
    # a record kept as JSON text is compared parsed: key order, spacing and number spelling are open
    at = names.index("record_metadata")
    assert _rows(_parsed(got.collect(), at)) == _rows(_parsed(want, at))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sports_filters_match_and_ids_are_unique_and_stable(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = jobs.ingest_sports_current(spark, folder)
    want = duck(folder).execute(INGEST_SPORTS_CURRENT_BUT_ID).fetchall()
    assert _rows(got.drop("filter_id").collect()) == _rows(want)
    ids = {(r.sport, r.scope, r.competition): r.filter_id for r in got.collect()}
    assert None not in ids.values() and len(set(ids.values())) == len(ids)
    again = {(r.sport, r.scope, r.competition): r.filter_id
             for r in jobs.ingest_sports_current(spark, folder).collect()}
    assert again == ids
