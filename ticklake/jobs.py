"""Named jobs: each takes a SparkSession and the folder of landed tables.

A folder holds ``landed_pages``, ``feed_messages``, ``series_history``,
``market_history``, ``trade_history`` and ``run_events`` as Parquet. Jobs over
current tables read them through a :class:`~ticklake.plans.warehouse.Warehouse`,
which ingests the landed pages once per input and stores the result in the
shared folder named by ``spark.checkpoint.dir``. Time-relative jobs take
``as_of``; by default it is the newest landing or run event of the folder.
Governed jobs take the caller's ``roles``; by default an analyst.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas as S
from . import storage
from .operators import governance as G
from .operators import metrics as MX
from .operators import quality as QA
from .plans import ingest as I
from .plans import reports as R
from .plans import store as stores
from .plans import suites
from .plans import trading
from .plans.store import RunLog, Store
from .plans.warehouse import Warehouse, default_as_of, library_version
from .sources import pages as P
from .sources import tables
from .streaming import feeds as ST

ANALYST = ("ANALYST",)
FEED_TABLES = ("series", "markets", "trades")


def _as_of(spark, folder, as_of):
    return default_as_of(spark, folder) if as_of is None else as_of


def _wh(spark, folder) -> Warehouse:
    return Warehouse(spark, folder)


# ---------------------------------------------------------------- landed pages

def page_cutoff(spark: SparkSession, folder: str, limit: int = P.PAGE_LIMIT, cap: int = P.PAGE_CAP) -> DataFrame:
    """Pages each markets or trades poll keeps under the paged-fetch rules."""
    return P.page_cutoff(tables.landed_pages(spark, folder), limit, cap)


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per market or trade record of the kept pages, with its position."""
    return P.scan_pages(tables.landed_pages(spark, folder))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Series elements and the tags and sports documents of each landed poll."""
    return P.scan_documents(tables.landed_pages(spark, folder))


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or rejected, with reasons, for every scanned series, market and trade."""
    return I.constraint_report(tables.landed_pages(spark, folder))


def quarantine(spark: SparkSession, folder: str, entity: str = "trades") -> DataFrame:
    """Rejected records of one entity with reasons and the raw record."""
    return I.quarantine(tables.landed_pages(spark, folder), entity)


def _ingest(spark, folder, name):
    return _wh(spark, folder).table(name)


def ingest_series_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current series written from the landed series polls, last arrival per ticker."""
    return _ingest(spark, folder, "series")


def ingest_markets_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current markets written from the kept market pages, last arrival per ticker."""
    return _ingest(spark, folder, "markets")


def ingest_trades_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current trades written from the kept trade pages, first arrival per trade_id."""
    return _ingest(spark, folder, "trades")


def ingest_tags_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current category and tag pairs, first poll per pair."""
    return _ingest(spark, folder, "categories_tags")


def ingest_sports_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current sports filters with stable ids, first poll per triple."""
    return _ingest(spark, folder, "sports_filters")


def _store(spark, root) -> Store:
    """The store at ``root``, or a new one."""
    return Store(spark, root or f"{storage.shared_root(spark)}/stores/{uuid.uuid4().hex}")


def ingest_summary(spark: SparkSession, folder: str, feeds=S.FEEDS, root: str | None = None) -> DataFrame:
    """Load the chosen feeds into the store at ``root`` (default: a new one) and count what was fetched, written and rejected."""
    store = _store(spark, root)
    store.ingest(tables.landed_pages(spark, folder), feeds)
    return stores.ingest_summary(store, feeds)


def incremental_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the newly landed polls into the tables stored at ``root``; what each poll so far has changed.

    Give the same ``root`` each time to keep the tables. By default they start empty.
    """
    store = _store(spark, root)
    store.ingest(tables.landed_pages(spark, folder))
    return store.polls()


def ingest_run_events(spark: SparkSession, folder: str, feeds=S.FEEDS, root: str | None = None) -> DataFrame:
    """Run one ingest and show the run log with its runs after the earlier ones."""
    store = _store(spark, root)
    log = RunLog(spark, store.root, tables.run_events(spark, folder))
    store.ingest(tables.landed_pages(spark, folder), feeds, log)
    return log.runs()


# ------------------------------------------------------------------- run log

def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run folded from its start and finish events."""
    return _ingest(spark, folder, "ingestion_log")


def expire_runs(spark: SparkSession, folder: str, as_of=None, days: int = 30, root: str | None = None) -> DataFrame:
    """Expire runs started more than ``days`` before as_of in the log at ``root``, and read it again."""
    log = RunLog(spark, _store(spark, root).root, tables.run_events(spark, folder))
    log.expire(_as_of(spark, folder, as_of), days)
    return log.runs()


def abort_running(spark: SparkSession, folder: str, as_of=None, root: str | None = None) -> DataFrame:
    """Close every still-running run as an error at as_of in the log at ``root``, and read it again."""
    log = RunLog(spark, _store(spark, root).root, tables.run_events(spark, folder))
    log.abort_running(_as_of(spark, folder, as_of))
    return log.runs()


def recent_runs(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return R.recent_runs(run_log(spark, folder), _as_of(spark, folder, as_of))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.run_history(run_log(spark, folder))


# ------------------------------------------------------------------- reports

def volume_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Active markets joined to their series: count, volume and open interest per category."""
    wh = _wh(spark, folder)
    return R.volume_by_category(wh.table("markets"), wh.table("series"))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.status_distribution(_wh(spark, folder).table("markets"))


def taker_side_volume(spark: SparkSession, folder: str) -> DataFrame:
    return R.taker_side_volume(_wh(spark, folder).table("trades"))


def series_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return R.series_by_category(_wh(spark, folder).table("series"))


def trades_today(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return R.trades_today(_wh(spark, folder).table("trades"), _as_of(spark, folder, as_of))


def top_markets_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_markets_by_volume(_wh(spark, folder).table("markets"))


def recent_trades(spark: SparkSession, folder: str) -> DataFrame:
    return R.recent_trades(_wh(spark, folder).table("trades"))


def spread_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return R.spread_analysis(_wh(spark, folder).table("markets"))


def orphan_trades(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return R.orphan_trades(wh.table("trades"), wh.table("markets"))


def active_markets_board(spark: SparkSession, folder: str) -> DataFrame:
    return R.active_markets_board(_wh(spark, folder).table("markets"))


def trade_tape(spark: SparkSession, folder: str) -> DataFrame:
    return R.trade_tape(_wh(spark, folder).table("trades"))


def series_listing(spark: SparkSession, folder: str) -> DataFrame:
    return R.series_listing(_wh(spark, folder).table("series"))


def freshness_current(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    wh = _wh(spark, folder)
    return R.freshness_current(wh.table("trades"), wh.table("markets"), wh.table("series"),
                               _as_of(spark, folder, as_of))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.table_row_counts(_wh(spark, folder).tables(S.CURRENT_TABLE_NAMES))


def snapshot_tables(spark: SparkSession, folder: str, root: str | None = None, as_of=None) -> DataFrame:
    """Copy the six current tables to ``root/yyyyMMdd_HHmmss/<table>`` and count them back."""
    root = root or f"{storage.shared_root(spark)}/snapshots"
    return suites.snapshot(_wh(spark, folder), root, _as_of(spark, folder, as_of))


# -------------------------------------------------------------------- checks

def _current(spark, folder):
    return _wh(spark, folder).tables(FEED_TABLES)


def check_contract(spark: SparkSession, folder: str) -> DataFrame:
    return QA.check_contract(_current(spark, folder), {e: S.current_schema(e) for e in FEED_TABLES})


def check_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    return QA.check_non_empty(_current(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return QA.check_unique_keys(_current(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return QA.check_not_null(_current(spark, folder))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    t = _current(spark, folder)
    return QA.check_non_negative(t["markets"], t["trades"])


def check_price_parity(spark: SparkSession, folder: str) -> DataFrame:
    return QA.check_price_parity(_current(spark, folder)["trades"])


def check_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    return QA.check_status_domain(_current(spark, folder)["markets"])


def check_run_health(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return QA.check_run_health(run_log(spark, folder), _as_of(spark, folder, as_of))


def check_freshness(spark: SparkSession, folder: str, as_of=None, max_age_hours: float = 24) -> DataFrame:
    return QA.check_freshness(_current(spark, folder), _as_of(spark, folder, as_of), max_age_hours)


def validate_current_verdicts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every verdict row ``(check, table_name, status, observed, detail)`` that
    validate_current tallies, so a failed suite shows which check failed."""
    return suites.suite_rows(_wh(spark, folder), _as_of(spark, folder, as_of))


def validate_current(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every current-table check for one as_of, tallied; only failures fail the suite."""
    return suites.validate_current(_wh(spark, folder), _as_of(spark, folder, as_of))


# ------------------------------------------------------------------- history

def _history(spark, folder, entity):
    return tables.history(spark, folder, entity)


def history_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series history rows the direct stream writes for every landed series page."""
    return ST.direct_history(tables.landed_pages(spark, folder))["series"]


def history_markets(spark: SparkSession, folder: str) -> DataFrame:
    return ST.direct_history(tables.landed_pages(spark, folder))["markets"]


def history_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade history rows of every landed trades page, copies included: lenient doubles,
    ``""`` for an absent id or ticker; records without an ISO-8601 created_time are left out."""
    return ST.direct_history(tables.landed_pages(spark, folder))["trades"]


def history_tags(spark: SparkSession, folder: str) -> DataFrame:
    return ST.direct_history(tables.landed_pages(spark, folder))["tags"]


def history_sports(spark: SparkSession, folder: str) -> DataFrame:
    return ST.direct_history(tables.landed_pages(spark, folder))["sports"]


def current_series_from_history(spark: SparkSession, folder: str) -> DataFrame:
    return suites.current_from_history(_history(spark, folder, "series"), "series")


def current_markets_from_history(spark: SparkSession, folder: str) -> DataFrame:
    return suites.current_from_history(_history(spark, folder, "markets"), "markets")


def current_trades_from_history(spark: SparkSession, folder: str) -> DataFrame:
    return suites.current_from_history(_history(spark, folder, "trades"), "trades")


def volume_by_category_history(spark: SparkSession, folder: str) -> DataFrame:
    m = current_markets_from_history(spark, folder)
    s = current_series_from_history(spark, folder)
    return R.volume_by_category(m, s, sum_type="double")


def freshness_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.freshness_history(*[_history(spark, folder, e) for e in FEED_TABLES])


def validate_history(spark: SparkSession, folder: str, as_of=None, max_age_hours: float = 24) -> DataFrame:
    return QA.history_suite(*[_history(spark, folder, e) for e in FEED_TABLES],
                            _as_of(spark, folder, as_of), max_age_hours,
                            columns={e: tables.stored_columns(spark, folder, e) for e in FEED_TABLES})


# ---------------------------------------------------------------- governance

def governed_markets(spark: SparkSession, folder: str, roles=ANALYST) -> DataFrame:
    return G.governed(_history(spark, folder, "markets"), "market_history", roles)


def governed_trades(spark: SparkSession, folder: str, roles=ANALYST) -> DataFrame:
    return G.governed(_history(spark, folder, "trades"), "trade_history", roles)


def mask_ticker(spark: SparkSession, folder: str, roles=ANALYST) -> DataFrame:
    return G.governed(_history(spark, folder, "markets"), "market_history", roles, attach_ticker=True)


def masked_preview(spark: SparkSession, folder: str, roles=ANALYST, k: int = 5) -> DataFrame:
    """Five priced markets as the caller sees them; masks apply before the filter."""
    current = current_markets_from_history(spark, folder)
    seen = G.governed(current, "market_history", roles)
    return (
        seen.filter(F.col("last_price_dollars").isNotNull())
        .select("ticker", "last_price_dollars", "yes_bid_dollars", "volume_24h_fp")
        .orderBy("ticker")
        .limit(k)
    )


def policy_references(spark: SparkSession, folder: str, attach_ticker: bool = False) -> DataFrame:
    frames = {"market_history": _history(spark, folder, "markets"),
              "trade_history": _history(spark, folder, "trades")}
    return G.policy_references(frames, attach_ticker)


def governed_volume_by_category(spark: SparkSession, folder: str, roles=ANALYST) -> DataFrame:
    """Volume by category over history, computed on the values the caller may see."""
    m = G.governed(current_markets_from_history(spark, folder), "market_history", roles)
    s = current_series_from_history(spark, folder)
    return R.volume_by_category(m, s, sum_type="double")


# ------------------------------------------------------------------- metrics

def semantic_facts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return MX.semantic_facts(wh.table("markets"), wh.table("trades"))


def semantic_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return MX.semantic_dimensions(wh.table("trades"), wh.table("markets"), wh.table("series"))


def market_metrics(spark: SparkSession, folder: str, by=("category",)) -> DataFrame:
    wh = _wh(spark, folder)
    return MX.market_metrics(wh.table("markets"), wh.table("series"), by)


def trade_metrics(spark: SparkSession, folder: str, by=("category",)) -> DataFrame:
    wh = _wh(spark, folder)
    return MX.trade_metrics(wh.table("trades"), wh.table("markets"), wh.table("series"), by)


def cross_grain_metrics(spark: SparkSession, folder: str, by=("category",)) -> DataFrame:
    wh = _wh(spark, folder)
    return MX.cross_grain(wh.table("trades"), wh.table("markets"), wh.table("series"), by)


def metrics_request(spark: SparkSession, folder: str, metrics=("total_open_interest", "market_count", "trade_count", "avg_yes_price"),
                    by=("category", "frequency"), where=None) -> DataFrame:
    """Any market and trade metrics by any dimensions under a filter; by default over active markets."""
    wh = _wh(spark, folder)
    where = {"market_status": ["active"]} if where is None else where
    return MX.request(wh.table("trades"), wh.table("markets"), wh.table("series"), metrics, by, where)


# ---------------------------------------------------------------- messages

def scan_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ST.message_text(tables.feed_messages(spark, folder))


def topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feed_messages(spark, folder).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def _decoded(spark, folder, feed):
    return ST.decode_topics(tables.feed_messages(spark, folder))[feed]


def decode_series(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "series")


def decode_markets(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "markets")


def decode_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade messages typed strictly; a value that does not cast goes to the dead letters."""
    return _decoded(spark, folder, "trades")


def decode_tags(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "tags")


def decode_sports(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "sports")


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "dead_letters")


# ------------------------------------------------------- prices and outcomes

def trade_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly price candles of each market."""
    return trading.trade_candles(ingest_trades_current(spark, folder))


def price_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How often markets traded in each price band resolved to yes."""
    wh = _wh(spark, folder)
    return trading.price_calibration(wh.table("trades"), wh.table("markets"))


def trade_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade beside the quote in force when it was made."""
    return trading.trade_quotes(current_trades_from_history(spark, folder), _history(spark, folder, "markets"))


def reconcile_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Records that did not arrive by keyed ingest, message log and history tables alike."""
    wh, log = _wh(spark, folder), ST.decode_topics(tables.feed_messages(spark, folder))
    return trading.reconcile({e: (wh.table(e), log[e], _history(spark, folder, e)) for e in FEED_TABLES}, S.ENTITY_KEY)


# ----------------------------------------------------------------- streams

def _stream_root(spark, folder, job):
    tag = storage.input_digest(tables.landed_pages(spark, folder), tables.feed_messages(spark, folder),
                               extra=job + library_version())
    return f"{storage.shared_root(spark)}/streams/{job}/{tag}"


def stream_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Run the direct stream over the landed pages once; the trade history it wrote."""
    root = _stream_root(spark, folder, "direct")
    ST.run_direct(spark, tables.table_path(folder, tables.LANDED_PAGES), f"{root}/out", f"{root}/checkpoint")
    return storage.read_batches(spark, f"{root}/out/trades")


def stream_publish(spark: SparkSession, folder: str) -> DataFrame:
    root = _stream_root(spark, folder, "publish")
    ST.run_publish(spark, tables.table_path(folder, tables.LANDED_PAGES), f"{root}/out", f"{root}/checkpoint")
    return storage.read_batches(spark, f"{root}/out")


def stream_topics(spark: SparkSession, folder: str) -> DataFrame:
    root = _stream_root(spark, folder, "topics")
    ST.run_topics(spark, tables.table_path(folder, tables.FEED_MESSAGES), f"{root}/out", f"{root}/checkpoint")
    return storage.read_batches(spark, f"{root}/out/trades")


def stream_current(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the current tables up to date from the landed pages as a stream; the markets."""
    root = _stream_root(spark, folder, "current")
    store = Store(spark, f"{root}/tables")
    ST.run_current(spark, tables.table_path(folder, tables.LANDED_PAGES), store, f"{root}/checkpoint")
    return store.table("markets")


def validate_direct_stream(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Run the direct stream into new history tables and check what it has written."""
    root = f"{storage.shared_root(spark)}/streams/validated/{uuid.uuid4().hex}"
    ST.run_direct(spark, tables.table_path(folder, tables.LANDED_PAGES), f"{root}/out", f"{root}/checkpoint")
    return ST.check_direct(spark, f"{root}/out", as_of)
