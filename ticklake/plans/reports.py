"""Market, trade and run reports over the current tables.

Top-k reports are ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k and one small merge instead of a global sort. Every order ends with the
table key, so ties come out the same on every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import clock

ACTIVE = "active"
UNCATEGORIZED = "(uncategorized)"


def _active(markets: DataFrame) -> DataFrame:
    return markets.filter(F.col("status") == ACTIVE)


def volume_by_category(markets: DataFrame, series: DataFrame, sum_type=S.SUM_QUANTITY) -> DataFrame:
    """Active markets joined to their series: market count, volume and open interest per
    category, largest volume first.

    Markets are first reduced per event_ticker, so the join and the final grouping
    see one row per event instead of one per market. Series tickers are unique in a
    current table, so the pre-aggregation cannot change the sums.
    """
    per_event = _active(markets).groupBy("event_ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("volume_fp").alias("v"),
        F.sum("open_interest_fp").alias("oi"),
    )
    joined = per_event.join(
        series.select(F.col("ticker").alias("event_ticker"), "category"), "event_ticker", "inner"
    )
    return (
        joined.groupBy("category")
        .agg(
            F.sum("n").cast("bigint").alias("market_count"),
            F.sum("v").cast(sum_type).alias("total_volume"),
            F.sum("oi").cast(sum_type).alias("total_oi"),
        )
        .orderBy(F.col("total_volume").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def status_distribution(markets: DataFrame) -> DataFrame:
    return (
        markets.groupBy("status")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("status").asc_nulls_last())
    )


def taker_side_volume(trades: DataFrame) -> DataFrame:
    return (
        trades.groupBy("taker_side")
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("count_fp").cast(S.SUM_QUANTITY).alias("total_contracts"),
            F.round(F.sum("yes_price_dollars") / F.count("yes_price_dollars"), 4).cast("decimal(6,4)").alias("avg_yes_price"),
        )
        .orderBy(F.col("trade_count").desc(), F.col("taker_side").asc_nulls_last())
    )


def series_by_category(series: DataFrame) -> DataFrame:
    return (
        series.groupBy("category")
        .agg(F.count(F.lit(1)).alias("series_count"))
        .select(F.coalesce("category", F.lit(UNCATEGORIZED)).alias("category"), "series_count")
        .orderBy(F.col("series_count").desc(), F.col("category").asc_nulls_last())
    )


def trades_today(trades: DataFrame, as_of) -> DataFrame:
    """Trades since midnight UTC of the as_of day, with no upper bound; one row."""
    midnight = clock.midnight(as_of)
    return trades.filter(F.col("created_time") >= midnight).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("count_fp").cast(S.SUM_QUANTITY).alias("total_contracts"),
        F.avg(F.col("yes_price_dollars").cast("double")).alias("avg_yes_price"),
    )


def top_markets_by_volume(markets: DataFrame, k: int = 10) -> DataFrame:
    return (
        _active(markets)
        .select("ticker", "title", "status", "last_price_dollars", "volume_24h_fp", "open_interest_fp")
        .orderBy(F.col("volume_24h_fp").desc_nulls_last(), F.col("ticker").asc())
        .limit(k)
    )


def active_markets_board(markets: DataFrame, k: int = 20) -> DataFrame:
    return (
        _active(markets)
        .orderBy(F.col("volume_24h_fp").desc_nulls_last(), F.col("ticker").asc())
        .limit(k)
        .select(
            "ticker", "title", "status",
            F.col("last_price_dollars").alias("price"),
            F.col("volume_24h_fp").alias("vol_24h"),
            F.col("open_interest_fp").alias("oi"),
            clock.to_minute(F.col("close_time")).alias("closes"),
        )
    )


def recent_trades(trades: DataFrame, k: int = 20) -> DataFrame:
    return (
        trades.select("trade_id", "ticker", "taker_side", "yes_price_dollars", "no_price_dollars",
                      "count_fp", "created_time")
        .orderBy(F.col("created_time").desc_nulls_last(), F.col("trade_id").asc())
        .limit(k)
    )


def trade_tape(trades: DataFrame, k: int = 20) -> DataFrame:
    return recent_trades(trades, k).select(
        "trade_id", "ticker", "taker_side",
        F.col("yes_price_dollars").alias("yes_px"),
        F.col("no_price_dollars").alias("no_px"),
        F.col("count_fp").alias("qty"),
        clock.to_second(F.col("created_time")).alias("traded_at"),
    )


def spread_analysis(markets: DataFrame, k: int = 20) -> DataFrame:
    quoted = _active(markets).filter(
        F.col("yes_bid_dollars").isNotNull() & F.col("yes_ask_dollars").isNotNull()
    )
    return (
        quoted.select(
            "ticker", "title",
            (F.col("yes_ask_dollars") - F.col("yes_bid_dollars")).cast("decimal(11,4)").alias("spread"),
            "yes_bid_dollars", "yes_ask_dollars", "volume_24h_fp",
        )
        .orderBy(F.col("spread").desc(), F.col("ticker").asc())
        .limit(k)
    )


def series_listing(series: DataFrame) -> DataFrame:
    return series.select(
        "category", "ticker", "title", "frequency", F.array_join("tags", ", ").alias("tags")
    ).orderBy(F.col("category").asc_nulls_last(), F.col("ticker").asc())


def orphan_tickers(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """``(ticker, n)``: each trade ticker without a market of exactly that ticker,
    with its number of trades."""
    per_ticker = trades.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    return per_ticker.join(markets.select("ticker"), "ticker", "left_anti")


def orphan_trades(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct trade tickers without a market of exactly that ticker, and their trades.

    Trades are counted per ticker before the anti-join, so a ticker carried by a
    large share of the trades is reduced map-side and the join sees one row per ticker.
    """
    return orphan_tickers(trades, markets).agg(
        F.count(F.lit(1)).alias("orphan_tickers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_trades"),
    )


def _runs_view(log: DataFrame) -> DataFrame:
    return log.select(
        "*",
        F.concat(F.col("duration_ms").cast("string"), F.lit("ms")).alias("duration"),
        clock.to_second(F.col("started_at")).alias("started"),
        clock.to_second(F.col("completed_at")).alias("completed"),
    )


def recent_runs(log: DataFrame, as_of, k: int = 20) -> DataFrame:
    recent = log.filter(F.col("started_at") > clock.hours_before(as_of, 24))
    return (
        _runs_view(recent)
        .orderBy(F.col("started_at").desc(), F.col("log_id").desc())
        .limit(k)
        .select("endpoint", "records_fetched", "records_upserted", "status", "duration", "started")
    )


def run_history(log: DataFrame, k: int = 30) -> DataFrame:
    return (
        _runs_view(log)
        .orderBy(F.col("started_at").desc_nulls_last(), F.col("log_id").desc())
        .limit(k)
        .select("log_id", "endpoint", "records_fetched", "records_upserted", "status",
                "error_message", "duration", "started", "completed")
    )


def freshness_current(trades: DataFrame, markets: DataFrame, series: DataFrame, as_of) -> DataFrame:
    """Rows, newest event time and seconds since the last ingest, per current table."""
    def one(name, df, event_col):
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(event_col).alias("latest_record"),
            F.max("ingested_at").alias("_last"),
        ).select(
            F.lit(name).alias("tbl"), "rows", "latest_record",
            F.concat(clock.seconds_since(F.col("_last"), as_of).cast("string"), F.lit("s ago")).alias(
                "last_ingest"
            ),
        )

    parts = [
        one("trades", trades, "created_time"),
        one("markets", markets, "updated_time"),
        one("series", series, "last_updated_ts"),
    ]
    return reduce(DataFrame.unionByName, parts)


def freshness_history(series_h: DataFrame, markets_h: DataFrame, trades_h: DataFrame) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.max("ingested_at").alias("latest_ingest")).select(
            F.lit(name).alias("tbl"), "row_count", "latest_ingest"
        )
        for name, df in (("series", series_h), ("markets", markets_h), ("trades", trades_h))
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per current table, by name."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in S.CURRENT_TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")
