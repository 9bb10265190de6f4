"""What trades say about prices: candles, calibration against outcomes, quotes at trade
time, and whether every route delivered the same records.

A busy market may hold a large share of all trades. So trades are reduced before they
meet markets, and the search for quotes works on one hour of one market at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
ROUTES = ("in_current", "in_log", "in_history")


def _slot(time: str, seconds: int) -> Column:
    """Seconds since 1970 at which the UTC slot of ``time`` begins, in any session's zone."""
    at = F.unix_seconds(time)
    return at - F.pmod(at, F.lit(seconds))


def trade_candles(trades: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Open, high, low, close, volume and count of each market's priced trades per hour.

    Trades at the same time are ordered by ``trade_id``. Hours without trades have no row.
    """
    price, order = F.col("yes_price_dollars"), F.struct("created_time", "trade_id")
    return (
        trades.filter(price.isNotNull())
        .groupBy("ticker", F.timestamp_seconds(_slot("created_time", seconds)).alias("hour_start"))
        .agg(
            F.min_by(price, order).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, order).alias("close"),
            F.sum("count_fp").cast("decimal(30,2)").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
        )
    )


def price_calibration(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Per tenth of a dollar: how many of the markets traded there resolved to yes.

    Only markets with a yes or no result count, each once per band. A price of one
    dollar belongs to the last band.
    """
    band = F.least(F.floor(F.col("yes_price_dollars") * 10), F.lit(9)).cast("int")
    per_market = trades.filter("yes_price_dollars between 0 and 1").groupBy("ticker", band.alias("price_band")).agg(F.count(F.lit(1)).alias("n"))
    resolved = markets.filter(F.col("result").isin("yes", "no")).select("ticker", "result")
    return (
        per_market.join(resolved, "ticker")
        .groupBy("price_band")
        .agg(F.count(F.lit(1)).alias("market_count"), F.count_if(F.col("result") == "yes").alias("yes_count"), F.sum("n").alias("trade_count"))
        .select("price_band", "market_count", "yes_count", (F.col("yes_count") / F.col("market_count")).alias("yes_share"), "trade_count")
    )


def trade_quotes(trades: DataFrame, quotes: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Every trade with the newest quote of its market at or before the trade.

    ``quotes`` are market history rows, each in force from its ``ingested_at``; of rows
    with the same time the greatest ``record_metadata`` counts. Quotes and trades are
    laid out in time within each slot of ``seconds``; the last quote of earlier slots is
    carried in, found from one row per market and slot.
    """
    kept = ["trade_id", "taker_side", "yes_price_dollars", "created_time"]
    quote = F.struct("ingested_at", "record_metadata", "yes_bid_dollars", "yes_ask_dollars")
    offered = quotes.filter("ticker <> ''").select("ticker", F.col("ingested_at").alias("at"), F.lit(0).alias("side"), quote.alias("quote"))
    made = trades.select("ticker", F.col("created_time").alias("at"), F.lit(1).alias("side"), F.struct(*kept).alias("trade"))
    events = offered.unionByName(made, allowMissingColumns=True).withColumn("slot", _slot("at", seconds))

    earlier = Window.partitionBy("ticker").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("ticker", "slot").agg(F.max("quote").alias("last")).select("ticker", "slot", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy("ticker", "slot").orderBy("at", "side").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("quote", F.max("quote").over(so_far)).filter("side = 1").join(carried, ["ticker", "slot"], "left")
    held = found.withColumn("quote", F.coalesce("quote", "carried"))
    return held.select(
        "trade.trade_id", "ticker", "trade.taker_side", "trade.yes_price_dollars", "trade.created_time",
        F.col("quote.ingested_at").alias("quoted_at"), "quote.yes_bid_dollars", "quote.yes_ask_dollars",
    )


def reconcile(routes: dict[str, tuple[DataFrame, DataFrame, DataFrame]], keys: dict[str, str]) -> DataFrame:
    """Ids that at least one route delivered and at least one did not.

    ``routes`` has, per feed, its rows by keyed ingest, message log and history table;
    ``keys`` names each feed's id column. Empty ids count as absent.
    """
    seen = [
        rows.select(F.lit(feed).alias("feed"), F.col(keys[feed]).alias("id"), *[F.lit(route == name).alias(name) for name in ROUTES])
        for feed, by_route in routes.items()
        for route, rows in zip(ROUTES, by_route)
    ]
    together = reduce(DataFrame.unionByName, seen).filter("id <> ''").groupBy("feed", "id").agg(*[F.max(name).alias(name) for name in ROUTES])
    return together.filter(~(F.col("in_current") & F.col("in_log") & F.col("in_history")))
