"""Readers for stored tables, each with its declared schema.

Declaring the schema skips inference and keeps column pruning and filter
pushdown on the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas as S

LANDED_PAGES = "landed_pages"
FEED_MESSAGES = "feed_messages"
SERIES_HISTORY = "series_history"
MARKET_HISTORY = "market_history"
TRADE_HISTORY = "trade_history"
RUN_EVENTS = "run_events"
#: Rows that a Parquet scan holds at once.
ROWS_AT_ONCE = 64
HISTORY = {"series": SERIES_HISTORY, "markets": MARKET_HISTORY, "trades": TRADE_HISTORY}

DECLARED = {
    LANDED_PAGES: S.LANDED_PAGES,
    FEED_MESSAGES: S.FEED_MESSAGES,
    RUN_EVENTS: S.RUN_EVENTS,
    SERIES_HISTORY: S.history_schema("series"),
    MARKET_HISTORY: S.history_schema("markets"),
    TRADE_HISTORY: S.history_schema("trades"),
}


def table_path(folder: str, name: str) -> str:
    """A table is ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(folder, f"{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Settings that reading landed pages and messages needs.

    A Parquet scan holds a whole batch of rows at once. A page's body may have a megabyte,
    so the usual 4,096 rows would take gigabytes in each task.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # records may repeat a key
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(ROWS_AT_ONCE))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))


def landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_PAGES)


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_MESSAGES)


def run_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_EVENTS)


def stored_columns(spark: SparkSession, folder: str, entity: str) -> list[str]:
    """The columns that a history table has on disk, whatever its readers declare."""
    return spark.read.parquet(table_path(folder, HISTORY[entity])).columns


def history(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    return read_table(spark, folder, HISTORY[entity])
