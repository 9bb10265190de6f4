"""Composite jobs: test suites, snapshots and history reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from .. import storage
from ..functions import clock
from ..operators import quality as QA
from . import reports as R
from .warehouse import Warehouse

def current_from_history(history: DataFrame, entity: str) -> DataFrame:
    """One row per key of a history table: the last row (series, markets) or the first
    (trades) by ingested_at, ties broken by the record text."""
    key = S.ENTITY_KEY[entity]
    cols = [f.name for f in S.history_schema(entity).fields]
    if entity == "trades":
        order = [F.col("ingested_at").asc_nulls_last(), F.col("record_metadata").asc_nulls_last()]
    else:
        order = [F.col("ingested_at").desc_nulls_last(), F.col("record_metadata").desc_nulls_last()]
    w = Window.partitionBy(key).orderBy(*order)
    return history.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*cols)


def validate_current(wh: Warehouse, as_of) -> DataFrame:
    """Run every current-table check (none stops the others) and tally the verdicts."""
    t = wh.tables(("series", "markets", "trades"))
    statuses = suite_rows(wh, as_of).select("status", F.lit(0).alias("_orphan"))
    orphans = R.orphan_tickers(t["trades"], t["markets"]).select(
        F.lit(None).cast("string").alias("status"), F.lit(1).alias("_orphan")
    )
    both = statuses.unionByName(orphans)  # verdicts and orphan tickers, tallied in one pass
    orphan_count = F.coalesce(F.sum("_orphan"), F.lit(0)).cast("bigint")
    return QA.tally(both, orphan_tickers=orphan_count).select(
        "passed", "warned", "failed", "orphan_tickers", "suite_status"
    )


def suite_rows(wh: Warehouse, as_of) -> DataFrame:
    """The verdict rows of the current-table suite."""
    t = wh.tables(("series", "markets", "trades"))
    return QA.current_suite(t, wh.table("ingestion_log"), as_of, {e: S.current_schema(e) for e in t})


def snapshot(wh: Warehouse, root: str, as_of) -> DataFrame:
    """Write the six current tables under ``root/yyyyMMdd_HHmmss/`` and report rows and bytes.

    An existing snapshot is never overwritten. One of the same input is read back as it
    is; one of other input is an error.
    """
    spark, source = wh.spark, wh.root().rsplit("/", 1)[-1]
    base = f"{root.rstrip('/')}/{clock.stamp(as_of)}"
    made_from = storage.write_once(spark.createDataFrame([(source,)], "source string"), f"{base}/_made_from").first()
    if made_from["source"] != source:
        raise FileExistsError(f"{base} holds a snapshot of other data")
    rows = []
    for name in S.CURRENT_TABLE_NAMES:
        stored = storage.write_once(wh.table(name), f"{base}/{name}")
        path = stored.inputFiles()[0].rsplit("/", 1)[0] if stored.inputFiles() else f"{base}/{name}"
        rows.append((name, stored.count(), storage.size_of(spark, path)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, bytes bigint")
