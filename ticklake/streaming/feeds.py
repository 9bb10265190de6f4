"""Stream jobs over landed pages and the message log.

Every job is the batch transformation applied to a streaming source, written
through ``foreachBatch``. Each micro-batch of the appending jobs writes into folders
named for its batch id, and a folder that is already complete is not written again, so a
batch replayed after a failure changes nothing and the checkpoint gives each
landed row or message exactly one effect. Batches are bounded by the size of their
input, and nothing is cached: each output reads the batch's files again.

* ``run_direct``   pages -> series, markets, trades, tags and sports history.
* ``run_publish``  pages -> keyed JSON messages, one topic per feed.
* ``run_topics``   messages -> five history tables and dead letters.
* ``run_current``  pages -> current tables merged batch by batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from .. import storage
from ..functions import casts as C
from ..functions import clock
from ..functions import variant as V
from ..operators import constraints as Q
from ..operators import history as H
from ..operators import normalize as N
from ..plans.store import Store, flat_rows
from ..sources import pages as P
from ..sources.tables import prepare

HISTORY_FEEDS = ("series", "markets", "trades", "tags", "sports")
#: Where the direct stream keeps what it observed of each batch.
MEASURED, MEASURES = "measured", "rows long, no_ticker long, negative long, newest long"


def stream_path(spark: SparkSession, path: str) -> str:
    """A file source needs a folder or a glob; a single file becomes a one-name glob."""
    fs, p = storage._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, tail = path.rstrip("/").rsplit("/", 1)
        return head + "/{" + tail + "}"
    return path


#: Input of one batch, so that a large landing is read in steps. A file is never split.
BATCH_BYTES = 10 * 2**30


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Files under ``path`` as they land, at most ``max_files`` or ``BATCH_BYTES`` in a batch."""
    prepare(spark)
    bound = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*bound).parquet(stream_path(spark, path))


def _start(stream: DataFrame, fn, checkpoint: str, trigger: dict):
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger).start()


def run(stream: DataFrame, fn, checkpoint: str, interval: str | None = None):
    """Run once over everything available, or every ``interval`` when given.

    Returns the query; with no interval it has finished when this returns.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    q = _start(stream, fn, checkpoint, trigger)
    if not interval:
        q.awaitTermination()
    return q


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    storage.write_batch(df, root, batch_id)


# ---------------------------------------------------------------------------
# Direct stream: landed pages -> history tables
# ---------------------------------------------------------------------------

def direct_history(pages: DataFrame, ingested_at: Column | None = None) -> dict[str, DataFrame]:
    """History rows of every landed page, copies included, no cutoff.

    Returns a dict of feed -> rows, plus ``trade_rejects`` for trades the history
    cannot hold (created_time missing, ``""`` or not ISO-8601).
    """
    ts = ingested_at if ingested_at is not None else F.current_timestamp()
    out = {}
    series_recs = P.opened(pages, "series").select("poll_id", "page_no", "fetched_at", F.posexplode(P.records_of("series")).alias("pos", "rec"))
    out["series"] = H.map_records(series_recs.filter(~H.history_rejects("series")), "series", ts,
                                  arrival=("poll_id", "pos"))
    for feed in ("markets", "trades"):
        recs = P.page_records(pages, cutoff=False, feeds=(feed,))
        bad = H.history_rejects(feed)
        out[feed] = H.map_records(recs.filter(~bad), feed, ts)
        if feed == "trades":
            out["trade_rejects"] = recs.filter(bad).select(
                "poll_id", "page_no", "pos", F.to_json("rec").alias("record"),
                F.lit("bad created_time").alias("reason"),
            )
    tag_docs, sport_docs = (
        P.opened(pages, feed).select("poll_id", "fetched_at", P.records_of(feed).alias("rec")) for feed in ("tags", "sports")
    )
    out["tags"] = H.map_tags(N.flatten_tags(tag_docs), ts)
    out["sports"] = H.map_sports(N.flatten_sports(sport_docs), ts)
    return out


def _measures(df: DataFrame) -> list[Column]:
    """What the checks of a history table need to know of its rows."""
    prices = [F.col(c) < 0 for c in ("last_price_dollars", "yes_price_dollars", "no_price_dollars") if c in df.columns]
    negative = reduce(Column.__or__, prices[:1] if "last_price_dollars" in df.columns else prices, F.lit(False))
    no_ticker = F.col("ticker").isNull() if "ticker" in df.columns else F.lit(False)
    newest = F.unix_micros("ingested_at") if "ingested_at" in df.columns else F.lit(None).cast("long")
    return [F.count(F.lit(1)).alias("rows"), F.count_if(no_ticker).alias("no_ticker"), F.count_if(negative).alias("negative"), F.max(newest).alias("newest")]


def _write_measured(df: DataFrame, sink_root: str, name: str, batch_id: int) -> None:
    """Write one batch of a table, and what was observed of its rows while they were written."""
    spark, measured = df.sparkSession, f"{sink_root}/{MEASURED}/{name}"
    if batch_id in storage.batch_numbers(spark, f"{sink_root}/{name}"):  # written before a failure
        seen = storage.read_batches(spark, f"{sink_root}/{name}", numbers=[batch_id])
        _write_batch(seen.agg(*_measures(seen)), measured, batch_id)
        return
    seen = Observation()
    _write_batch(df.observe(seen, *_measures(df)), f"{sink_root}/{name}", batch_id)
    _write_batch(spark.createDataFrame([tuple(seen.get.get(c) for c in ("rows", "no_ticker", "negative", "newest"))], MEASURES), measured, batch_id)


def run_direct(spark: SparkSession, pages_path: str, sink_root: str, checkpoint: str,
               interval: str | None = None, max_files: int | None = None):
    """Append every landed page to the five history tables under ``sink_root``."""
    stream = read_stream(spark, pages_path, S.LANDED_PAGES, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in direct_history(P.spread(batch)).items():
            _write_measured(df, sink_root, name, batch_id)

    return run(stream, write, checkpoint, interval)


def check_direct(spark: SparkSession, sink_root: str, as_of=None, max_age_hours: float = 1) -> DataFrame:
    """Verdicts on the history tables that :func:`run_direct` has written.

    Rows of ``(check, table_name, status, row_count, violations)``: every table exists;
    trades and markets have rows newer than ``max_age_hours`` before ``as_of`` (default:
    now), else WARN; no ticker is NULL and no price below 0. All but the first are
    skipped for empty tables. Everything was measured while the rows were written, so no
    table is read again.
    """
    counts = []
    for feed in HISTORY_FEEDS:
        path = f"{sink_root}/{MEASURED}/{feed}"
        batches = storage.read_batches(spark, path, T._parse_datatype_string(MEASURES))
        counts.append(batches.agg(
            F.lit(feed).alias("table_name"), F.count(F.lit(1)).alias("batches"), F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum("no_ticker"), F.lit(0)).alias("no_ticker"), F.coalesce(F.sum("negative"), F.lit(0)).alias("negative"), F.max("newest").alias("newest")))
    oldest = F.unix_micros(clock.instant(as_of) if as_of else F.current_timestamp()) - int(max_age_hours * 3_600_000_000)
    empty, none = F.col("row_count") == 0, F.lit(None).cast("long")

    def verdict(check: str, feeds, bad: Column, otherwise: str, violations: Column) -> Column:
        status = F.when(bad, otherwise).otherwise("PASS")
        status = status if check == "exists" else F.when(empty, "SKIP").otherwise(status)
        row = F.struct(F.lit(check).alias("check"), "table_name", status.alias("status"), "row_count", F.when(~empty, violations).alias("violations"))
        return F.when(F.col("table_name").isin(*feeds), row)

    checks = F.array(
        verdict("exists", HISTORY_FEEDS, F.col("batches") == 0, "FAIL", none),
        verdict("fresh", ("trades", "markets"), ~(F.col("newest") > oldest), "WARN", none),
        verdict("not_null_ticker", ("series", "markets", "trades"), F.col("no_ticker") > 0, "FAIL", F.col("no_ticker")),
        verdict("non_negative", ("markets", "trades"), F.col("negative") > 0, "FAIL", F.col("negative")),
    )
    return H.union_all(counts).select(F.inline(F.array_compact(checks)))


# ---------------------------------------------------------------------------
# Publish: landed pages -> keyed JSON messages
# ---------------------------------------------------------------------------

def messages_of(pages: DataFrame, prefix: str = S.TOPIC_PREFIX) -> DataFrame:
    """``(topic, key, value)`` for every landed record, copies included, no cutoff."""
    keyed = []
    for feed, key in (("series", "ticker"), ("markets", "ticker"), ("trades", "trade_id")):
        recs = P.opened(pages, feed).select(F.explode(P.records_of(feed)).alias("rec"))
        keyed.append(recs.select(
            F.lit(S.topic_of(feed, prefix)).alias("topic"),
            F.coalesce(V.text(F.col("rec"), key), F.lit("")).alias("key"),
            F.to_json("rec").alias("value"),
        ))
    opts = {"ignoreNullFields": "false"}
    flat = {"tags": (N.flatten_tags, ("category", "tag")), "sports": (N.flatten_sports, ("sport", "scope", "competition"))}
    for feed, (flatten, columns) in flat.items():
        docs = P.opened(pages, feed).select(P.records_of(feed).alias("rec"))
        keyed.append(flatten(docs).select(
            F.lit(S.topic_of(feed, prefix)).alias("topic"),
            F.lit(None).cast("string").alias("key"),
            F.to_json(F.struct(*columns), opts).alias("value"),
        ))
    return H.union_all(keyed)


def run_publish(spark: SparkSession, pages_path: str, sink: str, checkpoint: str,
                interval: str | None = None, prefix: str = S.TOPIC_PREFIX, kafka: dict | None = None, max_files: int | None = None):
    """Publish every landed record as a message. With ``kafka`` options the messages go
    to the brokers (key and value as UTF-8); otherwise to a Parquet message log."""
    stream = read_stream(spark, pages_path, S.LANDED_PAGES, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        msgs = messages_of(batch, prefix)
        if kafka:
            msgs.write.format("kafka").options(**kafka).save()
        else:
            _write_batch(msgs, sink, batch_id)

    return run(stream, write, checkpoint, interval)


# ---------------------------------------------------------------------------
# Topics: message log -> history tables and dead letters
# ---------------------------------------------------------------------------

def message_text(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        C.utf8(F.col("key")).alias("key"), C.utf8(F.col("value")).alias("value"),
    )


def decode_topics(messages: DataFrame, ingested_at: Column | None = None,
                  prefix: str = S.TOPIC_PREFIX) -> dict[str, DataFrame]:
    """Route each topic to its decoder; returns feed -> rows, and ``dead_letters``."""
    ts = ingested_at if ingested_at is not None else F.current_timestamp()
    text = message_text(messages)
    out, dead = {}, []
    for feed in HISTORY_FEEDS:
        rows, bad = H.decode(text.filter(F.col("topic") == S.topic_of(feed, prefix)), feed, ts)
        out[feed] = rows
        dead.append(bad)
    topics = [S.topic_of(f, prefix) for f in HISTORY_FEEDS]
    unknown = text.filter(~F.col("topic").isin(*topics) | F.col("topic").isNull()).select(
        "topic", "partition", "offset", "value", F.lit("unknown topic").alias("reason")
    )
    out["dead_letters"] = H.union_all(dead + [unknown])
    return out


def run_topics(spark: SparkSession, messages_path: str, sink_root: str, checkpoint: str,
               interval: str | None = None, max_files: int | None = None, kafka: dict | None = None, max_offsets: int = 10_000):
    """Decode the message log into the history tables and dead letters under
    ``sink_root``. From Kafka, each micro-batch takes at most ``max_offsets`` messages."""
    if kafka:
        stream = (spark.readStream.format("kafka").options(**kafka)
                  .option("maxOffsetsPerTrigger", max_offsets).load()
                  .select("topic", "partition", "offset", "timestamp", "key", "value"))
    else:
        stream = read_stream(spark, messages_path, S.FEED_MESSAGES, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in decode_topics(batch).items():
            _write_batch(df, f"{sink_root}/{name}", batch_id)

    return run(stream, write, checkpoint, interval)


# ---------------------------------------------------------------------------
# Current tables kept up to date from a stream
# ---------------------------------------------------------------------------

def merge_batch(pages: DataFrame, store: Store) -> None:
    """Merge landed pages into every current table of ``store``, without a page cutoff.

    A poll may be spread over several batches. Stored rows keep their place of arrival, so
    for series and markets the last record wins whatever the batches, and a batch that is
    merged again changes nothing. Only keys of the batch and the buckets they lie in are touched.
    """
    for feed in ("series", "markets", "trades"):
        if feed == "series":
            recs = P.document_records(pages.filter(F.col("endpoint") == feed)).withColumn("page_no", F.lit(1))
        else:
            recs = P.page_records(pages, cutoff=False, feeds=(feed,))
        store.put(N.current_rows(Q.accepted(Q.check_records(recs, feed)), feed), feed)
    for feed in ("tags", "sports"):
        store.put(flat_rows(pages.filter(F.col("endpoint") == feed), feed), feed)


def run_current(spark: SparkSession, pages_path: str, store: Store, checkpoint: str,
                interval: str | None = None, max_files: int | None = None):
    """Keep the current tables of ``store`` up to date with the pages that land."""
    stream = read_stream(spark, pages_path, S.LANDED_PAGES, max_files)
    return run(stream, lambda batch, _: merge_batch(batch, store), checkpoint, interval)
