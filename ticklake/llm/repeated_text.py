"""Repeated passages, found by refining buckets of suffixes.

A suffix array of all texts would need several times their size. Only suffixes whose
first ``length`` bytes occur twice matter, and those share more than that with each
other, so the buckets hold chosen suffixes: every stretch of ``length`` bytes contains
one that depends on these bytes alone (the least of its q-gram identifiers). Buckets
start from q-grams. A bucket of one is finished. The others are refined by identifiers
of what stands at later offsets, which are made from pairs of identifiers of half the
length, reused from step to step: first stretches around a chosen suffix as a whole,
then, where these differ, single stretches of ``length`` bytes. Neighbouring stretches
share most of their bytes, so they travel to their bucket as one passage and are told
apart there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import addressable, stored, text_of, with_row

#: Bytes of the first buckets' q-grams.
GRAM = 20
PLACE = ["id", "tie"]
#: Rows of many texts that a task compares before it hands them on.
GATHERED = 500_000


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit identifier for two, in this order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def identifiers(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, identifiers of all strings of so many bytes, by starting place.

    Those of twice the length come from two at later offsets; for lengths between,
    the two overlap.
    """
    found, ids, reach = {}, _pair(data.astype(np.uint64), np.uint64(1)), 1
    for length in sorted(lengths):
        while 2 * reach <= length:
            ids, reach = _pair(ids[:-reach], ids[reach:]), 2 * reach
        found[length] = _pair(ids[: len(ids) - (length - reach)], ids[length - reach :])
    return [found[x] for x in lengths]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def chosen_suffixes(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Of each run of stretches with the same chosen suffix: its q-gram's identifier, the
    run's own, its first start and its number of stretches."""
    grams, whole = identifiers(np.frombuffer(data, np.uint8), GRAM, length)
    at = np.arange(len(grams), dtype=np.uint64)
    chosen = _least((grams & np.uint64(0xFFFFFFFF00000000)) | at, length - GRAM + 1) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    count = np.diff(np.append(first, len(chosen)))
    run = _pair(_pair(whole[first], whole[first + count - 1]), count.astype(np.uint64))
    return grams[chosen[first].astype(np.int64)], run, first, count


def _batch(columns: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    """Identifiers are unsigned here and the same bits signed in Spark."""
    arrays = [pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) if isinstance(x, np.ndarray) else x for x in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, list(columns))


def _gathered(texts: Iterator[dict[str, np.ndarray]], *names: str) -> Iterator[dict[str, np.ndarray]]:
    """The rows of many texts together, with ``again``: these have an equal in ``names`` at an
    earlier place among them, so they are known to be repeats before any shuffle. ``data``, the
    texts' bytes, are only joined."""
    held, size = [], 0

    def out() -> dict[str, np.ndarray]:
        columns = {c: np.concatenate([t[c] for t in held]) for c in held[0]}
        order = np.lexsort([columns[c] for c in ("start", *reversed(PLACE), *names)])
        again = np.zeros(len(order), bool)
        again[order[1:]] = np.logical_and.reduce([columns[c][order[1:]] == columns[c][order[:-1]] for c in names])
        return columns | {"again": again}

    for text in texts:
        held.append(text)
        size += len(text["start"])
        if size > GATHERED:
            yield out()
            held, size = [], 0
    if held:
        yield out()


def _dealt(rows: DataFrame, name: str) -> DataFrame:
    """Bring equal values of ``name`` together, but spread the rows that are known to be repeats."""
    return rows.repartition(F.when(F.col("again"), F.xxhash64(*PLACE, "start")).otherwise(F.col(name)))


def _refined(suffixes: DataFrame) -> DataFrame:
    """Sort the q-gram buckets by run and place; say of each run what is known.

    ``later``: it occurs earlier as a whole. Otherwise, if other runs share its bucket,
    its stretches have to be told apart one by one, in the bucket ``gram``. The rest is dropped.
    """
    names = [*PLACE, "start", "count", "gram"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last first occurrence, until the next run shows whether it is alone
        last, shared = (None, None), False
        for b in batches:
            again = b.column("again")
            known = b.filter(again).select(names)
            yield known.append_column("later", pa.array(np.ones(known.num_rows, bool)))
            b = b.filter(pc.invert(again))
            if not b.num_rows:
                continue
            gram, whole = (b.column(c).to_numpy() for c in ("gram", "run"))
            same_gram = np.concatenate(([gram[0] == last[0]], gram[1:] == gram[:-1]))
            later = same_gram & np.concatenate(([whole[0] == last[1]], whole[1:] == whole[:-1]))
            heads = np.flatnonzero(~later)
            rows = b.select(names)
            if len(heads):
                joined = same_gram[heads]  # to the head before it
                if held is not None and joined[0] and not shared:
                    yield held.append_column("later", pa.array([False]))
                alone = ~(joined | np.append(joined[1:], False))
                keep = later.copy()
                keep[heads[~alone]] = True
                held, shared = rows.slice(heads[-1], 1), bool(joined[-1])
            else:
                keep = later
            last = (gram[-1], whole[-1])
            yield rows.append_column("later", pa.array(later)).filter(pa.array(keep))

    sorted_buckets = _dealt(suffixes, "gram").sortWithinPartitions("gram", "run", *PLACE, "start")
    return sorted_buckets.mapInArrow(run, "id long, tie long, start long, count long, gram long, later boolean").withColumn("gram", F.when(~F.col("later"), F.col("gram")))


def _per_text(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per text with ``columns`` of its stretches; no more than it has bytes."""
    return rows.groupBy(*PLACE).agg(F.collect_list(F.struct(*columns)).alias("stretches"))


def _each(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``first`` on."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def passages(rows: dict[str, np.ndarray], length: int) -> pa.RecordBatch:
    """Neighbouring stretches of one bucket as one row with all their bytes.

    ``at`` counts a stretch's start from the first text of the task, ``data`` begins with the
    text of the first row. Stretches known to be repeats need no bytes.
    """
    at, gram, again = rows["at"] - rows["at"][0] + rows["start"][0], rows["gram"], rows["again"]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (gram[1:] != gram[:-1]) | (again[1:] != again[:-1]))))
    count = np.diff(np.append(first, len(at)))
    data = rows["data"].tobytes()
    held = [b"" if known else data[i : i + n - 1 + length] for i, n, known in zip(at[first].tolist(), count.tolist(), again[first].tolist())]
    return _batch({c: rows[c][first] for c in ("gram", *PLACE, "start")} | {"count": count, "again": again[first], "passage": pa.array(held, pa.binary())})


def single_stretches(b: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The stretches of ``passages`` one by one with their identifiers; known repeats as they are."""
    known = b.column("again")
    new = b.filter(pc.invert(known))
    size = pc.binary_length(new.column("passage")).to_numpy().astype(np.int64)
    count = new.column("count").to_numpy()
    data = np.frombuffer(b"".join(new.column("passage").to_pylist()), np.uint8)
    whole = identifiers(data, length)[0][_each(np.cumsum(size) - size, count)] if len(data) else np.empty(0, np.uint64)
    place = {c: np.repeat(new.column(c).to_numpy(), count) for c in PLACE}
    rows = {"whole": whole, **place, "start": _each(new.column("start").to_numpy(), count), "count": np.ones(len(whole), np.int64), "again": np.zeros(len(whole), bool)}
    old = b.filter(known)
    old = {"whole": np.zeros(old.num_rows, np.uint64)} | {c: old.column(c).to_numpy(zero_copy_only=False) for c in (*PLACE, "start", "count", "again")}
    return _batch({c: np.concatenate([old[c], rows[c]]) for c in rows})


def _cut(data: bytes, stretches: list[dict] | None, length: int) -> tuple[int, int, str]:
    """Bytes removed, removed runs and the digest of what is left."""
    edge = np.zeros(len(data) + 1, np.int32)
    for s in stretches or ():
        edge[s["start"]] += 1
        edge[s["start"] + s["count"] - 1 + length] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if runs else data
    return int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes of passages that occur earlier.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a
    document with a smaller key, or before it in the same one; overlaps count. The key is an
    integer. Returns the key, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept_sha256``. A null
    text is empty; a null key comes first; rows that repeat a key are ordered by a hash.
    Other columns are ignored.
    """
    docs = addressable(docs)
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    repeated = stored(docs.groupBy(order.alias("id")).count().filter("count > 1").select("id", F.lit(True).alias("again")), "repeated-keys")
    rows = with_row(docs, order.alias("id"), F.col(key).alias("key"), text_of(text).cast("binary").alias("data"))
    tie = F.when(F.col("again"), F.xxhash64("row")).otherwise(F.lit(0).cast("long"))
    rows = rows.join(repeated, "id", "left").select("id", tie.alias("tie"), "key", "data")

    # Whole texts first: all but the first of equal ones go as they are and need no search.
    named = rows.select(*PLACE, F.sha2("data", 256).alias("digest"), F.octet_length("data").alias("size"))
    first = named.filter(F.col("size") >= length).groupBy("digest").agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = stored(named.join(first, "digest").filter(F.struct(*PLACE) != F.col("first")).select(*PLACE, F.lit(True).alias("copy")), "text-copies")
    single = rows.join(copies, PLACE, "left_anti")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[dict[str, np.ndarray]]:
            for b in batches:
                for i, data in enumerate(b.column("data")):
                    gram, run, start, count = chosen_suffixes(data.as_py(), length)
                    place = {c: np.full(len(gram), b.column(c)[i].as_py(), np.int64) for c in PLACE}
                    yield {"gram": gram, "run": run, **place, "start": start, "count": count}

        return map(_batch, _gathered(texts(), "gram", "run"))

    long_enough = single.filter(F.octet_length("data") >= length).select(*PLACE, "data")
    buckets = stored(_refined(long_enough.mapInArrow(choose, "gram long, run long, id long, tie long, start long, count long, again boolean")), "buckets")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[dict[str, np.ndarray]]:
            before = 0
            for b in batches:
                for i, data in enumerate(b.column("data")):
                    data = np.frombuffer(data.as_py(), np.uint8)
                    first, count, gram = (pc.struct_field(b.column("stretches")[i].values, c).to_numpy() for c in ("start", "count", "gram"))
                    starts = _each(first, count)
                    place = {c: np.full(len(starts), b.column(c)[i].as_py(), np.int64) for c in PLACE}
                    yield {"whole": identifiers(data, length)[0][starts], "gram": np.repeat(gram, count), **place, "start": starts, "at": starts + before, "data": data}
                    before += len(data)

        for rows in _gathered(texts(), "whole"):
            yield passages(rows, length)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for b in batches:
            known = b.column("again")
            yield b.filter(known).select([*PLACE, "start", "count"])
            b = b.filter(pc.invert(known))
            if b.num_rows:
                whole = b.column("whole").to_numpy()
                again = np.concatenate(([whole[0] == last], whole[1:] == whole[:-1]))
                last = whole[-1]
                yield b.select([*PLACE, "start", "count"]).filter(pa.array(again))

    # Both joins read the same shuffled texts: same columns, nothing filtered before.
    texts = rows.repartition(*PLACE)
    open_runs = texts.join(_per_text(buckets.filter(~F.col("later")), "start", "count", "gram"), PLACE)
    shared = _dealt(open_runs.mapInArrow(gather, "gram long, id long, tie long, start long, count long, again boolean, passage binary"), "gram")
    stretches = shared.mapInArrow(lambda batches: (single_stretches(b, length) for b in batches), "whole long, id long, tie long, start long, count long, again boolean")
    single_repeats = stretches.sortWithinPartitions("whole", *PLACE, "start").mapInArrow(repeats, "id long, tie long, start long, count long")
    found = buckets.filter("later").drop("later", "gram").unionByName(single_repeats)
    marked = texts.join(copies, PLACE, "left").join(_per_text(found, "start", "count"), PLACE, "left").select("key", "data", "copy", "stretches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data = b.column("data").to_pylist()
            whole = [{"start": 0, "count": 0}]
            done = []
            for d, copy, s in zip(data, b.column("copy").to_pylist(), b.column("stretches").to_pylist()):
                if copy:
                    s = [{**whole[0], "count": len(d) - length + 1}]
                done.append((len(d), *_cut(d, s, length)))
            size, removed, spans, kept = zip(*done) if done else ((),) * 4
            yield _batch({"key": b.column("key"), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(kept, pa.string())})

    zero = F.lit(0).cast("long")
    schema = rows.select("key", zero.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.lit("").alias("kept_sha256")).schema
    return marked.mapInArrow(cut, schema).withColumnRenamed("key", key)
