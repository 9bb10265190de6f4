"""Near duplicates: SimHash fingerprints linked within a few bits by multi-index hashing.

Two fingerprints that differ in few bits differ in at most half as many in one of
their halves, so close pairs meet in a table of halves (``near_links``). Only distinct
fingerprints are searched, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import addressable, drop_rows, stored, text_batches, text_of, with_row
from .components import components, stars

SEED = 42
#: Links that a task gathers before it shortens them and hands them on.
GATHERED = 1_000_000
LOWER_AZ = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: The bits of every byte value, spread over eight bytes, so that adding them counts bits.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).view(np.uint64).reshape(-1)


def fingerprint(text: str, width: int) -> int:
    """64-bit SimHash of a text's word shingles, every repeat counted; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER_AZ).split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    n, ones = max(1, len(words) - width + 1), np.zeros(64, dtype=np.int64)
    for at in range(0, n, 255):  # as many as a byte can count
        hashes = b"".join([digest(join(words[i : i + width]), SEED) for i in range(at, min(n, at + 255))])
        ones += np.add.reduce(SPREAD[np.frombuffer(hashes, np.uint8).reshape(-1, 8)], axis=0).view(np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, row, fingerprint)`` of every document, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t, width) for t in b.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("row"), pa.array(prints.view(np.int64))], ["id", "row", "fingerprint"])

    rows = with_row(docs, F.col(key).alias("id"), text_of(text).alias("text"))
    schema = rows.drop("text").withColumn("fingerprint", F.lit(0).cast("long")).schema
    with text_batches(docs.sparkSession):
        return stored(rows.mapInArrow(run, schema), "fingerprints")


def _tree(prints: np.ndarray, bits: int) -> list[np.ndarray]:
    """Links that connect what is within ``bits``: one fewer than the members of each cluster.

    Members leave the pool when first reached, so a tight cluster takes about one
    comparison for each member, not one for each pair.
    """
    found = []
    while len(prints) > 1:
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            at = reached.pop()
            near = np.bitwise_count(prints ^ at) <= bits
            if near.any():
                hit, prints = prints[near], prints[~near]
                found.append(np.stack([np.full(len(hit), at), hit]))
                reached.extend(hit)
    return found


def _links_of(keys: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """Links within the runs of equal keys."""
    ends = np.flatnonzero(np.concatenate((keys[1:] != keys[:-1], [True]))) + 1
    starts = np.concatenate(([0], ends[:-1]))
    two = starts[ends - starts == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= bits]
    found = [np.stack([prints[two], prints[two + 1]])]
    for i in np.flatnonzero(ends - starts > 2):
        found += _tree(prints[starts[i] : ends[i]], bits)
    return np.concatenate(found, axis=1)


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``bits`` (at most 5) of each other.

    Of the two 32-bit halves of a close pair one differs in at most 2 bits, so the
    balls of radius 1 around both values of that half meet. Every fingerprint is
    entered under the 33 values of each ball; entries that share a value are compared
    in full. Links are complete up to connection: a close pair may be joined through
    others instead of directly, and each task ties what its links reach to the smallest
    fingerprint. A task holds one value's fingerprints, 8 bytes each.
    """
    if not 0 <= bits <= 5:
        raise ValueError("the balls around halves find pairs within 5 bits")
    masks = [0, *(1 << i for i in range(32))]
    high, low = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    values = [half.bitwiseXOR(F.lit(m).cast("long")) + F.lit(table << 32).cast("long") for table, half in enumerate((high, low)) for m in masks]
    entries = prints.select("fingerprint").distinct().select(F.explode(F.array(*values)).alias("value"), "fingerprint")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for b in batches:
            keys = np.concatenate((keys, b.column("value").to_numpy(zero_copy_only=False)))
            held = np.concatenate((held, b.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)))
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # this run may go on
            if last:
                yield _links_of(keys[:last], held[:last], bits)
                keys, held = keys[last:], held[last:]
        if len(keys):
            yield _links_of(keys, held, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.empty((2, 0), np.int64)
        for more in runs(batches):
            links = np.concatenate((links, more.view(np.int64)), axis=1)
            if links.shape[1] > GATHERED:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(links)], ["a", "b"])
                links = links[:, :0]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(links)], ["a", "b"])

    return entries.repartition("value").sortWithinPartitions("value").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    A-Z are lower-cased; a shingle is ``width`` words joined by a space, or the whole
    text if it has fewer; a null text has no words and fingerprint 0. Documents whose
    fingerprints differ in at most ``bits`` bits are linked, and groups are what links
    reach. Returns the key, ``fingerprint`` (16 hex digits), ``component_id`` (smallest
    key of the group; null if all its keys are), ``kept`` (one row in each group, with
    that key) and ``row``. Other columns are ignored.
    """
    prints = fingerprints(docs, width, key, text)
    roots = components(near_links(prints, bits)).select(F.col("node").alias("fingerprint"), "root")
    # A group's first row is found per fingerprint, then per root: copies are reduced before they meet.
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
    groups = prints.groupBy("fingerprint").agg(first).join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    heads = groups.groupBy("root").agg(F.min("first").alias("head"))
    of_print = stored(groups.join(heads, "root").select("fingerprint", "head"), "groups")
    return prints.join(of_print, "fingerprint").select(
        F.col("id").alias(key),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("head.id").alias("component_id"),
        (F.col("row") == F.col("head.row")).alias("kept"),
        "row",
    )


def drop_near_duplicates(docs: DataFrame, width: int = 4, bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged."""
    docs = addressable(docs)
    return drop_rows(docs, near_duplicates(docs, width, bits, key, text).filter(~F.col("kept")))
