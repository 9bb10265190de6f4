"""Exact duplicates by merging sorted runs of text digests in a tree.

Every input partition writes one run: the digests of its texts, sorted. Runs meet
in rounds, ``FAN_IN`` at a time, and each merge keeps one entry per digest with the
row to keep and the number of copies, so a text that fills a third of the table is
one entry per run after the first merge. Texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import addressable, ascii_lower, drop_rows, stored, text_of, with_row

FAN_IN = 8
#: SHA-256 and an independent 64-bit hash; an entry counts as a copy only if both agree.
IDENTITY = ["digest", "witness"]


def _runs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One digest per row, with the run (input partition) that it belongs to."""
    normal = ascii_lower(text_of(text))
    return stored(
        with_row(docs, F.col(key).alias("id"), normal.alias("normal"))
        .select("id", "row", F.unhex(F.sha2("normal", 256)).alias("digest"), F.xxhash64("normal").alias("witness"), F.spark_partition_id().alias("run"))
        .sortWithinPartitions("digest"),
        "digest-runs",
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge all runs: one row per distinct text with ``kept`` (id and row) and ``copies``."""
    last = runs.agg(F.max("run")).first()[0] or 0
    merged = runs.select(*IDENTITY, "run", F.struct("id", "row").alias("kept"), F.lit(1).cast("long").alias("copies"))
    while True:
        merged = merged.groupBy(*IDENTITY, F.floor(F.col("run") / FAN_IN).alias("run")).agg(F.max("kept").alias("kept"), F.sum("copies").alias("copies"))
        last //= FAN_IN
        if last == 0:
            return merged.drop("run")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with the row that stays of its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Returns the key, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the
    normalised text, and ``row``, the row's identity. The largest key stays;
    of rows that repeat that key and text, exactly one does. A null key stays only
    if its group has no other. Other columns are ignored.
    """
    runs = _runs(docs, key, text)
    return runs.join(merge_runs(runs), IDENTITY).select(
        F.col("id").alias(key),
        F.col("kept.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("kept.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    docs = addressable(docs)
    return drop_rows(docs, exact_duplicates(docs, key, text).filter(~F.col("kept")))

