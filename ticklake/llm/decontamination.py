"""Benchmark passages in documents, found by spaced-seed hashing.

A seed is a fixed mask over consecutive words that ignores some of them, so a
passage is still found when an ignored word was changed. Seeds of the benchmark are
joined with those of every place in every document; around each hit the whole
passage is laid over the document and equal words are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import addressable, drop_rows, stored, text_of, with_row, words_of

#: Two pairs of words each. Ones are compared, zeros may differ.
MASKS = ("11011", "1100011")
#: Passages of fewer words than this also get seeds of a single pair, as changed words leave them nothing longer.
SHORT, PAIR = 13, "11"
#: Benchmark seeds up to this number go to every executor (24 bytes each); more are joined by a shuffle.
BROADCAST_SEEDS = 2_000_000


def seed_places(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``words`` replaced by ``at``, ``mask`` (its number) and ``seed``, one row per place and mask.

    A mask is a pair of words and, after the ignored ones, another pair. Past the end
    of the text a seed holds fewer words.
    """
    keep = [c for c in rows.columns if c != "words"]
    pairs = rows.select(*keep, F.transform("words", lambda word, at: F.xxhash64(word, F.get("words", at + 1))).alias("pairs"))

    def under(n: int, mask: str) -> Column:
        return F.transform("pairs", lambda pair, at: F.xxhash64(F.lit(n), pair, F.get("pairs", at + mask.rindex("11"))))

    all_masks = F.concat(*[under(n, mask) for n, mask in enumerate(masks)])
    found = pairs.select(*keep, F.size("pairs").alias("size"), F.posexplode(all_masks).alias("at", "seed"))
    return found.select(*keep, (F.col("at") % F.col("size")).alias("at"), F.floor(F.col("at") / F.col("size")).alias("mask"), "seed")


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    masks: tuple[str, ...] = MASKS,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
) -> DataFrame:
    """Places where a document holds a benchmark passage with at least ``similarity`` of its words.

    Returns the key, the item's id, ``at`` (the word where the passage starts,
    below 0 if its first words are cut off), ``equal_words``, ``passage_words`` and ``row``. Null texts have no words. A
    passage of one word is only found at the end of a document, an empty one or an empty benchmark never. Repeated
    documents are reported each, repeated items once. Other columns are ignored.
    """
    docs = addressable(docs)
    size = F.size("words")
    passages = stored(benchmark.select(F.col(item).alias("item"), words_of(text_of(text)).alias("words")).distinct(), "passages")
    short = not passages.filter(size.between(1, SHORT - 1)).isEmpty()
    used = (*masks, PAIR) if short else masks

    # a changed word spoils no more seeds of a mask than the mask has ones; the others must be found
    changed = F.floor((1 - similarity) * size + 1e-9)
    spared = lambda mask: F.greatest(size - len(mask) + 1 - mask.count("1") * changed, F.lit(0))
    least = F.greatest(sum((spared(m) for m in masks), F.lit(0)) + (F.when(size < SHORT, spared(PAIR)).otherwise(0) if short else 0), F.lit(1))
    known = seed_places(passages.select("item", least.alias("least"), (size < SHORT).alias("short"), "words"), used)
    known = known.filter(F.col("short") | (F.col("mask") < len(masks))).select("item", "least", F.col("at").alias("from"), "seed")
    known = F.broadcast(known) if known.count() <= BROADCAST_SEEDS else known
    rows = with_row(docs, F.col(key).alias("id"), words_of(text_of(text)).alias("words"))
    hits = (
        seed_places(rows.select("row", "words"), used)
        .join(known, "seed")
        .groupBy("row", "item", "least", (F.col("at") - F.col("from")).alias("start"))
        .agg(F.count(F.lit(1)).alias("seeds"))
        .filter(F.col("seeds") >= F.col("least"))
        .select("row", "item", "start")
    )
    hits = stored(hits, "seed-hits")  # its size decides how it is joined
    under = hits.join(passages.withColumnRenamed("words", "passage"), "item")
    equal = F.size(F.filter(F.transform("passage", lambda word, at: word == F.get("words", F.col("start") + at)), lambda same: same))
    return (
        rows.join(under, "row")
        .select(F.col("id").alias(key), F.col("item").alias(item), F.col("start").alias("at"), equal.cast("long").alias("equal_words"), F.size("passage").alias("passage_words"), "row")
        .filter(F.col("equal_words") >= F.lit(similarity) * F.col("passage_words"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage, all columns unchanged."""
    docs = addressable(docs)
    return drop_rows(docs, contaminated(docs, benchmark, key=key, text=text).select("row").distinct())
