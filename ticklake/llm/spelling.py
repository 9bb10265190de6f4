"""Spelling variants, found with the nodes of two tries.

One trie holds all words, the other all words reversed, and their nodes are numbered. A
place in a word is then two whole numbers: the node of what stands before it and the node
of what stands after it. Two words that share such a pair where both skip a letter differ
by that letter; if only one of them skips a letter there, it has one letter more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, stored, text_of

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
#: Numbers of trie nodes that each partition has for itself.
NODES = 2**40
#: How a word has a place: between two letters, or skipping one. Of equal letters in a row,
#: skipping any gives the same rest, so only the first counts as one letter more.
SKIPS_REPEATED, SKIPS, BETWEEN = 0, 1, 3


def letter_runs(text: str | Column) -> Column:
    """The runs of letters of a text, A-Z lower-cased; none for a null text."""
    text = text_of(text) if isinstance(text, str) else text
    return F.regexp_extract_all(ascii_lower(text), F.lit(LETTER_RUN), F.lit(0))


def _shared(a: str, b: str) -> int:
    """How many first letters two words share."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _mapped(df: DataFrame, column: str, dtype: str, values) -> DataFrame:
    """``df`` with ``column`` as computed by ``values`` from the batches of a partition in turn."""
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, new in values(batches):
            yield b.set_column(at, column, new)

    return df.mapInArrow(run, ", ".join(f"{f.name} {dtype if f.name == column else f.dataType.simpleString()}" for f in df.schema))


def with_nodes(words: DataFrame, spelled: Column, name: str) -> DataFrame:
    """Add ``name``: the numbers of a word's nodes in a trie of all words, from the root (0) to its own.

    ``spelled`` is what the trie reads, different for each row. The words are sorted over
    all partitions; each partition numbers the nodes it meets. Only the first word of a
    partition can share nodes with words before it. The first and last words of the
    partitions, all that goes to the driver, tell which nodes have two numbers. A word's
    own node grows with its place in the order.
    """
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        before, path, free = "", [0], NODES * TaskContext.get().partitionId() + 1
        for b in batches:
            paths = []
            for word in b.column(name).to_pylist():
                same = _shared(before, word)
                new = len(word) - same
                path = path[: same + 1] + list(range(free, free + new))
                before, free = word, free + new
                paths.append(path)
            yield b, pa.array(paths, pa.list_(pa.int64()))

    ordered = words.withColumn("spelled", spelled).repartitionByRange("spelled").sortWithinPartitions("spelled").withColumn(name, F.col("spelled"))
    runs = stored(_mapped(ordered, name, "array<long>", numbered), f"trie-{name}")
    edge = F.struct("spelled", name)
    part = F.floor(F.element_at(name, -1) / NODES).alias("part")
    edges = runs.filter("spelled <> ''").groupBy(part).agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    number, before, path = {}, "", [0]
    for _, first, last in sorted(edges.collect(), key=lambda r: r["part"]):
        for i in range(1, _shared(before, first[0]) + 1):
            number[first[1][i]] = path[i]
        before, path = last[0], [number.get(x, x) for x in last[1]]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        for b in batches:
            yield b, pa.array([[number.get(x, x) for x in p] for p in b.column(name).to_pylist()], pa.list_(pa.int64()))

    return _mapped(runs, name, "array<long>", joined).drop("spelled") if number else runs.drop("spelled")


def near_words(words: DataFrame) -> DataFrame:
    """For words ``(word, n)``, each different: ``id``, ``n_near`` and ``best``, the near word with the largest n.

    Near words differ by one inserted, deleted or replaced letter. Ids follow the order of
    the words; ``best`` is ``struct<n, id>``, the first word of equal n. Also returns the
    words with their ids: ``(near, words)``.
    """
    ahead = with_nodes(words, F.col("word"), "ahead")
    behind = with_nodes(words.select("word"), F.reverse("word"), "behind")
    both = stored(ahead.join(behind, "word").withColumn("id", F.element_at("ahead", -1)), "trie-paths")

    letters, size = F.split("word", ""), F.size("ahead")
    def place(role: Column, at: Column, skipped: int) -> Column:
        return F.struct(F.get("ahead", at).alias("before"), F.get("behind", size - 1 - at - skipped).alias("after"), role.alias("role"))

    repeated = lambda letter, at: F.when(letter == F.get("letters", at - 1), SKIPS_REPEATED).otherwise(SKIPS)
    skipping = F.transform("letters", lambda letter, at: place(repeated(letter, at), at, 1))
    between = F.transform("ahead", lambda _, at: place(F.lit(BETWEEN), at, 0))
    places = both.withColumn("letters", letters).select("id", "n", F.explode(F.concat(skipping, between)).alias("place")).select("id", "n", "place.*")
    # no more words can share a place than there are letters, so a group stays small
    shared = places.groupBy("before", "after").agg(F.collect_list(F.struct("n", "id", "role")).alias("words")).filter(F.size("words") > 1)
    others = F.filter("words", lambda x: (x["id"] != F.col("w.id")) & (x["role"] + F.col("w.role") != SKIPS_REPEATED + BETWEEN))
    found = shared.select("words", F.explode("words").alias("w")).select("w.id", others.alias("near")).filter(F.size("near") > 0)
    best = F.array_max(F.transform("near", lambda x: F.struct(x["n"].alias("n"), (-x["id"]).alias("id"))))
    near = found.select("id", F.size("near").alias("n_near"), best.alias("best")).groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    return near.withColumn("best", F.struct(F.col("best.n").alias("n"), (-F.col("best.id")).alias("id"))), both.select("id", "word", "n")


def roots(forms: DataFrame) -> DataFrame:
    """From links ``(id, root)``, one for each id and without circles, to the last id that each leads to.

    Each round doubles the length of the way, so the rounds are few, and stores it.
    """
    ways = stored(forms, "spelling-roots")
    while True:
        further = ways.select(F.col("id").alias("root"), F.col("root").alias("next"))
        longer = stored(ways.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        ways = longer.select("id", "root")
        if longer.filter("moved").isEmpty():
            return ways


def spelling_variants(texts: DataFrame, runs: str | Column, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the frequent words of all texts with the more frequent words they are likely variants of.

    ``runs`` holds each text's words as an array (see ``letter_runs``). Words of at least
    ``least_length`` letters that occur ``least_count`` times count. A word's ``form`` is
    its near word of the largest count, if that is at least ``ratio`` times its own.
    Returns ``word``, ``form``, ``root`` (where the forms lead), ``n``, ``n_near`` and
    ``form_n``. Null arrays and words are left out, repeated rows count each, and an
    empty table gives no rows. Other columns are ignored.
    """
    counted = texts.select(F.explode(runs).alias("word")).filter(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    near, words = near_words(stored(counted.filter(F.col("n") >= least_count), "word-counts"))
    table = stored(
        words.join(near, "id", "left").select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("form")
        ),
        "near-words",
    )
    ways = roots(table.filter("form is not null").select("id", F.col("form.id").alias("root")))
    named = table.filter("form is not null").select("id", F.col("form.id").alias("form_id")).join(ways, "id")
    for part in ("form", "root"):
        key = "form_id" if part == "form" else "root"
        named = named.join(words.select(F.col("id").alias(key), F.col("word").alias(f"{part}_word")), key)
    return table.join(named.select("id", "form_word", "root_word"), "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )
