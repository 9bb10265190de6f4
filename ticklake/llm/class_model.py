"""Language-model scores from word classes (a Brown class bigram model).

A word's probability is that of its class after the class before, times that of the
word within its class. Every word of the training texts gets its class by exchange: it
moves to the class under which its neighbours are most likely. The most frequent words
start this with a table of their pairs; all others follow on Spark, from counts of the
classes beside them, and again once their neighbours have moved. Only words never seen
in training go by their form.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored, text_of
from .simhash import LOWER_AZ

#: Words that start the exchange, and their classes.
CLUSTERED, CLASSES = 3000, 40
#: Words that every task holds; classes and counts of rarer ones are joined.
HELD = 200_000
ROUNDS = 12
#: Rounds in which all other words choose their classes.
SPREAD_ROUNDS = 2
#: Pseudo-count of the plain word model, and of words within a class.
PLAIN, WITHIN = 0.1, 0.3
#: Weight of a class's overall share in its share after another class.
BACK_OFF = 2.0
#: The end of a text is a token too; no word is empty.
END = b""
FORMS = b".,;:!?*$%&#|'\")-"
#: Entries that a task counts before it hands them on.
FLUSH = 400_000


def tokens(text: str) -> list[bytes]:
    """The words with A-Z lower-cased, then the end."""
    return [*text.encode("utf-8", "surrogatepass").translate(LOWER_AZ).split(), END]


def form(word: bytes) -> int:
    """Class in which a word begins: by its last sign, and whether it is plain ASCII."""
    last = word[-1] if word else 0
    sign = FORMS.find(last) + 3 if last in FORMS else 2 if 48 <= last < 58 else 1
    return 2 * sign + word.isascii()


FORM_CLASSES = 2 * (len(FORMS) + 3)
ALL_CLASSES = CLASSES + FORM_CLASSES


def rare_code(word: bytes) -> int:
    """A negative number for a word that tasks do not hold: 57 bits of a hash, then its form."""
    return ~(xxhash.xxh64_intdigest(word) >> 7 << 6 | form(word))


def form_of_code(codes: np.ndarray) -> np.ndarray:
    return ~codes & 63


def held_out(key: str) -> Column:
    """One row in ten by a checksum of its key, never trained on."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 10 == 0


def _table(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the column ``text``, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            return _table({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

        for b in batches:
            for text in b.column("text").to_pylist():
                seen.update(tokens(text))
                if len(seen) > FLUSH:
                    yield out()
                    seen.clear()
        yield out()

    return stored(texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def encoded(rows: DataFrame, ids) -> DataFrame:
    """``rows`` with ``text`` replaced by its ``words`` as numbers, and a number ``at`` of their own, stored.

    A held word is its rank by frequency. Any other is -1, and ``codes`` has its ``rare_code``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, at = ids.value, TaskContext.get().partitionId() << 40
        for whole in batches:
            for b in _slices(whole):
                words = [np.array([known[w] if w in known else rare_code(w) for w in tokens(t)], np.int64) for t in b.column("text").to_pylist()]
                yield _table(
                    {
                        "id": b.column("id"),
                        "held_out": b.column("held_out"),
                        "at": pa.array(np.arange(at, at + len(words))),
                        "words": pa.array([np.maximum(w, -1).astype(np.int32) for w in words], pa.list_(pa.int32())),
                        "codes": pa.array([w[w < 0] for w in words], pa.list_(pa.int64())),
                    }
                )
                at += len(words)

    schema = rows.select("id", "held_out", F.lit(0).cast("long").alias("at"), F.array().cast("array<int>").alias("words"), F.array().cast("array<long>").alias("codes")).schema
    return stored(rows.mapInArrow(run, schema), "encoded")


def _words(b: pa.RecordBatch) -> np.ndarray:
    """All words of encoded texts, as ranks and rare codes."""
    words = b.column("words").flatten().to_numpy().astype(np.int64)
    words[words < 0] = b.column("codes").flatten().to_numpy()
    return words


def _slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so that what is derived from it stays small."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _before(values: np.ndarray) -> np.ndarray:
    """What stands before each token of whole texts; before the first one that is the end of a text."""
    return np.append(values[-1:], values[:-1])


def _counted(texts: DataFrame, symbols: Callable[[pa.RecordBatch], np.ndarray], size: int) -> DataFrame:
    """``(a, b, n)``: how often symbol ``b`` follows ``a`` in encoded texts; symbols are below ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [np.empty(0, np.int64)], 0

        def out() -> pa.RecordBatch:
            pair, n = np.unique(np.concatenate(waiting), return_counts=True)
            return _table({"a": pa.array(pair // size), "b": pa.array(pair % size), "n": pa.array(n)})

        for whole in batches:
            for b in _slices(whole):
                found = symbols(b).astype(np.int64)
                waiting.append(_before(found) * size + found)
                held += len(found)
                if held > 5 * FLUSH:
                    yield out()
                    waiting, held = waiting[:1], 0
        yield out()

    return texts.mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def pair_table(pairs: DataFrame) -> np.ndarray:
    """Counts of pairs of symbols as a square table.

    Its size is that of the symbols, about 3,000 squared, however large the corpus is.
    """
    table, found = np.zeros((CLUSTERED + FORM_CLASSES,) * 2, np.float32), pairs.select(F.col("a").cast("short"), F.col("b").cast("short"), F.col("n").cast("float")).toArrow()
    table[found["a"].to_numpy(), found["b"].to_numpy()] = found["n"].to_numpy()
    return table


def exchange(pairs: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all symbols, and how often each class follows each.

    In every round half of the words may move, so that neighbours do not swap for ever.
    """
    classes = np.concatenate((np.arange(CLUSTERED) % CLASSES, CLASSES + np.arange(FORM_CLASSES)))
    for turn in range(rounds):
        member = np.eye(CLASSES + FORM_CLASSES, dtype=np.float32)[classes]
        after, before = pairs @ member, pairs.T @ member  # counts of every symbol with every class beside it
        odds = [np.log((m[:CLASSES] + 0.5) / (m[:CLASSES] + 0.5).sum(axis=1, keepdims=True)) for m in (member.T @ after, member.T @ before)]
        best = (after[:CLUSTERED] @ odds[0].T + before[:CLUSTERED] @ odds[1].T).argmax(axis=1)
        moving = np.flatnonzero((np.arange(CLUSTERED) // CLASSES + turn) % 2 == 0) if turn else np.arange(CLUSTERED)
        classes[moving] = best[moving]
    member = np.eye(CLASSES + FORM_CLASSES)[classes]
    return classes, member.T @ (pairs @ member)


def _class_pairs(texts: DataFrame, classes: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How often each class follows each."""
    table = np.zeros((ALL_CLASSES, ALL_CLASSES))
    for a, b, n in _counted(texts, classes, ALL_CLASSES).collect():
        table[a, b] = n
    return table


def _neighbours(texts: DataFrame, shared) -> DataFrame:
    """``(word, beside, n)``: the classes before and after each word that is not clustered, as one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of, waiting, held = shared.value, [np.empty(0, np.int64)], 0
        kinds = ALL_CLASSES**2

        def out() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(waiting), return_counts=True)
            return _table({"word": pa.array(key // kinds), "beside": pa.array((key % kinds).astype(np.int16)), "n": pa.array(n)})

        for whole in batches:
            for b in _slices(whole):
                words = _words(b)
                classes = _first_classes(words, class_of).astype(np.int64)
                beside = _before(classes) * ALL_CLASSES + np.append(classes[1:], classes[:1])
                common = words >= CLUSTERED
                waiting.append(words[common] * kinds + beside[common])
                held += len(waiting[-1])
                rare = words < 0
                yield _table({"word": pa.array(words[rare]), "beside": pa.array(beside[rare].astype(np.int16)), "n": pa.array(np.ones(rare.sum(), np.int64))})
                if held > 5 * FLUSH:
                    yield out()
                    waiting, held = waiting[:1], 0
        yield out()

    return texts.mapInArrow(run, "word long, beside short, n long")


def _first_classes(words: np.ndarray, class_of: np.ndarray) -> np.ndarray:
    """Classes of held words, and by form of all others."""
    return np.where(words >= 0, class_of[np.maximum(words, 0)], CLASSES + form_of_code(words))


def _chosen(neighbours: DataFrame, follows: np.ndarray, prior: np.ndarray, forms) -> DataFrame:
    """``(word, class, n, form)``: for each word the class under which its neighbours are most likely, stored.

    ``prior``: log share of each class among words of each form, which tells more than
    chance about words with few neighbours.
    """
    after, before = (np.log((m + 0.5) / (m + 0.5).sum(axis=1, keepdims=True)) for m in (follows, follows.T))
    odds = (before.T[:, None, :] + after.T[None, :, :]).reshape(-1, ALL_CLASSES).astype(np.float32)
    shared = neighbours.sparkSession.sparkContext.broadcast((odds, prior))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table, usual), form_of = shared.value, forms.value
        word, score, n = np.empty(0, np.int64), np.empty((0, ALL_CLASSES), np.float32), np.empty(0, np.int64)

        def out(part: slice) -> pa.RecordBatch:
            w = word[part]
            its_form = np.where(w >= 0, form_of[np.maximum(w, 0)], form_of_code(w)).astype(np.int16)
            return _table({"word": pa.array(w), "class": pa.array((score[part] + usual[its_form]).argmax(axis=1).astype(np.int16)), "n": pa.array(n[part]), "form": pa.array(its_form)})

        for b in batches:
            if not b.num_rows:
                continue
            more, times = b.column("word").to_numpy(), b.column("n").to_numpy()
            # the last word so far may go on in this batch
            words, counts = np.concatenate((word[-1:], more)), np.concatenate((n[-1:], times))
            scores = np.concatenate((score[-1:], table[b.column("beside").to_numpy()] * times[:, None].astype(np.float32)))
            heads = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
            word, score, n = words[heads], np.add.reduceat(scores, heads, axis=0), np.add.reduceat(counts, heads)
            yield out(slice(None, -1))
        yield out(slice(-1, None))

    together = neighbours.repartition("word").sortWithinPartitions("word")
    return stored(together.mapInArrow(run, "word long, class short, n long, form short"), "word-classes")


def _looked_up(b: pa.RecordBatch, model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, classes and training counts of all tokens of encoded texts, which carry those of their ``rare`` words."""
    words = _words(b)
    classes = np.where(words >= 0, model["class_of"][np.maximum(words, 0)], model["unseen"][form_of_code(words) % FORM_CLASSES])
    counts = np.where(words >= 0, model["n"][np.maximum(words, 0)], 0)
    rare = b.column("rare").flatten()
    if len(rare):
        known, first = np.unique(rare.field("word").to_numpy(), return_index=True)
        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        hit = known[place] == words
        classes[hit] = rare.field("class").to_numpy()[first][place[hit]]
        counts[hit] = rare.field("n").to_numpy()[first][place[hit]]
    return words, classes, counts


def fit(rows: DataFrame) -> tuple[dict, DataFrame]:
    """The model, and all texts encoded, each with the classes and counts of its ``rare`` words.

    The model is a dictionary of plain values: ``class_of`` and ``n`` (training count) of held
    words, the class of ``unseen`` words of each form, ``step`` (log10 probability of a class
    after a class), ``room`` (log10 of what a class's counts are divided by), ``total`` and
    ``distinct`` words.
    """
    context = rows.sparkSession.sparkContext
    counts = word_counts(rows.filter(~F.col("held_out")).select("text"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HELD).toArrow()
    held = top["word"].to_pylist()
    n = np.append(top["n"].to_numpy(), 0)  # never empty
    forms = np.array([*map(form, held), 0], np.int16)
    texts = encoded(rows, context.broadcast({w: i for i, w in enumerate(held)}))
    training = texts.filter(~F.col("held_out")).select("words", "codes")
    shared_forms = context.broadcast(forms)

    def symbols(b: pa.RecordBatch) -> np.ndarray:
        words = _words(b)
        return np.where((words >= 0) & (words < CLUSTERED), words, CLUSTERED + np.where(words >= 0, shared_forms.value[np.maximum(words, 0)], form_of_code(words)))

    classes, follows = exchange(pair_table(stored(_counted(training, symbols, CLUSTERED + FORM_CLASSES), "pair-counts")))
    class_of = np.concatenate((classes[: min(CLUSTERED, len(n))], CLASSES + forms[CLUSTERED:])).astype(np.int16)
    for turn in range(SPREAD_ROUNDS):
        last = turn == SPREAD_ROUNDS - 1  # rarer words are neighbours by form until then
        now = context.broadcast(class_of)
        if turn:
            follows = _class_pairs(training, lambda b, now=now: _first_classes(_words(b), now.value))
        beside = _neighbours(training, now)
        usual = np.ones((FORM_CLASSES, ALL_CLASSES))
        if turn:
            np.add.at(usual, (forms, class_of), n)
        chosen = _chosen(beside if last else beside.filter("word >= 0"), follows, np.log(usual / usual.sum(axis=1, keepdims=True)), shared_forms)
        moved = chosen.filter("word >= 0").select("word", "class").toArrow()
        class_of = class_of.copy()
        class_of[moved["word"].to_numpy()] = moved["class"].to_numpy()

    # What each class holds: tokens, words, and words seen once, of which as many again may be unseen.
    started = min(CLUSTERED, len(held))
    inside, kinds, once = np.zeros(ALL_CLASSES), np.ones(ALL_CLASSES), np.zeros((FORM_CLASSES, ALL_CLASSES))
    np.add.at(inside, class_of[:started], n[:started])
    np.add.at(kinds, class_of[:started], 1 + (n[:started] == 1))
    np.add.at(once, (forms[:started], class_of[:started]), n[:started] == 1)
    for f, c, tokens_in, words_in, single in chosen.groupBy("form", "class").agg(F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).collect():
        inside[c] += tokens_in
        kinds[c] += words_in + single
        once[f, c] += single
    unseen = np.where(once.any(axis=1), once.argmax(axis=1), once.sum(axis=0).argmax()).astype(np.int16)
    model = {"class_of": class_of, "n": n, "unseen": unseen, "room": np.log10(inside + WITHIN * kinds), "total": total, "distinct": distinct}

    rare = chosen.filter("word < 0").select("word", "class", "n")
    of_text = texts.select("at", F.explode(F.array_distinct("codes")).alias("word")).join(rare, "word")
    of_text = of_text.groupBy("at").agg(F.collect_list(F.struct("word", "class", "n")).alias("rare"))
    texts = stored(texts.join(of_text, "at", "left").drop("at"), "classed")

    shared = context.broadcast(model)
    follows = _class_pairs(texts.filter(~F.col("held_out")).select("words", "codes", "rare"), lambda b: _looked_up(b, shared.value)[1])
    share = (follows.sum(axis=0) + 0.1) / (follows.sum() + 0.1 * ALL_CLASSES)
    return model | {"step": np.log10((follows + BACK_OFF * share) / (follows.sum(axis=1, keepdims=True) + BACK_OFF))}, texts


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the nine tenths that are not held out.

    Returns the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies),
    ``score`` (under the class model) and ``perplexity`` per token. A null text is empty
    and has one token, its end. A null key is held out or not like an empty one. Other
    columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), held_out(key).alias("held_out"), text_of(text).alias("text"))
    model, texts = fit(rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        scale = np.log10(m["total"] + PLAIN * (m["distinct"] + 1))
        for whole in batches:
            for b in _slices(whole):
                _, classes, counts = _looked_up(b, m)
                size = b.column("words").value_lengths().to_numpy().astype(np.int64)
                first = np.cumsum(size) - size
                found = {
                    "n_tokens": size,
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
                    "base_score": np.add.reduceat(np.log10(counts + PLAIN) - scale, first),
                    "score": np.add.reduceat(m["step"][_before(classes), classes] + np.log10(counts + WITHIN) - m["room"][classes], first),
                }
                yield _table({"id": b.column("id"), "held_out": b.column("held_out"), **{c: pa.array(x) for c, x in found.items()}})

    zero, none = F.lit(0).cast("long"), F.lit(0.0)
    schema = rows.select("id", "held_out", zero.alias("n_tokens"), zero.alias("n_known"), none.alias("base_score"), none.alias("score")).schema
    return texts.mapInArrow(run, schema).select(
        F.col("id").alias(key),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model["total"]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
