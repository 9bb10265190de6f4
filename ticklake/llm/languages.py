"""Language identification with interpolated Kneser-Ney models of characters.

Each language gets a model of letter sequences. A text's language is the one whose model
needs the fewest bits a letter. How sure that is, and when no language fits, is learned
from labelled texts that were kept apart.

A text is read as lower-case letters, with one space for anything else between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored, text_of

#: Letters in a sequence: the last is predicted from the others.
ORDER = 5
#: Longer texts are read in pieces of this size, each with a beginning of its own.
PIECE = 1_000_000
GAP, START = 32, 1
#: Sequences are hashed as numbers to this base, modulo 2^64.
BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a gap."""
    table = np.full(0x110000, GAP, dtype=np.uint32)
    for at in range(0x110000):
        c = chr(at)
        if c.isalpha():
            low = c.lower()
            table[at] = ord(low) if len(low) == 1 else at
    return table


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and gaps of all texts, with ``ORDER - 1`` start marks before each, and each one's text."""
    whole = ("\n" * ORDER).join(["", *texts])  # one gap is left of the breaks, and replaced below
    codes = _folded()[np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    starts = np.cumsum([0, *(len(t) + ORDER for t in texts)])[:-1]
    owner = np.repeat(np.arange(len(texts)), [len(t) + ORDER for t in texts])
    for i in range(ORDER - 1):
        codes[starts + i] = START
    codes[starts + ORDER - 1] = GAP
    keep = codes != GAP
    keep[1:] |= codes[:-1] != GAP
    keep[starts + ORDER - 1] = False  # the first letter follows the start marks
    return codes[keep], owner[keep]


def _portions(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """All texts, long ones in pieces, a bounded number of letters at a time, with each one's number."""
    numbers, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            numbers.append(i)
            pieces.append(text[at : at + PIECE])
            size += len(pieces[-1])
            if size >= PIECE:
                yield numbers, pieces
                numbers, pieces, size = [], [], 0
    if pieces:
        yield numbers, pieces


def sequence_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each length up to ``ORDER``, the hash of the letters that end at each place."""
    letters = codes.astype(np.uint64)
    hashes = [np.zeros(len(codes), np.uint64)]
    for _ in range(ORDER):
        before = np.concatenate([np.zeros(1, np.uint64), hashes[-1][:-1]])
        hashes.append(before * BASE + letters)
    return hashes


@dataclass
class Level:
    """Sequences of one length: sorted hashes with log probabilities by language, and the
    same for what may precede a letter, with the weight of the shorter sequence."""

    sequences: np.ndarray
    log_p: np.ndarray
    histories: np.ndarray
    log_weight: np.ndarray


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in a sorted table, and which of them are there."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def _log_p(levels: list[Level], alphabet: int, languages: int, ends: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
    """Log probability of each sequence's last letter, by language.

    ``ends[k]`` has the hashes of the last k letters, ``before[k]`` of the k ahead of the
    last. The longest known sequence counts, times the weights of the longer histories.
    """
    found = np.zeros((len(ends[0]), languages))
    left = np.arange(len(found))
    for k in range(len(levels), 0, -1):
        level = levels[k - 1]
        at, known = _find(level.sequences, ends[k][left])
        found[left[known]] += level.log_p[at[known]]
        left = left[~known]
        at, known = _find(level.histories, before[k - 1][left])
        found[left[known]] += level.log_weight[at[known]]
    found[left] -= np.log(alphabet)
    return found


@dataclass
class Model:
    languages: list[str]
    levels: list[Level]
    alphabet: int
    #: Certainty that a difference in bits gives, and by language the most that its own texts need.
    sharpness: float = 1.0
    usual: np.ndarray | None = None
    most: np.ndarray | None = None

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a letter of each text in each language, and how many letters and gaps it has."""
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for numbers, pieces in _portions(texts):
            codes, owner = letters_of(pieces)
            hashes = sequence_hashes(codes)
            real = np.flatnonzero(codes != START)
            _, first, back = np.unique(hashes[ORDER][real], return_index=True, return_inverse=True)
            places = real[first]
            log_p = _log_p(self.levels, self.alphabet, len(self.languages), [h[places] for h in hashes], [h[places - 1] for h in hashes])
            owners = np.array(numbers)[owner[real]]
            n += np.bincount(owners[codes[real] != GAP], minlength=len(texts))
            for lang in range(len(self.languages)):
                total[:, lang] -= np.bincount(owners, weights=log_p[back, lang], minlength=len(texts))
        return total / np.maximum(n, 1)[:, None], n

    def certainty(self, entropies: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How likely the best language is the right one, from its lead over the others."""
        lead = (entropies - entropies.min(axis=1, keepdims=True)) * np.sqrt(n)[:, None]
        return 1 / np.exp(-self.sharpness * lead).sum(axis=1)

    def calibrate(self, entropies: np.ndarray, n: np.ndarray, right: np.ndarray, share: float) -> None:
        """Fit the certainty to labelled texts, and how many bits ``share`` of a language's own need."""
        best, losses = entropies.argmin(axis=1), {}
        for self.sharpness in 2.0 ** np.arange(-6, 5):
            p = np.clip(self.certainty(entropies, n), 1e-6, 1 - 1e-6)
            losses[self.sharpness] = -np.where(best == right, np.log(p), np.log(1 - p)).sum()
        self.sharpness = min(losses, key=losses.get)
        self.usual, self.most = np.zeros(len(self.languages)), np.full(len(self.languages), np.inf)
        for lang in range(len(self.languages)):
            own = right == lang
            if own.any():
                self.usual[lang] = np.median(entropies[own, lang])
                self.most[lang] = np.quantile((entropies[own, lang] - self.usual[lang]) * np.sqrt(n[own]), share)


def fit(languages: list[str], grams: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """Models from each language's sequences of ``ORDER`` letters (rows of code points) and their counts."""
    alphabet = len(np.unique(np.concatenate([g[:, -1] for g, _ in grams.values()]))) + 1
    levels: list[Level] = []
    counted = {lang: grams[lang] for lang in languages}
    by_length = []
    for k in range(ORDER, 0, -1):
        by_length.append(counted)
        # of a shorter sequence counts how many different letters precede it
        counted = {lang: np.unique(g[:, 1:], axis=0, return_counts=True) for lang, (g, _) in counted.items()} if k > 1 else {}
    for k, counted in enumerate(reversed(by_length), 1):
        whole = np.unique(np.concatenate([g for g, _ in counted.values()]), axis=0)
        ends = [_hash(whole[:, k - i :]) for i in range(k + 1)]
        before = [_hash(whole[:, k - 1 - i : k - 1]) for i in range(k)]
        order = np.argsort(ends[k])
        sequences, histories = ends[k][order], np.unique(before[k - 1])
        shorter = np.exp(_log_p(levels, alphabet, len(languages), ends, before))
        p, weight = np.zeros_like(shorter), np.ones((len(histories), len(languages)))
        for lang, name in enumerate(languages):
            g, n = counted[name]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            history = np.searchsorted(histories, _hash(g[:, :-1]))
            total = np.bincount(history, weights=n, minlength=len(histories))
            kinds = np.bincount(history, minlength=len(histories))
            seen = total > 0
            weight[seen, lang] = discount * kinds[seen] / total[seen]
            p[order[np.searchsorted(sequences, _hash(g))], lang] = (n - discount) / total[history]
        p += weight[np.searchsorted(histories, before[k - 1])] * shorter
        levels.append(Level(sequences, np.log(p[order]).astype(np.float32), histories, np.log(weight).astype(np.float32)))
    return Model(languages, levels, alphabet)


def _hash(letters: np.ndarray) -> np.ndarray:
    h = np.zeros(len(letters), np.uint64)
    for column in letters.T:
        h = h * BASE + column.astype(np.uint64)
    return h


def _sequence_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language, sequence (as text) and how often it occurs in each batch."""
    for b in batches:
        langs = np.array(b.column("lang").to_pylist(), dtype=object)
        for lang in dict.fromkeys(langs):
            texts = b.column("text").filter(pa.array(langs == lang)).to_pylist()
            for _, pieces in _portions(texts):
                codes, _ = letters_of(pieces)
                ends = np.flatnonzero(codes != START)
                if not len(ends):
                    continue
                _, first, n = np.unique(sequence_hashes(codes)[ORDER][ends], return_index=True, return_counts=True)
                grams = codes[ends[first][:, None] + np.arange(1 - ORDER, 1)].astype("<u4").tobytes()
                rows = [grams[i : i + 4 * ORDER] for i in range(0, len(grams), 4 * ORDER)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), pa.array(rows, pa.binary()), pa.array(n)], ["lang", "gram", "n"])


def train(labelled: DataFrame, sample: int = 600, accepted: float = 0.99) -> Model | None:
    """A model of each language in ``labelled`` (``key``, ``lang``, ``text``), or None without any.

    Fitted on about ``sample`` texts of each language, chosen by a hash of the key and text;
    a fifth of them only calibrates, none where a language has fewer than 20. So what the driver and each task hold depends on the
    number of languages and not on the number of texts.
    """
    counts = {r["lang"]: r["count"] for r in labelled.filter("text rlike '\\\\p{L}'").groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = labelled.sparkSession.createDataFrame([(k, min(1.0, sample / n), 0.8 if n >= 20 else 1.0) for k, n in counts.items()], "lang string, share double, fitted double")
    draw = (F.xxhash64("key", "text") / F.lit(2.0**64)) + 0.5
    drawn = labelled.join(F.broadcast(shares), "lang").withColumn("draw", draw / F.col("share")).filter("draw < 1")
    drawn = stored(drawn.select("lang", "text", (F.col("draw") > F.col("fitted")).alias("apart")), "language-sample")
    sums = drawn.filter("not apart").mapInArrow(_sequence_counts, "lang string, gram binary, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    langs, codes = found.column("lang").combine_chunks().dictionary_encode(), np.array(found.column("n"))
    rows = np.frombuffer(b"".join(found.column("gram").to_pylist()), dtype="<u4").reshape(-1, ORDER)
    number = np.array(langs.indices)
    grams = {lang: (rows[number == i], codes[number == i]) for i, lang in enumerate(langs.dictionary.to_pylist())}
    if not grams:
        return None
    model = fit(sorted(grams), grams)
    own = drawn.filter("apart").filter(F.col("lang").isin(model.languages)).collect()
    entropies, n = model.entropies([r["text"] for r in own])
    real = n > 0
    if real.any():
        model.calibrate(entropies[real], n[real], np.array([model.languages.index(r["lang"]) for r in own])[real], accepted)
    return model


def identify_languages(docs: DataFrame, learn: Column, sample: int = 600, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Each text's language, learned from the labels of the rows where ``learn`` holds.

    Returns the key, ``lang_pred``, ``score`` (0 to 1: how likely it is right),
    ``accepted`` (false if the text needs more bits than 99 of 100 texts of that language)
    and ``nats`` (the entropy a letter). A text that is null or has no letter gets ``und``
    with score 0, as do all texts if no row with letters has a label. Rows without a label
    teach nothing; repeated rows count each. An empty table gives no rows. Other columns
    are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), text_of(text).alias("text"), learn.alias("learn"))
    model = train(rows.filter("learn and lang is not null").select("key", "lang", "text"), sample)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for b in batches:
            langs, score, accepted, nats = ["und"] * b.num_rows, np.zeros(b.num_rows), np.zeros(b.num_rows, bool), np.zeros(b.num_rows)
            if model:
                entropies, n = model.entropies(b.column("text").to_pylist())
                best, least = entropies.argmin(axis=1), entropies.min(axis=1)
                real = n > 0
                langs = [model.languages[i] if r else "und" for i, r in zip(best, real)]
                score, nats = np.where(real, model.certainty(entropies, n), 0.0), np.where(real, least, 0.0)
                accepted = real if model.usual is None else real & ((least - model.usual[best]) * np.sqrt(n) <= model.most[best])
            yield pa.RecordBatch.from_arrays([b.column("key"), pa.array(langs, pa.string()), pa.array(score), pa.array(accepted), pa.array(nats)], ["key", "lang_pred", "score", "accepted", "nats"])

    schema = f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double, accepted boolean, nats double"
    return rows.select("key", "text").mapInArrow(run, schema).withColumnRenamed("key", key)
