"""A quality classifier that learns from overlapping heuristics instead of labels.

Each heuristic looks at one property of a text and votes clean, poor or nothing. The
votes of all documents are counted by pattern; expectation-maximisation over these
counts estimates how far each heuristic can be trusted, and so how likely each pattern
is to mean poor. These posteriors then train a linear scorer over hashed features,
which sees more of the text than any heuristic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import addressable, drop_rows, stored, text_batches, text_of, with_row

#: An absent vote says nothing about a text; silence is an answer like the others.
CLEAN, POOR, SILENT, ABSENT = 0, 1, 2, 3
#: Hashed features of a text.
SIZE = 1 << 12
#: About as many documents train the scorer; all documents count for the heuristics.
SAMPLE = 4000
#: Documents are drawn by a hash below this.
HASHES = 1 << 48
SYMBOLS_AFTER_WORD = re.compile(r"\w[^\w\s]{2,}(?=\s|$)")
#: Longer than words of any language; encoded data and minified code look like this.
UNBROKEN = re.compile(r"[!-~]{50,}")
#: Texts of fewer words and characters are too short to judge.
FEW_WORDS, SHORT = 6, 60
LONE_SYMBOLS = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    """One text after the other; a list of all would hold the batch twice."""
    return (t.as_py() for t in batch.column("text"))


def _properties(text: str) -> tuple[float, ...]:
    """Words; characters; shares of words with symbols at the end, lone symbols, capitals among
    letters, other bytes than letters and white space, distinct words, and words that
    repeat the one before; share of the text in long runs of ASCII without white space."""
    words = text.split()
    n = max(1, len(words))
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    sorts = KIND[b]
    capitals, small, space = np.bincount(sorts, minlength=4)[1:]
    return (
        len(words),
        len(text),
        len(SYMBOLS_AFTER_WORD.findall(text)) / n,
        len(LONE_SYMBOLS.findall(text)) / n,
        capitals / max(1, capitals + small),
        1 - (capitals + small + space) / max(1, len(b)),
        len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(map(len, UNBROKEN.findall(text))) / max(1, len(text)),
    )


#: Bytes: 1 capitals, 2 small letters and all beyond ASCII, 3 white space, 0 the rest.
KIND = np.array([1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 or b > 127 else 3 if b in b" \t\n\v\f\r" else 0 for b in range(256)])


def votes(properties: tuple[float, ...]) -> str:
    """One digit per heuristic. With few words, only those that need none vote, and on short texts not even these."""
    words, size, ended, lone, capitals, other, distinct, repeated, unbroken = properties
    few = words < FEW_WORDS
    short = few and size < SHORT

    def vote(share: float, clean: float, poor: float, of_words: bool = True) -> int:
        if few and of_words and not short:
            return ABSENT
        return SILENT if short or clean < share < poor else CLEAN if share <= clean else POOR

    return "".join(
        map(
            str,
            (
                vote(ended, 0.1, 0.3),
                vote(lone, 0.05, 0.1),
                vote(capitals, 0.25, 0.6, False),
                vote(other, 0.1, 0.25, False),
                vote(1 - distinct, 0.45 if words < 2000 else 0.7, 0.6 if words < 2000 else 0.85),
                vote(repeated, 0.05, 0.15),
                vote(unbroken, 0.1, 0.5, False),
            ),
        )
    )


def features(text: str, properties: tuple[float, ...]) -> np.ndarray:
    """Hashed byte trigrams and tenths of the properties; the vector has length 1."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    grams = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    x = np.sqrt(np.bincount(grams, minlength=SIZE)).astype(np.float32)
    x /= max(1.0, float(np.linalg.norm(x)))
    for n, share in enumerate(properties[2:]):
        x[(n * 11 + int(10 * min(1.0, share))) * 61 % SIZE] += 0.5
    return x / np.linalg.norm(x)


def posteriors(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that each vote pattern means poor, by expectation-maximisation.

    The heuristics count as independent given the truth. Starts from the share of
    poor votes, which also settles which of the two classes is which.
    """
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], dtype=float)
    cast = np.array([[int(v) for v in p] for p in patterns])
    given = np.eye(4)[cast, :3]  # pattern, heuristic, vote
    poor = (1.0 + 4 * (cast == POOR).sum(axis=1)) / (2.0 + 4 * (cast == POOR).sum(axis=1) + (cast == CLEAN).sum(axis=1))
    for _ in range(rounds):
        both = np.stack([1 - poor, poor]) * n
        share = (both.sum(axis=1) + 1) / (n.sum() + 2)
        says = np.einsum("cp,phv->chv", both, given) + 0.1
        says /= says.sum(axis=2, keepdims=True)
        log = np.log(share)[:, None] + np.einsum("phv,chv->cp", given, np.log(says))
        poor = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return dict(zip(patterns, poor.tolist()))


def sample_rates(counts: dict[str, int], poor: dict[str, float], size: int = SAMPLE) -> dict[str, float]:
    """Share of each vote pattern's documents that train the scorer.

    It is the same for all patterns, but higher for poor ones that would hardly be seen:
    half of ``size`` is split evenly among these, on top of the even sample.
    """
    even = size / max(1, sum(counts.values()))
    each = size / 2 / max(1, sum(p > 0.5 for p in poor.values()))
    return {v: min(1.0, max(even, each / n if poor[v] > 0.5 else 0.0)) for v, n in counts.items()}


def _train(x: np.ndarray, poor: np.ndarray, rounds: int = 400, rate: float = 20.0, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression towards soft labels, both classes weighing the same."""
    weight, bias = np.zeros(x.shape[1], np.float32), 0.0
    balance = np.where(poor > 0.5, 0.5 / max(1, (poor > 0.5).sum()), 0.5 / max(1, (poor <= 0.5).sum())).astype(np.float32)
    for _ in range(rounds):
        off = (1 / (1 + np.exp(-(x @ weight + bias))) - poor).astype(np.float32) * balance
        weight -= rate * (x.T @ off + decay * weight)
        bias -= rate * 0.1 * float(off.sum())
    return weight, bias


def quality_scores(docs: DataFrame, reject_from: float = 0.9, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with ``poor`` (probability of poor quality), ``votes``, ``rejected`` and ``row``.

    All documents' votes shape the label model; about ``SAMPLE`` of them, picked by the
    hash of their row, train the scorer, with rare poor vote patterns always among them.
    Texts of under six words and 60 characters, empty and null ones too, are scored but
    too short to be rejected. If no vote pattern of the whole table is likely poor,
    nothing is rejected. Other columns are ignored.
    """
    rows = with_row(addressable(docs), F.col(key).alias("id"), text_of(text).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array([votes(_properties(t)) for t in _texts(b)], pa.string())], ["row", "votes"])

    schema = rows.select("row", F.lit("").alias("votes")).schema
    with text_batches(rows.sparkSession):
        voted = stored(rows.select("row", "text").mapInArrow(vote, schema), "votes")
    counts = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}  # at most 3 ** 7 patterns, and a few of long texts without words
    poor = posteriors(counts) if counts else {}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(features(t, p).tobytes(), poor[votes(p)]) for t in _texts(b) for p in [_properties(t)]]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.binary()), pa.array([p for _, p in found], pa.float64())], ["x", "poor"])

    below = [F.lit(x) for v, rate in sample_rates(counts, poor, SAMPLE).items() for x in (v, int(rate * HASHES))]
    drawn = voted.filter(F.pmod(F.xxhash64("row"), F.lit(HASHES)) < F.create_map(*below)[F.col("votes")].cast("long")) if below else voted
    sample = rows.join(F.broadcast(drawn.select("row")), "row", "left_semi").select("text").mapInArrow(describe, "x binary, poor double").collect()
    if sample:
        weight, bias = _train(np.stack([np.frombuffer(r["x"], np.float32) for r in sample]), np.array([r["poor"] for r in sample]))
    if not any(p > 0.5 for p in poor.values()):
        weight, bias = np.zeros(SIZE, np.float32), -50.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(float(features(t, p) @ weight) + bias, votes(p)) for t in _texts(b) for p in [_properties(t)]]
            chance = 1 / (1 + np.exp(-np.array([s for s, _ in found], dtype=float)))
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("row"), pa.array(chance, pa.float64()), pa.array([v for _, v in found], pa.string())], ["id", "row", "poor", "votes"])

    schema = rows.select("id", "row", F.lit(0.0).alias("poor"), F.lit("").alias("votes")).schema
    return rows.mapInArrow(score, schema).select(F.col("id").alias(key), "poor", "votes", ((F.col("poor") >= reject_from) & F.col("votes").rlike(f"[^{SILENT}{ABSENT}]")).alias("rejected"), "row")


def drop_poor(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that the classifier rejects, all columns unchanged."""
    docs = addressable(docs)
    with text_batches(docs.sparkSession):
        return drop_rows(docs, quality_scores(docs, key=key, text=text).filter("rejected"))
