"""Token sequences of a fixed length, packed by exact complements.

How documents fit together depends on their lengths alone, and there are no more
lengths than a sequence has tokens. So the plan is made on the histogram of lengths,
and Spark deals the pieces out to it by their number within their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import numbered, stored, text_batches, text_of, with_row

#: Words whose ids a task remembers, and how many of them it keeps when it makes room or ends.
REMEMBERED, KEPT = 700_000, 120_000
#: Words that are encoded together, and a control character to stand between them.
ENCODED, MARK = 1000, "\x01"
#: Bytes of the texts whose words are looked up together, at most before the last.
TOGETHER = 4_000_000


class _Ids(dict):
    """Words to their token ids as little-endian 32-bit numbers, encoded when first asked for."""

    def __init__(self, tokenizer):
        super().__init__({b"": b""})
        self.tokenizer = tokenizer
        mark = tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.ends[[n for token, n in vocabulary.items() if token.endswith(suffix)]] = True

    def shrink(self) -> None:
        """Keep the words met first, which are the frequent ones."""
        first = dict(islice(self.items(), KEPT))
        self.clear()
        self.update(first)

    def learn(self, words: list[bytes]) -> None:
        """Encode those of the distinct ``words`` that are new."""
        new = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED:
            self.shrink()
            new = [w for w in words if w not in self]
        texts = [w.decode("utf-8", "replace") for w in new]
        letters = list(map(str.isalpha, texts))
        for plain in (True, False):
            keys, words = ([x for x, y in zip(found, letters) if y is plain] for found in (new, texts))
            for at in range(0, len(keys), ENCODED):
                self.update(zip(keys[at : at + ENCODED], self.encoded(words[at : at + ENCODED], plain)))

    def encoded(self, words: list[str], plain: bool) -> Iterator[bytes]:
        """The ids of each word. As one text they take half the time of single words.

        Of ``plain`` words, letters only, the last token shows the end; others get a mark behind them.
        """
        [found] = self.tokenizer.encode_batch_fast([" ".join(words) if plain else f" {MARK} ".join([*words, ""])], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        last = np.flatnonzero(self.ends[ids] if plain else ids == self.mark)
        starts, ends = np.append(0, last[:-1] + 1), last + plain
        if len(last) != len(words):  # the tokenizer splits letters or has no such ends, or a word holds the mark
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            places = np.searchsorted(np.array(found.word_ids), np.arange(len(words) + 1))
            starts, ends = places[:-1], places[1:]
        held = ids.tobytes()
        return (held[i:j] for i, j in zip((4 * starts).tolist(), (4 * ends).tolist()))


@lru_cache(maxsize=1)
def _ids_of(definition: str) -> _Ids:
    """The remembered words of a tokenizer; the tasks of one worker share them."""
    from tokenizers import Tokenizer

    return _Ids(Tokenizer.from_str(definition))


def tokenized_pieces(docs: DataFrame, tokenizer: str, limit: int, end_id: int = 0, key: str = "doc_id", text: str = "text", checksums: bool = False) -> DataFrame:
    """Every document's token ids with ``end_id`` after them, cut into pieces of at most ``limit``.

    ``tokenizer`` is the path of a tokenizer file whose tokens never span white space,
    so words are encoded once each. Returns ``id``, ``piece`` (from 0), ``start``,
    ``length`` and ``ids`` (little-endian unsigned 32-bit) or, with ``checksums``,
    ``ids_crc32`` in their place; stored. A null text is empty and gives one piece with the end id.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # executors need not see the file
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _ids_of(definition.value)
        for b in batches:
            for first, texts in _together(b.column("text")):
                at, rows = [], []
                for n, encoded in enumerate(_encoded(ids, texts), first):
                    whole = encoded + end
                    for piece, start in enumerate(range(0, len(whole), 4 * limit)):
                        part = whole[start : start + 4 * limit]
                        at.append(n)
                        rows.append((piece, start // 4, len(part) // 4, crc32(part) if checksums else part))
                piece, start, length, held = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [b.column("id").take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(held, pa.int64() if checksums else pa.binary())],
                    ["id", "piece", "start", "length", last],
                )
        ids.shrink()  # the worker goes on to other work
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(key).alias("id"), text_of(text).alias("text"))
    last = "ids_crc32" if checksums else "ids"
    schema = (
        T.StructType([rows.schema["id"]])
        .add("piece", "integer")
        .add("start", "long")
        .add("length", "long")
        .add(last, "long" if checksums else "binary")
    )
    with text_batches(docs.sparkSession):
        return stored(rows.mapInArrow(run, schema), "pieces")


def _together(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Texts in parts of bounded size, each with the place of its first."""
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(size) - size) // TOGETHER
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist() if len(part) else []
    for at, end in zip(first, [*first[1:], len(texts)]):
        yield at, texts.slice(at, end - at)


def _encoded(ids: _Ids, texts: pa.Array) -> Iterator[bytes]:
    """The ids of each text. Every distinct word of all texts is looked up once."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    ids.learn(distinct)
    held = list(map(ids.__getitem__, distinct))
    size = np.fromiter(map(len, held), np.int64, len(held)) // 4
    word = coded.indices.to_numpy()
    ends = np.append(0, np.cumsum(size[word]))
    from_held = (np.cumsum(size) - size)[word] - ends[:-1]
    all_ids = np.frombuffer(b"".join(held), "<u4")[np.arange(ends[-1]) + np.repeat(from_held, size[word])]
    bounds = ends[words.offsets.to_numpy()].tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield all_ids[start:end].tobytes()


def _exact(gap: int, left: np.ndarray) -> list[int]:
    """One, two or three lengths that fill ``gap`` exactly with what is ``left``; the longest first."""
    if left[gap]:
        return [gap]
    a = np.arange(gap - 1, (gap + 1) // 2 - 1, -1)  # pairs a >= b
    fits = np.flatnonzero((left[a] > 0) & (left[gap - a] > (a == gap - a)))
    if len(fits):
        return [int(a[fits[0]]), gap - int(a[fits[0]])]
    for c in np.flatnonzero(left[: gap // 3 + 1]):  # triples a >= b >= c
        rest = gap - int(c)
        a = np.arange(rest - int(c), (rest + 1) // 2 - 1, -1)
        b = rest - a
        fits = np.flatnonzero((left[a] > 0) & (left[b] > (a == b).astype(int) + (b == c)))
        if len(fits):
            return [int(a[fits[0]]), int(b[fits[0]]), int(c)]
    return []


def plan(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts`` pieces by length into sequences of ``limit``.

    From the longest length down, a sequence takes lengths that fill its gap exactly
    (one, two or three); if there are none, the longest that fits, and looks again.
    The same filling is repeated as often as the counts allow, so each step uses up a
    length and there are at most ``limit`` fillings. Rows: length, first and last + 1
    of the pieces' numbers, pieces per sequence, first sequence, offset.
    """
    left = np.zeros(limit + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used, rows, sequence = np.zeros_like(left), [], 0
    for longest in range(limit, 0, -1):
        while left[longest]:
            free, filling, gap = left.copy(), [longest], limit - longest
            free[longest] -= 1
            while gap:
                more = _exact(gap, free) or np.flatnonzero(free[: gap + 1])[-1:].tolist()
                if not more:
                    break
                for x in more:
                    free[x] -= 1
                    gap -= x
                filling += more
            per = np.bincount(filling, minlength=limit + 1)
            kinds = np.flatnonzero(per)
            times, offset = int((left[kinds] // per[kinds]).min()), 0
            for x in kinds.tolist():
                n = int(per[x])
                rows.append((x, int(used[x]), int(used[x]) + n * times, n, sequence, offset))
                offset += n * x
                used[x] += n * times
                left[x] -= n * times
            sequence += times
    return rows


def packed(pieces: DataFrame, limit: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence of ``limit``.

    Offsets in a sequence have no gaps. Lengths are from 1 to ``limit``.
    """
    rows = with_row(pieces, name="piece_row")
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most one row per length
    slots = pieces.sparkSession.createDataFrame(plan(counts, limit), "slot_length long, first long, last long, per long, sequence long, base long")
    number = F.col("number") - F.col("first")
    return (
        numbered(rows, length, "piece_row", "number")
        .join(F.broadcast(slots), (F.col(length) == F.col("slot_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))  # at most limit fillings
        .select(*pieces.columns, (F.col("sequence") + F.floor(number / F.col("per"))).alias("sequence_id"), (F.col("base") + number % F.col("per") * F.col(length)).alias("offset"))
    )


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents' tokens into sequences; one row per piece.

    Returns the key, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. ``tokenized_pieces`` has the ids themselves. Other columns are ignored.
    """
    pieces = tokenized_pieces(docs, tokenizer, limit, key=key, text=text, checksums=True)
    return packed(pieces, limit).withColumnRenamed("id", key)
