"""Secrets in texts, found through a trigram index of the corpus.

Every rule is a regular expression. The trigrams that any match must contain are
derived from the expression as alternatives of sets. The index holds, for each of
these trigrams, the rows whose text has it; intersecting the sets and uniting the
alternatives gives the rows on which the expression has to run at all. A rule
without such trigrams runs on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import addressable, ascii_lower, stored, text_of, with_row


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned values, access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Credentials with a prefix of their own.
PREFIXED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hosting_token", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _literals(tree) -> list[list[str]]:
    """What every match must contain, as alternatives; each is a list of literal runs."""
    found = [[""]]

    def follow(parts: list[list[str]]) -> None:
        nonlocal found
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in parts]

    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            follow([[chr(value).lower()]])
        elif name == "SUBPATTERN":
            follow(_literals(value[-1]))
        elif name == "BRANCH":
            follow([x for branch in value[1] for x in _literals(branch)])
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            follow([[""], *_literals(value[2])])
        elif name == "MAX_REPEAT" and value[0] > 0:
            follow([[*x, ""] for x in _literals(value[2])])
        else:
            follow([["", ""]])
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams, one of which every match contains whole.

    Empty if some match may do without trigrams: then every text has to be scanned.
    """
    sets = {frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)) for runs in _literals(regex_tree.parse(pattern))}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text") -> DataFrame:
    """``(row, kinds)``: the rows that the index leaves for each rule that it serves."""
    wanted = [(r.kind, n, len(grams), g) for r in rules for n, grams in enumerate(trigram_query(r.pattern)) for g in sorted(grams)]
    queries = docs.sparkSession.createDataFrame(wanted, "kind string, alternative int, size int, trigram string")
    grams = sorted({x[-1] for x in wanted})
    # A generator's output is computed once, not again for every trigram that is looked for.
    rows = with_row(docs, F.explode(F.array(ascii_lower(text_of(text)))).alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in grams]))
    postings = rows.select("row", present.alias("grams")).select("row", F.explode_outer("grams").alias("trigram"))
    return (
        postings.join(F.broadcast(queries), "trigram")  # as many rows as the rules have trigrams
        .groupBy("row", "kind", "alternative", "size")
        .agg(F.count(F.lit(1)).alias("found"))
        .filter("found = size")
        .groupBy("row")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches as structs: start, end (exclusive) in code points.

    The expression cuts the text into gaps and matches, whose lengths add up to places.
    """
    pattern = F.lit(rule.pattern)
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int>>").alias("spans"))

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["value"] >= rule.least, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(sizes, empty, add)["spans"]).otherwise(empty["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PREFIXED_RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its secrets: the key, and ``secrets``, an array of
    ``(start, end, kind)`` by start, then by the rules' order.

    Places count code points, the end is exclusive. A null text is empty and has none.
    Matches of one rule never overlap; those of different rules may. Other columns are
    ignored.
    """
    docs = addressable(docs)
    few = stored(candidates(docs, rules, text), "secret-candidates")  # its size decides how it is joined
    rows = with_row(docs, F.col(key).alias("id"), text_of(text).alias("text")).join(few, "row", "left")
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    found = [
        F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r, n)).otherwise(none) if trigram_query(r.pattern) else _spans(F.col("text"), r, n)
        for n, r in enumerate(rules)
    ]
    spans = F.transform(
        F.array_sort(F.concat(*found)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["rank"]).alias("kind")),
    )
    return rows.select(F.col("id").alias(key), spans.alias("secrets"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: counts of the base kinds, a digest of their places, and all places.

    Returns the key, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.
    """
    base = F.filter("secrets", lambda s: s["kind"].isin(*[r.kind for r in BASE_RULES]))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(r.kind) for r in BASE_RULES]
    return find_secrets(docs, key=key, text=text).select(key, *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
