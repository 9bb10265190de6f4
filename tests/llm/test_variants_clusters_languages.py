"""Spelling variants, centroid clusters and languages, against brute force and held-out labels."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from ticklake.llm import languages, pivot_clusters, spelling

LETTERS = "abcé"


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    changed = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in LETTERS}
    return a != b and b in changed | {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in LETTERS}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices(LETTERS, k=rng.randint(2, 6))): rng.choice([1, 2, 3, 20, 150, 900]) for _ in range(250)}
    words |= {"aaaa": 4, "aaa": 30, "aaaaa": 1, "abba": 1}  # equal letters in a row
    rows = [([w] * n,) for w, n in words.items()] + [(None,), ([],), ([None, ""],)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "runs array<string>").repartition(7), "runs", least_length=2, least_count=2)
    kept = {w: n for w, n in words.items() if n >= 2}
    near = {w: [x for x in kept if _near(w, x)] for w in kept}
    form = {w: min(xs, key=lambda x: (-kept[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in form.items() if kept[x] >= 5 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert {tuple(r) for r in found.collect()} == {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert any(root(w) != form.get(w, w) for w in kept)  # some forms have forms of their own


def test_letter_runs_and_empty_tables(spark):
    texts = spark.createDataFrame([("ÀB-cd 12Éf\n", 1), (None, 2), ("", 3)], "text string, id int")
    assert [r.r for r in texts.select(spelling.letter_runs("text").alias("r")).collect()] == [["Àb", "cd", "Éf"], [], []]
    assert spelling.spelling_variants(texts.filter("id > 5").withColumn("word", F.lit(1)), spelling.letter_runs("text")).count() == 0


def test_trie_nodes_are_shared_by_exactly_the_words_with_that_beginning(spark):
    words = sorted({"".join(random.Random(i).choices("ab", k=i % 9 + 1)) for i in range(300)})
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several partitions meet in one beginning
    paths = spelling.with_nodes(df, F.col("word"), "path").collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    nodes = {(r.word[:i], node) for r in paths for i, node in enumerate(r.path)}
    assert len(nodes) == len({b for b, _ in nodes}) == len({n for _, n in nodes})
    assert [r.word for r in sorted(paths, key=lambda r: r.path[-1])] == words


def _clusters(rows, clusters, rounds):
    """Plain k-means in whole numbers."""
    near = lambda v, cs: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(cs))
    cs = [v for _, v in sorted((hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest(), v) for i, v in rows)[:clusters]]
    for _ in range(rounds):
        own = [[v for _, v in rows if near(v, cs)[1] == i] for i in range(len(cs))]
        cs = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, cs)]
    return sorted(((i, near(v, cs)[1], near(v, cs)[0]) for i, v in rows), key=str), cs


def test_clusters_match_plain_k_means(spark):
    rng = random.Random(1)
    vectors = [(i, [rng.choice([-2.0, 0.3, 5.0]) + rng.random() for _ in range(3)]) for i in range(120)]
    vectors += vectors[:5] + [(None, [0.0, 0.0, 0.0]), (900, [100_000.0, 0.0, -1.0])]  # repeated rows, no key, far away
    left_out = [(901, None), (902, [1.0]), (903, [1.0, None, 2.0]), (904, [1.0, math.nan, 2.0]), (905, [math.inf, 0.0, 0.0]), (906, [1e30, 0.0, 0.0])]
    df = spark.createDataFrame([(*v, "x") for v in vectors + left_out], "vec_id long, embedding array<double>, cluster string").repartition(4)
    found = pivot_clusters.centroid_clusters(df, clusters=5, rounds=4, dimensions=3).collect()
    want, centroids = _clusters([(i, [math.floor(1024 * x) for x in v]) for i, v in vectors], 5, 4)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=str) == want
    for r in found:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster) and r.inertia == sum(d for *_, d in want)


def test_clusters_of_few_or_no_vectors(spark):
    one = spark.createDataFrame([(7, [1.0, 2.0])], "vec_id int, embedding array<float>")
    assert [(r.vec_id, r.cluster, r.distance) for r in pivot_clusters.centroid_clusters(one, dimensions=2).collect()] == [(7, 0, 0)]
    assert pivot_clusters.centroid_clusters(one.filter("vec_id = 0"), dimensions=2).collect() == []


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("key", F.lit("x"))  # a clashing name
    learn = F.col("doc_id") % 3 != 0
    found = languages.identify_languages(docs, learn, sample=100).join(docs.select("doc_id", "lang", learn.alias("learn")), "doc_id")
    held = found.filter("not learn and lang is not null").collect()
    assert len(held) > 300 and sum(r.lang == r.lang_pred for r in held) > 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in held) and sum(r.accepted for r in held) > 0.9 * len(held)


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog and the bird", "en"), (2, "der Hund und die Katze und der Vogel", "de"), (3, None, "en"), (4, "12 !?", "de"),
            (5, "", None), (None, "and the dog", None), (None, "and the dog", None), (7, "und die Katze " * 90_000, None), (8, "\U0001d518 ퟿", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    got = sorted((r.doc_id or 0, r.lang_pred) for r in languages.identify_languages(docs, F.lit(True), sample=10_000).collect())
    assert got[:7] == [(0, "en"), (0, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und")]
    assert got[7] == (7, "de") and got[8][1] in ("en", "de")
    unlabelled = languages.identify_languages(docs, F.lit(False)).collect()
    assert {(r.lang_pred, r.score) for r in unlabelled} == {("und", 0.0)} and len(unlabelled) == len(rows)
    assert languages.identify_languages(docs.limit(0), F.lit(True)).collect() == []


def test_letter_probabilities_add_up_to_one(spark):
    text = ["abab caba bacb aab", "bca cab abcab"]
    counts = spark.createDataFrame([("x", t) for t in text], "lang string, text string").coalesce(1)
    import numpy as np

    rows = [r for b in languages._sequence_counts(iter(counts.toArrow().to_batches())) for r in b.to_pylist()]
    grams = np.array([np.frombuffer(r["gram"], "<u4") for r in rows]), np.array([r["n"] for r in rows])
    model = languages.fit(["x"], {"x": grams})
    for history in ("abab", "caba", "bbbb", "zzab"):
        windows = np.array([[ord(c) for c in history + last] for last in "abc "])
        ends = [languages._hash(windows[:, 5 - k :]) for k in range(6)]
        before = [languages._hash(windows[:, 4 - k : 4]) for k in range(5)]
        total = np.exp(languages._log_p(model.levels, model.alphabet, 1, ends, before)).sum()
        assert 0.7 < total <= 1.0001  # the rest is kept for letters never seen
