"""Ranked search against scoring every document, and class model scores against plain counts."""

import collections
import math
import random
import re

import numpy as np

from parcelspark.llm import class_language_model as model
from parcelspark.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, queries, top=10):
    """The same ranking by scoring every document."""
    counts = {i: collections.Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(x > 0 for x in lengths.values()), sum(lengths.values())
    df = collections.Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in queries:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * lengths[i] * n // max(total, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in set(TERM.findall((text or "").translate(LOWER))) if c[t]), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    """Made-up texts: common and rare words, repeated texts, separators of all kinds, and long and missing texts."""
    monkeypatch.setattr(search, "SEGMENT", 64)
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "QUERIES", 7)
    rnd = random.Random(4)
    words = [f"w{int(i)}" for i in np.random.default_rng(4).zipf(1.3, 3000) % 400] + ["Ünïx", "ABC", "É", "abc"]
    docs = [(i, "".join(rnd.choice(words) + rnd.choice(" ,.-\n\x00_") for _ in range(rnd.choice([1, 5, 40, 200])))) for i in range(900)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " ,"), (2003, "abc " * 50_000)]
    queries = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 4, 20])))) for i in range(18)] + [(50, docs[3][1]), (51, None), (52, ",."), (53, "nowhere")]
    rnd.shuffle(docs)
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame(queries + queries[:2], "item_id long, text string")
    got = [tuple(r) for r in search.ranked_search(frame, asked).collect()]
    assert len(got) == len(set(got)) and set(got) == ranked(docs, queries)
    assert search.ranked_search(frame.limit(0), asked).count() == 0 and search.ranked_search(frame, asked.limit(0)).count() == 0


def test_bounds_let_blocks_be_skipped():
    """Documents of two made-up topics: no block of the other topic is scored once good ones are known."""
    weights = np.zeros((200, 8))
    weights[:100, :4], weights[100:, 4:], weights[:, 3] = 50, 50, 1
    member = np.zeros((8, 1))
    member[:4] = 1
    scores = search.search_segment(weights, member, np.array([150.0]))
    assert (scores[:100] == 151).all() and (scores[100:] == 0).all()


def test_class_model_scores(spark):
    """Made-up texts of two kinds of words that follow each other in turn, so classes tell what comes next."""
    rnd = random.Random(6)

    def text():
        return " ".join(rnd.choice(("Aa", "bb", "cc", "dd")) + " " + rnd.choice(("11", "22", "33")) for _ in range(rnd.randint(1, 60)))
    texts = [text() for _ in range(400)]
    texts += [None, "", "\x00 \x00\x00 aa", "new words\tonly", "aa " * 30_000, texts[0], texts[0]]
    rows = [(i % 405, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(5)
    training = docs.filter("doc_id % 3 != 1 AND doc_id < 400")
    got = sorted(tuple(r) for r in model.score_texts(docs, training).collect())

    def tokens(t):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None]
    seen = collections.Counter(w for i, t, _ in rows if i % 3 != 1 and i < 400 for w in tokens(t))
    total, kinds = sum(seen.values()), len(seen)
    expected = sorted((i, len(w), sum(seen[x] > 0 for x in w), total, sum(math.log10((seen[x] + 1) / (total + kinds + 1)) for x in w))
                      for i, t, _ in rows for w in [tokens(t)])
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert all(math.isclose(g[4], e[4], rel_tol=1e-9) for g, e in zip(got, expected))
    held_out = [g for g in got if g[0] % 3 == 1 and g[0] < 400]
    assert sum(g[5] for g in held_out) > 0.75 * sum(g[4] for g in held_out)


def test_class_model_is_a_distribution():
    """Made-up counts of classes: probabilities after each class sum to 1."""
    table = np.random.default_rng(2).integers(0, 50, (model.CLASSES + 2, model.CLASSES + 2)).astype(float)
    table[3] = 0
    for counted in (table, np.zeros_like(table)):
        assert np.allclose((10 ** model._transitions(counted, 7)).sum(axis=1), 1)


def test_class_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = sorted(tuple(r)[:5] for r in model.score_texts(docs, docs.limit(0)).collect())
    assert got == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert model.score_texts(docs.limit(0), docs).count() == 0
