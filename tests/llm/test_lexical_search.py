"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardledger.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, terms string, score long"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, query, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    total, df = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    scored = []
    for i, c in counts:
        length = 50 + (50 * c.total() * len(counts)) // total
        weight = lambda t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))
        score = sum(weight(t) * ((10**9 * c[t]) // (1000 * c[t] + 20 * length)) for t in set(terms(query)) & c.keys())
        scored.append((-score, (i is not None, i or 0), i))
    return [(i, -s) for s, _, i in sorted(scored, key=lambda x: x[:2]) if s < 0][:k]


def made_up_docs(n):
    r = random.Random(7)
    words = ["the", "The", "größe", "GRÖßE", "a1", "x-y", "día", "東京", "non break"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(r.choices(words, [1 / (i + 1) for i in range(len(words))], k=r.randint(1, 40))) for _ in range(n)]
    return [*enumerate(texts), (n, None), (n + 1, ""), (n + 2, "?!"), (n + 3, "the " * 50_000), (5, texts[5]), (None, texts[6]), *((n + 10 + i, texts[7]) for i in range(30))]


def test_ranking(spark):
    docs = made_up_docs(400)
    queries = [(1, "the größe w1 w2"), (2, None), (3, "nowhere"), (3, "W5! w5 día"), (4, docs[7][1]), (None, "東京 a1"), (5, "non break x")]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], SCHEMA).repartition(5)
    got = lexical_search.search(table, spark.createDataFrame(queries, "item_id long, text string"), k=20).collect()
    want = [(item, n + 1, *hit) for item, query in queries for n, hit in enumerate(ranking(docs, query, 20))]
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.where("false"), queries).count() == 0
    assert lexical_search.search(docs, queries.where("false")).count() == 0
    assert lexical_search.search(docs, queries).count() == 1


@pytest.mark.parametrize("step", [1, 3])
def test_search_stops_early_and_misses_none(monkeypatch, step):
    monkeypatch.setattr(lexical_search, "FIRST_STEP", step)
    r = np.random.default_rng(step)
    n, n_terms, k = 3_000, 8, 5
    table = np.where(r.random((n_terms, n)) < 0.3, np.floor(1000 * r.random((n_terms, n)) ** 8) + 1, 0).astype("i8")
    term, doc = np.nonzero(table)
    lists = lexical_search.ImpactLists(doc, term, table[term, doc], n, n_terms)
    weights = r.integers(0, 50, n_terms)
    query = np.array([0, 2, 3])
    scores = weights[query] @ table[query]
    kth = np.sort(scores)[-k]
    found, found_scores = lexical_search.best_positions(lists, query, weights, k, 0)
    assert (scores[found] == found_scores).all() and len(found) < n / 2
    assert set(np.flatnonzero(scores >= kth)) <= set(found)
