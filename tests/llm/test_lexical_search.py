"""Ranked search against scoring every document for every query in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from aevigil.llm import lexical_search
from aevigil.llm.lexical_search import Postings, Search, benchmark_matches, best_documents
from tests.conftest import data_root

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain(docs, queries, k=10):
    counted = [(key, terms(text)) for key, text in docs]
    held = Counter(t for _, c in counted for t in c)
    n, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    out = []
    for key, text in set(queries):
        asked = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in asked} if n else {}
        found = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * n // total if total else 0
            score = sum(q * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in asked.items() if t in c)
            found += [(-score, doc)] if score > 0 and doc is not None else []
        out += [(key, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


# Made-up texts: equal documents, empty and null ones, long ones and signs between terms.
DOCS = [
    *[(i, "the red fox" if i % 3 else "The RED-fox jumps é1 über") for i in range(60)],
    (100, None), (101, ""), (102, "... !!"), (103, "fox " * 5000), (104, "einzig"), (None, "einzig fox"), (105, "a_b a.b É é"),
]
QUERIES = [(1, "red fox fox"), (1, "red fox fox"), (2, "einzig"), (3, None), (4, "?"), (5, "unknown words"), (6, "é b"), (7, "the " * 300 + "jumps")]


@pytest.mark.parametrize("block_bytes", [1 << 18, 40])
def test_made_up_rows_equal_a_full_comparison(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame(DOCS, "id long, text string").repartition(5)
    queries = spark.createDataFrame(QUERIES, "id int, text string")
    found = best_documents(docs, queries, "id", "text", "id", "text")
    assert sorted(map(tuple, found.collect()), key=repr) == plain(DOCS, QUERIES)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "id long, text string")
    queries = spark.createDataFrame(QUERIES, "id int, text string")
    assert best_documents(docs.limit(0), queries, "id", "text", "id", "text").collect() == []
    assert best_documents(docs, queries.limit(0), "id", "text", "id", "text").collect() == []


def test_benchmark_items_on_odd_rows(spark):
    base = f"{data_root()}/odd"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{base}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_matches(spark, base).collect()), key=repr) == plain(docs, items)


def test_far_nodes_are_skipped_and_nothing_is_lost():
    rng = np.random.default_rng(2)
    topics, size = 16, 40
    weights = np.zeros((topics * size, 128), np.int64)
    for query in range(128):
        weights[query // 8 * size + rng.integers(0, size, 12), query] = rng.integers(1, 900, 12)
    topic = rng.integers(0, topics, 4000)
    terms_of = np.sort(topic[:, None] * size + np.argsort(rng.random((4000, size)), axis=1)[:, :10], axis=1)
    documents = Postings(terms_of.ravel(), rng.integers(1, 900, 40000), np.full(4000, 10))
    search = Search(weights, 10, np.zeros(128, np.int64))
    for start in range(0, 4000, 1000):
        search.add(np.arange(start, start + 1000), documents.pick(np.arange(start, start + 1000)))
    scores = documents.products(weights)
    best = {(q, s, d) for q in range(128) for s, d in sorted(((s, d) for d, s in enumerate(scores[:, q]) if s > 0), key=lambda x: (-x[0], x[1]))[:10]}
    assert set(zip(*search.best.tolist())) == best
    assert search.scored < 0.25 * scores.size
