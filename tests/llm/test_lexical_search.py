"""Ranked search against the scores of all pairs, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from filmlake.llm import lexical_search as S

DOCS = "doc_id long, text string, item_id string, score string, terms string, n string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _all_pairs(docs, items, top):
    vectors = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(1 for _, v in vectors if v), sum(v.total() for _, v in vectors)
    df = Counter(t for _, v in vectors for t in v)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, v in vectors:
            m = 100 - 25 + 25 * v.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * v[t] // (1000 * v[t] + 12 * m)) for t in _terms(text))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("be", "Ta", "é", "日本", "x1", "of") for b in ("", "ri", "NO", "s")]
    weights = [1 / (1 + i) for i in range(len(words))]

    def text(n):
        return "".join(rng.choices(words, weights)[0] + rng.choice([" ", "-", "\x1f", ", ", "'"]) for _ in range(n))

    docs = [(i, text(rng.randint(0, 40))) for i in range(900)] + [(2000 + i, "the same text ri ta") for i in range(30)]
    docs += [(3000, None), (3001, ""), (3002, " \n"), (3003, "beri " * 30_000), (3004, "z" * 100_000), (None, "beri tari"), (5, "beri again under one id")]
    items = [(i, text(rng.randint(1, 12))) for i in range(60)] + [(100, None), (101, "--"), (102, "unheard of"), (103, "same text same"), (103, "same text same"), (None, "tari")]
    return docs, items


def test_best_documents_match_all_pairs(spark, rows, monkeypatch):
    docs, items = rows
    table = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in docs], DOCS).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = _all_pairs(docs, items, 20)
    assert sorted((tuple(r) for r in S.ranked_documents(table, asked).collect()), key=repr) == expected
    monkeypatch.setattr(S, "BLOCK_WORDS", 100)  # several blocks of items
    assert sorted((tuple(r) for r in S.ranked_documents(table, asked, top=3).collect()), key=repr) == _all_pairs(docs, items, 3)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert S.ranked_documents(docs.limit(0), items).count() == 0 and S.ranked_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in S.ranked_documents(docs, items).collect()] == _all_pairs([(1, "a b")], [(1, "a")], 20)
