"""Phrases against a count by hand, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from filmlake.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase string, f string, n string, times string"


def _by_hand(rows, longest, least, inside, top):
    found, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    found[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in found.items():
        often = [p for p in f if len(p) > 1 and f[p] >= least]
        held = Counter()
        for p in often:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i : i + size]] = max(held[p[i : i + size]], f[p])
        scored = []
        for p in often:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * held[p] < inside * f[p]:
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["new", "York", "times", "of", "the", "é", "日本", "a", "b-c", " x", "\x1cq"]
    texts = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 40))),
              rng.choice(["en", "de", None, "und"])) for _ in range(150)]
    copy = "The one long passage that many texts of the same source hold word for word, and more"
    texts += [(copy, "en")] * 40 + [(None, "en"), ("", None), (" \t\n", "fr"), ("w" * 50_000 + " end", "en"), ("so on " * 20_000, "de")]
    return texts


@pytest.mark.parametrize(("longest", "top"), [(4, 2000), (3, 7)])
def test_phrases_match_a_count_by_hand(spark, rows, longest, top):
    docs = spark.createDataFrame([(i, t, lang, "x", "x", "x", "x") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = C.collocations(docs, longest=longest, least=5, top=top).collect()
    assert sorted(tuple(r) for r in got) == _by_hand(rows, longest, 5, 80, top)


def test_full_filter_and_empty_tables(spark, rows, monkeypatch):
    """A filter that is full changes nothing."""
    some = [(t, lang) for t, lang in rows[:60]]
    docs = spark.createDataFrame([(i, t, lang, "x", "x", "x", "x") for i, (t, lang) in enumerate(some)], SCHEMA)
    monkeypatch.setattr(C, "_bitmap", lambda phrases, size: np.full(1 << (C.FILTER_BITS - 3), 255, np.uint8))
    assert sorted(tuple(r) for r in C.collocations(docs, least=3).collect()) == _by_hand(some, 4, 3, 80, 2000)
    assert C.collocations(docs.limit(0), least=3).count() == 0
