"""Repeated byte strings against a set of all that were seen, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from filmlake.llm import suffix_dedup as S

DOCS = "doc_id long, text string, spans string, text_key string, rank string, at string"


def _by_hand(rows, width):
    seen, out = set(), []
    for doc_id, text in sorted(((i, t) for i, t in rows if i is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - width + 1):
            if data[at : at + width] in seen:
                gone[at : at + width] = True
            seen.add(data[at : at + width])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
        out.append((doc_id, bytes(np.frombuffer(data, np.uint8)[~gone]), len(data), int(gone.sum()), len(edges) // 2))
    return sorted(out + [(None, (t or "").encode(), len((t or "").encode()), 0, 0) for i, t in rows if i is None], key=repr)


def test_cover_meets_every_difference():
    assert {(a - b) % S.PERIOD for a in S.COVER for b in S.COVER} == set(range(S.PERIOD))


def _made(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)

    def text(n):
        return "".join(rng.choices("abcdé 日\n", k=n))

    passages = [text(n) for n in (60, 80, 100, 101, 130, 140, 200, 700)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            a = rng.randint(0, 20)
            parts += [text(rng.randint(0, 50)), passage[a : len(passage) - rng.randint(0, 20)]]
        rows.append((i * 3, "".join(parts)))
    rows += [(500 + i, passages[7]) for i in range(20)] + [(600, passages[4]), (601, passages[4] + "x"), (602, "y" + passages[4])]
    return rows + [(700, None), (701, ""), (702, "short"), (703, "z" * 5000), (704, "ab" * 300 + text(30) + "ab" * 90), (None, passages[7]), (None, None)]


@pytest.mark.parametrize(("seed", "width", "partitions"), [(1, 100, 3), (2, 62, 7), (3, 100, 1)])
def test_bytes_left_match_a_search_by_hand(spark, seed, width, partitions):
    rows = _made(seed)
    docs = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], DOCS).repartition(partitions)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, 10)  # ties go on over many batches
    try:
        got = sorted((tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in S.remove_repeated(docs, width=width).collect()), key=repr)
    finally:
        spark.conf.set(key, before)
    assert got == _by_hand(rows, width)


def test_repeated_rows_and_empty_tables(spark):
    long = "".join(random.Random(4).choices("abcdefg ", k=400))
    docs = spark.createDataFrame([(1, long), (1, long), (2, "x" + long[50:350])], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in S.remove_repeated(docs).collect()) == [(1, 0, 0), (1, 0, 0), (2, 300, 1)]
    assert S.remove_repeated(docs.limit(0)).count() == 0
