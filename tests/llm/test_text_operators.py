"""The corpus operators against brute force, on small rows that hold the awkward cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filmlake.llm import (
    decontamination, embedding_dedup, license_scan, line_dedup, minhash_dedup, packing, quality, substring_dedup, toxicity, url_filter, words,
)
from filmlake.llm.components import components

SPACES = b" \t\n\x0b\x0c\r"
#: Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, n_lines string, score string, band string, keep string"


def _passage(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    base, shared = _passage(1, 60), _passage(2, 20)
    line = "This line is long enough to count as boilerplate in many texts."
    made = [(i, f"{_passage(100 + i, 30)} {shared} {_passage(200 + i, 9)}\n{line if i % 2 else '  ' + line.upper() + chr(9)}\nend {i}") for i in range(8)]
    made += [(20 + i, base + f" tail{i}") for i in range(4)]  # near copies
    made += [(30, base + " tail0"), (31, base.upper() + " TAIL0"), (31, base.upper() + " TAIL0")]  # a copy, and a repeated row
    made += [(40, None), (41, ""), (42, " \n\t "), (43, "one two"), (44, "One\x0btwo"), (None, base), (None, None)]
    made += [(50, "éa " * 20_000), (50, "other text under the same id " + shared), (51, "z" * 100_000)]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None, "x", "x", "x", "x", "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_tell_words_apart():
    texts = ["a b  a\tb", None, "", " x", "x" * 5000 + " y", "é è", "a b c d e"]
    found = words.word_hashes(pa.array(texts))
    split = [(t or "").encode().split() for t in texts]
    assert np.diff(found.first).tolist() == [len(x) for x in split]
    names = dict(zip((w for x in split for w in x), found.hashes.tolist()))
    assert len(set(names.values())) == len(names)
    assert [names[w] for x in split for w in x] == found.hashes.tolist()


def test_components_join_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40) if i != 20] + [(50, 60), (60, 70), (70, 50), (80, 80), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 20 else 21 for i in range(41)} | {50: 50, 60: 50, 70: 50}


def _near_duplicates(rows, width):
    sets = []
    for doc_id, text in rows:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found and doc_id is not None else set())
    low = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and low[b] < low[a] and 100 * len(x & y) >= 80 * len(x | y):
                    low[a], changed = low[b], True
    return low, sets


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates(docs, nothing, rows, width):
    low, sets = _near_duplicates(rows, width)
    got = minhash_dedup.near_duplicates(docs, width=width).collect()
    known = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None)
    assert known == Counter((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, low) if i is not None)
    assert all(r.component_id is None for r in got if r.doc_id is None)
    assert minhash_dedup.near_duplicates(nothing).count() == 0


def test_one_document_of_each_group_stays(docs, rows):
    left = minhash_dedup.drop_near_duplicates(docs)
    low, _ = _near_duplicates(rows, 5)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.select("doc_id").collect()]
    assert Counter(i for i in ids if i is not None) == Counter({c: 1 for c in low if c is not None} | {50: 1})
    assert ids.count(None) == 2


def test_many_near_copies_that_only_chain_together(spark):
    """Neighbours in the chain are similar, its ends are not; blocks of a bucket must still meet."""
    text = _passage(5, 400).split()
    chain = [(i, " ".join(text[3 * i : 3 * i + 100])) for i in range(90)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_repeated_passages_go(docs, nothing, rows):
    first: dict = {}
    for i, text in rows:
        found = (text or "").encode().split()
        for k in range(len(found) - 12 if i is not None else 0):
            key = tuple(found[k : k + 13])
            first[key] = min(first.get(key, i), i)
    want = Counter()
    for i, text in rows:
        found, gone = (text or "").encode().split(), set()
        for k in range(len(found) - 12 if i is not None else 0):
            if first[tuple(found[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        want[i, len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode()] += 1
    got = substring_dedup.remove_repeated(docs).select("doc_id", "n_words", "n_removed", "text").collect()
    assert Counter(map(tuple, got)) == want and any(r.n_removed for r in got)
    assert substring_dedup.remove_repeated(nothing).count() == 0


def _without_lines(rows):
    key = lambda line: line.encode().lower().strip(SPACES).decode()
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                holders[key(line)].add(i)
    last = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or last.get(key(x), i) == i]
        yield i, len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_boilerplate_lines_go(spark, docs, nothing, rows, partitions):
    """With many small ranges a line goes on from one range to the next."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        left = line_dedup.drop_repeated_lines(docs)
        assert Counter(map(tuple, left.select("doc_id", "n_lines", "n_dropped", "text").collect())) == Counter(_without_lines(rows))
        assert left.columns == [c for c in docs.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
        assert line_dedup.drop_repeated_lines(nothing).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_benchmark_items_are_found(spark, docs, nothing, rows):
    items = [(1, _passage(2, 20)), (2, _passage(77, 25)), (3, "too short"), (4, None), (5, _passage(1, 60).upper() + "!"), (5, ""), (None, _passage(2, 20)), (6, "Two!"), (7, "two"), (8, "end 3"), (9, "日本語の文章です"), (10, "文章")]
    rows = [*rows, (60, "これは日本語の文章です。"), (61, "日本語"), (62, "one"), (63, "two one")]
    docs = docs.unionByName(spark.createDataFrame(rows[-4:], "doc_id long, text string"), allowMissingColumns=True)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r.doc_id, r.item_id) for r in decontamination.contained_items(docs, benchmark).collect())

    def words_of(text):
        plain = "".join(f" {c} " if "\u3041" <= c <= "\u9fff" else c if ord(c) > 127 or c.isalnum() else " " for c in text or "")
        return plain.lower().split()

    def sequences(found, width):
        return {tuple(found[k : k + width]) for k in range(len(found) - width + 1)}

    def holds(text, item, least=1):
        width = min(5, len(item))
        wanted = sequences(item, width) if len(item) >= least else set()
        return bool(wanted) and len(sequences(text, width) & wanted) >= 0.8 * len(wanted)

    held = [[-1 if n is None else n for n, b in items if holds(words_of(t), words_of(b))] for _, t in rows]
    assert got == Counter((i, n) for (i, _), found in zip(rows, held) for n in found) and got
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not any(holds(words_of(t), words_of(b), 5) for _, b in items) for _, t in rows)
    assert {9, 10, 6, 8} <= {n for found in held for n in found}
    assert decontamination.contained_items(nothing, benchmark).count() == 0
    assert decontamination.contained_items(docs, benchmark.limit(0)).count() == 0


def test_item_in_a_document_full_of_other_items():
    """Such a document needs more hash functions than there are, so shared shingles lead to its items."""
    items = [_passage(1000 + i, 30) for i in range(300)]
    index = decontamination.build_index(list(range(300)), items)
    found = list(decontamination.search(pa.array([" ".join(items), items[7]]), index, 0.8))
    assert {i for row, i, *_ in found if row == 0} == set(range(300)) and [i for row, i, *_ in found if row == 1] == [7]


def test_embedding_links(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(30, 16))
    near = np.repeat(centers, 8, axis=0) + rng.normal(scale=0.22, size=(240, 16))
    vectors = [(i, x.tolist()) for i, x in enumerate(near)]
    vectors += [(300, vectors[0][1]), (301, vectors[0][1]), (301, vectors[0][1])]
    vectors += [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] + [1.0] * 15), (404, [None] + [1.0] * 15), (405, [1.0]), (None, vectors[0][1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, id string")
    good = list({(i, tuple(v)) for i, v in vectors if i is not None and (i < 400)})
    unit = np.array([v for _, v in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    low = np.array([i for i, _ in good])
    for _ in good:
        low = np.array([low[row].min() for row in linked])
    want = {i: (int(n), int(c)) for (i, _), n, c in zip(good, linked.sum(axis=1) - 1, low)} | {i: (0, i) for i in range(400, 406)}
    got = embedding_dedup.near_duplicates(table).collect()
    assert len(got) == len(vectors)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id is not None} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_a_link_counts_once_for_both_vectors():
    # Vector 1 visits the cell of vector 2; the second time vector 2 visits the first one's cell as well.
    rows = {"id": [1, 2], "copies": [1, 3], "unit": [[1.0, 0.0], [1.0, 0.0]], "home": pa.array([5, 7], pa.int32()), "stored": [False, True]}
    for cells, want in (([[5, 7], [7]], {1: 3, 2: 1}), ([[5, 7], [7, 5]], {1: 3})):
        found = embedding_dedup._compare(pa.table(rows | {"cells": pa.array(cells, pa.list_(pa.int32()))}), 0.9).to_pylist()
        assert {r["id"]: r["links"] for r in found if r["links"] is not None} == want


def test_rare_pairs_at_the_threshold_meet_in_a_cell():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(12_000, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y = embedding_dedup.neighbours_at(x, 0.9, rng)
    assert np.allclose((x * y).sum(axis=1), 0.9) and np.allclose(np.linalg.norm(y, axis=1), 1)
    for total in (10**5, 10**6, 10**8):
        index = embedding_dedup.fit_index(x[:8_000], total, 0.9)
        assert len(index.first) > 3
        cells = []
        for unit in (x[8_000:], y[8_000:]):
            visits, visited = embedding_dedup.visited_cells(unit, index)
            cells.append(np.split(visited, np.cumsum(visits)[:-1]))
        met = [a[0] in b or b[0] in a for a, b in zip(*cells)]
        assert np.mean(met) > 0.995


def test_visits_go_to_the_nearest_cells():
    rng = np.random.default_rng(4)
    first, second, x = rng.normal(size=(5, 3)), rng.normal(size=(5, 3)), rng.normal(size=(40, 6))
    visits, cells = embedding_dedup.visited_cells(x, embedding_dedup.MultiIndex(first, second, 2.0))
    assert visits.min() < visits.max()
    for v, visited in zip(x, np.split(cells, np.cumsum(visits)[:-1])):
        far = {i * 5 + j: ((v[:3] - a) ** 2).sum() + ((v[3:] - b) ** 2).sum() for i, a in enumerate(first) for j, b in enumerate(second)}
        assert visited[0] == min(far, key=far.get)
        assert set(visited.tolist()) == {c for c, d in far.items() if d <= min(far.values()) + 2.0}


def test_few_links_among_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SENDING", 10)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6_000, 24))
    x[:60] = x[60:120] + rng.normal(scale=0.46, size=(60, 24))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert 20 < want.sum() < 200 and len(embedding_dedup.fit_index(unit, len(x), 0.9).first) > 3
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(table).collect()}
    assert [got[i] for i in range(len(x))] == want.tolist()


def test_true_links_widen_the_margin(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 8))
    x[200:] = x[:200] + rng.normal(scale=0.1, size=(200, 8))
    x /= np.linalg.norm(x, axis=1)[:, None]
    index = embedding_dedup.MultiIndex(x[:20, :4], x[:20, 4:], 0.0)
    table = spark.createDataFrame(pa.table({"unit": list(x)}))
    margin = embedding_dedup.measured_margin(table, x[:100], index, 0.9)
    a, b = np.nonzero(x @ x[:100].T >= 0.9)
    needed = embedding_dedup.margins_needed(*(embedding_dedup.detours(x[side], index) for side in (a, b)))
    assert 0 < margin < 4 and (needed <= margin).mean() >= 0.999
    assert embedding_dedup.measured_margin(table, x[:0], index, 0.9) == 0


def test_url_rules(spark):
    rule = url_filter.Rule
    rules = [rule("block", "net", "/"), rule("allow", "example.net", "/en/"), rule("block", "a.org", ""), rule("allow", "b.a.org", "/x")]
    urls = {
        "http://www.Example.NET/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"), "https://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://net": ("net", "", None, "allow"), "http://planet/": ("planet", "/", None, "allow"), "x://c.b.a.org/x#/y": ("c.b.a.org", "/x", "b.a.org/x", "allow"),
        "x://a.org?/x": ("a.org", "", "a.org", "block"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://é.net/" + "p" * 50_000: ("é.net", "/" + "p" * 50_000, "net/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, next(iter(urls)), "x")], "page_id long, url string, host string")
    got = [(r.page_id, (r.host, r.path, r.rule, r.verdict)) for r in url_filter.judged_urls(pages, rules).collect()]
    assert Counter(got) == Counter([*enumerate(urls.values()), (0, next(iter(urls.values())))])
    assert url_filter.judged_urls(pages, [], default="block").where("verdict = 'block'").count() == len(got)


def test_license_notices(spark, docs, nothing):
    texts = ["Intro.\n  released under the MIT license!!\nmore", "ALL RIGHTS RESERVED", None, "", "reserved", "Licensed under\nCC BY-NC 4.0", "rights are reserved by all"]
    got = license_scan.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license, r.dice) for r in got} == {
        (0, 1, "MIT", 1.0), (0, -1, "MIT", 0.8), (1, 0, "Proprietary", 1.0), (5, -1, "CC-BY-NC-4.0", 1.0), (5, 1, "CC-BY-NC-4.0", 0.8)}
    assert license_scan.license_notices(docs).count() == license_scan.license_notices(nothing).count() == 0


def test_license_notices_within_other_text(spark):
    full = license_scan.license_texts()
    gpl = license_scan.TEMPLATES["GPL-3.0"][1].split()
    texts = [
        "Copyright (c) 2020 Foo Inc. All rights reserved.",
        "Tool\n\nThis is a small tool.\n" + full["MIT"][0] + "\nint main() {}\n" * 20,
        "/*\n * " + "\n * ".join(" ".join(gpl[i : i + 9]) for i in range(0, len(gpl), 9)) + "\n */\n" + "x = y + z\n" * 50,
        "A sentence of six plain words released under the MIT License and then some more of them",
        full["Apache-2.0"][0],
        "a word of no note\n" * 40,
    ]
    got = license_scan.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {(r.doc_id, r.line): (r.license, r.dice) for r in got}
    assert found[0, 0][0] == "Proprietary" and found[1, 3] == ("MIT", 1.0) and found[2, 1] == ("GPL-3.0", 1.0)
    assert found[3, 0] == ("MIT", 1.0) and found[4, -1] == ("Apache-2.0", 1.0)
    assert {r.license for r in got if r.doc_id == 1} == {"MIT"} and not any(r.doc_id == 5 for r in got)


def _best_windows(text, template, threshold):
    """The first word and the score of each window that no overlapping one beats."""
    pairs = lambda words: list(zip(words, words[1:]))
    found, wanted = pairs(text.split()), set(pairs(template.split()))
    width = len(pairs(template.split()))
    scores = {}
    for i in range(max(len(found) - width, 0) + 1):
        own = set(found[i : i + width])
        if (dice := 2 * len(own & wanted) / (len(own) + len(wanted))) >= threshold:
            scores[i] = dice
    return {i: x for i, x in scores.items() if not any((-y, j) < (-x, i) for j, y in scores.items() if abs(i - j) <= width)}


def test_license_windows_against_brute_force(spark):
    """Few different words, so that pairs repeat within a window and windows tie."""
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choices("abcd", k=n))
    templates = {f"L{n}": [some(n)] for n in (4, 9, 25)}
    texts = [f"{some(rng.randint(0, 30))} {rng.choice(list(templates.values()))[0]} {some(rng.randint(0, 40))}".strip() for _ in range(60)]
    # One word to a line shows where a window starts.
    lined = [(i, "\n".join(t.split())) for i, t in enumerate(texts)]
    got = license_scan.license_notices(spark.createDataFrame(lined + lined[:9], "doc_id long, text string"), templates)
    want = {}
    for i, text in enumerate(texts):
        for name, (template,) in templates.items():
            for start, dice in _best_windows(text, template, 0.8).items():
                line = -1 if len(text.split()) <= len(template.split()) else start
                want[i, line] = min(want.get((i, line), (0, "")), (-dice, name))
    found = {(r.doc_id, r.line): (-r.dice, r.license) for r in got.where("line >= 0").collect()}
    assert found == {k: v for k, v in want.items() if k[1] >= 0} and len(found) > 60


def test_a_long_text_with_a_full_license(spark):
    text = _passage(8, 50_000) + "\n" + license_scan.license_texts()["GPL-3.0"][0] + "\n" + _passage(9, 50_000)
    found = license_scan.license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [r.license for r in found if r.line == 1 or r.dice == 1.0][0] == "GPL-3.0"


def test_packing_is_exact_and_tight(docs, nothing, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    marked = [(70, "Two texts<|endoftext|>in one, <|ENDOFTEXT|>"), (71, "<|endoftext|>"), (72, "<|endoftext|>")]
    rows = rows + marked
    docs = docs.unionByName(docs.sparkSession.createDataFrame(marked, "doc_id long, text string"), allowMissingColumns=True)
    want = Counter()
    for i, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.update((i, k // 4096, k, len(ids[k : k + 4096]), zlib.crc32(ids[k : k + 4096].tobytes())) for k in range(0, len(ids), 4096))
    got = packing.packed_sequences(docs, path, with_ids=True).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 4096
    assert len(sequences) == -(-sum(n for *_, n, _ in want.elements()) // 4096)
    assert packing.packed_sequences(nothing, path).count() == 0


def test_frequent_words_are_encoded_once(monkeypatch):
    """Whatever marks stand next to them, and however many rare words pass by."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, tokenizer, learned = Tokenizer.from_file(path), packing.WordTokenizer(path), Counter()
    learn = tokenizer._learn
    monkeypatch.setattr(packing, "CACHED_WORDS", 100)
    monkeypatch.setattr(tokenizer, "_learn", lambda new: learned.update(new) or learn(new))
    for k in range(20):
        text = "The river's (river), 'tis the river; " + " ".join(f"rare{k}x{i}" for i in range(60))
        assert tokenizer.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids + [1]
    assert learned[b"the"] == learned[b"river"] == 1


def test_local_search_ends_where_no_step_is_left():
    """Triples that fill a bin exactly, which best fit alone packs into a tenth more bins."""
    a, b = np.random.default_rng(1).integers(-300, 300, (2, 1000))
    lengths = 1365 + np.concatenate([a, b, 1 - a - b])
    bins, _ = packing.pack(lengths, 4096)
    assert np.bincount(bins, lengths).max() <= 4096 and len(np.unique(bins)) < 1040


def test_local_search_empties_bins():
    lengths = np.random.default_rng(1).integers(500, 1500, 3000)
    before = packing._Bins(lengths, 4096)
    bins, offsets = packing.pack(lengths, 4096)
    assert np.bincount(bins, lengths).max() <= 4096
    assert len(np.unique(bins)) < len(before.gaps)
    assert packing.pack(np.array([4096, 1, 1]), 4096)[0].tolist() in ([0, 1, 1], [1, 0, 0])


def test_kneser_ney_gives_probabilities():
    counts = np.random.default_rng(2).poisson(0.7, (5, 5, 5))
    counts[2] = 0
    assert np.allclose(quality.kneser_ney(counts).sum(axis=-1), 1)


def _plain_kneser_ney(counts: dict[tuple, int], wanted: tuple, classes: int) -> float:
    """The smoothed probability of the last class of one sequence, order by order."""
    levels = [counts]
    while len(next(iter(levels[-1]))) > 1:
        levels.append(Counter(s[1:] for s in levels[-1]))
    p = 1 / classes
    for level in reversed(levels):
        own = wanted[-len(next(iter(level))):]
        steps = quality.discounts(*(sum(n == k for n in level.values()) for k in (1, 2, 3, 4)))
        after = [n for s, n in level.items() if s[:-1] == own[:-1]]
        if after:
            n = level.get(own, 0)
            p = (n - (steps[min(n, 3) - 1] if n else 0) + sum(steps[min(k, 3) - 1] for k in after) * p) / sum(after)
    return p


def test_joined_counts_give_kneser_ney_probabilities(spark):
    def split(code):
        return tuple(code // quality.CLASSES**k % quality.CLASSES for k in reversed(range(quality.ORDER)))

    def found(texts):
        return [int(s) for _, values, real in quality.sequences(quality.encoded(texts)) for s in values[real]]

    counts = Counter(found([_passage(i, 12).encode() for i in range(12)] + [b"", b"a"]))
    wanted = sorted(set(found([_passage(50, 6).encode(), _passage(3, 4).encode(), "Été 12\0!".encode()])))
    got = quality.probabilities(
        spark.createDataFrame([(s,) for s in wanted], "sequence long"), spark.createDataFrame(list(counts.items()), "sequence long, n long")).collect()
    assert sorted(r.sequence for r in got) == wanted
    known = {split(s): n for s, n in counts.items()}
    assert all(math.isclose(r.p, _plain_kneser_ney(known, split(r.sequence), quality.CLASSES), rel_tol=1e-9) for r in got)


def _data(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{name}.parquet")


def test_quality_separates_held_out_texts(spark, docs, nothing):
    labels = spark.read.parquet(_data("labels"))
    texts = spark.read.parquet(_data("documents")).join(labels, "doc_id")
    judged = quality.judged(texts, F.expr("quality = 1 and doc_id % 2 = 0"))
    kept = judged.where("doc_id % 2 = 1").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()
    share = {r.quality: r.share for r in kept}
    assert share[1] > 0.98 and share[0] < 0.25


def test_quality_of_awkward_rows(spark, docs, nothing):
    judged = quality.judged(docs, F.col("doc_id") < 30)
    assert judged.count() == docs.count()
    assert judged.where("perplexity is null").where("accepted").count() == 3
    assert quality.judged(nothing, F.lit(True)).count() == 0
    assert quality.judged(docs.where("text is null or text = ''"), F.lit(True)).where("accepted").count() == 3
    assert quality.judged(docs, F.lit(None).cast("boolean")).where("not accepted").count() == 0
    left = quality.drop_poor_text(docs, F.col("doc_id") < 30)
    assert left.columns == docs.columns and left.count() == judged.where("accepted").count()


def test_toxicity_on_held_out_texts(spark, docs, nothing):
    labels = spark.read.parquet(_data("labels")).withColumnRenamed("toxic", "label")
    texts = spark.read.parquet(_data("documents")).join(labels, "doc_id").select("doc_id", "text", "label")
    model = toxicity.fit(texts.where("doc_id % 3 > 0"))
    got = toxicity.scored(texts.where("doc_id % 3 = 0"), model).collect()
    right = sum((r.score >= 0.5) == bool(r.label) for r in got) / len(got)
    assert right > 0.98 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.scored(docs, model).where("score is null").count() == 0
    assert toxicity.scored(nothing, model).count() == 0
    assert toxicity.scored(docs, toxicity.fit(texts.limit(0))).where("score = 0").count() == docs.count()


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    # Made-up texts.
    texts = ["abc", "1x", "", "x1", "a1b", None, "c", "!"]
    lexicon = toxicity.Lexicon({}, {})
    alone = [toxicity.features(pa.array([t], pa.string()), lexicon)[0] for t in texts]
    assert np.array_equal(toxicity.features(pa.array(texts), lexicon), alone)
    assert alone[4][-1] > 0 and alone[1][-1] == alone[3][-1] == 0


def test_rare_toxic_texts_are_learnt_from(spark):
    known = spark.range(5_000).select(F.col("id").alias("doc_id"), (F.col("id") % 1_000 == 7).cast("int").alias("label"))
    sample = toxicity.labelled_sample(known, 100)
    assert {r.label: (r.n, round(r.w)) for r in sample.groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect()} == {
        1: (5, 5), 0: (95, 4_995)}
    # Made-up texts.
    texts = sample.withColumn("text", F.concat(F.when(F.col("label") == 1, "you stupid idiot ").otherwise("a calm day "), F.col("doc_id").cast("string")))
    assert toxicity.fit(texts, weight_col="weight").trees is not None


def test_pipeline_stages_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    left = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, folder)
        assert after.columns == documents.columns, name
        assert 0 < after.count() <= left.count()
        left = after
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == left.select("doc_id").distinct().count()
