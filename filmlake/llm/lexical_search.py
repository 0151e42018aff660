"""Ranked search of documents for the terms of many items, exact and in batches.

Items and documents are arranged in trees of similar ones.  Each node holds, for every
term, the largest weight below it, so the product of two nodes bounds the score of every
item under one with every document under the other.  Where that is less than the weakest
score that the items still need, the whole pair of nodes is passed over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.frames import batch, bound_batches, stored
from filmlake.llm.words import PLAIN, slices, word_hashes

#: Items are searched in blocks of at most this many words, or of one item, which bounds what is broadcast.
BLOCK_WORDS = 200_000
#: Items and documents that meet in one pair of trees, and the terms of those documents, repeats in other documents included.
TREE_ROWS, TREE_TERMS = 256, 50_000
LEAF, FANOUT = 8, 4

_VECTORS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("tf", pa.list_(pa.int32()))])
_HITS = pa.schema([("item", pa.int32()), ("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


class Items(NamedTuple):
    """A block of items: how often item r holds the terms from first[r] to first[r + 1]."""

    ids: list
    vocabulary: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    first: np.ndarray


def _term_counts(terms: np.ndarray, row: np.ndarray, rows: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each row with their counts, and where each row starts."""
    pairs, counts = np.unique(row * size + terms, return_counts=True)
    return pairs % size, counts, np.searchsorted(pairs, np.arange(rows + 1) * size)


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """Read the items block by block; those without a term are left out."""

    def block(held: list) -> Items:
        words = word_hashes(pa.array([text for _, text in held], pa.string()), PLAIN)
        vocabulary, terms = np.unique(words.hashes, return_inverse=True)
        row = np.repeat(np.arange(len(held)), np.diff(words.first))
        return Items([i for i, _ in held], vocabulary, *_term_counts(terms, row, len(held), max(1, len(vocabulary))))

    held, size = [], 0
    for item_id, text in items.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).where(F.col(text_col).isNotNull()).toLocalIterator():
        words = len(word_hashes(pa.array([text]), PLAIN).hashes)
        if held and size + words > BLOCK_WORDS:
            yield block(held)
            held, size = [], 0
        if words:
            held.append((item_id, text))
            size += words
    if held:
        yield block(held)


def _vectors(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """The number of terms of each document, and how often it holds those that are in the vocabulary."""
    known = vocabulary.value
    for rows in batches:
        for start, texts in slices(rows.column(1)):
            words = word_hashes(texts, PLAIN)
            at = np.searchsorted(known, words.hashes).clip(0, len(known) - 1)
            hit = np.flatnonzero(known[at] == words.hashes)
            row = np.searchsorted(words.first, hit, "right") - 1
            terms, counts, first = _term_counts(at[hit], row, len(texts), len(known))
            lists = [pa.ListArray.from_arrays(first.astype(np.int32), x.astype(np.int32)) for x in (terms, counts)]
            yield batch(_VECTORS, rows.column(0).slice(start, len(texts)), np.diff(words.first), *lists)


def _similar_order(points: np.ndarray) -> np.ndarray:
    """An order of the rows in which neighbours are similar: halves are parted along their longest extent."""
    out, todo = [], [np.arange(len(points))]
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            out.append(own)
            continue
        some = points[own]
        far = some[np.argmax(((some - some[0]) ** 2).sum(1))]
        along = np.argsort((some - far) @ (some[np.argmax(((some - far) ** 2).sum(1))] - far), kind="stable")
        todo += [own[along[len(own) // 2 :]], own[along[: len(own) // 2]]]
    return np.concatenate(out)


def _levels(rows: np.ndarray) -> list[np.ndarray]:
    """The maxima of each node, from the root down to the leaves of ``LEAF`` neighbouring rows."""
    levels = [np.maximum.reduceat(rows, np.arange(0, len(rows), LEAF))]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FANOUT)))
    return levels


def _promising(items: list[np.ndarray], docs: list[np.ndarray], needed: np.ndarray) -> np.ndarray:
    """Which leaves of items and documents may hold a score that counts; ``needed`` is each item's weakest."""
    needs = [np.minimum.reduceat(needed, np.arange(0, len(needed), LEAF))]
    while len(needs) < len(items):
        needs.insert(0, np.minimum.reduceat(needs[0], np.arange(0, len(needs[0]), FANOUT)))
    depth = max(len(items), len(docs))
    alive = np.ones((1, 1), bool)
    for level in range(depth):
        i, d = max(0, level - depth + len(items)), max(0, level - depth + len(docs))
        above = [np.arange(len(tree[at])) // FANOUT if len(tree[at]) > size else np.arange(size) for tree, at, size in zip((items, docs), (i, d), alive.shape)]
        alive = alive[np.ix_(*above)]
        own, other = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        bound = items[i][own] @ docs[d][other].T
        alive[np.ix_(own, other)] &= (bound >= needs[i][own][:, None]) & (bound > 0)
    return alive


class _Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.scores = [np.empty(0, np.int64)] * items
        self.docs = [np.empty(0, np.int64)] * items
        self.needed = np.ones(items)

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.needed[item]
        if good.any():
            scores = np.concatenate([self.scores[item], scores[good].astype(np.int64)])
            docs = np.concatenate([self.docs[item], docs[good]])
            order = np.lexsort((docs, -scores))[: self.top]
            self.scores[item], self.docs[item] = scores[order], docs[order]
            if len(order) == self.top:
                self.needed[item] = scores[order[-1]]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Documents in groups that fit one tree: ids, lengths, all their terms with counts, and each one's first."""
    for rows in batches:
        ids, n = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        first = rows.column(2).offsets.to_numpy()
        terms, tf = rows.column(2).values.to_numpy(), rows.column(3).values.to_numpy()
        start = 0
        while start < len(ids):
            stop = min(start + TREE_ROWS, max(start + 1, int(np.searchsorted(first, first[start] + TREE_TERMS, "right")) - 1), len(ids))
            a, b = first[start], first[stop]
            yield ids[start:stop], n[start:stop], terms[a:b], tf[a:b], first[start : stop + 1] - a
            start = stop


def _search(batches: Iterator[pa.RecordBatch], shared, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for every item."""
    items, weights, n_docs, n_terms = shared.value
    size = len(items.vocabulary)
    item_weights = items.counts * weights[items.terms]
    longest = np.add.reduceat(item_weights, items.first[:-1]).max()
    # Products and sums of whole numbers are exact in doubles up to 2^53; no document weight reaches a million.
    number = np.float64 if int(longest) * 1_000_000 < 1 << 53 else np.int64
    directions = np.random.default_rng(7).standard_normal((size, 16))
    points = np.add.reduceat(item_weights[:, None] * directions[items.terms], items.first[:-1])
    order = _similar_order(points)
    groups = [order[i : i + TREE_ROWS] for i in range(0, len(order), TREE_ROWS)]
    best = _Best(len(order), top)
    place = np.full(size, -1)
    for ids, n, terms, tf, first in _chunks(batches):
        m = 75 + 25 * n * n_docs // n_terms
        row = np.repeat(np.arange(len(ids)), np.diff(first))
        value = 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 12 * m[row])
        used, column = np.unique(terms, return_inverse=True)
        docs = np.zeros((len(ids), len(used)), number)
        docs[row, column] = value
        alike = _similar_order(docs @ directions[used])
        docs, ids = docs[alike], ids[alike]
        doc_levels = _levels(docs)
        place[used] = np.arange(len(used))
        for group in groups:
            own = np.concatenate([np.arange(items.first[i], items.first[i + 1]) for i in group])
            where = np.repeat(np.arange(len(group)), items.first[group + 1] - items.first[group])
            held = place[items.terms[own]] >= 0
            wanted = np.zeros((len(group), len(used)), number)
            wanted[where[held], place[items.terms[own[held]]]] = item_weights[own[held]]
            alive = _promising(_levels(wanted), doc_levels, best.needed[group])
            for leaf in np.flatnonzero(alive.any(1)):
                near = np.flatnonzero(np.repeat(alive[leaf], LEAF)[: len(ids)])
                some = slice(leaf * LEAF, (leaf + 1) * LEAF)
                for item, scores in zip(group[some], wanted[some] @ docs[near].T):
                    best.add(item, scores, ids[near])
        place[used] = -1
    counts = [len(x) for x in best.docs]
    if sum(counts):
        found = np.repeat(np.arange(len(counts)), counts)
        yield batch(_HITS, found.astype(np.int32), [items.ids[i] for i in found], np.concatenate(best.docs), np.concatenate(best.scores))


def ranked_documents(
    docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", top: int = 20,
) -> DataFrame:
    """The ``top`` documents with the highest scores for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of all other than ASCII characters;
    A-Z are lower-cased.  A rare term weighs more, and so does one that is frequent in a
    short document.  All is whole numbers: with N documents that have a term, L terms in
    all of them and n in one, a document's term that occurs tf times counts
    10^9 tf / (1000 tf + 12 m), where m = 75 + 25 n N / L, and a term of df documents
    weighs 1000 ln((2 N + 2) / (2 df + 1)); quotients and weights are rounded down.

    Only scores above 0 count, and equal ones go by ascending id.  Null and empty texts
    have no terms.  Documents without an id are left out of everything.  An item that is
    there twice is answered twice.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    answers = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _item_blocks(items, item_id_col, item_text_col):
        vocabulary = spark.sparkContext.broadcast(block.vocabulary)
        vectors = stored(texts.mapInArrow(lambda b, v=vocabulary: _vectors(b, v), "doc_id long, n long, terms array<int>, tf array<int>"))
        n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not n_terms:
            break
        frequencies = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # at most the vocabulary
        df = np.zeros(len(block.vocabulary), np.int64)
        df[frequencies.column("term").to_numpy()] = frequencies.column("count").to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in df], np.int64)
        shared = spark.sparkContext.broadcast((block, weights, n_docs, n_terms))
        hits = vectors.where(F.size("terms") > 0).mapInArrow(lambda b, s=shared: _search(b, s, top), "item int, item_id long, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        answers = answers.unionByName(hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).drop("item"))
    return answers
