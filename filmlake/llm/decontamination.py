"""Find benchmark items inside training documents.

An item is a few dozen words and may lie in a document of thousands, so their
Jaccard similarity says little.  Each document is first reduced to the shingles that
occur in any item, which leaves its containment of every item as it was.  What is
left is then searched by MinHash within partitions by size: knowing both sizes, the
similarity that a contained item must reach is known, and so is the number of hash
functions that find it.  Exact containment of the shingles decides.

An item shorter than a shingle is found by its whole word sequence.  In scripts that put
no spaces between words every character counts as a word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.frames import batch, bound_batches, row_key
from filmlake.llm.minhash_dedup import signatures
from filmlake.llm.words import PLAIN, Words, distinct, mix, runs, shingles, slices, word_hashes

SHINGLE = 5
#: Items are searched in blocks of at most this many words, which bounds what is broadcast.
BLOCK_WORDS = 1_000_000
#: An item that is contained is missed with at most this probability.
MISSED = 1e-6
#: Where a document would need more hash functions, the items that share a shingle with it are verified instead.
MAX_COORDINATES = 256

_MATCHES = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("item_id", pa.int64()), ("n_shared", pa.int32()), ("containment", pa.float64()),
])
_PRESENT_BITS = 24
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


class Index(NamedTuple):
    """A block of items: their shingle sets, and signatures sorted for probing."""

    item_ids: np.ndarray
    sets: Words
    vocabulary: np.ndarray
    present: np.ndarray
    holders: Words  # for each shingle of the vocabulary, the items that hold it
    keys: np.ndarray
    items: np.ndarray
    short: dict[int, Words]  # by number of words, the sorted hashes of shorter items and where each one's ids start
    short_ids: dict[int, np.ndarray]


def _words(texts: pa.Array) -> Words:
    """The words of each text, without case and ASCII punctuation."""
    if pc.any(pc.match_substring_regex(texts, _UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    return word_hashes(texts, PLAIN)


def _coordinates(doc_size: np.ndarray | int, item_size: np.ndarray | int, threshold: float):
    """Hash functions that find an item of at least ``item_size`` in a document of up to ``doc_size`` shingles."""
    least = np.minimum(threshold * item_size / np.maximum(doc_size + (1 - threshold) * item_size, 1), 0.999)
    return np.ceil(math.log(MISSED) / np.log1p(-least)).astype(np.int64)


def _key(coordinate: np.ndarray, value: np.ndarray) -> np.ndarray:
    return mix((coordinate.astype(np.uint64) << np.uint64(32)) | value.astype(np.uint64))


def build_index(item_ids: list[int], texts: list[str], least_words: int = 1) -> Index | None:
    """Index a block of items; those without words, or with fewer than ``least_words``, are left out."""
    words = _words(pa.array(texts, pa.string()))
    counts, ids = np.diff(words.first), np.array(item_ids, np.int64)
    long = (counts >= SHINGLE) & (counts >= least_words)
    short, short_ids = {}, {}
    for width in range(max(least_words, 1), SHINGLE):
        if len(some := np.flatnonzero(counts == width)):
            hashes = runs(words.hashes, width)[words.first[some]]
            order = np.argsort(hashes, kind="stable")
            known, first = np.unique(hashes[order], return_index=True)
            short[width], short_ids[width] = Words(known, np.append(first, len(some))), ids[some[order]]
    if not long.any() and not short:
        return None
    sets = distinct(shingles(words, SHINGLE))
    sets = Words(
        np.concatenate([np.empty(0, np.uint64), *(sets.hashes[sets.first[i] : sets.first[i + 1]] for i in np.flatnonzero(long))]),
        np.concatenate([[0], np.cumsum(np.diff(sets.first)[long])]),
    )
    n = len(sets.first) - 1
    owner = np.repeat(np.arange(n), np.diff(sets.first))
    order = np.argsort(sets.hashes, kind="stable")
    vocabulary, first = np.unique(sets.hashes[order], return_index=True)
    present = np.zeros(1 << _PRESENT_BITS, bool)
    present[vocabulary >> np.uint64(64 - _PRESENT_BITS)] = True
    signature = signatures(sets, MAX_COORDINATES) if n else np.empty((MAX_COORDINATES, 0), np.uint32)
    keys = _key(np.arange(MAX_COORDINATES)[:, None], signature).ravel()
    by_key = np.argsort(keys)
    return Index(ids[long], sets, vocabulary, present,
                 Words(owner[order], np.append(first, len(order))), keys[by_key], np.tile(np.arange(n), MAX_COORDINATES)[by_key], short, short_ids)


def _candidates(index: Index, found: np.ndarray, threshold: float) -> np.ndarray:
    """Items that the document may contain, given its distinct shingles that occur in any item."""
    sizes = np.diff(index.sets.first)
    # Partitions by size: documents up to the next power of two, items from the last one.
    doc_size, item_size = 1 << int(len(found) - 1).bit_length(), 1 << np.log2(sizes).astype(np.int64)
    need = _coordinates(doc_size, item_size, threshold)
    need[sizes * threshold > len(found)] = 0
    searched = np.where(need <= MAX_COORDINATES, need, 0)
    n = int(searched.max(initial=0))
    signature = signatures(Words(found, np.array([0, len(found)])), n)[:, 0] if n else np.empty(0, np.uint32)
    probes = _key(np.arange(n), signature)
    a, b = np.searchsorted(index.keys, probes), np.searchsorted(index.keys, probes, "right")
    hits = [index.items[i:j][searched[index.items[i:j]] > k] for k, (i, j) in enumerate(zip(a, b)) if i < j]
    if (need > MAX_COORDINATES).any():
        at = np.searchsorted(index.vocabulary, found)
        sharing = np.unique(np.concatenate([index.holders.hashes[index.holders.first[i] : index.holders.first[i + 1]] for i in at]))
        hits.append(sharing[need[sharing] > MAX_COORDINATES])
    return np.unique(np.concatenate(hits)) if hits else np.empty(0, np.int64)


def _short_items(words: Words, index: Index) -> Iterator[tuple[int, int]]:
    """Give (row, item) for every short item whose words stand in a row."""
    for width, (known, first) in index.short.items():
        hashes = runs(words.hashes, width)
        at = np.searchsorted(known, hashes).clip(0, len(known) - 1)
        places = np.flatnonzero(known[at] == hashes)
        row = np.searchsorted(words.first, places, "right") - 1
        inside = places + width <= words.first[row + 1]
        for r, k in np.unique(np.stack([row[inside], at[places[inside]]]), axis=1).T:
            for item in index.short_ids[width][first[k] : first[k + 1]]:
                yield int(r), int(item)


def search(texts: pa.Array, index: Index, threshold: float) -> Iterator[tuple[int, int, int, float]]:
    """Give (row, item, shared shingles, containment) for every item contained in a text."""
    for start, some in slices(texts):
        words = _words(some)
        for r, item in _short_items(words, index):
            yield start + r, item, 1, 1.0
        if not len(index.vocabulary):
            continue
        all_of = shingles(words, SHINGLE)
        maybe = np.flatnonzero(index.present[all_of.hashes >> np.uint64(64 - _PRESENT_BITS)])
        at = np.searchsorted(index.vocabulary, all_of.hashes[maybe]).clip(0, len(index.vocabulary) - 1)
        maybe = maybe[index.vocabulary[at] == all_of.hashes[maybe]]
        row = np.searchsorted(all_of.first, maybe, "right") - 1
        rows, first = np.unique(row, return_index=True)
        for r, places in zip(rows, np.split(maybe, first[1:])):
            found = np.unique(all_of.hashes[places])
            for i in _candidates(index, found, threshold):
                item = index.sets.hashes[index.sets.first[i] : index.sets.first[i + 1]]
                shared = int(np.isin(item, found, assume_unique=True).sum())
                if shared >= threshold * len(item):
                    yield start + int(r), int(index.item_ids[i]), shared, shared / len(item)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, least_words: int) -> Iterator[Index]:
    """Read the items in blocks, so that neither the driver nor a broadcast holds all of a large benchmark."""
    ids, texts, size = [], [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    for item_id, text in rows.toLocalIterator():
        most = len(text.split()) + (0 if text.isascii() else len(text))
        if size and size + most > BLOCK_WORDS:
            if index := build_index(ids, texts, least_words):
                yield index
            ids, texts, size = [], [], 0
        ids.append(-1 if item_id is None else item_id)
        texts.append(text)
        size += most
    if ids and (index := build_index(ids, texts, least_words)):
        yield index


def contained_items(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.8, least_words: int = 1,
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds ``threshold`` or more of the five-word shingles.

    Returns ``doc_id, text_key, item_id, n_shared, containment``.  Case and ASCII
    punctuation don't count.  An item of fewer than five words is contained where all its
    words stand in a row, and counts as one shingle; ``least_words`` leaves out items with
    fewer words.  A null text contains nothing, and an item without words is never found.
    Items without an id come out as -1.  Repeated rows give repeated pairs.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(*row_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    fields = "doc_id long, text_key long, item_id long, n_shared int, containment double"
    found = spark.createDataFrame([], fields)
    for index in _blocks(benchmark, item_id_col, item_text_col, least_words):
        shared = spark.sparkContext.broadcast(index)

        def pairs(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if hits := list(search(b.column(2), shared.value, threshold)):
                    row, *rest = zip(*hits)
                    yield batch(_MATCHES, b.column(0).take(pa.array(row)), b.column(1).take(pa.array(row)), *rest)

        found = found.union(rows.mapInArrow(pairs, fields))
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.8, least_words: int = SHINGLE,
) -> DataFrame:
    """``docs`` without those that contain a benchmark item, as ``contained_items`` finds them; all columns stay.

    Shorter items than ``least_words`` are no reason to drop a document: an answer such as
    a name or a number stands in many texts that have nothing to do with the benchmark.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    text_at = docs.columns.index(text_col)
    for index in _blocks(benchmark, item_id_col, item_text_col, least_words):
        shared = spark.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                keep = np.ones(b.num_rows, bool)
                keep[[row for row, *_ in search(b.column(text_at), shared.value, threshold)]] = False
                yield b.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
