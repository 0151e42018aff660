"""Phrases whose words belong together, counted through prefix-free parsing.

Chosen words cut the text into chunks that overlap by one word less than the longest
phrase.  As the text itself says where the cuts are, repeated passages give the same
chunks wherever they occur.  Each distinct chunk is kept once with its frequency, and a
phrase is counted in the one chunk in which it starts, times that frequency.

Phrases are counted from short to long.  A longer one can only be frequent if both
phrases that are one word shorter are, which a bitmap of fixed size tells every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.frames import batch, bound_batches, stored
from filmlake.llm.words import mix, runs, word_hashes

#: One word in so many ends a chunk.
CHUNK_WORDS = 16
#: Frequent phrases are marked in 2^27 bits, 16 MB.  With very many of them more phrases are
#: counted in vain, which costs time and changes no result.
FILTER_BITS = 27
#: A task holds at most so many different chunks, and so many bytes of chunks, before it hands their counts on.
HELD, COUNTED_BYTES = 400_000, 16 << 20

#: A-Z to a-z, the marks and line breaks that end a piece to a line feed, and the tab to a space.
_PIECES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
_CHUNKS = pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("own", pa.int32()), ("times", pa.int64())])
_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())])
_MARKS = pa.schema([("word", pa.int64()), ("bits", pa.int64())])
_SHIFT = np.uint64(64 - FILTER_BITS)


def _parse(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    """Distinct chunks of each batch of ``lang, text`` with the words that are their own and their frequency."""
    for rows in batches:
        found: Counter = Counter()
        for lang, text in zip(rows.column(0).to_pylist(), rows.column(1)):
            for piece in (text.as_py() or "").encode().translate(_PIECES).split(b"\n"):
                words = piece.split()
                start = 0
                for end in [i for i, w in enumerate(words, 1) if crc32(w) % CHUNK_WORDS == 0 or i == len(words)]:
                    found[lang, b" ".join(words[start : end + overlap]), end - start] += 1
                    start = end
            if len(found) >= HELD:
                yield batch(_CHUNKS, *zip(*found), list(found.values()))
                found.clear()
        if found:
            yield batch(_CHUNKS, *zip(*found), list(found.values()))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches put together to tables of at most ``COUNTED_BYTES`` or one batch more."""
    held, size = [], 0
    for rows in batches:
        held.append(rows)
        size += rows.nbytes
        if size >= COUNTED_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    names = [xxhash.xxh3_64_intdigest(x.encode()) for x in coded.dictionary.to_pylist()]
    return np.array(names, np.uint64)[coded.indices.to_numpy()]


def _count(batches: Iterator[pa.RecordBatch], size: int, frequent) -> Iterator[pa.RecordBatch]:
    """Frequencies of the phrases of ``size`` words whose two parts of one word less may be frequent."""
    for rows in _gathered(batches):
        langs, chunks = rows.column(0).chunk(0), rows.column(1).chunk(0)
        own, times = rows.column(2).to_numpy(), rows.column(3).to_numpy()
        words = word_hashes(chunks)
        row = np.repeat(np.arange(len(own)), np.diff(words.first))
        place = np.arange(len(row)) - words.first[row]
        at = np.flatnonzero((place < own[row]) & (place + size <= np.diff(words.first)[row]))
        lang = _lang_hashes(langs)[row[at]]
        if frequent is not None:
            part = runs(words.hashes, size - 1)
            for shift in (0, 1):
                mark = mix(part[at + shift] ^ lang) >> _SHIFT
                likely = (frequent.value[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                at, lang = at[likely], lang[likely]
        if not len(at):
            continue
        keys = runs(words.hashes, size)[at] ^ lang
        order = np.argsort(keys, kind="stable")
        new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        counts = np.add.reduceat(times[row[at[order]]], new)
        first = np.sort(order[new])  # in the order of the text, and counts likewise
        counts = counts[np.argsort(order[new])]
        yield batch(_PHRASES, langs.take(pa.array(row[at[first]])), _texts(chunks, at[first], size), counts)


def _texts(chunks: pa.Array, at: np.ndarray, size: int) -> pa.Array:
    """The text of the ``size`` words from each word number on; a chunk has single spaces between its words."""
    offsets = np.frombuffer(chunks.buffers()[1], np.int32)[chunks.offset : chunks.offset + len(chunks) + 1]
    data = np.frombuffer(chunks.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    gaps = np.flatnonzero(data == 32)
    starts = np.sort(np.concatenate([gaps + 1, offsets[:-1] - offsets[0]]))
    ends = np.sort(np.concatenate([gaps, offsets[1:] - offsets[0]]))
    start, length = starts[at], ends[at + size - 1] - starts[at]
    to = np.concatenate([[0], np.cumsum(length)])
    picked = data[np.arange(to[-1]) + np.repeat(start - to[:-1], length)]
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(to.astype(np.int32)), pa.py_buffer(picked))


def _mark(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bit of each phrase of ``lang, phrase``, as the number of its 64-bit word and that word."""
    for rows in batches:
        mark = mix(runs(word_hashes(rows.column(1)).hashes, size)[::size] ^ _lang_hashes(rows.column(0))) >> _SHIFT
        yield batch(_MARKS, (mark >> np.uint64(6)).astype(np.int64), (np.uint64(1) << (mark & np.uint64(63))).view(np.int64))


def _bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """The marks of all ``phrases``, put together by Spark in 64-bit words of which there are 2^21 at most."""
    marks = phrases.select("lang", "phrase").mapInArrow(lambda b: _mark(b, size), "word long, bits long")
    table = marks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    words[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return words.view(np.uint8)


def phrase_counts(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Frequencies of all phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns two tables: ``lang, phrase, size, f`` and, per language, ``lang, n`` with the
    number of all its words.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    chunks = docs.select(lang.alias("lang"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        lambda b: _parse(b, longest - 1), "lang string, chunk string, own int, times long")
    dictionary = stored(chunks.groupBy("lang", "chunk", "own").agg(F.sum("times").alias("times")))
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    levels: list[DataFrame] = []
    for size in range(1, longest + 1):
        frequent = spark.sparkContext.broadcast(_bitmap(levels[-1], size - 1)) if levels else None
        counted = dictionary.mapInArrow(lambda b, size=size, frequent=frequent: _count(b, size, frequent), "lang string, phrase string, f long")
        levels.append(stored(counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)))
    every = None
    for size, level in enumerate(levels, 1):
        level = level.select("lang", "phrase", F.lit(size).alias("size"), "f")
        every = level if every is None else every.unionByName(level)
    return every, totals


def collocations(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30, inside: int = 80, top: int = 2000,
) -> DataFrame:
    """The phrases of each language that occur most often where their parts do.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  A piece of text ends at
    ``. , ; : ! ?`` and at line breaks, a word at spaces and tabs, and A-Z are
    lower-cased.  Phrases have two to ``longest`` words and occur ``a >= least`` times.
    Cutting one into parts that occur ``l`` and ``r`` times gives a score of a million
    times ``2a / (l + r)``, rounded down; its worst cut counts, of equal ones the first.
    A phrase is left out if a longer one holds it and has at least ``inside`` percent
    of its occurrences.  ``n`` is the number of words in the language.

    Equal scores go by ``a``, then by the bytes of the phrase.  A null text is empty, and
    texts without a language count as ``und``.  Repeated rows count each time.
    """
    every, totals = phrase_counts(docs, text_col=text_col, lang_col=lang_col, longest=longest, least=least)
    phrases = every.where("size > 1")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).selectExpr(
        "lang", "phrase", "f as a", "k", "substring_index(phrase, ' ', k) as head", "substring_index(phrase, ' ', k - size) as tail")
    heads = every.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = every.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    scored = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn(
        "score", F.expr("(cast(a as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + r)"))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))
    parts = phrases.where("size > 2").selectExpr("lang", "f", "size", "split(phrase, ' ') as words").withColumn(
        "part", F.explode(F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))")))
    longer = parts.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("f").alias("longer"))
    own = worst.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or cast(longer as decimal(19, 0)) * 100 < cast(a as decimal(19, 0)) * {int(inside)}"))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
