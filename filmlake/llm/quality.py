"""Score texts by how surprising they are to a language model of trusted text.

The model predicts each byte from the four before it, over an alphabet of 48
classes, by interpolated modified Kneser-Ney smoothing.  Its counts stay in tables
that grow with the trusted text and are spread over the cluster by sequence; only
the part for up to three classes, 48^3 rows at most, is sent to every task.

Texts are packed into blocks.  A block asks once for each sequence it holds, the
counts are joined to the sequences asked for, and the answers return to the block,
where they are added up for each text.  A language's threshold is a quantile of the
perplexities of trusted texts that were kept out of the counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.frames import batch, bound_batches, joined, row_key, stored
from filmlake.llm.words import slices

CLASSES, ORDER = 48, 5
#: Sequences of up to this many classes are few enough to be sent to every task.
SENT_ORDER = 3
EDGE = 0  # stands before and after each text
_GAP = bytes([EDGE]) * (ORDER - 1)
#: Bytes of text in a block, and how many of them are worked on at once.
BLOCK_BYTES, STEP = 32 << 20, 1 << 20
#: One trusted text in so many, by hash, sets thresholds and is not learned from.
HELD_OUT = 5
#: An answer is one number: the sequence, then its surprise in steps of 1 / UNIT in the last SURPRISE_BITS bits.
UNIT, SURPRISE_BITS = 10_000, 20

_BLOCKS = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("text_key", pa.list_(pa.int64())), ("lang", pa.list_(pa.string())),
    ("trusted", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary()),
    ("sequences", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())),
])
_SCORES = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("lang", pa.string()), ("trusted", pa.bool_()), ("perplexity", pa.float64()),
])


def _alphabet() -> bytes:
    """Byte classes: letters one each, capitals together, digits together, the frequent marks one each.

    The bytes of other characters are told apart by their low bits, which separates
    the accented letters of European languages.
    """
    table = np.full(256, 34, np.uint8)
    table[97:123] = np.arange(1, 27)
    table[65:91] = 27
    table[48:58] = 28
    for i, marks in enumerate((b" ", b"\n\r", b".", b",", b"'\"-:;()")):
        table[list(marks)] = 29 + i
    table[128:192] = 35 + np.arange(64) % 11
    table[192:256] = np.where(np.arange(192, 256) < 0xC4, 46, 47)
    return table.tobytes()


_CLASS = _alphabet()


def encoded(texts: list[bytes]) -> bytes:
    """The classes of all texts in one string, with edges before, between and after them."""
    return _GAP + b"".join(t.translate(_CLASS) + _GAP for t in texts)


def sequences(codes: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The sequence that ends at each place after the first edges, as one number, in steps.

    Yields the first place of a step, its sequences, and which of them end in a byte or
    in the edge that closes a text; the other edges only keep texts apart.
    """
    values = np.frombuffer(codes, np.uint8)
    for start in range(0, len(values) - ORDER + 1, STEP):
        part = values[start : start + STEP + ORDER - 1]
        n = len(part) - ORDER + 1
        total = np.zeros(n, np.int64)
        for place in range(ORDER):
            total *= CLASSES
            total += part[place : place + n]
        yield start, total, total % CLASSES**2 != EDGE


def _summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with the sums of their counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def _block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for some texts: their classes, and each sequence in them with its count in the texts to learn from.

    Takes the texts out of ``parts`` and lets go of each copy once the next one is made.
    """
    rows = pa.Table.from_batches(parts).combine_chunks()
    parts.clear()
    doc_id, text_key, lang, trusted, texts = (pa.concat_arrays(c.chunks) for c in rows.columns)
    own = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    del rows, texts
    lengths = np.array([len(t) for t in own], np.int64)
    codes = encoded(own)
    del own
    pa.default_memory_pool().release_unused()
    learned = trusted.to_numpy(zero_copy_only=False) & (text_key.to_numpy() % HELD_OUT != 0)
    marked = np.repeat(learned, lengths + ORDER - 1)
    values, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for start, found, real in sequences(codes):
        twice = found[real] * 2 + marked[start : start + len(found)][real]
        new, n = np.unique(twice, return_counts=True)
        values, counts = _summed(np.append(values, new >> 1), np.append(counts, n * (new & 1)))
    return batch(
        _BLOCKS, [int.from_bytes(os.urandom(8), "little", signed=True)], *(pa.ListArray.from_arrays([0, len(lengths)], c) for c in (doc_id, text_key, lang, trusted)),
        [lengths], [zstandard.compress(codes, 9)], [values.astype(np.int32)], [counts.astype(np.int32)])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for rows in batches:
        for start, texts in slices(rows.column(4)):
            held.append(rows.slice(start, len(texts)))
            size += pc.sum(pc.binary_length(texts)).as_py() or 0
            if size >= BLOCK_BYTES:
                yield _block(held)
                held, size = [], 0
    if held:
        yield _block(held)


def discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """What is taken from counts of one, two, and three or more, given how many counts are one to four."""
    base = ones / max(ones + 2 * twos, 1)
    steps = [k - (k + 1) * base * after / now if now else 0.5 for k, now, after in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]
    return [min(max(x, 0.1), k - 0.1) for k, x in enumerate(steps, 1)]


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Probabilities of the last class of each sequence, from counts with one axis for each place.

    Below the top order a sequence counts once for each class seen before it.  Each
    order takes a discount from its counts and hands what it took to the next lower order.
    """
    levels = [counts.astype(np.float64)]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(axis=0).astype(np.float64))
    p = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for level in reversed(levels):
        steps = discounts(*((level == k).sum() for k in (1, 2, 3, 4)))
        taken = np.select([level >= 3, level == 2, level == 1], [steps[2], steps[1], steps[0]], 0.0)
        total = level.sum(axis=-1, keepdims=True)
        seen = total > 0
        p = np.where(seen, (level - taken + taken.sum(axis=-1, keepdims=True) * p) / np.where(seen, total, 1), p)
    return p


def probabilities(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """``sequence, p`` for each of the distinct sequences ``wanted``, given ``sequence, n`` of the trusted text."""
    spark = wanted.sparkSession
    found = wanted.withColumn("p", F.lit(0.0)).withColumn("rest", F.lit(1.0))
    for order in range(ORDER, SENT_ORDER, -1):
        few = {r.n: r["count"] for r in counts.groupBy(F.least("n", F.lit(5)).alias("n")).count().collect()}
        one, two, more = discounts(*(few.get(k, 0) for k in (1, 2, 3, 4)))
        level = counts.withColumn("taken", F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more))
        before = level.groupBy(F.expr(f"sequence div {CLASSES}").alias("context")).agg(
            F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("handed_on"))
        own = F.col("sequence") % CLASSES**order
        found = found.withColumn("own", own).withColumn("context", F.expr(f"own div {CLASSES}"))
        found = found.join(level.withColumnRenamed("sequence", "own"), "own", "left").join(before, "context", "left").select(
            "sequence", (F.col("p") + F.col("rest") * F.coalesce((F.col("n") - F.col("taken")) / F.col("total"), F.lit(0.0))).alias("p"),
            (F.col("rest") * F.coalesce("handed_on", F.lit(1.0))).alias("rest"))
        counts = stored(counts.groupBy((F.col("sequence") % CLASSES ** (order - 1)).alias("sequence")).agg(F.count("*").alias("n")))
    table = counts.toArrow()  # at most 48^3 rows
    dense = np.zeros(CLASSES**SENT_ORDER, np.int64)
    dense[table["sequence"].to_numpy()] = table["n"].to_numpy()
    lower = kneser_ney(dense.reshape((CLASSES,) * SENT_ORDER)).ravel()
    lower = spark.createDataFrame(pa.table({"own": np.arange(len(lower)), "lower": lower}))
    return found.withColumn("own", F.col("sequence") % CLASSES**SENT_ORDER).join(F.broadcast(lower), "own").select(
        "sequence", (F.col("p") + F.col("rest") * F.col("lower")).alias("p"))


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The perplexity of each text of a block, from the probabilities of the block's sequences."""
    for rows in batches:
        for i in range(len(rows)):
            doc_id, text_key, lang, trusted, lengths = (rows.column(k)[i].values for k in range(5))
            answers = np.sort(rows.column(6)[i].values.to_numpy())
            known, surprise = answers >> SURPRISE_BITS, (answers & (1 << SURPRISE_BITS) - 1) / UNIT
            lengths = lengths.to_numpy()
            bounds = np.concatenate([[0], np.cumsum(lengths + ORDER - 1)])
            total = np.zeros(len(lengths))
            for start, found, real in sequences(zstandard.decompress(rows.column(5)[i].as_py())):
                values = np.zeros(len(found) + 1)
                values[1:][real] = surprise[np.searchsorted(known, found[real])]
                sums = np.cumsum(values)
                total += np.diff(sums[(bounds - start).clip(0, len(found))])
            perplexity = pa.array(np.exp(total / (lengths + 1)), mask=lengths == 0)
            yield batch(_SCORES, doc_id, text_key, lang, trusted, perplexity)


def judged(
    docs: DataFrame, trusted: Column, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", quantile: float = 0.998,
    margin: float = 1.2,
) -> DataFrame:
    """Train on the rows of ``docs`` where ``trusted`` holds and judge all rows.

    Returns one row per input row: ``doc_id, text_key, lang, trusted, perplexity,
    threshold, accepted``.  The threshold is a quantile of the perplexities of the
    held-out trusted texts of the same language, null counting as one, times ``margin``,
    as few texts give an unsure quantile.  A language without any gets the quantile over all.

    A null or empty text has no perplexity and is accepted: it gives no evidence of
    being bad.  Without held-out trusted texts the threshold is null and everything is accepted.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(
        *row_key(id_col, text_col), F.col(lang_col).cast("string").alias("lang"), F.coalesce(trusted, F.lit(False)).alias("trusted"),
        F.col(text_col).cast("string").alias("text"))
    blocks = stored(rows.mapInArrow(
        _packed, "block long, doc_id array<long>, text_key array<long>, lang array<string>, trusted array<boolean>, lengths array<long>, "
        "codes binary, sequences array<int>, counts array<int>"))
    counts = stored(blocks.select(F.inline(F.arrays_zip("sequences", "counts"))).where("counts > 0").groupBy(
        F.col("sequences").alias("sequence")).agg(F.sum("counts").alias("n")))
    asked = blocks.select("block", F.explode("sequences").alias("sequence"))
    known = stored(probabilities(asked.select("sequence").distinct(), counts))
    answer = F.col("sequence").cast("long") * (1 << SURPRISE_BITS) + F.round(-F.log("p") * UNIT).cast("long")
    answers = asked.join(known.select("sequence", answer.alias("answer")), "sequence").groupBy("block").agg(F.collect_list("answer").alias("answers"))
    scores = stored(blocks.drop("sequences", "counts").join(answers, "block").select(
        "doc_id", "text_key", "lang", "trusted", "lengths", "codes", "answers").mapInArrow(
        _score, "doc_id long, text_key long, lang string, trusted boolean, perplexity double").unionByName(_unscored(blocks)))

    # Rounded logarithms have few distinct values, so exact quantiles take little memory.
    limit = (margin * F.exp(F.percentile(F.ceil(F.log("perplexity") * 10_000) / 10_000, F.lit(quantile)))).alias("threshold")
    good = scores.where("trusted and perplexity is not null").where(F.col("text_key") % HELD_OUT == 0)
    overall = good.agg(limit).first().threshold
    own = good.groupBy(F.col("lang").alias("of_lang")).agg(limit)
    return scores.join(own, F.col("lang").eqNullSafe(F.col("of_lang")), "left").drop("of_lang").withColumn(
        "threshold", F.coalesce("threshold", F.lit(overall).cast("double"))).withColumn(
        "accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))


def _unscored(blocks: DataFrame) -> DataFrame:
    """The texts of blocks that hold only empty texts and so ask for nothing."""
    texts = blocks.where("size(sequences) = 0").select(F.inline(F.arrays_zip("doc_id", "text_key", "lang", "trusted")))
    return texts.withColumn("perplexity", F.lit(None).cast("double"))


def drop_poor_text(
    docs: DataFrame, trusted: Column, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", quantile: float = 0.998,
    margin: float = 1.2,
) -> DataFrame:
    """``docs``, with all its columns, without the texts that are too surprising for their language."""
    found = judged(docs, trusted, id_col=id_col, text_col=text_col, lang_col=lang_col, quantile=quantile, margin=margin)
    poor = stored(found.where("not accepted").select(
        F.col("doc_id").alias("_poor_id"), F.col("text_key").alias("_poor_key"), F.col("lang").alias("_poor_lang")).distinct())
    key = F.xxhash64(docs[text_col]) == F.col("_poor_key")
    key &= docs[id_col].cast("long").eqNullSafe(F.col("_poor_id")) & docs[lang_col].cast("string").eqNullSafe(F.col("_poor_lang"))
    return joined(docs, poor, key, "left_anti")
