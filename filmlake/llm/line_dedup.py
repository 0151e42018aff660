"""Drop boilerplate lines that recur across documents.

Hashes of lines are range-partitioned and sorted by hash, then by document from
the largest id down, then by position.  A task streams over its range and needs to
remember only a few documents of the current line.  Because document ids are part
of the range, a very common line spreads over many tasks; what a range holds of a
line that may go on in its neighbour is settled afterwards by aggregates.  Texts
are not moved: the result is a compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from filmlake.llm.frames import batch, bound_batches, joined, row_key, stored
from filmlake.llm.words import SPACES

_LINES = pa.schema([
    ("h", pa.binary()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("at", pa.int32()), ("n_lines", pa.int32()),
])
_FOUND = pa.schema([("kind", pa.string()), *_LINES])


def _long_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the trimmed, lower-cased lines of at least ``least`` code points."""
    for rows in batches:
        hashes, source, at, totals = [], [], [], []
        for i, text in enumerate(rows.column(2)):
            lines = (text.as_py() or "").encode().lower().split(b"\n")
            for j, line in enumerate(lines):
                line = line.strip(SPACES)
                if len(line) >= least and (len(line) >= 4 * least or len(line.decode()) >= least):
                    hashes.append(xxhash.xxh3_128_digest(line))
                    source.append(i)
                    at.append(j)
                    totals.append(len(lines))
        source = pa.array(source, pa.int32())
        yield batch(_LINES, hashes, rows.column(0).take(source), rows.column(1).take(source), at, totals)


def _judged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple]:
    """Walk over sorted lines and give those to drop, as rows of ``_FOUND``.

    A line's first document is the largest and keeps it; the lines of the next ones are
    held until ``least`` documents are seen.  A range may begin or end inside a line.
    Of these two lines it gives a count of documents and what it could not settle.
    """
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    edge = None
    for number, (h, own) in enumerate(groupby(rows, itemgetter(0))):
        docs, held = 0, []
        for doc_id, lines in groupby(own, itemgetter(1)):
            docs += 1
            if docs == 1:
                largest = doc_id
            if number == 0:
                yield from (("open", *x) for x in lines)
            elif docs < least:
                held += lines
            else:
                yield from (("drop", *x) for x in held if x[1] != largest)
                yield from (("drop", *x) for x in lines)
                held = []
        edge = ("count", h, largest, None, None, docs)
        if number == 0:
            yield edge
            edge = None
        else:
            left = held
    if edge:
        yield edge
        yield from (("open", *x) for x in left)


def _stream(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    found = _judged(batches, least)
    while some := list(islice(found, 10_000)):
        yield batch(_FOUND, *zip(*some))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        maps = []
        for n, dropped in zip(rows.column(2).to_pylist(), rows.column(3).to_pylist()):
            keep = np.ones(n, bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns[:3], pa.array(maps, pa.binary())], names=["doc_id", "text_key", "n_lines", "keep"])


def keep_bitmaps(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, least_docs: int = 5
) -> DataFrame:
    """Which lines to keep, for every text that loses some: ``doc_id, text_key, n_lines, keep``.

    ``keep`` is a zlib-compressed bitmap, lowest bit first, of the text's lines.  A line
    is compared without outer white space and with A-Z lower-cased.  One of ``least_chars``
    code points or more that is found in ``least_docs`` documents or more stays in the
    document with the largest id alone, there wherever it occurs.
    """
    bound_batches(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(*row_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    fields = "h binary, doc_id long, text_key long, at int, n_lines int"
    lines = stored(texts.mapInArrow(lambda b: _long_lines(b, least_chars), fields))
    order = ["h", F.desc("doc_id")]
    found = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order, "at").mapInArrow(
        lambda b: _stream(b, least_docs), f"kind string, {fields}"))
    # At most two rows for each range.
    totals = found.where("kind = 'count'").groupBy("h").agg(F.sum("n_lines").alias("docs"), F.max("doc_id").alias("largest"))
    settled = found.where("kind = 'open'").join(totals, "h").where((F.col("docs") >= least_docs) & (F.col("doc_id") < F.col("largest")))
    place = ["doc_id", "text_key", "n_lines", "at"]
    dropped = found.where("kind = 'drop'").select(place).union(settled.select(place))
    return dropped.groupBy("doc_id", "text_key", "n_lines").agg(F.collect_set("at").alias("dropped")).mapInArrow(
        _bitmaps, "doc_id long, text_key long, n_lines int, keep binary")


def _apply(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        texts, totals, dropped = [], [], []
        for text, keep in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
            totals.append((text or "").count("\n") + 1)
            dropped.append(0)
            if keep:
                kept = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=totals[-1], bitorder="little")
                dropped[-1] = totals[-1] - int(kept.sum())
                text = "\n".join(line for line, k in zip(text.split("\n"), kept) if k)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], names=names)


def drop_repeated_lines(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, least_docs: int = 5
) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` rules out, and with ``n_lines`` and ``n_dropped``.

    One row per input row, with all its columns; columns of these two names are replaced.
    Lines end at \\n and are otherwise unchanged; a null or empty text is one empty line
    and comes back as it is.  A row without an id keeps all lines and counts for none.
    Rows that repeat an id are one document.
    """
    added = ["n_lines", "n_dropped"]
    docs = docs.drop(*added)
    maps = keep_bitmaps(docs, id_col=id_col, text_col=text_col, least_chars=least_chars, least_docs=least_docs)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("others")
    rows = docs.select(*row_key(id_col, text_col), others, F.col(text_col).cast("string").alias("text"))
    rows = joined(rows, stored(maps.drop("n_lines")), ["doc_id", "text_key"], "left").select("others", "text", "keep")
    schema = StructType([rows.schema["others"], rows.schema["text"], *(StructField(c, LongType()) for c in added)])
    names = schema.names
    done = rows.mapInArrow(lambda b: _apply(b, names), schema)
    return done.select(*[F.col("text").alias(c) if c == text_col else F.col(f"others.`{c}`") for c in docs.columns], *added)
