"""Remove passages that an earlier document already holds.

Two passes read the texts.  The first fills a count-min sketch of anchors, the
second sends only windows whose anchor the sketch estimates as repeated to an
exact grouping.  The sketch never underestimates, so no repeated window is lost.

An anchor is the five-word shingle with the smallest hash in a window.  Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so the
sketch counts about a fifth as many items as there are windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.frames import batch, bound_batches, row_key
from filmlake.llm.words import Words, mix, runs, slices, word_hashes

ANCHOR = 5
#: The sketch has two rows of 2^27 counters, which are full at two; 32 MB in all once merged.
#: It is dealt out in blocks, so that many tasks can merge it.
SKETCH_BITS, BLOCK_BITS = 27, 16

#: Windows are settled within a batch where they can be, so batches are larger here.
BATCH_BYTES = 16 << 20

_BLOCKS = pa.schema([("block", pa.int32()), ("cells", pa.binary())])
_WINDOWS = pa.schema([
    ("h", pa.int64()), ("c", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("at", pa.int32()),
    ("decided", pa.binary()),
])
_U = np.uint64


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _windows(texts: pa.Array, width: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Word hashes, the first word of each whole window, and the window's anchor."""
    words = word_hashes(texts)
    counts = np.diff(words.first)
    left = np.repeat(words.first[1:], counts) - np.arange(len(words.hashes))
    starts = np.flatnonzero(left >= width)
    anchors = runs(words.hashes, min(ANCHOR, width))
    return words, starts, _lowest(anchors, width - min(ANCHOR, width) + 1)[starts] if len(starts) else anchors[:0]


def _cells(anchors: np.ndarray) -> np.ndarray:
    """The counter of each anchor in each of the two sketch rows."""
    shift = _U(64 - SKETCH_BITS)
    return np.concatenate([anchors >> shift, (mix(anchors) >> shift) + _U(1 << SKETCH_BITS)])


def _count(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Sketch each batch: per block its non-zero counters, those at two or more listed twice."""
    for rows in batches:
        cells = []
        for _, texts in slices(rows.column(0)):
            words, starts, anchors = _windows(texts, width)
            if len(starts):
                # One row's run of windows with the same anchor meets it once.
                row = np.searchsorted(words.first, starts, "right")
                new = np.ones(len(starts), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                cells.append(_cells(anchors[new]))
        if not cells:
            continue
        cells = np.sort(np.concatenate(cells))
        third = np.zeros(len(cells), bool)
        third[2:] = cells[2:] == cells[:-2]
        cells = cells[~third]
        blocks, first = np.unique(cells >> _U(BLOCK_BITS), return_index=True)
        low = (cells & _U((1 << BLOCK_BITS) - 1)).astype("<u2")
        yield batch(_BLOCKS, blocks.astype(np.int32), [x.tobytes() for x in np.split(low, first[1:])])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of each block and keep one bit for each counter that reached two."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for rows in batches:
        for block, cells in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            cells = np.frombuffer(cells, "<u2")
            seen = once.setdefault(block, np.zeros(1 << BLOCK_BITS, bool))
            again = twice.setdefault(block, np.zeros(1 << BLOCK_BITS, bool))
            again[cells[seen[cells]]] = True
            again[cells[1:][cells[1:] == cells[:-1]]] = True
            seen[cells] = True
    for block, again in twice.items():
        yield batch(_BLOCKS, [block], [np.packbits(again, bitorder="little").tobytes()])


def _repeated(batches: Iterator[pa.RecordBatch], width: int, bits) -> Iterator[pa.RecordBatch]:
    """Windows estimated as repeated.

    Within a batch, all but the smallest id's windows are decided at once: they go out
    as one list for each text.  One row is left for each of the smallest id's windows.
    """
    for rows in batches:
        ids, keys = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        found = []
        for start, texts in slices(rows.column(2)):
            words, starts, anchors = _windows(texts, width)
            cells = _cells(anchors)
            hit = (bits.value[cells >> _U(3)] >> (cells & _U(7)).astype(np.uint8)) & 1
            starts = starts[(hit[: len(starts)] & hit[len(starts) :]).astype(bool)]
            if len(starts):
                row = np.searchsorted(words.first, starts, "right") - 1
                second = runs(words.hashes ^ _U(0xA0761D6478BD642F), width, _U(0xE7037ED1A0B428DB))[starts]
                found.append((runs(words.hashes, width)[starts], (second >> _U(32)).astype(np.uint32).view(np.int32),
                              row + start, (starts - words.first[row]).astype(np.int32)))
        if not found:
            continue
        h, c, row, at = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ids[row], c, h))
        new = np.ones(len(h), bool)
        new[1:] = (h[order][1:] != h[order][:-1]) | (c[order][1:] != c[order][:-1])
        owner = ids[row[order]]
        decided = np.empty(len(h), bool)
        decided[order] = owner > owner[new][np.cumsum(new) - 1]
        keep = ~decided  # in the order of the texts, so that their keys compress well in the shuffle
        yield batch(_WINDOWS, h[keep].view(np.int64), c[keep], ids[row[keep]], keys[row[keep]], at[keep],
                    pa.nulls(int(keep.sum()), pa.binary()))
        if decided.any():
            row, at = row[decided], at[decided]
            order = np.lexsort((at, row))
            texts, first = np.unique(row[order], return_index=True)
            yield batch(_WINDOWS, mix(texts.astype(np.uint64)).view(np.int64), pa.nulls(len(texts), pa.int32()), ids[texts],
                        keys[texts], pa.nulls(len(texts), pa.int32()),
                        [x.astype("<i4").tobytes() for x in np.split(at[order], first[1:])])


def repeated_windows(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 13) -> DataFrame:
    """Where windows of ``width`` words start that also start in a document with a smaller id.

    Returns ``doc_id, text_key, starts, lists``: one row per text that has any, the
    word positions as an array and as binary lists of 32-bit numbers.
    """
    spark = docs.sparkSession
    bound_batches(spark, BATCH_BYTES)
    texts = docs.where(F.col(id_col).isNotNull())
    counted = texts.select(F.col(text_col).cast("string")).mapInArrow(lambda b: _count(b, width), "block int, cells binary")
    merged = counted.repartition("block").mapInArrow(_merge, "block int, cells binary")
    table = np.zeros(2 << (SKETCH_BITS - 3), np.uint8)
    for block, cells in merged.collect():  # at most 4096 blocks of 8 KB
        table[block << (BLOCK_BITS - 3) : (block + 1) << (BLOCK_BITS - 3)] = np.frombuffer(cells, np.uint8)
    bits = spark.sparkContext.broadcast(table)
    windows = texts.select(*row_key(id_col, text_col), F.col(text_col).cast("string").alias("text")).mapInArrow(
        lambda b: _repeated(b, width, bits), "h long, c int, doc_id long, text_key long, at int, decided binary")
    smallest = F.min("doc_id").over(Window.partitionBy("h", "c"))
    again = windows.withColumn("smallest", smallest).where("decided is not null or (c is not null and doc_id > smallest)")
    return again.groupBy("doc_id", "text_key").agg(F.collect_list("at").alias("starts"), F.collect_list("decided").alias("lists"))


def _strip(batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    text_at = schema.get_field_index("text")
    for rows in batches:
        kept, totals, removed = [], [], []
        for text, starts, lists in zip(*(rows.column(i).to_pylist() for i in (text_at, rows.num_columns - 2, rows.num_columns - 1))):
            words = (text or "").encode().split()
            totals.append(len(words))
            if starts or lists:
                at = np.concatenate([np.array(starts, np.int32), *(np.frombuffer(x, "<i4") for x in lists)])
                edges = np.zeros(len(words) + 1, np.int32)
                at = np.unique(at)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + width, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            kept.append(b" ".join(words).decode())
            removed.append(totals[-1] - len(words))
        columns = [rows.column(i) for i in range(rows.num_columns - 2)]
        columns[text_at] = pa.array(kept, pa.string())
        yield batch(schema, *columns, totals, removed)


def remove_repeated(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 13) -> DataFrame:
    """Drop every word that lies in a window of ``width`` words which also starts in a document with a smaller id.

    Returns ``doc_id, text, n_words, n_removed``, one row per input row; ``text`` holds
    the words left, joined by single spaces.  Words are runs of anything but ASCII
    white space and are compared unchanged.  Windows are judged on the input texts.

    Null and empty texts have no words.  A row without an id keeps all its words and
    removes none elsewhere.  Rows that repeat an id are one document: they don't
    remove each other's words.  Windows are told apart by 96 bits of hash.
    """
    again = repeated_windows(docs, id_col=id_col, text_col=text_col, width=width)
    rows = docs.select(*row_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    return rows.join(again, ["doc_id", "text_key"], "left").mapInArrow(
        lambda b: _strip(b, width, schema), "doc_id long, text_key long, text string, n_words long, n_removed long").drop("text_key")
