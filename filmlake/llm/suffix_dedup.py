"""Remove byte strings that occurred before, by sorting suffixes over a difference cover.

A difference cover is a set of offsets within a period such that any two positions of a
text, moved on by the same small step, both fall on it.  So two equal strings hold two
equal inner strings that start at cover positions, and only suffixes that start there need
sorting.  The steps are:

1. Text that occurs once is left out.  The inner string with the smallest hash in each
   window is its anchor; equal windows have equal anchors, so a window whose anchor occurs
   only once cannot repeat.
2. The remaining cover suffixes are ranked by the hash of their inner string.  Those that
   agree in the bytes around it too are copies of the earliest, and one whose rank no other
   has is done with.
3. What is left are the suffixes near the ends of copied text.  They are dealt into buckets
   by rank and sorted, one bucket at a time.  Equal ranks settle the long middle of a tie at
   once; the few bytes before and after it tell which windows around it are equal.  A task
   holds a batch of sorted suffixes and the windows seen under the current rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.frames import batch, bound_batches, row_key, stored
from filmlake.llm.words import mix, slices

#: Every difference modulo 31 is the difference of two of these.
COVER, PERIOD = (1, 5, 11, 24, 25, 27), 31
#: Larger batches settle more repeats before the shuffle.  Slices bound what is held for each suffix meanwhile.
BATCH_BYTES, SLICE_BYTES = 8 << 20, 1 << 19

_SIDE = PERIOD - 1
_ON_COVER = np.isin(np.arange(PERIOD), COVER)
_ANCHORS = pa.schema([("h", pa.int64()), ("again", pa.bool_()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("span", pa.int64())])
_RANKS = pa.schema([
    ("rank", pa.int64()), ("around", pa.int64()), ("settled", pa.bool_()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("at", pa.int32()), ("after", pa.int32()),
])
_SUFFIXES = pa.schema([("rank", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("at", pa.int32()), ("around", pa.binary())])
_SPANS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("span", pa.int64())])
_U = np.uint64
_BLOCK, _WIDEST = 1 << 15, 1 << 12


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + _WIDEST + 1, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD1342543DE82EF95
_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_CODES = np.random.default_rng(31).integers(1, 1 << 63, 256, _U) * _U(2) + _U(1)


def byte_runs(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive bytes, from prefix sums."""
    out = np.empty(max(0, len(data) - width + 1), _U)
    for a in range(0, len(out), _BLOCK):
        b = min(a + _BLOCK, len(out))
        sums = np.zeros(b - a + width, _U)
        np.cumsum(_CODES[data[a : b + width - 1]] * _POWERS[: b - a + width - 1], out=sums[1:])
        out[a:b] = mix((sums[width:] - sums[: b - a]) * _INVERSES[: b - a])
    return out


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[first[0] : first[-1]] if held is not None and first[-1] > first[0] else np.empty(0, np.uint8)
    return data, first - first[0]


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _packed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (low.astype(np.int64) << 32) | high.astype(np.int64)


def _unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> 32, spans & 0xFFFFFFFF


def _anchors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same anchor, of which each anchor that repeats within a batch has one left.

    The others are known to repeat.  They need no company, so neighbours are joined and sent
    anywhere.
    """
    inner = width * 2 // 5
    for rows in batches:
        ids, keys, found = rows.column(0).to_numpy(), rows.column(1).to_numpy(), []
        for start, texts in slices(rows.column(2)):
            data, first = _bytes(texts)
            if len(data) < width:
                continue
            hashes = byte_runs(data, inner)
            # The place of the smallest hash, of equal ones the first, tells repeats within a text apart.
            low = _smallest((hashes & _U(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=_U), width - inner + 1)
            row = np.repeat(np.arange(len(texts)), np.diff(first))[: len(low)]
            whole = np.arange(len(low)) + width <= first[row + 1]
            begin = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])))
            end = np.append(begin[1:], len(low)) - 1
            begin, end = begin[whole[begin]], end[whole[begin]]
            found.append((hashes[low[begin] & _U(0xFFFFFFFF)], row[begin] + start, begin - first[row[begin]], end - first[row[begin]]))
        if not found:
            continue
        h, row, begin, end = (np.concatenate(x) for x in zip(*found))
        _, lead, group, count = np.unique(h, return_index=True, return_inverse=True, return_counts=True)
        again = count[group] > 1
        known = again & (lead[group] != np.arange(len(h)))
        joined = np.append(False, known[1:] & known[:-1] & (row[1:] == row[:-1]) & (begin[1:] == end[:-1] + 1))
        head = np.flatnonzero(~joined)
        last = np.append(head[1:], len(h)) - 1
        h = np.where(known, mix(np.arange(len(h)).astype(_U) ^ h), h)
        yield batch(_ANCHORS, h[head].view(np.int64), again[head], ids[row[head]], keys[row[head]], _packed(begin[head], end[last] + 1))


def _context(data: np.ndarray, first: np.ndarray, row: np.ndarray, s: np.ndarray, middle: int) -> np.ndarray:
    """For each suffix the number of bytes at hand before and after the middle, and those bytes."""
    before, after = np.minimum(_SIDE, s - first[row]), np.minimum(_SIDE, first[row + 1] - s - middle)
    padded = np.concatenate([np.zeros(_SIDE, np.uint8), data, np.zeros(_SIDE, np.uint8)])
    step = np.arange(_SIDE)
    left = padded[s[:, None] + _SIDE - 1 - step] * (step < before[:, None])  # nearest first
    right = padded[s[:, None] + _SIDE + middle + step] * (step < after[:, None])
    return np.concatenate([before[:, None], after[:, None], left, right], axis=1).astype(np.uint8)


def _ranks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The cover suffixes near windows that may repeat: their rank and a hash of the bytes around.

    Of those that agree in both within a batch, all but the earliest are settled.
    """
    middle = width - _SIDE
    for rows in batches:
        ids, keys, found = rows.column(0).to_numpy(), rows.column(1).to_numpy(), []
        for start, texts in slices(rows.column(2), SLICE_BYTES):
            data, first = _bytes(texts)
            spans = rows.column(3).slice(start, len(texts))
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(spans).to_numpy())
            low, high = _unpacked(spans.flatten().to_numpy())
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, first[owner] + low, 1)
            np.add.at(edges, np.minimum(first[owner] + high + _SIDE, first[owner + 1]), -1)
            s = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
            row = np.searchsorted(first, s, "right") - 1
            fit = _ON_COVER[(s - first[row]) % PERIOD] & (s + middle <= first[row + 1])
            s, row = s[fit], row[fit]
            if len(s):
                around = _context(data, first, row, s, middle)
                hashes = np.zeros(len(s), _U)
                for j, column in enumerate(around.T):
                    hashes += _CODES[column] * _POWERS[j]
                found.append((byte_runs(data, middle)[s], mix(hashes), row + start, s - first[row], around[:, 1]))
        if not found:
            continue
        rank, around, row, at, after = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((at, keys[row], ids[row], around, rank))
        head = np.append(True, (rank[order][1:] != rank[order][:-1]) | (around[order][1:] != around[order][:-1]))
        lead = order[np.flatnonzero(head)[np.cumsum(head) - 1]]
        settled = np.empty(len(order), bool)
        settled[order] = (ids[row[order]] != ids[row[lead]]) | (keys[row[order]] != keys[row[lead]]) | (at[order] != at[lead])
        rank = np.where(settled, mix(np.arange(len(rank)).astype(_U) ^ rank), rank)  # these need no company
        yield batch(_RANKS, rank.view(np.int64), around.view(np.int64), settled, ids[row], keys[row], at.astype(np.int32), after.astype(np.int32))


def _suffixes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The suffixes at given places, with their rank and the bytes around."""
    middle = width - _SIDE
    for rows in batches:
        for start, texts in slices(rows.column(2), SLICE_BYTES):
            data, first = _bytes(texts)
            places = rows.column(3).slice(start, len(texts))
            row = np.repeat(np.arange(len(texts)), pc.list_value_length(places).to_numpy())
            at = places.flatten().to_numpy()
            around = _context(data, first, row, first[row] + at, middle)
            fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(around.shape[1]), len(at), [None, pa.py_buffer(around)])
            owner = pa.array(row + start)
            yield batch(_SUFFIXES, byte_runs(data, middle)[first[row] + at].view(np.int64), rows.column(0).take(owner), rows.column(1).take(owner),
                        at, fixed.cast(pa.binary()))


def _ties(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Spans of sorted suffixes whose windows occurred before.

    For each step between a window's start and the cover position in it, windows are equal
    if rank and bytes on both sides are.  The first of each is the earliest.
    """
    last, seen = None, np.empty(0, _U)
    for rows in batches:
        if not rows.num_rows:
            continue
        rank, ids, keys, at = (rows.column(i).to_numpy() for i in range(4))
        same = np.append(False, rank[1:] == rank[:-1])
        tied = same | np.append(same[1:], False)
        tied |= rank == last
        # The last rank may go on in the next batch, so its windows are remembered.
        tied |= rank == rank[-1]
        pick = np.flatnonzero(tied)
        around = np.frombuffer(b"".join(rows.column(4).take(pa.array(pick)).to_pylist()), np.uint8).reshape(len(pick), 2 + 2 * _SIDE)
        before, after = around[:, 0].astype(np.int64), around[:, 1].astype(np.int64)
        rights = [mix(rank[pick].view(_U))]
        for b in range(_SIDE):
            rights.append(rights[-1] + _CODES[around[:, 2 + _SIDE + b]] * _POWERS[_SIDE + 1 + b])
        lefts = np.zeros(len(pick), _U)
        low, high = np.full(len(pick), PERIOD), np.full(len(pick), -1)
        going_on, open_rank, remembered = rank[pick] == last, rank[pick] == rank[-1], []
        for a in range(PERIOD):
            if a:
                lefts = lefts + _CODES[around[:, 1 + a]] * _POWERS[a]
            valid = np.flatnonzero((before >= a) & (after >= _SIDE - a))
            key = mix((lefts + rights[_SIDE - a])[valid] + _U(a))
            order = np.argsort(key, kind="stable")
            head = np.append(True, key[order][1:] != key[order][:-1])[: len(order)]
            lead = pick[valid[order[np.flatnonzero(head)[np.cumsum(head) - 1]]]]
            own = pick[valid[order]]
            # A row that is in the table twice is no earlier than itself.
            again = np.zeros(len(valid), bool)
            again[order] = (ids[own] != ids[lead]) | (keys[own] != keys[lead]) | (at[own] != at[lead])
            some = np.flatnonzero(going_on[valid])
            again[some] |= np.isin(key[some], seen)
            hit = valid[again]
            low[hit], high[hit] = np.minimum(low[hit], a), a
            remembered.append(key[open_rank[valid]])
        seen = np.unique(np.concatenate(remembered + ([seen] if last == rank[-1] else [])))
        last = rank[-1]
        hit = np.flatnonzero(high >= 0)
        if len(hit):
            own = pick[hit]
            yield batch(_SPANS, ids[own], keys[own], _packed(at[own] - high[hit], at[own] - low[hit] + width))


def _merged(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that the spans cover together."""
    low, high = _unpacked(np.sort(spans))
    reach = np.maximum.accumulate(high)
    begin = np.flatnonzero(np.append(True, low[1:] > reach[:-1]))
    return low[begin], reach[np.append(begin[1:], len(low)) - 1]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([*list(_SPANS)[:2], ("spans", pa.list_(pa.int64()))])
    for rows in batches:
        runs = [_packed(*_merged(x.values.to_numpy())) for x in rows.column(2)]
        yield batch(schema, rows.column(0), rows.column(1), pa.array(runs, pa.list_(pa.int64())))


def repeated_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 100) -> DataFrame:
    """Where bytes lie in strings of ``width`` bytes that also start earlier.

    Returns ``doc_id, text_key, spans``: start << 32 | end of each run of such bytes, in
    order, for each text that has any.
    """
    if not 2 * PERIOD <= width <= _WIDEST:
        raise ValueError(f"width must be from {2 * PERIOD} to {_WIDEST}")
    bound_batches(docs.sparkSession, BATCH_BYTES)
    texts = docs.where(F.col(id_col).isNotNull()).select(*row_key(id_col, text_col), F.col(text_col).cast("string").alias("text")).where(
        F.octet_length("text") >= width)
    # A text that a smaller id has too goes as a whole.
    names = stored(texts.select("doc_id", "text_key", F.md5(F.col("text").cast("binary")).alias("name"), F.octet_length("text").cast("long").alias("span")))
    firsts = names.groupBy("name").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copies = stored(names.join(firsts, "name").where("doc_id > first_id").select("doc_id", "text_key", "span").distinct())
    texts = texts.join(copies, ["doc_id", "text_key"], "left_anti")

    anchors = texts.mapInArrow(lambda b: _anchors(b, width), "h long, again boolean, doc_id long, text_key long, span long")
    same = Window.partitionBy("h")
    likely = anchors.withColumn("n", F.count("*").over(same)).where("again or n > 1")
    near = stored(_gathered(likely))

    ranks = texts.join(near, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "spans").mapInArrow(
        lambda b: _ranks(b, width), "rank long, around long, settled boolean, doc_id long, text_key long, at int, after int")
    by_rank, alike = Window.partitionBy("rank"), Window.partitionBy("rank", "around").orderBy("doc_id", "text_key", "at")
    # Rows of the same place, from a text that is in the table twice, share the first rank.
    judged = ranks.withColumn("copy", F.col("settled") | (F.rank().over(alike) > 1)).withColumn(
        "tied", F.min("around").over(by_rank) != F.max("around").over(by_rank)).where("copy or tied")
    whole = f"copy and least(at, {_SIDE}) + after >= {_SIDE}"
    span = f"shiftleft(cast(at - least(at, {_SIDE}) as bigint), 32) + at + {width - _SIDE} + after"
    found = stored(judged.groupBy("doc_id", "text_key").agg(
        F.expr(f"collect_list(case when {whole} then {span} end)").alias("spans"), F.expr("collect_set(case when not copy then at end)").alias("places")))
    suffixes = texts.join(found.where("size(places) > 0").drop("spans"), ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "places").mapInArrow(
        lambda b: _suffixes(b, width), "rank long, doc_id long, text_key long, at int, around binary")
    buckets = suffixes.repartition("rank").sortWithinPartitions("rank", "doc_id", "text_key", "at")
    ties = buckets.mapInArrow(lambda b: _ties(b, width), "doc_id long, text_key long, span long")
    settled = found.select("doc_id", "text_key", F.explode("spans").alias("span"))
    return stored(_gathered(ties.unionByName(settled).unionByName(copies)))


def _gathered(spans: DataFrame) -> DataFrame:
    """The spans of each text in one row, joined where they meet."""
    return spans.groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("spans")).mapInArrow(
        _merge, "doc_id long, text_key long, spans array<long>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    for rows in batches:
        left, sizes, removed, runs = [], [], [], []
        for text, spans in zip(rows.column(1), rows.column(2)):
            text = (text.as_py() or "").encode()
            low, high = _unpacked(spans.values.to_numpy()) if spans.is_valid else (np.empty(0, int), np.empty(0, int))
            left.append(b"".join(text[a:b] for a, b in zip([0, *high.tolist()], [*low.tolist(), len(text)])))
            sizes.append(len(text))
            removed.append(len(text) - len(left[-1]))
            runs.append(len(low))
        yield batch(schema, rows.column(0), left, sizes, removed, runs)


def remove_repeated(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 100) -> DataFrame:
    """Drop every byte that lies in a string of ``width`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document.
    Strings are judged on the input and never cross documents; they may overlap.  Returns
    ``doc_id, text, n_bytes, n_removed, n_spans``, one row per input row.  ``text`` is
    binary, as a cut may go through a character, and ``n_spans`` counts the runs removed.

    Null and empty texts have no bytes.  A row without an id stays whole and removes
    nothing elsewhere.  Of different texts under one id, one counts as the earlier, save
    that equal texts under it are never each other's copies.
    """
    spans = repeated_spans(docs, id_col=id_col, text_col=text_col, width=width)
    rows = docs.select(*row_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    return rows.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")
