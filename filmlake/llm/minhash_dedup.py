"""Near-duplicate documents by circulant MinHash.

One permutation scatters the shingles over the circle of 32-bit numbers, a second
one orders that circle; turning the circle by k places before the second gives the
k-th signature coordinate, so two permutations serve for all of them.  Bands of
the signature bring candidates together, and the Jaccard similarity of the full
shingle sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.components import components, spanning_links
from filmlake.llm.frames import batch, bound_batches, joined, row_key, stored
from filmlake.llm.words import LOWER, Words, distinct, mix, shingles, slices, word_hashes

#: A pair at similarity 0.8 misses all 20 bands of 4 with probability 0.00003.
BANDS, ROWS = 20, 4
#: The most texts on each side of one comparison of a large bucket.
BLOCK = 256

_SKETCH = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
    ("bands", pa.list_(pa.int64())),
])
_SETS = pa.schema([("digest", pa.binary()), ("shingles", pa.list_(pa.int64()))])


def signatures(sets: Words, coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures, one column per row of ``sets`` (none of them empty)."""
    out = np.empty((coordinates, len(sets.first) - 1), np.uint32)
    scattered = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    bounds = np.unique(np.searchsorted(sets.first, np.arange(0, sets.first[-1] + 32768, 32768)).clip(0, out.shape[1]))
    for a, b in zip(bounds[:-1], bounds[1:]):
        circle, starts = scattered[sets.first[a] : sets.first[b]], sets.first[a:b] - sets.first[a]
        x, shifted = np.empty_like(circle), np.empty_like(circle)
        for k in range(coordinates):
            np.add(circle, np.uint32(k), out=x)
            np.right_shift(x, 16, out=shifted)
            np.bitwise_xor(x, shifted, out=x)
            np.multiply(x, np.uint32(0x7FEB352D), out=x)
            np.right_shift(x, 15, out=shifted)
            np.bitwise_xor(x, shifted, out=x)
            np.multiply(x, np.uint32(0x846CA68B), out=x)
            out[k, a:b] = np.minimum.reduceat(x, starts)
    return out


def _digests(sets: Words) -> list[bytes]:
    """A 128-bit name for each non-empty set, the same whatever text it came from."""
    sums = [np.add.reduceat(mix(sets.hashes ^ np.uint64(seed)), sets.first[:-1]) for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return [x.tobytes() for x in np.stack(sums, axis=1)]


def _filled(column: pa.Array, width: int) -> tuple[np.ndarray, Words]:
    """The shingle sets of a slice of texts: which rows have one, and those sets."""
    sets = distinct(shingles(word_hashes(column, LOWER), width))
    full = np.diff(sets.first) > 0
    return full, Words(sets.hashes, np.concatenate([sets.first[:-1][full], sets.first[-1:]]))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for start, texts in slices(rows.column(2)):
            full, sets = _filled(texts, width)
            n, bands, digests = np.zeros(len(full), np.int64), [None] * len(full), [None] * len(full)
            if full.any():
                n[full] = np.diff(sets.first)
                signature = signatures(sets, BANDS * ROWS).astype(np.uint64)
                banded = np.zeros((BANDS, signature.shape[1]), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
                for r in range(ROWS):
                    banded = mix(banded * np.uint64(0xD6E8FEB86659FD93) + signature[r::ROWS])
                for i, d, b in zip(np.flatnonzero(full), _digests(sets), banded.T.view(np.int64)):
                    digests[i], bands[i] = d, b
            yield batch(_SKETCH, *(rows.column(i).slice(start, len(texts)) for i in (0, 1)), n, digests, bands)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for _, texts in slices(rows.column(0)):
            full, sets = _filled(texts, width)
            if full.any():
                lists = pa.ListArray.from_arrays(sets.first.astype(np.int32), sets.hashes.view(np.int64))
                yield batch(_SETS, _digests(sets), lists)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("digest").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("digest").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _common(left: list[np.ndarray], right: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """The number of shared shingles of each wanted pair of sets."""
    common = np.zeros(wanted.shape, np.int32)
    if wanted.sum() <= 16:
        for a, b in zip(*np.nonzero(wanted)):
            common[a, b] = np.isin(left[a], right[b], assume_unique=True).sum()
        return common
    sides = []
    for some in (left, right):
        values, owner = np.concatenate(some), np.repeat(np.arange(len(some)), [len(x) for x in some])
        order = np.argsort(values, kind="stable")
        sides.append((*np.unique(values[order], return_index=True), owner[order]))
    (va, fa, oa), (vb, fb, ob) = sides
    _, ia, ib = np.intersect1d(va, vb, assume_unique=True, return_indices=True)
    fa, fb = np.append(fa, len(oa)), np.append(fb, len(ob))
    once = (fa[ia + 1] - fa[ia] == 1) & (fb[ib + 1] - fb[ib] == 1)
    np.add.at(common, (oa[fa[ia[once]]], ob[fb[ib[once]]]), 1)
    for a, b in zip(ia[~once], ib[~once]):
        common[np.ix_(oa[fa[a] : fa[a + 1]], ob[fb[b] : fb[b + 1]])] += 1
    return common


def _cross(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each pair of blocks and give links that join different components.

    Rows come sorted by their pair of blocks, of which one at a time is held.
    """
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns[:6]), (x.values.to_numpy() for x in b.column(6))))
    for (_, i, j), own in groupby(rows, itemgetter(0, 1, 2)):
        own = list(own)
        left, right = [x for x in own if x[3] == i], [x for x in own if x[3] == j]
        if not left or not right:
            continue
        n_left, n_right = (np.array([len(x[6]) for x in side])[:, None] for side in (left, right))
        parts = {x[5]: k for k, x in enumerate(own)}
        part_left, part_right = (np.array([parts[x[5]] for x in side]) for side in (left, right))
        wanted = (part_left[:, None] != part_right) & (100 * np.minimum(n_left, n_right.T) >= percent * np.maximum(n_left, n_right.T))
        if i == j:
            wanted = np.triu(wanted)
        if wanted.any():
            common = _common([x[6] for x in left], [x[6] for x in right], wanted)
            linked = wanted & (100 * common >= percent * (n_left + n_right.T - common))
            if linked.any():
                a, b = zip(*spanning_links(linked, np.arange(len(left)), np.arange(len(right))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([left[k][4] for k in a], pa.binary()), pa.array([right[k][4] for k in b], pa.binary())], names=["a", "b"])


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Returns one row per input row: ``doc_id, text_key, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the
    row that has it.  A-Z are lower-cased; a text of fewer words is one shingle.

    Texts with equal sets form a class that is compared once, so copies cost one
    row each however many there are.  Every class first meets the smallest class of
    each of its buckets.  A second pass compares, in buckets that are still split, all
    members of different parts, in blocks and without making rows of the pairs.  Only
    links that join parts come out, and no part that has one is left alone.

    A text that is null, empty or blank has no shingles and its own id as
    component.  A row without an id is linked with nothing and has a null
    component.  Repeated rows are each returned with the same values.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(*row_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    sketches = stored(rows.mapInArrow(lambda b: _sketch(b, width), "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>"))
    classes = stored(sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"),
    ))
    members = classes.select("digest", "n", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min(F.struct("digest", "n")).alias("center"), F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(buckets.drop("size"), "band"))

    def near(a: str, b: str):
        return (100 * F.least(a, b) >= percent * F.greatest(a, b))

    wanted = classes.select("digest", "first_id").join(shared.select("digest").distinct(), "digest").select(F.col("first_id").alias("doc_id"))
    texts = joined(rows, stored(wanted.distinct()), "doc_id", "left_semi").select("text")
    sets = stored(texts.mapInArrow(lambda b: _sets(b, width), "digest binary, shingles array<long>").dropDuplicates(["digest"]))
    first = shared.where("digest != center.digest").where(near("n", "center.n")).select(
        F.col("digest").alias("a"), F.col("center.digest").alias("b")).distinct()
    links = stored(_confirmed(first, sets, percent))
    groups = components(links)

    placed = shared.join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    parts = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
    split = stored(placed.join(parts, "band").select("band", "digest", "component"))
    # A large bucket is dealt out to blocks, and every two of them meet in one comparison.
    sizes = split.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    dealt = split.join(sizes, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "digest", "component")
    group = ["band", "i", "j"]
    more = stored(dealt.join(sets, "digest").select(*group, "own", "digest", "component", "shingles").repartition(*group).sortWithinPartitions(
        *group).mapInArrow(lambda b: _cross(b, percent), "a binary, b binary").distinct())
    if not more.isEmpty():
        groups = components(links.union(more))

    named = classes.select("digest", "first_id").join(groups.withColumnRenamed("node", "digest"), "digest")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(smallest, "component").select("digest", "component_id")
    known = classes.select("digest", "first_id").join(linked, "digest", "left").select(
        "digest", F.coalesce("component_id", "first_id").alias("component_id"))
    return sketches.select("doc_id", "text_key", "n_shingles", "digest").join(known, "digest", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates, the one with the smallest id.

    All columns stay.  Of several rows with that id one stays.  Rows without an id are
    all kept, as they belong to no group.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, width=width, percent=percent)
    chosen = found.where("kept and doc_id is not null").groupBy("doc_id").agg(F.min("text_key").alias("text_key"))
    copies = found.groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"))
    chosen = stored(chosen.join(copies, ["doc_id", "text_key"]).select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"), "copies"))
    key = (docs[id_col].cast("long") == F.col("_kept_id")) & (F.xxhash64(docs[text_col]) == F.col("_kept_key"))
    single = joined(docs, chosen.where("copies = 1"), key, "left_semi")
    repeated = joined(docs, chosen.where("copies > 1"), key, "left_semi").dropDuplicates([id_col])
    return single.unionByName(repeated).unionByName(docs.where(F.col(id_col).isNull()))
