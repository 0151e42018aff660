"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut into halves and each half has its own codebook, so k codewords each make
a grid of k times k cells.  A vector is stored in its nearest cell and visits others by
walking both sorted lists of codewords, until a cell is farther than its own by more than
a margin: a vector between cells visits many, one in the middle of its cell few.

The margin is set for a target recall.  It is measured on made-up neighbours exactly at
the threshold, the hardest to find, and on all true neighbours of some vectors, found by
comparing these with every vector.  Cosines in double precision decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.components import components, spanning_links
from filmlake.llm.frames import bound_batches, stored

#: The share of links that a search finds, for links exactly at the threshold; closer ones are found more surely.
TARGET_RECALL = 0.999
#: Vectors drawn to fit the codebooks, and how many of them are compared with all vectors; every vector is indexed.
SAMPLE, QUERIES = 8_000, 500
#: Sizes of a codebook to choose from; the grid has at most 256 x 256 cells.
CODEBOOKS = (2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
#: The most stored vectors of a cell in a task, which meet up to four times as many visitors, and how many visitors are compared at once.
BLOCK, PART = 4_096, 1_024
#: Sending a vector to a task takes about as long as comparing it with so many others.
SENDING = 1_000
#: Measured margins are counted in steps of one in so many.
STEPS = 1_000


class MultiIndex(NamedTuple):
    """Codebooks of the two halves, and how much farther than its own cell a vector looks."""

    first: np.ndarray
    second: np.ndarray
    margin: float


#: One cell that holds everything.
WHOLE = MultiIndex(np.zeros((1, 0)), np.zeros((1, 0)), 0.0)


def unit_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``width`` finite numbers that are not all zero, and those rows scaled to length one, in double precision."""
    size = np.array([len(x) if x.is_valid else 0 for x in column], np.int64)
    full = np.flatnonzero(size == width) if width else np.empty(0, np.int64)
    values = column.take(pa.array(full, pa.int64())).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(full), width)
    largest = np.abs(values).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    scaled = values[good] / largest[good][:, None]
    return full[good], scaled / np.linalg.norm(scaled, axis=1)[:, None]


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    codes = x[rng.choice(len(x), k, replace=False)]
    for _ in range(10):
        nearest = _squared(x, codes).argmin(axis=1)
        members = np.bincount(nearest, minlength=k)[:, None]
        sums = np.stack([np.bincount(nearest, column, k) for column in x.T], axis=1)
        codes = np.where(members > 0, sums / np.maximum(members, 1), codes)
    return codes


def _squared(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (codes**2).sum(axis=1) - 2 * x @ codes.T + (x**2).sum(axis=1)[:, None]


def detours(unit: np.ndarray, index: MultiIndex) -> tuple[np.ndarray, np.ndarray]:
    """For each half of each vector, how much farther every codeword is than the nearest one, in squared distance."""
    if len(index.first) == 1:
        return np.zeros((len(unit), 1)), np.zeros((len(unit), 1))
    half = unit.shape[1] // 2
    both = _squared(unit[:, :half], index.first), _squared(unit[:, half:], index.second)
    return tuple(far - far.min(axis=1, keepdims=True) for far in both)


def visited_cells(unit: np.ndarray, index: MultiIndex) -> tuple[np.ndarray, np.ndarray]:
    """The number of cells each vector visits, and the cells of all vectors in turn, each vector's own cell first."""
    first, second = detours(unit, index)
    by_first, by_second = first.argsort(axis=1, kind="stable"), second.argsort(axis=1, kind="stable")
    first, second = np.take_along_axis(first, by_first, 1), np.take_along_axis(second, by_second, 1)
    owners, cells = [], []
    for place in range(first.shape[1]):
        left = index.margin - first[:, place]
        rows = np.flatnonzero(left >= 0)
        if not len(rows):
            break
        row, other = np.nonzero(second[rows] <= left[rows, None])
        owners.append(rows[row])
        cells.append(by_first[rows[row], place] * len(index.second) + by_second[rows[row], other])
    owner, cell = np.concatenate(owners), np.concatenate(cells)
    return np.bincount(owner, minlength=len(unit)), cell[owner.argsort(kind="stable")].astype(np.int32)


def margins_needed(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The margin at which one vector of each pair visits the other's cell, from the detours of both."""
    row = np.arange(len(a[0]))
    one = sum(far[row, near.argmin(axis=1)] for far, near in zip(a, b))
    other = sum(far[row, near.argmin(axis=1)] for far, near in zip(b, a))
    return np.minimum(one, other)


def neighbours_at(unit: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """For each vector one of exactly this cosine with it, in a random direction."""
    aside = rng.normal(size=unit.shape)
    aside -= (aside * unit).sum(axis=1)[:, None] * unit
    return cosine * unit + np.sqrt(max(0.0, 1 - cosine**2)) * aside / np.maximum(np.linalg.norm(aside, axis=1), 1e-300)[:, None]


def fit_index(sample: np.ndarray, total: int, cosine: float) -> MultiIndex:
    """The index that makes the least work for ``total`` vectors, with the margin that made-up neighbours need."""
    rng = np.random.default_rng(7)
    best, least = WHOLE, np.ceil(total / BLOCK) * SENDING + total
    if sample.shape[1] < 2:
        return best
    half = sample.shape[1] // 2
    near = neighbours_at(sample, cosine, rng)
    for k in CODEBOOKS:
        if 8 * k > len(sample):
            break
        index = MultiIndex(_codebook(sample[:, :half], k, rng), _codebook(sample[:, half:], k, rng), 0.0)
        needed = margins_needed(detours(sample, index), detours(near, index))
        index = index._replace(margin=float(np.quantile(needed, TARGET_RECALL, method="higher")))
        visits = visited_cells(sample[:QUERIES], index)[0].mean()
        work = visits * (np.ceil(total / k**2 / BLOCK) * SENDING + total / k**2)
        if work < least:
            best, least = index, work
        if visits * SENDING > least:
            break  # larger grids need still more visits
    return best


def measured_margin(classes: DataFrame, queries: np.ndarray, index: MultiIndex, cosine: float) -> float:
    """The margin that finds the target share of all links between ``queries`` and the vectors of ``classes``; 0 without links."""
    shared = classes.sparkSession.sparkContext.broadcast((queries, index, detours(queries, index)))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, index, asked = shared.value
        for b in batches:
            unit = b.column(0).flatten().to_numpy().reshape(b.num_rows, queries.shape[1])
            found = detours(unit, index)
            for start in range(0, len(unit), PART):
                row, query = np.nonzero(unit[start : start + PART] @ queries.T >= cosine)
                for some in np.array_split(np.arange(len(row)), len(row) // 10_000 + 1):
                    own, other = row[some] + start, query[some]
                    margins = margins_needed(tuple(x[own] for x in found), tuple(x[other] for x in asked))
                    steps, links = np.unique(np.ceil(margins * STEPS).astype(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(links)], names=["step", "links"])

    counted = classes.select("unit").mapInArrow(needed, "step long, links long").groupBy("step").agg(F.sum("links").alias("links"))
    rows = sorted(counted.collect())  # unit vectors differ by at most 4 in squared distance, which bounds the steps
    if not rows:
        return 0.0
    reached = np.cumsum([r.links for r in rows])
    return rows[int(np.searchsorted(reached, TARGET_RECALL * reached[-1]))].step / STEPS


def _compare(rows: pa.Table, cosine: float) -> pa.Table:
    """Compare the visitors of a cell with the vectors stored there; a stored vector is also a visitor of its own cell.

    A link counts for the visitor.  It counts for the stored vector too unless that one
    visits the visitor's own cell, where it counts the link itself.
    """
    at_home, home = rows["stored"].to_numpy(), rows["home"].to_numpy()
    keys, weights = rows["id"].to_numpy(), rows["copies"].to_numpy()
    vectors = rows["unit"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    s, q = np.flatnonzero(at_home), np.flatnonzero(~at_home)
    lists = rows["cells"].combine_chunks().take(pa.array(s))
    places, owners = lists.flatten().to_numpy(), np.repeat(np.arange(len(s)), lists.value_lengths().to_numpy())
    totals = np.zeros(rows.num_rows, np.int64)
    links: list[tuple[int, int]] = []
    for part in np.array_split(q, len(q) // PART + 1):
        linked = vectors[part] @ vectors[s].T >= cosine
        linked &= keys[part][:, None] != keys[s]
        if not linked.any():
            continue
        homes, which = np.unique(home[part], return_inverse=True)
        place = np.searchsorted(homes, places).clip(max=len(homes) - 1)
        known = homes[place] == places
        returned = np.zeros((len(homes), len(s)), bool)
        returned[place[known], owners[known]] = True
        totals[part] += linked @ weights[s]
        totals[s] += weights[part] @ (linked & ~returned[which])
        links += spanning_links(linked, keys[part], keys[s])
    some = np.flatnonzero(totals)
    return pa.table({
        "id": pa.array([*keys[some].tolist(), *(int(a) for a, _ in links)], pa.int64()),
        "links": pa.array(totals[some].tolist() + [None] * len(links), pa.int64()),
        "to": pa.array([None] * len(some) + [int(b) for _, b in links], pa.int64()),
    })


def near_duplicates(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """Link vectors of at least this ``cosine``: ``vec_id, n_links, component_id, kept``.

    One row per input row.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks it.

    A vector that is null, empty or zero, or holds a null or non-finite number, is linked
    with nothing, as is a row without an id.  Equal vectors are compared once and count
    each; rows that repeat both id and vector are one vector.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    lengths = rows.where("vec_id is not null and size(vector) > 0").groupBy(F.size("vector").alias("width")).count()
    width = next((r.width for r in lengths.orderBy(F.desc("count"), "width").limit(1).collect()), 0)

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            full, unit = unit_vectors(b.column(1), width)
            names, sizes = [None] * b.num_rows, np.zeros(b.num_rows, np.int32)
            for i, x in zip(full, unit):
                names[i] = xxhash.xxh3_128_digest(x.tobytes())
            sizes[full] = width
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(names, pa.binary()), pa.ListArray.from_arrays(ends, unit.ravel())], names=["vec_id", "name", "unit"])

    named_rows = stored(rows.mapInArrow(units, "vec_id long, name binary, unit array<double>"))
    classes = stored(named_rows.where("name is not null and vec_id is not null").groupBy("name").agg(
        F.count_distinct("vec_id").alias("copies"), F.min("vec_id").alias("first_id"), F.first("unit").alias("unit"),
    ).withColumn("id", F.monotonically_increasing_id()))
    sample = classes.orderBy(F.xxhash64("name")).limit(SAMPLE).select("unit").toArrow()["unit"].combine_chunks()
    sample = sample.flatten().to_numpy().reshape(len(sample), width)
    index = fit_index(sample, classes.count(), cosine)
    if len(index.first) > 1:
        index = index._replace(margin=max(index.margin, measured_margin(classes, sample[:QUERIES], index, cosine)))
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                visits, cells = visited_cells(b.column(1).flatten().to_numpy().reshape(b.num_rows, width), shared.value)
                ends = np.concatenate([[0], np.cumsum(visits)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), b.column(1), b.column(2), pa.array(cells[ends[:-1]]), pa.ListArray.from_arrays(ends, cells)],
                    names=["id", "unit", "copies", "home", "cells"])

    placed = stored(classes.select("id", "unit", "copies").mapInArrow(place, "id long, unit array<double>, copies long, home int, cells array<int>"))
    # The vectors stored in a large cell are dealt out to blocks, its visitors to parts, and each part meets each block.
    sizes = placed.select("home", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK).cast("int").alias("blocks"), F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("parts"))
    roles = F.when(F.col("home") == F.col("cell"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    own, every = (lambda n: F.array(F.pmod(F.xxhash64("id"), n).cast("int"))), (lambda n: F.sequence(F.lit(0), F.col(n) - 1))
    dealt = placed.withColumn("cell", F.explode("cells")).join(F.broadcast(sizes.where("blocks > 0")), "cell").withColumn("stored", F.explode(roles))
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("stored"), own("blocks")).otherwise(every("blocks"))))
    dealt = dealt.withColumn("part", F.explode(F.when(F.col("stored"), every("parts")).otherwise(own("parts"))))
    found = stored(dealt.groupBy("cell", "block", "part").applyInArrow(lambda t: _compare(t, cosine), "id long, links long, to long"))

    counts = found.where("links is not null").groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("to is not null").select(F.col("id").alias("a"), F.col("to").alias("b")))
    named = classes.select("name", "id", "copies", "first_id").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = named.join(smallest, "component").select("name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    own = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id")
    return named_rows.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("name")).alias("name")).join(known, "name", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
