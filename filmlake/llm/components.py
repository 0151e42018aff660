"""Connected components of a link table, in rounds of joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links(a, b)``; component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest neighbour, which shortens all paths at once; the rounds end when the
    links form stars.  Neighbours are only aggregated and joined, never collected,
    so a node may have any number of them.  Rows with a null end are ignored.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    while True:
        both = edges.union(edges.select("root", "node"))
        nearest = both.groupBy("node").agg(F.least(F.first("node"), F.min("root")).alias("low"))
        large = both.join(nearest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node != root").distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(small.union(lowest).distinct())
        twice = edges.groupBy("node").count().where("count > 1").select("node")
        inner = edges.select(F.col("root").alias("node")).join(edges.select("node"), "node", "left_semi")
        if twice.union(inner).isEmpty():
            return edges.select("node", F.col("root").alias("component")).union(
                edges.select(F.col("root"), F.col("root")).distinct()
            )


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple]:
    """Links that connect what the boolean matrix connects, at most one for each row and column."""
    links, new_row, new_column = [], np.ones(len(rows), bool), np.ones(len(columns), bool)
    for start in np.flatnonzero(linked.any(axis=1)):
        wave = [start] if new_row[start] else []
        new_row[start] = False
        while len(wave):
            reached = np.flatnonzero(linked[wave].any(axis=0) & new_column)
            links += zip(rows[np.asarray(wave)[linked[np.ix_(wave, reached)].argmax(axis=0)]], columns[reached])
            new_column[reached] = False
            back = np.flatnonzero(linked[:, reached].any(axis=1) & new_row) if len(reached) else reached
            if len(back):
                links += zip(rows[back], columns[reached[linked[np.ix_(back, reached)].argmax(axis=1)]])
            new_row[back] = False
            wave = back
    return links
