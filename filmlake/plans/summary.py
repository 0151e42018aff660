"""Grouped summaries with exact rounded means, shared by reports and extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from filmlake.functions import columns as C


@dataclass(frozen=True)
class Mean:
    """A rounded mean output column: ``name`` = round(mean(``source``), ``places``)."""

    name: str
    source: str
    places: int = 2
    whole_number: bool = False  # mean of whole numbers (money) returned as bigint

    def parts(self) -> list[Column]:
        scale = 0 if self.whole_number else C.MEAN_SCALE
        return C.mean_parts(F.col(self.source), self.name, scale)

    def value(self) -> Column:
        scale = 0 if self.whole_number else C.MEAN_SCALE
        return C.mean_value(self.name, self.places, scale, as_long=self.whole_number)


AVG_RATING = Mean("avg_rating", "vote_average")
AVG_POPULARITY = Mean("avg_popularity", "popularity")
AVG_REVENUE = Mean("avg_revenue", "revenue", places=0, whole_number=True)


def summarise(grouped: GroupedData, keys: list[str], counts: dict[str, Column],
              means: list[Mean], extra: dict[str, Column] | None = None,
              order: list[str] | None = None) -> DataFrame:
    """Aggregate ``counts`` and ``means`` (and ``extra``) per group.

    Output columns follow ``order`` when given, else keys, counts, means, extra.
    All aggregates are partial/final, so each group is combined before its shuffle.
    """
    extra = extra or {}
    aggs = [c.alias(n) for n, c in counts.items()]
    aggs += [p for m in means for p in m.parts()]
    aggs += [c.alias(n) for n, c in extra.items()]
    out = grouped.agg(*aggs)
    cols = {k: F.col(k) for k in keys}
    cols.update({n: F.col(n) for n in counts})
    cols.update({m.name: m.value() for m in means})
    cols.update({n: F.col(n) for n in extra})
    names = order or list(cols)
    return out.select(*[cols[n].alias(n) for n in names])


def film_count() -> Column:
    return F.count(F.lit(1))


def positive_sum(column: str) -> Column:
    """Sum of values above 0; others add 0, so the result is never null."""
    return F.coalesce(F.sum(F.when(F.col(column) > 0, F.col(column)).otherwise(F.lit(0))),
                      F.lit(0)).cast("bigint")
