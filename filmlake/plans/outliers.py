"""Money values that stand far from those of other films and are probably misreported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.medians import middle_values
from filmlake.session import reliable_checkpoint


def _with_median(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with the median of ``column`` within their measure."""
    medians = middle_values(rows, ["measure"], column).select("measure", ((F.col("lower") + F.col("upper")) / 2).alias(name))
    return rows.join(F.broadcast(medians), "measure")


def suspect_money_values(fact: DataFrame, k: float = 5.0) -> DataFrame:
    """Films whose budget, revenue or return lies more than ``k`` spreads from the typical one.

    Values are compared by their logarithms, so a budget of 12 stands out as much as one
    that is a million times too high.  The spread is the median distance from the median,
    which misreported values hardly move.  Unknown (zero, null or negative) values are
    left out.  ``typical`` is the median value of the measure.
    """
    films = reliable_checkpoint(fact.where("budget > 0 OR revenue > 0").select("movie_id", "title", "budget", "revenue"))
    measures = {
        "budget": "CASE WHEN budget > 0 THEN CAST(budget AS DOUBLE) END",
        "revenue": "CASE WHEN revenue > 0 THEN CAST(revenue AS DOUBLE) END",
        "roi": "CASE WHEN budget > 0 AND revenue > 0 THEN CAST(revenue AS DOUBLE) / budget END",
    }
    listed = F.array(*[F.struct(F.lit(name).alias("measure"), F.expr(value).alias("value")) for name, value in measures.items()])
    values = films.select("movie_id", "title", F.inline(listed)).where("value IS NOT NULL").withColumn("size", F.ln("value"))
    apart = _with_median(values, "size", "centre").withColumn("apart", F.abs(F.col("size") - F.col("centre")))
    return _with_median(apart, "apart", "spread").where(F.col("apart") > k * F.col("spread")).select(
        "movie_id", "measure", "title", "value", F.exp("centre").alias("typical"))
