"""Forecast the revenue of unreleased films, with a range that tells how sure the forecast is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.plans.model import NUMERIC, RatingModel, split
from filmlake.session import reliable_checkpoint

#: Nobody has voted on an unreleased film yet.
KNOWN_BEFORE_RELEASE = [c for c in NUMERIC if c != "vote_count"]
#: The share of films that set the ranges, and what part of their revenues lies below low, forecast and high.
CALIBRATION_SHARE, LEVELS = 0.2, [0.1, 0.5, 0.9]


def forecast_revenue(fact: DataFrame, candidates: DataFrame, **fit_args) -> DataFrame:
    """Forecast revenue for held-out films and for ``candidates``: kind, id, title, forecast, low, high.

    A forest learns the logarithm of the revenue of listed films.  A fifth of the films is
    held out to judge the forecasts.  Another fifth, which the forest doesn't see either,
    shows how far it is off: the middle 80 percent of these errors give the range around
    each forecast, and their median corrects its bias.

    A candidate without popularity, runtime or release year gets nulls, and repeated ones
    count once.  With too few films to learn from, every forecast is null.
    """
    needed = " AND ".join(f"{c} IS NOT NULL" for c in ("popularity", "runtime", "release_year"))
    columns = ["title", *KNOWN_BEFORE_RELEASE, "original_language", "budget_category"]
    films = fact.where("revenue > 0").where(needed).select("movie_id", *columns, F.ln("revenue").alias("size"))
    rows = reliable_checkpoint(split(reliable_checkpoint(films)))
    held_out, total = rows.agg(F.count_if("is_test"), F.count("*")).first()
    calibrating = F.col("split_rank") <= held_out + int(CALIBRATION_SHARE * total)

    held = rows.where("is_test").select(F.lit("held_out").alias("kind"), F.col("movie_id").alias("id"), *columns)
    unique = candidates.dropDuplicates(["candidate_id"]).select(F.lit("candidate").alias("kind"), F.col("candidate_id").alias("id"), *columns)
    asked = held.unionByName(unique.where(needed))
    names = ["low", "forecast", "high"]
    unknown = [F.lit(None).cast("double").alias(n) for n in names]
    missing = unique.where(f"NOT ({needed})").select("kind", "id", "title", *unknown)
    result = ["kind", "id", "title", "forecast", "low", "high"]
    if total - held_out < 10:
        return asked.select("kind", "id", "title", *unknown).unionByName(missing).select(*result)

    model = RatingModel.fit(fact, numeric=KNOWN_BEFORE_RELEASE, label="size", rows=rows.withColumn("is_test", calibrating), **fit_args)
    errors = model.predict(rows.where(calibrating & ~F.col("is_test"))).select((F.col("size") - F.col("prediction")).alias("error"))
    off = errors.agg(F.percentile_approx("error", LEVELS, 10_000)).first()[0]
    found = model.predict(asked).select("kind", "id", "title", *[F.exp(F.col("prediction") + F.lit(e)).alias(n) for n, e in zip(names, off)])
    return found.unionByName(missing).select(*result)
