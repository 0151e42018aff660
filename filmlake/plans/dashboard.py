"""Dashboard data: slicer filtering and the cross-filter cube.

Slicer dimensions are decade, budget_category, rating_category,
original_language and genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.columns import genre_tokens
from filmlake.operators.warehouse import Star
from filmlake.plans.summary import AVG_POPULARITY, AVG_RATING, film_count, summarise

DEFAULT_SLICERS = {
    "decade": ["2010s", "2020s"],
    "budget_category": ["High", "Blockbuster"],
    "genre": ["Action", "Science Fiction"],
}
SINGLE_VALUED = ["decade", "budget_category", "rating_category", "original_language"]
SLICE_COLUMNS = ["movie_id", "title", "decade", "budget_category", "rating_category",
                 "original_language", "vote_average", "popularity"]


def dashboard_slice(star: Star, slicers: dict[str, list[str]] | None = None) -> DataFrame:
    """Films whose value is allowed on every chosen dimension; any allowed genre keeps a film once.

    The ids of the chosen genres, a few at most, go to the films, so a film with several
    of them is neither repeated nor looked up again.  Nulls never match.
    """
    slicers = DEFAULT_SLICERS if slicers is None else slicers
    films = star.fact_with_decade()
    for dim, values in slicers.items():
        if dim == "genre":
            continue
        if dim not in SINGLE_VALUED:
            raise ValueError(f"unknown slicer dimension: {dim}")
        films = films.where(F.col(dim).isin(list(values)))
    if "genre" in slicers:
        chosen = star.dim_genre.where(F.col("genre_name").isin(list(slicers["genre"]))).agg(F.collect_set("genre_id").alias("chosen"))
        films = films.join(F.broadcast(chosen), F.arrays_overlap(genre_tokens(F.col("genre_ids")), F.col("chosen")))
    return films.select(*SLICE_COLUMNS)


def dashboard_cube(star: Star) -> DataFrame:
    """Counts and means for all 16 grouping sets of the single-valued slicers.

    ``level`` is the bit mask of totalled dimensions (decade 8, budget 4,
    rating 2, language 1).  The cube expands each row map-side and partially
    aggregates before the shuffle, so only distinct combinations move.
    """
    films = star.fact_with_decade()
    grouped = films.cube(*SINGLE_VALUED)
    out = summarise(
        grouped, SINGLE_VALUED,
        {"movie_count": film_count()}, [AVG_RATING, AVG_POPULARITY],
        extra={"level": F.grouping_id().cast("int")},
        order=SINGLE_VALUED + ["level", "movie_count", "avg_rating", "avg_popularity"],
    )
    return out
