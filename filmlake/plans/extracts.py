"""Extracts for the BI tool: flat tables the dashboard loads as CSV files.

Each extract is a pre-aggregated (or, for movies and budget_revenue, a flat)
view of the star.  Writing is separate (:mod:`filmlake.plans.jobs`): the flat
extracts grow with the catalogue and are written as many part files, while the
aggregated ones are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions import columns as C
from filmlake.operators.warehouse import Star, genre_membership
from filmlake.plans.summary import AVG_POPULARITY, AVG_RATING, AVG_REVENUE, film_count, positive_sum, summarise

MOVIE_EXTRACT_COLUMNS = [
    "movie_id", "title", "original_language", "popularity", "vote_average", "vote_count",
    "runtime", "budget", "revenue", "director", "release_date", "release_year", "release_month",
    "budget_category", "rating_category", "status", "tagline", "overview", "decade",
]


def extract_movies(star: Star) -> DataFrame:
    """Every film of the fact with its decade; undated films keep a null decade."""
    return star.fact_with_decade().select(*MOVIE_EXTRACT_COLUMNS)


def extract_genres(star: Star) -> DataFrame:
    """Per known genre: film count, mean rating and mean popularity."""
    pairs = genre_membership(star.fact, star.dim_genre, ["movie_id", "vote_average", "popularity"])
    return summarise(
        pairs.groupBy("genre_name"), ["genre_name"], {"movie_count": film_count()},
        [AVG_RATING, AVG_POPULARITY],
    ).orderBy(F.col("movie_count").desc(), F.col("genre_name").asc())


def extract_yearly_trends(fact: DataFrame, from_year: int = 1990) -> DataFrame:
    """Per release year from ``from_year``: counts, means and totals of positive money."""
    recent = fact.where(F.col("release_year") >= from_year)
    return summarise(
        recent.groupBy("release_year"), ["release_year"], {"movie_count": film_count()},
        [AVG_RATING, AVG_POPULARITY],
        extra={"total_budget": positive_sum("budget"), "total_revenue": positive_sum("revenue")},
    ).orderBy(F.col("release_year").asc())


def extract_budget_revenue(fact: DataFrame) -> DataFrame:
    """Every film with budget and revenue above 0, with profit and return multiple."""
    both = fact.where((F.col("budget") > 0) & (F.col("revenue") > 0))
    return both.select(
        "title", "budget", "revenue",
        C.profit(F.col("revenue"), F.col("budget")).alias("profit"),
        C.roi(F.col("revenue"), F.col("budget")).alias("roi"),
        "budget_category", "vote_average", "release_year", "movie_id",
    ).orderBy(F.col("revenue").desc(), F.col("movie_id").asc()).drop("movie_id")


def extract_directors(fact: DataFrame, k: int = 30) -> DataFrame:
    """The k best-rated directors, with no vote or film minimum."""
    films = fact.where(F.col("director").isNotNull())
    return summarise(
        films.groupBy("director"), ["director"], {"movie_count": film_count()},
        [AVG_RATING, AVG_POPULARITY],
    ).orderBy(F.col("avg_rating").desc_nulls_first(), F.col("director").asc()).limit(k)


def extract_rating_budget_matrix(fact: DataFrame) -> DataFrame:
    """Counts and means for every observed (rating bucket, budget bucket) pair."""
    return summarise(
        fact.groupBy("rating_category", "budget_category"), ["rating_category", "budget_category"],
        {"movie_count": film_count()}, [AVG_RATING, AVG_REVENUE],
    ).orderBy(F.col("rating_category").asc(), F.col("budget_category").asc())


EXTRACT_FILES = {
    "movies.csv": extract_movies,
    "genres.csv": extract_genres,
    "yearly_trends.csv": lambda star: extract_yearly_trends(star.fact),
    "budget_revenue.csv": lambda star: extract_budget_revenue(star.fact),
    "directors.csv": lambda star: extract_directors(star.fact),
    "rating_budget_matrix.csv": lambda star: extract_rating_budget_matrix(star.fact),
}
