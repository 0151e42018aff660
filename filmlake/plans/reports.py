"""The standard reports over the star.

Each report is a function of the star (or its fact) returning a DataFrame; the
literals of the reports are keyword defaults.  Sorts spell out null order
(nulls first on descending sorts of nullable values) and always end on a
unique key, so results are deterministic.  Top-k reports plan as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions import columns as C
from filmlake.operators.warehouse import Star, date_keys, genre_membership
from filmlake.plans.summary import AVG_RATING, AVG_REVENUE, film_count, summarise


def top_rated_films(fact: DataFrame, min_votes: int = 100, k: int = 10) -> DataFrame:
    """The k highest-rated films among those with more than ``min_votes`` votes."""
    return (
        fact.where(F.col("vote_count") > min_votes)
        .orderBy(F.col("vote_average").desc_nulls_first(), F.col("movie_id").asc())
        .limit(k)
        .select("title", "vote_average", "vote_count", "release_year", "director")
    )


def films_per_genre(star: Star) -> DataFrame:
    """Distinct films per known genre, most films first."""
    pairs = genre_membership(star.fact, star.dim_genre, ["movie_id"])
    return (
        pairs.groupBy("genre_name").agg(film_count().alias("movie_count"))
        .orderBy(F.col("movie_count").desc(), F.col("genre_name").asc())
    )


def genre_counts_substring(star: Star) -> DataFrame:
    """Films per genre under a literal text match: the id's digits occur anywhere in genre_ids.

    This is a theta join; the genre dimension is a fixed handful of rows, so it
    is broadcast and the match runs as a broadcast nested-loop join that never
    shuffles the fact.  An unknown id 128 matches genres 12 and 28.
    """
    genres = F.broadcast(star.dim_genre.select(
        F.col("genre_id").cast("string").alias("gid_text"), "genre_name"))
    films = star.fact.where(F.col("genre_ids").isNotNull()).select("movie_id", "genre_ids")
    matched = films.join(genres, F.col("genre_ids").contains(F.col("gid_text")))
    return (
        matched.groupBy("genre_name").agg(film_count().alias("movie_count"))
        .orderBy(F.col("movie_count").desc(), F.col("genre_name").asc())
    )


def rating_by_year(fact: DataFrame) -> DataFrame:
    """Mean rating and film count per release year, newest first."""
    dated = fact.where(F.col("release_year").isNotNull())
    return summarise(
        dated.groupBy("release_year"), ["release_year"],
        {"total_movies": film_count()}, [AVG_RATING],
        order=["release_year", "avg_rating", "total_movies"],
    ).orderBy(F.col("release_year").desc())


def rating_recent_years(fact: DataFrame, years: int = 10) -> DataFrame:
    """rating_by_year for the ``years`` latest release years present."""
    return rating_by_year(fact).limit(years)


def budget_category_breakdown(fact: DataFrame) -> DataFrame:
    """Film count, mean rating and mean revenue per budget bucket."""
    return summarise(
        fact.groupBy("budget_category"), ["budget_category"],
        {"movie_count": film_count()}, [AVG_RATING, AVG_REVENUE],
    ).orderBy(F.col("movie_count").desc(), F.col("budget_category").asc())


def budget_breakdown_brief(fact: DataFrame) -> DataFrame:
    """budget_category_breakdown without the revenue column."""
    return summarise(
        fact.groupBy("budget_category"), ["budget_category"],
        {"movie_count": film_count()}, [AVG_RATING],
    ).orderBy(F.col("movie_count").desc(), F.col("budget_category").asc())


def popular_in_decade(star: Star, decade: str = "2020s", k: int = 10) -> DataFrame:
    """The k most popular films released in ``decade``; undated films are out."""
    dates = date_keys(star.dim_date.where(F.col("decade") == decade), "date_id", "decade")
    return (
        star.fact.join(dates, "date_id")
        .orderBy(F.col("popularity").desc_nulls_first(), F.col("movie_id").asc())
        .limit(k)
        .select("title", "popularity", "vote_average", "decade")
    )


def top_directors(fact: DataFrame, min_votes: int = 50, min_films: int = 2, k: int = 10) -> DataFrame:
    """Best-rated directors over films with more than ``min_votes`` votes, at least ``min_films`` films."""
    films = fact.where(F.col("director").isNotNull() & (F.col("vote_count") > min_votes))
    groups = summarise(
        films.groupBy("director"), ["director"], {"movie_count": film_count()}, [AVG_RATING])
    return (
        groups.where(F.col("movie_count") >= min_films)
        .orderBy(F.col("avg_rating").desc_nulls_first(), F.col("director").asc())
        .limit(k)
    )


def rating_category_share(fact: DataFrame) -> DataFrame:
    """Films per rating bucket with their percentage of all films, to 1 place.

    The grand total comes from the per-bucket counts (a handful of rows) with an
    empty window, so the fact is scanned once.
    """
    counts = fact.groupBy("rating_category").agg(film_count().alias("total"))
    grand = F.sum("total").over(Window.partitionBy())
    return (
        counts.select("rating_category", "total",
                      C.ratio_rounded(F.col("total") * F.lit(100), grand, 1).alias("percentage"))
        .orderBy(F.col("total").desc(), F.col("rating_category").asc())
    )


def _with_roi(fact: DataFrame) -> DataFrame:
    return fact.where((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "*",
        C.profit(F.col("revenue"), F.col("budget")).alias("profit"),
        C.roi(F.col("revenue"), F.col("budget")).alias("roi"),
    )


def top_roi_films(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k films with the highest return multiple revenue / budget."""
    return (
        _with_roi(fact)
        .orderBy(F.col("roi").desc_nulls_first(), F.col("movie_id").asc())
        .limit(k)
        .select("title", "budget", "revenue", "profit", "roi")
    )


def top_roi_brief(fact: DataFrame, k: int = 10) -> DataFrame:
    """top_roi_films without the profit column."""
    return top_roi_films(fact, k).drop("profit")


def decade_summary(star: Star) -> DataFrame:
    """Film count and mean rating per release decade; undated films are out."""
    dated = star.fact.join(date_keys(star.dim_date, "date_id", "decade"), "date_id")
    return summarise(
        dated.groupBy("decade"), ["decade"], {"movie_count": film_count()}, [AVG_RATING],
    ).orderBy(F.col("decade").asc())


def top_languages(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k most common original languages (null is a group) with their mean rating."""
    return summarise(
        fact.groupBy("original_language"), ["original_language"],
        {"movie_count": film_count()}, [AVG_RATING],
    ).orderBy(F.col("movie_count").desc(), F.col("original_language").asc_nulls_last()).limit(k)


REPORT_SUITE = {
    "Top 10 highest rated movies": lambda star: top_rated_films(star.fact),
    "Movies per genre": films_per_genre,
    "Average rating by year": lambda star: rating_recent_years(star.fact),
    "Budget category breakdown": lambda star: budget_breakdown_brief(star.fact),
    "Top 10 by ROI": lambda star: top_roi_brief(star.fact),
}
