"""Analytics for the dashboard's trend, genre and distribution pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions import columns as C
from filmlake.operators.warehouse import Star, date_keys, genre_membership
from filmlake.plans.summary import AVG_RATING, Mean, film_count, positive_sum, summarise


def genre_yearly_trends(star: Star, from_year: int = 1990) -> DataFrame:
    """Per (genre, release year) from ``from_year``: count, mean rating and positive revenue."""
    pairs = genre_membership(star.fact.where(F.col("release_year") >= from_year), star.dim_genre,
                             ["movie_id", "release_year", "vote_average", "revenue"])
    return summarise(
        pairs.groupBy("genre_name", "release_year"), ["genre_name", "release_year"],
        {"movie_count": film_count()}, [AVG_RATING],
        extra={"total_revenue": positive_sum("revenue")},
    )


def roi_by_genre(star: Star) -> DataFrame:
    """Per genre, the pooled multiple total revenue / total budget of films reporting both."""
    both = star.fact.where((F.col("budget") > 0) & (F.col("revenue") > 0))
    pairs = genre_membership(both, star.dim_genre, ["movie_id", "budget", "revenue"])
    sums = pairs.groupBy("genre_name").agg(
        film_count().alias("movie_count"),
        F.sum(F.col("budget").cast("decimal(38,0)")).alias("total_budget"),
        F.sum(F.col("revenue").cast("decimal(38,0)")).alias("total_revenue"),
    )
    return sums.select(
        "genre_name", "movie_count",
        F.col("total_budget").cast("bigint").alias("total_budget"),
        F.col("total_revenue").cast("bigint").alias("total_revenue"),
        C.ratio_rounded(F.col("total_revenue"), F.col("total_budget"), 2).alias("roi"),
    )


def language_decade_matrix(star: Star) -> DataFrame:
    """Count and mean rating for every observed (language, decade) pair; nulls are groups."""
    films = star.fact_with_decade()
    return summarise(
        films.groupBy("original_language", "decade"), ["original_language", "decade"],
        {"movie_count": film_count()}, [AVG_RATING],
    )


def director_genre_profile(star: Star) -> DataFrame:
    """Count and mean rating per (director, genre)."""
    films = star.fact.where(F.col("director").isNotNull())
    pairs = genre_membership(films, star.dim_genre, ["movie_id", "director", "vote_average"])
    return summarise(
        pairs.groupBy("director", "genre_name"), ["director", "genre_name"],
        {"movie_count": film_count()}, [AVG_RATING],
    )


def approx_rating_percentiles_by_genre(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Approximate rating quartiles per genre from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a genre holding most films never gathers its ratings
    in one place.  With the default accuracy the rank error is at most
    rated_count / accuracy.
    """
    rated = star.fact.where(F.col("vote_average").isNotNull())
    pairs = genre_membership(rated, star.dim_genre, ["movie_id", "vote_average"])
    q = F.percentile_approx("vote_average", [0.25, 0.5, 0.75], accuracy)
    return pairs.groupBy("genre_name").agg(film_count().alias("rated_count"), q.alias("q")).select(
        "genre_name", "rated_count",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def _guarded_corr(x, y, keep) -> "F.Column":
    xs, ys = F.when(keep, x), F.when(keep, y)
    pairs = F.count(F.when(xs.isNotNull() & ys.isNotNull(), F.lit(1)))
    defined = (pairs >= 2) & (F.var_pop(F.when(ys.isNotNull(), xs)) > 0) & (
        F.var_pop(F.when(xs.isNotNull(), ys)) > 0)
    return F.when(defined, F.corr(xs, ys))


def budget_rating_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlations of budget with rating and with revenue over films with a budget."""
    films = fact.where(F.col("budget") > 0)
    budget = F.col("budget").cast("double")
    return films.agg(
        film_count().alias("films"),
        _guarded_corr(budget, F.col("vote_average"), F.col("vote_average").isNotNull())
        .alias("corr_budget_rating"),
        _guarded_corr(budget, F.col("revenue").cast("double"), F.col("revenue") > 0)
        .alias("corr_budget_revenue"),
    )


def director_career_span(fact: DataFrame) -> DataFrame:
    """Per director: films, first and last release year, decades worked in and mean rating."""
    films = fact.where(F.col("director").isNotNull())
    per_decade = films.withColumn(
        "decade", F.when(F.col("release_year").isNotNull(), C.decade_label(F.col("release_year"))))
    return summarise(
        per_decade.groupBy("director"), ["director"], {"movie_count": film_count()}, [AVG_RATING],
        extra={
            "first_year": F.min("release_year"),
            "last_year": F.max("release_year"),
            "decades": F.count_distinct("decade"),
        },
        order=["director", "movie_count", "first_year", "last_year", "decades", "avg_rating"],
    )


def genre_share_by_decade(star: Star) -> DataFrame:
    """Per decade and genre: films, the decade's dated films and the genre's share in percent (1 place).

    A film with several genres counts in each, so shares of a decade can sum
    past 100.  The per-decade totals are a small aggregate joined back by decade.
    """
    dated = star.fact.join(date_keys(star.dim_date, "date_id", "decade"), "date_id")
    totals = dated.groupBy("decade").agg(film_count().alias("decade_films"))
    pairs = genre_membership(dated, star.dim_genre, ["movie_id", "decade"])
    counts = pairs.groupBy("decade", "genre_name").agg(film_count().alias("movie_count"))
    return counts.join(totals, "decade").select(
        "decade", "genre_name", "movie_count", "decade_films",
        C.ratio_rounded(F.col("movie_count") * F.lit(100), F.col("decade_films"), 1).alias("share_pct"),
    )


def language_share_trend(fact: DataFrame) -> DataFrame:
    """Per release year and original language (null is a group): films, the year's films and the share.

    The share is 100 * films / year's films to 1 place, halves away from zero.
    Both counts are partial/final aggregates; the per-year totals (one row per
    year) are joined back by year.
    """
    dated = fact.where(F.col("release_year").isNotNull())
    totals = dated.groupBy("release_year").agg(film_count().alias("year_films"))
    counts = dated.groupBy("release_year", "original_language").agg(film_count().alias("movie_count"))
    return counts.join(totals, "release_year").select(
        "release_year", "original_language", "movie_count", "year_films",
        C.ratio_rounded(F.col("movie_count") * F.lit(100), F.col("year_films"), 1).alias("share_pct"),
    )


def runtime_by_genre(star: Star) -> DataFrame:
    """Per genre: films with a runtime, their mean runtime (1 place) and the shortest and longest."""
    timed = star.fact.where(F.col("runtime").isNotNull())
    pairs = genre_membership(timed, star.dim_genre, ["movie_id", "runtime"])
    return summarise(
        pairs.groupBy("genre_name"), ["genre_name"], {"timed_films": film_count()},
        [Mean("avg_runtime", "runtime", places=1)],
        extra={"min_runtime": F.min("runtime"), "max_runtime": F.max("runtime")},
        order=["genre_name", "timed_films", "avg_runtime", "min_runtime", "max_runtime"],
    )
