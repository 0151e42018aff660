"""Fill gaps in films: those that failed lookups left, and genres that only the details name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions import columns as C
from filmlake.operators.crawl import SLOT_KEY, listing_slots
from filmlake.operators.lookups import DETAIL_FIELDS, parse_credit_fetches, parse_detail_fetches
from filmlake.operators.warehouse import first_listing
from filmlake.sources.landing import Landing


def _own_or_elsewhere(films: DataFrame, lookups: DataFrame, fields: list[str], filled: str) -> DataFrame:
    """``films`` with ``fields`` from their own slot's good lookup, else from the film's first good one.

    ``filled`` tells whether the second choice was used.  The first good lookup of a film
    is a minimum, so it is combined before the shuffle and a film with very many lookups
    sends one row from each task.
    """
    good = lookups.where("ok")
    own = good.select(*SLOT_KEY, F.struct(*fields).alias("own"))
    elsewhere = good.groupBy(F.col("movie_id").alias("id")).agg(
        F.min_by(F.struct(*fields), F.struct(*SLOT_KEY)).alias("elsewhere"))
    both = films.join(own, SLOT_KEY, "left").join(elsewhere, "id", "left")
    return both.select(
        *films.columns, *[F.coalesce("own", "elsewhere")[f].alias(f) for f in fields],
        (F.col("own").isNull() & F.col("elsewhere").isNotNull()).alias(filled))


def repaired_films(landing: Landing) -> DataFrame:
    """The first listing of every film, enriched, with ``details_filled`` and ``credits_filled``.

    A film has a gap where its first slot has no good lookup; a null within a good one is
    none.  A gap takes all fields of the film's first good lookup in crawl order, those on
    pages that were set aside too.  Lookups are only read, so a rerun gives the same films.
    """
    films = first_listing(listing_slots(landing.listing_pages))
    films = _own_or_elsewhere(films, parse_detail_fetches(landing.detail_fetches), DETAIL_FIELDS, "details_filled")
    return _own_or_elsewhere(films, parse_credit_fetches(landing.credit_fetches), ["director"], "credits_filled")


def repairs(films: DataFrame) -> DataFrame:
    """The films with a filled gap and what the repair could change in them, as the fact holds it."""
    texts = [C.empty_to_null(F.col(c)).alias(c) for c in ("status", "tagline", "director")]
    return films.where("details_filled or credits_filled").select(
        F.col("id").alias("movie_id"), "details_filled", "credits_filled", "runtime", "budget", "revenue", *texts,
        C.budget_category(F.col("budget")).alias("budget_category"))


def filled_genres(fact: DataFrame, dim_genre: DataFrame, detail_genres: DataFrame) -> DataFrame:
    """The films of ``fact`` without a known genre whose details name one: movie_id and the completed genre_ids text.

    The film's first good lookup in crawl order with a known genre counts, wherever the
    film was listed.  What the text held before stays in front.
    """
    genres = [r.genre_id for r in dim_genre.select("genre_id").distinct().collect()]  # a fixed list of a few dozen
    known = F.array(*[F.lit(g) for g in genres if g is not None]).cast("array<int>")
    named = F.array_distinct(F.filter("genre_ids", lambda g: F.array_contains(known, g)))
    first = detail_genres.where("ok").select("movie_id", F.struct(*SLOT_KEY).alias("slot"), named.alias("named")).where("size(named) > 0").groupBy(
        "movie_id").agg(F.min_by("named", "slot").alias("named"))
    gaps = fact.where(~F.arrays_overlap(C.genre_tokens(F.col("genre_ids")), known)).select("movie_id", "genre_ids")
    return gaps.join(first, "movie_id").select("movie_id", F.concat_ws(",", "genre_ids", C.genre_text(F.col("named"))).alias("genre_ids"))
