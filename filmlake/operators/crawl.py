"""Listing pages: which landed fetch counts, which pages are kept, and their records.

A list is one paged run of a listing endpoint.  Paging stops at the first page
that is missing or not good (failed status, or a body that is not a JSON object
with a ``results`` array); pages before it are kept, later ones are set aside.

Scale notes.  Fetch choice is a per-page aggregate on (list_id, page), a key
with no skew.  The stop page is found without ordering a whole list in one task:
a page p is a stop candidate when p = 1 or page p - 1 is good and p is not, which
is an equi-join of good pages with their successors followed by a per-list
minimum that is partially aggregated before its shuffle.  Bodies are parsed
where they are read and never shuffled as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions import json as J

SLOT_KEY = ["list_id", "page", "position"]

LISTING_COLUMNS = [
    "list_id", "page", "position", "id", "title", "original_language", "overview",
    "popularity", "vote_average", "vote_count", "release_date", "genre_ids",
]


def first_fetch(fetches: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the fetch with the earliest fetched_at, then lowest fetch_id.

    Landed copies share a fetch_id and are identical, so they collapse here too.
    ``min_by`` is partially aggregated on the map side, so a hot key ships at most
    one row per input partition.
    """
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        fetches.groupBy(*key)
        .agg(F.min_by(payload, order).alias("_first"))
        .select(*key, *[F.col("_first")[c].alias(c) for c in columns])
    )


def parse_pages(listing_pages: DataFrame) -> DataFrame:
    """Per landed page row: list_id, page, fetch_id, fetched_at, status_code and ``results``.

    ``results`` is the body's results array as ``array<variant>``, null when the
    body does not parse as a JSON object with a results array.
    """
    return listing_pages.select(
        "list_id", "page", "fetch_id", "fetched_at", "status_code",
        J.expr(J.array(J.parse("body"), "results")).alias("results"),
    )


def judge(parsed_pages: DataFrame) -> DataFrame:
    """One row per (list_id, page) from parsed page rows: the counting fetch and its verdict."""
    chosen = first_fetch(parsed_pages, ["list_id", "page"], ["fetch_id", "fetched_at", "status_code", "results"])
    good = (F.col("status_code") == 200) & F.col("results").isNotNull()
    return chosen.select(
        "list_id", "page", "fetch_id", "fetched_at", "status_code",
        good.alias("good"),
        F.when(good, F.col("results")).alias("results"),
    )


def verdicts(parsed_pages: DataFrame) -> DataFrame:
    """:func:`judge` without the records, which stay out of its shuffle."""
    good = (F.col("status_code") == 200) & F.col("results").isNotNull()
    return first_fetch(parsed_pages.withColumn("good", good), ["list_id", "page"], ["fetch_id", "fetched_at", "status_code", "good"])


def judged_pages(listing_pages: DataFrame) -> DataFrame:
    """One row per landed (list_id, page) with the counting fetch and its verdict.

    Columns: list_id, page, fetch_id, fetched_at, status_code, good, results
    (array<variant>, null unless good).
    """
    return judge(parse_pages(listing_pages))


def stop_pages(pages: DataFrame) -> DataFrame:
    """Per list present in ``pages``: ``stop_page``, the lowest page that is absent or not good.

    ``pages`` is the output of :func:`verdicts`.  Candidates are page 1 when it
    is not good, and p + 1 for every good page p whose successor is not good.  The
    lowest candidate is the stop page; it may lie past the highest landed page.
    """
    good = pages.where("good").select("list_id", "page")
    successor_good = good.select("list_id", (F.col("page") - 1).alias("page"))
    after_good = (
        good.join(successor_good, ["list_id", "page"], "left_anti")
        .select("list_id", (F.col("page") + 1).alias("candidate"))
    )
    first_good = good.where(F.col("page") == 1).select("list_id")
    lists = pages.select("list_id").distinct()
    first_bad = lists.join(first_good, "list_id", "left_anti").select(
        "list_id", F.lit(1).alias("candidate"))
    return (
        after_good.unionByName(first_bad)
        .groupBy("list_id")
        .agg(F.min("candidate").alias("stop_page"))
    )


def kept_page_keys(pages: DataFrame, stops: DataFrame) -> DataFrame:
    """(list_id, page, kept) for every judged page, computed on keys only.

    The per-list stop table has one row per list; joining it to page keys (not
    page payloads) keeps a list with very many pages cheap, and adaptive
    execution broadcasts the stop table or splits a skewed list.
    """
    keys = pages.select("list_id", "page", "good")
    return keys.join(stops, "list_id", "left").select(
        "list_id", "page", (F.col("good") & (F.col("page") < F.col("stop_page"))).alias("kept"),
        "stop_page")


def kept_pages(listing_pages: DataFrame) -> DataFrame:
    """Good pages before their list's stop page, with their ``results`` arrays."""
    return kept_from_parsed(parse_pages(listing_pages))


def kept_from_parsed(parsed_pages: DataFrame) -> DataFrame:
    """Kept pages from parsed page rows (see :func:`parse_pages`).

    Which pages are kept is found on verdicts, so records are shuffled once.  They are
    matched to kept keys on (list_id, page), a key with no skew.
    Nothing is cached, so a query always reads the pages as they are now.
    """
    pages = verdicts(parsed_pages)
    kept = kept_page_keys(pages, stop_pages(pages)).where("kept").select("list_id", "page")
    return judge(parsed_pages).join(kept, ["list_id", "page"], "left_semi").drop("good")


def recovered_pages(listing_pages: DataFrame) -> DataFrame:
    """Good pages behind their list's stop page, which :func:`kept_pages` leaves out."""
    parsed = parse_pages(listing_pages)
    pages = verdicts(parsed)
    behind = kept_page_keys(pages, stop_pages(pages)).where("page > stop_page").select("list_id", "page")
    return judge(parsed).where("good").join(behind, ["list_id", "page"], "left_semi").drop("good")


def _record_fields(e: str) -> list[str]:
    """SQL expressions for the typed fields of listing record ``e`` (a VARIANT)."""
    return [
        f"{J.integer(e, 'id')} AS id",
        f"{J.text(e, 'title')} AS title",
        f"{J.text(e, 'original_language')} AS original_language",
        f"{J.text(e, 'overview')} AS overview",
        f"{J.number(e, 'popularity')} AS popularity",
        f"{J.number(e, 'vote_average')} AS vote_average",
        f"{J.integer(e, 'vote_count', 'int')} AS vote_count",
        f"{J.text(e, 'release_date')} AS release_date",
        f"{J.integer_items(e, 'genre_ids')} AS genre_ids",
    ]


def slots_from_pages(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode kept pages into one typed row per record; records without an integer id are left out.

    ``page_columns`` are columns of the page to keep with each record.
    """
    exploded = pages.select(
        "list_id", "page", *page_columns, F.posexplode("results").alias("pos0", "record"))
    typed = exploded.selectExpr(
        "list_id", "page", *page_columns, "CAST(pos0 + 1 AS INT) AS position", *_record_fields("record"))
    return typed.where(F.col("id").isNotNull()).select(*LISTING_COLUMNS, *page_columns)


def listing_slots(listing_pages: DataFrame) -> DataFrame:
    """One typed row per listed record on the kept pages of every list.

    Columns: list_id, page, position, id, title, original_language, overview,
    popularity, vote_average, vote_count, release_date, genre_ids.
    """
    return slots_from_pages(kept_pages(listing_pages))


def quarantine_bad_pages(listing_pages: DataFrame) -> DataFrame:
    """Every landed page that is not kept, with the reason.

    reason is 'failed_status' or 'unreadable_body' for the stopping page itself,
    and 'after_stop' for pages numbered above it.
    """
    pages = verdicts(parse_pages(listing_pages))
    flagged = pages.select("list_id", "page", "fetch_id", "status_code").join(
        kept_page_keys(pages, stop_pages(pages)).where(~F.col("kept")), ["list_id", "page"])
    reason = (
        F.when(F.col("page") > F.col("stop_page"), F.lit("after_stop"))
        .when(F.col("status_code") != 200, F.lit("failed_status"))
        .otherwise(F.lit("unreadable_body"))
    )
    return flagged.select("list_id", "page", "fetch_id", "status_code", reason.alias("reason"))


def film_listing_history(slots: DataFrame) -> DataFrame:
    """Per film id: slot and list counts, its first slot in crawl order and its popularity range.

    A hot film id is partially aggregated on the map side (``count``, ``min``,
    ``max``, ``min_by`` all combine before the shuffle); only the distinct list
    count needs an exact distinct, done as a two-level aggregate on (id, list_id)
    so no single task holds all of a hot film's slots.
    """
    first = F.min_by(F.struct("list_id", "page", "position"),
                     F.struct("list_id", "page", "position"))
    per_list = slots.groupBy("id", "list_id").agg(
        F.count(F.lit(1)).alias("slots"),
        first.alias("first"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
    )
    agg = per_list.groupBy("id").agg(
        F.sum("slots").alias("slots"),
        F.count(F.lit(1)).alias("lists"),
        F.min("first").alias("first"),
        F.min("min_popularity").alias("min_popularity"),
        F.max("max_popularity").alias("max_popularity"),
    )
    return agg.select(
        "id", "slots", "lists",
        F.col("first.list_id").alias("first_list_id"),
        F.col("first.page").alias("first_page"),
        F.col("first.position").alias("first_position"),
        "min_popularity", "max_popularity",
    )


def popularity_drift(slots: DataFrame) -> DataFrame:
    """Films listed more than once: popularity and vote count at the first and last listing.

    First and last follow crawl order (list_id, page, position).  ``min_by`` and
    ``max_by`` combine on the map side, so a hot film never gathers its slots in
    one task.
    """
    order = F.struct("list_id", "page", "position")
    facts = F.struct("popularity", "vote_count")
    agg = slots.groupBy("id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.min_by(facts, order).alias("first"),
        F.max_by(facts, order).alias("last"),
    ).where(F.col("slots") >= 2)
    return agg.select(
        "id", "slots",
        F.col("first.popularity").alias("first_popularity"),
        F.col("last.popularity").alias("last_popularity"),
        (F.col("last.popularity") - F.col("first.popularity")).alias("popularity_change"),
        F.col("first.vote_count").alias("first_vote_count"),
        F.col("last.vote_count").alias("last_vote_count"),
        (F.col("last.vote_count") - F.col("first.vote_count")).alias("vote_count_change"),
    )
