"""Details and credits lookups: one parsed row per listing slot.

Bodies are parsed where they are read, so only a handful of typed fields cross
the shuffle that picks each slot's counting fetch.  The slot key
(list_id, page, position) is nearly unique, so that shuffle has no hot key even
though one film may fill a large share of the slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmlake.functions import json as J
from filmlake.operators.crawl import SLOT_KEY, first_fetch

DETAIL_FIELDS = ["runtime", "budget", "revenue", "status", "tagline"]
DETAIL_COLUMNS = SLOT_KEY + ["movie_id", "ok"] + DETAIL_FIELDS
CREDIT_COLUMNS = SLOT_KEY + ["movie_id", "ok", "director", "crew_count"]


def _with_document(fetches: DataFrame) -> DataFrame:
    """The fetch rows with ``doc`` (the parsed body) and ``ok`` (status 200 and a JSON object)."""
    return fetches.selectExpr(
        *SLOT_KEY, "movie_id", "fetch_id", "fetched_at", "status_code", "body",
        f"{J.parse('body')} AS doc",
    ).withColumn("ok", J.expr(
        f"coalesce(status_code = 200 AND doc IS NOT NULL AND {J.is_object_text('body')}, false)"))


def parse_detail_fetches(detail_fetches: DataFrame) -> DataFrame:
    """One row per slot with a details lookup: ok plus runtime, budget, revenue, status, tagline.

    Numbers take a JSON integer or a JSON string of digits; texts take a JSON
    string exactly as given.  When the lookup is not ok every parsed field is null.
    """
    return choose_details(parse_detail_rows(detail_fetches))


def parse_detail_rows(detail_fetches: DataFrame) -> DataFrame:
    """Per landed details row: slot, movie_id, fetch_id, fetched_at, ok and the typed fields."""
    fields = {
        "runtime": J.integer_or_digits("doc", "runtime", "int"),
        "budget": J.integer_or_digits("doc", "budget", "bigint"),
        "revenue": J.integer_or_digits("doc", "revenue", "bigint"),
        "status": J.text("doc", "status"),
        "tagline": J.text("doc", "tagline"),
    }
    return _with_document(detail_fetches).selectExpr(
        *SLOT_KEY, "movie_id", "fetch_id", "fetched_at", "ok",
        *[f"CASE WHEN ok THEN {sql} END AS {name}" for name, sql in fields.items()],
    )


def choose_details(rows: DataFrame) -> DataFrame:
    """The counting fetch per slot from parsed details rows."""
    return first_fetch(rows, SLOT_KEY, ["movie_id", "ok"] + DETAIL_FIELDS).select(*DETAIL_COLUMNS)


def parse_detail_genres(detail_fetches: DataFrame) -> DataFrame:
    """One row per slot with a details lookup: movie_id, ok and the integer ids of its genre objects, in order."""
    ids = f"filter(transform({J.array('doc', 'genres')}, g -> {J.integer('g', 'id', 'int')}), i -> i IS NOT NULL)"
    rows = _with_document(detail_fetches).selectExpr(
        *SLOT_KEY, "movie_id", "fetch_id", "fetched_at", "ok", f"CASE WHEN ok THEN {ids} END AS genre_ids")
    return first_fetch(rows, SLOT_KEY, ["movie_id", "ok", "genre_ids"])


def first_director(crew: str) -> str:
    """SQL: name of the first crew member whose job is exactly 'Director', else null."""
    directors = f"filter({crew}, m -> {J.text('m', 'job')} = 'Director')"
    return J.text(f"get({directors}, 0)", "name")


def parse_credit_fetches(credit_fetches: DataFrame) -> DataFrame:
    """One row per slot with a credits lookup: ok, the film's director and its crew size.

    crew_count is 0 when crew is absent or not an array, null when the lookup is not ok.
    """
    return choose_credits(parse_credit_rows(credit_fetches))


def parse_credit_rows(credit_fetches: DataFrame) -> DataFrame:
    """Per landed credits row: slot, movie_id, fetch_id, fetched_at, ok, director and crew_count."""
    crew = J.array("doc", "crew")
    return _with_document(credit_fetches).selectExpr(
        *SLOT_KEY, "movie_id", "fetch_id", "fetched_at", "ok",
        f"CASE WHEN ok THEN {first_director(crew)} END AS director",
        f"CASE WHEN ok THEN CAST(coalesce(size({crew}), 0) AS INT) END AS crew_count",
    )


def choose_credits(rows: DataFrame) -> DataFrame:
    """The counting fetch per slot from parsed credits rows."""
    return first_fetch(rows, SLOT_KEY, ["movie_id", "ok", "director", "crew_count"]).select(
        *CREDIT_COLUMNS)
