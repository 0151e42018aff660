"""Everyone credited for a film, from its first slot's credits lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions import json as J
from filmlake.operators.crawl import SLOT_KEY, first_fetch
from filmlake.operators.warehouse import first_listing

CREDIT_FIELDS = ["name", "character", "job", "department"]


def film_credits(slots: DataFrame, credit_fetches: DataFrame) -> DataFrame:
    """One row per film and person listed in its cast or crew; someone credited twice has two rows.

    ``position`` counts the elements of the cast or crew array from 1, those that are no
    objects too.  The lookup is chosen on keys, so only bodies that are used are read
    into rows.  A film whose lookup is missing or failed has none.
    """
    firsts = first_listing(slots).select(*SLOT_KEY, F.col("id").alias("movie_id"))
    chosen = first_fetch(credit_fetches, SLOT_KEY, ["fetch_id"]).join(firsts, SLOT_KEY).select("fetch_id", "movie_id")
    parsed = credit_fetches.where(F.col("status_code") == 200).where(J.expr(J.is_object_text("body"))).drop("movie_id").join(chosen, "fetch_id").select(
        "movie_id", J.expr(J.parse("body")).alias("doc"))
    people = None
    for kind in ("cast", "crew"):
        listed = parsed.select("movie_id", F.lit(kind).alias("credit_type"), F.posexplode(J.expr(J.array("doc", kind))).alias("at", "person"))
        people = listed if people is None else people.unionByName(listed)
    typed = people.where("startswith(schema_of_variant(person), 'OBJECT')").selectExpr(
        "movie_id", "credit_type", "CAST(at + 1 AS INT) AS position", *[f"{J.text('person', f)} AS {f}" for f in CREDIT_FIELDS])
    # Repeated landings of a lookup give equal rows.
    return typed.dropDuplicates(["movie_id", "credit_type", "position"])
