"""Which fields the API's responses carry, without knowing them beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions import json as J

# JSON as the standard has it, but with repeated keys, which ``try_parse_json`` refuses.
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def _document(text: str) -> str:
    """SQL: the top level of a JSON object as ``map<string, variant>``, null for anything else."""
    return (f"CASE WHEN {J.is_object_text(text)} THEN coalesce(try_variant_get({J.parse(text)}, '$', 'map<string,variant>'), "
            f"from_json({text}, 'map<string,variant>', {_STRICT})) END")


def _records() -> str:
    """SQL: the objects in the results array of a page, null if the page isn't readable."""
    parsed = J.array(J.parse("body"), "results")
    objects = f"filter(transform({parsed}, x -> try_variant_get(x, '$', 'map<string,variant>')), m -> m IS NOT NULL)"
    # A record that repeats a key makes the whole page unreadable at once, so its records are read one by one.
    texts = f"from_json(element_at(from_json(body, 'map<string,string>', {_STRICT}), 'results'), 'array<string>')"
    singly = f"transform(filter({texts}, t -> startswith(t, '{{')), t -> {_document('t')})"
    return f"CASE WHEN {J.is_object_text('body')} THEN coalesce({objects}, filter({singly}, m -> m IS NOT NULL)) END"


def _json_type(value: str) -> str:
    tag = f"schema_of_variant({value})"
    return (f"CASE WHEN {value} IS NULL OR {tag} = 'VOID' THEN 'null' WHEN {tag} = 'STRING' THEN 'string' WHEN {tag} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN startswith({tag}, 'ARRAY') THEN 'array' WHEN startswith({tag}, 'OBJECT') THEN 'object' ELSE 'number' END")


def _profile(source: str, fetches: DataFrame, objects: str) -> DataFrame:
    """Fields and types of the ``objects`` (SQL for an array of maps) in the good responses of one table.

    Bodies are taken apart where they are read; what is sent on is one row per response,
    field and type, so copies of a response are told apart without moving its body.
    """
    read = fetches.where("status_code = 200").select(
        "fetch_id", "fetched_at", F.monotonically_increasing_id().alias("landing"), F.expr(objects).alias("objects"))
    fields = f"flatten(transform(objects, m -> transform(array_distinct(map_keys(m)), k -> struct(k AS field, {_json_type('element_at(m, k)')} AS json_type))))"
    per_landing = read.select("fetch_id", "fetched_at", "landing", F.expr(f"inline({fields})")).groupBy(
        "fetch_id", "fetched_at", "landing", "field", "json_type").agg(F.count(F.lit(1)).alias("n"))
    per_fetch = per_landing.groupBy("fetch_id", "field", "json_type").agg(F.max("n").alias("n"), F.min("fetched_at").alias("fetched_at"))
    total = read.where("objects IS NOT NULL").groupBy("fetch_id").agg(F.max(F.size("objects")).alias("n")).agg(F.sum("n").alias("objects"))
    found = per_fetch.groupBy("field", "json_type").agg(
        F.sum("n").alias("occurrences"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    # One row, the total, goes to every task.
    return found.join(F.broadcast(total)).select(
        F.lit(source).alias("source"), "field", "json_type", "occurrences", "objects", "first_seen", "last_seen")


def payload_field_profile(listing_pages: DataFrame, detail_fetches: DataFrame, credit_fetches: DataFrame) -> DataFrame:
    """One row per source, field and JSON type that occurs, with how often and since when.

    Sources are 'listing' (each record on a page), 'details' and 'credits' (each response).
    All good responses count, those on pages behind a list's end too; repeated landings of
    a response count once.  An object that repeats a key counts once for it.
    """
    document = f"CASE WHEN ({_document('body')}) IS NOT NULL THEN array({_document('body')}) END"
    return _profile("listing", listing_pages, _records()).unionByName(
        _profile("details", detail_fetches, document)).unionByName(_profile("credits", credit_fetches, document))
