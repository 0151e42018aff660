"""Enriched listing records: each listing slot with its own slot's details and director.

All three inputs are keyed by the slot (list_id, page, position), so both left
joins share one hash partitioning of that key and need no exchange between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from filmlake.operators.crawl import LISTING_COLUMNS, SLOT_KEY, kept_from_parsed, listing_slots, slots_from_pages
from filmlake.operators.lookups import (
    DETAIL_FIELDS,
    choose_credits,
    choose_details,
    parse_credit_fetches,
    parse_detail_fetches,
)
from filmlake.sources.landing import Landing

LOOKUP_FIELDS = DETAIL_FIELDS + ["director"]
ENRICHED_COLUMNS = LISTING_COLUMNS + LOOKUP_FIELDS


def enrich(slots: DataFrame, details: DataFrame, credits: DataFrame) -> DataFrame:
    """Left-join parsed lookups to slots; a missing or failed lookup leaves nulls."""
    d = details.where("ok").select(*SLOT_KEY, *DETAIL_FIELDS)
    c = credits.where("ok").select(*SLOT_KEY, "director")
    return slots.join(d, SLOT_KEY, "left").join(c, SLOT_KEY, "left").select(*ENRICHED_COLUMNS)


def enriched_records(landing: Landing) -> DataFrame:
    """Every kept listing slot, enriched with its details and director (no cap)."""
    return enrich(
        listing_slots(landing.listing_pages),
        parse_detail_fetches(landing.detail_fetches),
        parse_credit_fetches(landing.credit_fetches),
    )


def enriched_from_parsed(parsed_pages: DataFrame, detail_rows: DataFrame,
                         credit_rows: DataFrame) -> DataFrame:
    """:func:`enriched_records` from rows already parsed where they landed.

    Inputs are the outputs of ``parse_pages``, ``parse_detail_rows`` and
    ``parse_credit_rows``; no JSON is parsed here.
    """
    return enrich(slots_from_pages(kept_from_parsed(parsed_pages)),
                  choose_details(detail_rows), choose_credits(credit_rows))


def enrich_capped(landing: Landing, cap: int = 400) -> DataFrame:
    """As :func:`enriched_records`, but only the first ``cap`` slots of each list get lookups.

    The rank counts kept slots of a list in (page, position) order, repeated film
    ids included.  Later slots keep their listing fields with null lookup fields.

    The rank is computed without ordering a whole list in one task: slots per
    (list, page) are counted, a running sum over pages gives each page's offset,
    and a slot's rank is its page offset plus its position among the page's
    records.  Only per-page counts go through the per-list window.
    """
    slots = listing_slots(landing.listing_pages)
    per_page = slots.groupBy("list_id", "page").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("list_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_page.select("list_id", "page",
                              F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    w_page = Window.partitionBy("list_id", "page").orderBy("position")
    ranked = slots.withColumn("_in_page", F.row_number().over(w_page)).join(
        offsets, ["list_id", "page"]).withColumn("_rank", F.col("offset") + F.col("_in_page"))
    # The last slot within the cap of each list that has more; only lookups up to it are read.
    place = F.struct("page", "position")
    last = ranked.where(F.col("_rank") == cap).select("list_id", place.alias("_last"))

    def within(fetches: DataFrame) -> DataFrame:
        return fetches.join(last, "list_id", "left").where(F.lit(cap > 0) & (F.col("_last").isNull() | (place <= F.col("_last")))).drop("_last")

    return enrich(ranked, parse_detail_fetches(within(landing.detail_fetches)), parse_credit_fetches(within(landing.credit_fetches)))
