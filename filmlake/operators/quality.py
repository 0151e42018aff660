"""Crawl quality: per list, what was kept, where paging stopped and what lookups are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.crawl import SLOT_KEY, kept_page_keys, listing_slots, parse_pages, stop_pages, verdicts
from filmlake.operators.lookups import parse_credit_fetches, parse_detail_fetches
from filmlake.sources.landing import Landing


def crawl_quality_report(landing: Landing) -> DataFrame:
    """One row per crawl list with page, slot, film and lookup coverage counts.

    stop_page is the lowest page from 1 to requested_pages that is absent or not
    good (null if none) and stop_reason says why.  Distinct films are counted
    with a two-level aggregate (list, film) then list, so a hot film or a hot
    list is combined before each shuffle.
    """
    pages = verdicts(parse_pages(landing.listing_pages))
    stops = stop_pages(pages)
    flagged = kept_page_keys(pages, stops)
    page_counts = flagged.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("pages_present"),
        F.count_if("kept").alias("pages_kept"),
    )
    slots = listing_slots(landing.listing_pages)
    details = parse_detail_fetches(landing.detail_fetches).select(*SLOT_KEY, F.col("ok").alias("d_ok"))
    credits = parse_credit_fetches(landing.credit_fetches).select(
        *SLOT_KEY, F.col("ok").alias("c_ok"), "director")
    looked_up = slots.select(*SLOT_KEY, "id").join(details, SLOT_KEY, "left").join(credits, SLOT_KEY, "left")
    per_film = looked_up.groupBy("list_id", "id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(~F.coalesce(F.col("d_ok"), F.lit(False))).alias("details_missing"),
        F.count_if(~F.coalesce(F.col("c_ok"), F.lit(False))).alias("credits_missing"),
        F.count_if(F.col("c_ok") & F.col("director").isNotNull()).alias("directors_found"),
    )
    slot_counts = per_film.groupBy("list_id").agg(
        F.sum("slots").alias("slots_kept"),
        F.count(F.lit(1)).alias("distinct_films"),
        F.sum("details_missing").alias("details_missing"),
        F.sum("credits_missing").alias("credits_missing"),
        F.sum("directors_found").alias("directors_found"),
    )
    stop_info = stops.join(
        pages.select("list_id", F.col("page").alias("stop_page"), F.col("status_code").alias("stop_status")),
        ["list_id", "stop_page"], "left")
    runs = landing.listing_runs.select("list_id", "endpoint", "requested_pages")
    out = runs.join(page_counts, "list_id", "left").join(slot_counts, "list_id", "left").join(
        stop_info, "list_id", "left")
    stop = F.coalesce(F.col("stop_page"), F.lit(1))
    stop_in_range = stop <= F.col("requested_pages")
    reason = (
        F.when(~stop_in_range, F.lit(None))
        .when(F.col("stop_status").isNull(), F.lit("missing"))
        .when(F.col("stop_status") != 200, F.lit("failed_status"))
        .otherwise(F.lit("unreadable_body"))
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "list_id", "endpoint", "requested_pages",
        F.coalesce(F.col("pages_present"), zero).cast("bigint").alias("pages_present"),
        F.coalesce(F.col("pages_kept"), zero).cast("bigint").alias("pages_kept"),
        F.when(stop_in_range, stop).cast("int").alias("stop_page"),
        reason.cast("string").alias("stop_reason"),
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ["slots_kept", "distinct_films", "details_missing", "credits_missing", "directors_found"]],
    )


def landing_delay_report(landing: Landing, late_after_seconds: int = 3600) -> DataFrame:
    """Per fetch table and fetch day: landed rows, distinct fetches, repeated landings and lateness.

    A fetch is late when its first landing comes more than ``late_after_seconds``
    after it was fetched.  Counting is two-level (per fetch, then per day), so
    every aggregate combines before its shuffle.
    """
    parts = []
    for name in ("listing_pages", "detail_fetches", "credit_fetches"):
        rows = landing.table(name).select("fetch_id", "fetched_at", "landed_at")
        per_fetch = rows.groupBy("fetch_id").agg(
            F.count(F.lit(1)).alias("landings"),
            F.min("fetched_at").alias("fetched_at"),
            F.min("landed_at").alias("first_landed"),
        ).select(
            F.lit(name).alias("table_name"),
            # The UTC calendar day, whatever the session time zone.
            F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
            .alias("fetch_day"),
            "landings",
            (F.unix_micros("first_landed") - F.unix_micros("fetched_at")).alias("delay_us"),
        )
        parts.append(per_fetch)
    fetches = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return fetches.groupBy("table_name", "fetch_day").agg(
        F.sum("landings").cast("bigint").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_fetches"),
        (F.sum("landings") - F.count(F.lit(1))).cast("bigint").alias("repeated_landings"),
        F.count_if(F.col("delay_us") > late_after_seconds * 1_000_000).alias("late_fetches"),
        (F.max("delay_us") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )


def crawl_run_gaps(landing: Landing) -> DataFrame:
    """Per listing endpoint and UTC start day: runs, crashed runs, pages asked for, landed and kept.

    Built on :func:`crawl_quality_report` (one row per run), so it is a small
    aggregate over per-run counts.  kept_share is 100 * pages kept / pages
    requested to 1 place, halves away from zero.
    """
    from filmlake.functions import columns as C

    per_run = crawl_quality_report(landing).join(
        landing.listing_runs.select("list_id", "started_at", "finished_at"), "list_id")
    day = F.date_from_unix_date(F.floor(F.unix_micros("started_at") / F.lit(86_400_000_000)).cast("int"))
    sums = per_run.groupBy("endpoint", day.alias("start_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("finished_at").isNull()).alias("crashed_runs"),
        F.sum("requested_pages").cast("bigint").alias("pages_requested"),
        F.sum("pages_present").cast("bigint").alias("pages_landed"),
        F.sum("pages_kept").cast("bigint").alias("pages_kept"),
    )
    return sums.withColumn(
        "kept_share", C.ratio_rounded(F.col("pages_kept") * F.lit(100), F.col("pages_requested"), 1))
