"""Paging rules on hand-made listing pages: stop pages, quarantine, capped enrichment."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from filmlake.operators import crawl, enrich
from filmlake.sources.landing import Landing

T0 = datetime.datetime(2026, 1, 1)
PAGE_SCHEMA = ("fetch_id bigint, list_id bigint, page int, status_code int, fetched_at timestamp, "
               "landed_at timestamp, body string")
FETCH_SCHEMA = ("fetch_id bigint, list_id bigint, page int, position int, movie_id bigint, status_code int, "
                "fetched_at timestamp, landed_at timestamp, body string")


def page_body(page: int, ids: list) -> str:
    # Listing records made up for the test.
    return json.dumps({"page": page, "results": [
        {"id": i, "title": f"T{i}", "popularity": 1.5, "vote_count": 3, "genre_ids": [28, "x", 12]} for i in ids]})


def pages_frame(spark, rows):
    return spark.createDataFrame(
        [(fid, lst, pg, st, T0 + datetime.timedelta(minutes=fid), T0, body) for fid, lst, pg, st, body in rows],
        PAGE_SCHEMA)


def test_failed_page_stops_the_list(spark):
    rows = [(1, 1, 1, 200, page_body(1, [10, 11])), (2, 1, 2, 200, page_body(2, [12])),
            (3, 1, 3, 500, None), (4, 1, 4, 200, page_body(4, [13])),
            (5, 2, 2, 200, page_body(2, [20])),                     # list 2 misses page 1
            (6, 3, 1, 200, page_body(1, [30])), (7, 3, 2, 200, '{"page":2,"results":[{"id":'),
            (8, 4, 1, 200, page_body(1, [40])), (9, 4, 2, 200, page_body(2, [41, 41]))]
    pages = pages_frame(spark, rows)
    slots = crawl.listing_slots(pages).select("list_id", "page", "position", "id").collect()
    assert sorted(tuple(r) for r in slots) == [
        (1, 1, 1, 10), (1, 1, 2, 11), (1, 2, 1, 12), (3, 1, 1, 30), (4, 1, 1, 40), (4, 2, 1, 41), (4, 2, 2, 41)]
    bad = {(r.list_id, r.page): r.reason for r in crawl.quarantine_bad_pages(pages).collect()}
    assert bad == {(1, 3): "failed_status", (1, 4): "after_stop", (2, 2): "after_stop",
                   (3, 2): "unreadable_body"}


def test_record_fields_are_type_strict(spark):
    body = json.dumps({"page": 1, "results": [
        {"id": 1, "title": 5, "popularity": 3, "vote_count": 2.5, "genre_ids": [1, "2", 3.0, 4],
         "overview": "line\nbreak", "release_date": ""},
        {"id": "2", "title": "no integer id"},
        {"id": 3.0},
        {"id": 4, "title": "  spaced  ", "genre_ids": []},
    ]})
    pages = pages_frame(spark, [(1, 1, 1, 200, body)])
    out = {r.id: r for r in crawl.listing_slots(pages).collect()}
    assert sorted(out) == [1, 4]
    assert out[1].title is None and out[1].popularity == 3.0 and out[1].vote_count is None
    assert out[1].genre_ids == [1, 4] and out[1].overview == "line\nbreak" and out[1].release_date == ""
    assert out[1].position == 1 and out[4].position == 4
    assert out[4].title == "  spaced  " and out[4].genre_ids == []


def test_repeated_landing_of_a_page_counts_once(spark):
    rows = [(1, 1, 1, 200, page_body(1, [10])), (1, 1, 1, 200, page_body(1, [10])),
            (2, 1, 1, 200, page_body(1, [99]))]   # a later fetch of the same page
    pages = pages_frame(spark, rows)
    assert [r.id for r in crawl.listing_slots(pages).collect()] == [10]


def test_cap_counts_slots_in_crawl_order(spark):
    pages = pages_frame(spark, [(1, 1, 1, 200, page_body(1, [10, 11, 12])), (2, 1, 2, 200, page_body(2, [10, 13]))])
    details = spark.createDataFrame(
        [(i, 1, pg, pos, mid, 200, T0, T0, '{"budget":5,"runtime":90}')
         for i, (pg, pos, mid) in enumerate([(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10), (2, 2, 13)])],
        FETCH_SCHEMA)
    credits = spark.createDataFrame([], FETCH_SCHEMA)
    landing = Landing(spark, "unused").with_tables(listing_pages=pages, detail_fetches=details,
                                                    credit_fetches=credits)
    out = enrich.enrich_capped(landing, cap=3).orderBy("page", "position").select("id", "budget").collect()
    assert [(r.id, r.budget) for r in out] == [(10, 5), (11, 5), (12, 5), (10, None), (13, None)]
    full = enrich.enriched_records(landing).where(F.col("budget").isNull()).count()
    assert full == 0


def test_quality_report_covers_lists_without_pages(spark):
    from filmlake.operators.quality import crawl_quality_report

    # Crawl runs and pages made up for the test: list 1 has two good pages of
    # the two it asked for; list 2 asked for three pages and landed none.
    runs = spark.createDataFrame(
        [(1, "movie/popular", "en-US", None, 2, 20, T0, T0), (2, "movie/top_rated", "en-US", None, 3, 20, T0, None)],
        "list_id bigint, endpoint string, language string, region string, requested_pages int, page_size int, "
        "started_at timestamp, finished_at timestamp")
    pages = pages_frame(spark, [(1, 1, 1, 200, page_body(1, [10, 11])), (2, 1, 2, 200, page_body(2, [10]))])
    empty = spark.createDataFrame([], FETCH_SCHEMA)
    landing = Landing(spark, "unused").with_tables(listing_runs=runs, listing_pages=pages,
                                                    detail_fetches=empty, credit_fetches=empty)
    out = {r.list_id: r for r in crawl_quality_report(landing).collect()}
    one, two = out[1], out[2]
    assert (one.pages_present, one.pages_kept, one.stop_page, one.stop_reason) == (2, 2, None, None)
    assert (one.slots_kept, one.distinct_films, one.details_missing, one.credits_missing) == (3, 2, 3, 3)
    assert (two.pages_present, two.pages_kept, two.stop_page, two.stop_reason) == (0, 0, 1, "missing")
    assert (two.slots_kept, two.distinct_films, two.directors_found) == (0, 0, 0)


def test_records_stay_out_of_the_shuffles_that_judge_pages(spark):
    pages = pages_frame(spark, [(1, 1, 1, 200, page_body(1, [10])), (2, 1, 2, 500, None)])
    verdicts = crawl.quarantine_bad_pages(pages)
    assert [(r.page, r.reason) for r in verdicts.collect()] == [(2, "failed_status")]
    plan = verdicts._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line]
    assert grouped and not any("results, results#" in line for line in grouped)
