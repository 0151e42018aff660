"""The stream's tables: a batch reads and replaces only the buckets that it touches."""

from __future__ import annotations

import json
import random
import tempfile

from filmlake.operators.warehouse import Star
from filmlake.sources.landing import Landing
from filmlake.streaming import ingest
from tests.helpers import assert_same_rows
from tests.test_crawl import FETCH_SCHEMA, PAGE_SCHEMA, T0


def _rows(lists: range):
    """Made-up pages of three films each, the last but one page of every fourth list failed, and their lookups."""
    pages, details, credits = [], [], []
    for lst in lists:
        for page in range(1, 5):
            films = [(lst * 7 + page * 3 + i) % 40 for i in range(3)]
            body = json.dumps({"results": [{"id": f, "title": f"{lst}-{page}", "release_date": f"20{10 + f % 9}-01-01"} for f in films]})
            failed = lst % 4 == 0 and page == 3
            pages.append((lst * 10 + page, lst, page, 500 if failed else 200, T0, T0, None if failed else body))
            for at, film in enumerate(films, 1):
                number = lst * 100 + page * 10 + at
                details.append((number, lst, page, at, film, 200, T0, T0, json.dumps({"budget": number})))
                credits.append((number, lst, page, at, film, 404 if at == 2 else 200, T0, T0, '{"crew": [{"name": "D", "job": "Director"}]}'))
    return pages, details, credits


def _feed(spark, pages, details, credits):
    return ingest.tag_feed(spark.createDataFrame(pages, PAGE_SCHEMA), spark.createDataFrame(details, FETCH_SCHEMA), spark.createDataFrame(credits, FETCH_SCHEMA))


def test_batches_in_any_order_give_the_batch_fact(spark):
    pages, details, credits = _rows(range(1, 7))
    landing = Landing(spark, "unused").with_tables(
        listing_pages=spark.createDataFrame(pages, PAGE_SCHEMA), detail_fetches=spark.createDataFrame(details, FETCH_SCHEMA),
        credit_fetches=spark.createDataFrame(credits, FETCH_SCHEMA), genre_list=spark.createDataFrame([], "genre_id int, name string"))
    out = tempfile.mkdtemp(prefix="filmlake-stream-")
    for rows in (pages, details, credits):
        random.Random(1).shuffle(rows)
    for n in range(3):
        # Each handler starts from what the one before it left, and repeats its batch.
        for _ in range(2):
            ingest.ListingIngest(spark, out, buckets=3).handle(_feed(spark, pages[n::3], details[n::3], credits[n::3] + credits[:2]), n)
    state, star = ingest.ListingIngest(spark, out, buckets=3), Star.build(landing)
    assert_same_rows(state.fact().collect(), star.fact.collect())
    assert_same_rows(state.dim_date().collect(), star.dim_date.collect())


def test_a_batch_reads_and_writes_only_its_buckets(spark):
    out = tempfile.mkdtemp(prefix="filmlake-stream-")
    ingest.ListingIngest(spark, out, buckets=6).handle(_feed(spark, *_rows(range(1, 13))), 0)
    state = ingest.ListingIngest(spark, out, buckets=6)
    before = state.store.tables
    feed = _feed(spark, *([row for row in rows if row[1] == 20] for rows in _rows(range(20, 21))))
    own = feed.select(state._bucket("list_id").alias("b")).first().b
    assert len(before["listing_pages"]) > 2
    read = state.counting("listing_pages", feed.where("kind = 'listing_pages'"), {own}).inputFiles()
    assert read and all(f"/listing_pages/bucket={own}/" in f for f in read)
    state.handle(feed, 1)
    for kind in ingest.KINDS:
        assert {b for b, folder in state.store.tables[kind].items() if folder != before[kind].get(b)} == {own}
    assert {c // 6 for c, folder in state.store.tables["listed"].items() if folder != before["listed"].get(c)} == {own}


def test_lists_crawled_one_after_the_other_share_buckets(spark):
    state = ingest.ListingIngest(spark, tempfile.mkdtemp(prefix="filmlake-stream-"), buckets=2, list_buckets=64)
    lists = spark.range(300, 312).withColumnRenamed("id", "list_id")
    assert lists.select(state._bucket("list_id").alias("b")).distinct().count() == 4
    state.handle(_feed(spark, *_rows(range(300, 304))), 0)
    assert len(state.store.tables["listing_pages"]) == 2 and state.fact().count() > 0
