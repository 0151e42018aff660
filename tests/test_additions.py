"""Repair, recovery and merge on a small made-up crawl with a failed page and failed lookups."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from filmlake.operators import warehouse
from filmlake.operators.warehouse import Star
from filmlake.plans import jobs, model
from filmlake.sources.landing import Landing
from tests.helpers import assert_same_rows
from tests.test_crawl import FETCH_SCHEMA, PAGE_SCHEMA, T0


@pytest.fixture(scope="module")
def landing(spark):
    """List 1 fails at page 2; film 20 and the date 2022-02-02 are only on page 3 of it.  All made up."""
    def page(number, list_id, at, status, films):
        records = [{"id": i, "title": f"T{i}", "release_date": d, "vote_average": 7.0, "genre_ids": [28]} for i, d in films]
        return number, list_id, at, status, T0, T0, json.dumps({"results": records}) if status == 200 else None

    pages = [page(1, 1, 1, 200, [(10, "2020-01-01"), (11, "2021-01-01")]), page(2, 1, 2, 500, []),
             page(3, 1, 3, 200, [(20, "2022-02-02"), (10, "2023-03-03"), (20, "2020-01-01")])]

    def lookup(number, at, position, film, status, body):
        return number, 1, at, position, film, status, T0, T0, json.dumps(body) if body is not None else None

    details = [lookup(1, 1, 1, 10, 404, None), lookup(2, 1, 2, 11, 200, {"budget": None, "status": ""}),
               lookup(3, 3, 2, 10, 200, {"budget": 60_000_000, "runtime": 99, "status": "", "tagline": "t"}),
               lookup(4, 3, 1, 20, 200, {"budget": 5, "runtime": 80}), lookup(5, 3, 3, 11, 200, {"budget": 7})]
    crew = {"crew": [{"name": "D", "job": "Director"}]}
    credits = [lookup(1, 1, 1, 10, 200, crew), lookup(2, 3, 1, 20, 200, crew)]
    return Landing(spark, "unused").with_tables(
        listing_pages=spark.createDataFrame(pages, PAGE_SCHEMA), detail_fetches=spark.createDataFrame(details, FETCH_SCHEMA),
        credit_fetches=spark.createDataFrame(credits, FETCH_SCHEMA), genre_list=spark.createDataFrame([(28, "Action")], "genre_id int, name string"))


@pytest.fixture
def out() -> str:
    return tempfile.mkdtemp(prefix="filmlake-additions-")


def test_gaps_are_filled_from_another_slot(spark, landing, out):
    got = jobs.repair_missing_lookups(landing, out).collect()
    assert [tuple(r) for r in got] == [(10, True, False, 99, 60_000_000, None, None, "t", "D", "High")]
    repaired = {r.movie_id: r for r in spark.read.parquet(out + "/fact_movies").collect()}
    fact = {r.movie_id: r for r in Star.build(landing).fact.collect()}
    assert repaired[11] == fact[11] and repaired[11].budget is None and repaired[10].title == "T10" and repaired[10].date_id == fact[10].date_id
    assert jobs.repair_missing_lookups(landing, out).collect() == got


def test_recovery_adds_dates_and_films_in_one_step(spark, landing, out, monkeypatch):
    store = jobs.WarehouseStore(spark, out)
    jobs.build_warehouse(landing, store)
    before = store.current_load()

    def stopped(*args):
        raise OSError("stopped after the dates were written")

    monkeypatch.setattr(jobs.WarehouseStore, "_switch", stopped)
    with pytest.raises(OSError):
        jobs.recover_quarantined_pages(store, landing)
    monkeypatch.undo()
    assert store.current_load() == before and store.table("dim_date").count() == 2 and store.table("fact_movies").count() == 2

    added = jobs.recover_quarantined_pages(store, landing).collect()
    assert [(r.movie_id, r.date_id, r.budget, r.director) for r in added] == [(20, 3, 5, "D")]
    assert {r.date_id: str(r.full_date) for r in store.table("dim_date").collect()} == {1: "2020-01-01", 2: "2021-01-01", 3: "2022-02-02", 4: "2023-03-03"}
    load = store.current_load()
    assert jobs.recover_quarantined_pages(store, landing).count() == 0 and store.current_load() == load


def test_checks_of_additions_never_group_the_old_fact(spark, landing):
    star = Star.build(landing).checkpointed()
    new = star.fact.where("movie_id = 10").unionByName(star.fact.where("movie_id = 11").withColumn("movie_id", F.lit(30).cast("bigint")).withColumn("date_id", F.lit(99)))
    twice = new.unionByName(new.where("movie_id = 30"))
    checks = warehouse.check_additions(star, star.dim_date.limit(0), twice)
    assert {(r.table_name, r.rule): r.violations for r in checks.collect() if r.violations} == {("fact_movies", "pk_duplicate"): 3, ("fact_movies", "fk_date_id"): 2}
    tree = warehouse.check_additions(star, star.dim_date.limit(0), spark.createDataFrame([], star.fact.schema))._jdf.queryExecution().optimizedPlan()
    grouped = [line for line in tree.toString().splitlines() if "Aggregate [movie_id" in line]
    assert len(grouped) == 1  # the new rows among themselves


def test_backtest_means_follow_from_the_input(spark):
    rows = [(i, f"T{i}", float(i % 9 + 1), 1.0 + i, 90, 5_000_000, votes, year, "en", "Low")
            for i, (year, votes) in enumerate([(2020, 10), (2021, 20), (2019, None), (2018, 0)] * 5 + [(2024, 5), (2024, 7), (2025, 1), (2025, 0), (2026, None), (None, 3)])]
    fact = spark.createDataFrame(rows, "movie_id bigint, title string, vote_average double, popularity double, runtime int, budget bigint, "
                                       "vote_count int, release_year int, original_language string, budget_category string")
    got = {(r.variant, r.release_year): r for r in model.backtest_unreleased_ratings(fact, num_trees=5).collect()}
    mean = sum(r[2] for r in rows[:20]) / 20
    assert {k[1]: v.films for k, v in got.items() if k[0] == "unreleased"} == {2024: 2, 2025: 1}
    for year, tested in ((2024, rows[20:22]), (2025, rows[22:23])):
        row = got["training_mean", year]
        assert row.mae == pytest.approx(sum(abs(mean - r[2]) for r in tested) / len(tested))
        assert row.bias == pytest.approx(sum(mean - r[2] for r in tested) / len(tested))
        assert got["without_vote_count", year].films == row.films and abs(got["unreleased", year].bias) <= got["unreleased", year].mae
    assert model.backtest_unreleased_ratings(fact, 2030).count() == 0


def test_merge_equals_a_full_build(spark, landing, out):
    store = jobs.WarehouseStore(spark, out)
    second = landing.listing_pages.where("page = 3").withColumn("list_id", F.lit(2).cast("bigint")).withColumn("page", F.lit(1))
    both = landing.with_tables(listing_pages=landing.listing_pages.unionByName(second))
    jobs.build_warehouse(landing, store)
    assert_same_rows(jobs.merge_new_listings(store, both, 1).collect(), Star.build(both).fact.collect())


def test_links_of_people_are_joined_and_summed_where_they_lie(spark):
    from filmlake.plans import people

    # Names made up for the test.
    links = spark.createDataFrame([(film, f"P{film % 7}") for film in range(50)], "movie_id bigint, name string")
    table = people._bucketed(links, "name")
    films = spark.table(table).groupBy("name").count()
    assert "Exchange" not in films._jdf.queryExecution().executedPlan().toString()
    assert sum(r["count"] for r in films.collect()) == 50
    spark.sql(f"DROP TABLE {table}")
    before = {t.name for t in spark.catalog.listTables()}
    assert people.person_rating_effects(links, links.selectExpr("movie_id", "movie_id % 10 * 1.0D AS vote_average")).count() == 7
    assert {t.name for t in spark.catalog.listTables()} == before
