"""Misreported money, changes between refreshes, completed genres and people's effects, on made-up rows."""

from __future__ import annotations

import datetime
import json
import random
import statistics
import tempfile
from math import exp, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.operators import medians, repair, warehouse
from filmlake.operators.lookups import parse_detail_genres
from filmlake.plans import changes, jobs, outliers, people, reports
from filmlake.sources.landing import Landing
from tests.test_crawl import FETCH_SCHEMA, PAGE_SCHEMA, T0


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_middle_values_of_groups_of_any_size(spark, monkeypatch, accuracy):
    monkeypatch.setattr(medians, "ACCURACY", accuracy)
    rng = random.Random(1)
    groups = {"one": [5], "two": [1, 9], "ties": [3] * 700 + [4] * 700, "odd": [rng.randint(0, 10**6) for _ in range(3001)],
              "even": [rng.randint(0, 10**6) for _ in range(2000)], "hot": [7] * 2000 + list(range(900))}
    rows = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs + [None]] + [("none", None)], "g string, x bigint").repartition(5)
    got = {r.g: (r.lower, r.upper) for r in medians.middle_values(rows, ["g"], "x").collect()}
    assert got == {g: (statistics.median_low(xs), statistics.median_high(xs)) for g, xs in groups.items()}
    assert medians.middle_values(rows.where("g = 'odd'"), [], "x").first().lower == statistics.median(groups["odd"])
    assert medians.middle_values(rows.limit(0), [], "x").collect() == []


def test_money_far_from_the_typical_film(spark):
    rng = random.Random(2)
    rows = [(i, f"T{i}", int(exp(rng.gauss(17, 1))), int(exp(rng.gauss(18, 1)))) for i in range(300)]
    rows += [(900, "tiny", 12, 90_000_000), (901, None, 30_000_000, 3), (902, "no budget", 0, 5), (903, "unknown", None, None), (904, "negative", -5, 10**8)]
    fact = spark.createDataFrame(rows, "movie_id bigint, title string, budget bigint, revenue bigint")
    values = {"budget": {r[0]: r[2] for r in rows if (r[2] or 0) > 0}, "revenue": {r[0]: r[3] for r in rows if (r[3] or 0) > 0}}
    values["roi"] = {i: values["revenue"][i] / b for i, b in values["budget"].items() if i in values["revenue"]}
    want = {}
    for measure, own in values.items():
        centre = statistics.median(map(log, own.values()))
        spread = statistics.median(abs(log(v) - centre) for v in own.values())
        want |= {(i, measure): (v, exp(centre)) for i, v in own.items() if abs(log(v) - centre) > 5 * spread}
    got = {(r.movie_id, r.measure): (r.value, r.typical) for r in outliers.suspect_money_values(fact).collect()}
    assert {(900, "budget"), (900, "roi"), (901, "revenue"), (902, "revenue")} <= set(want) == set(got)
    assert all(got[key] == pytest.approx(want[key]) for key in want)
    assert outliers.suspect_money_values(fact.limit(0)).count() == 0
    scaled = fact.withColumn("budget", F.col("budget") * 1000)
    assert {(r.movie_id, r.measure) for r in outliers.suspect_money_values(scaled).collect()} == set(want)


@pytest.fixture(scope="module")
def landing(spark):
    """Two lists; list 1 lands after list 2, lists film 11 under another title and brings film 30."""
    def page(number, list_id, films, landed):
        records = [{"id": i, "title": t, "release_date": d, "genre_ids": g} for i, t, d, g in films]
        return number, list_id, 1, 200, T0, T0 + datetime.timedelta(hours=landed), json.dumps({"results": records})

    pages = [page(1, 2, [(10, "Ten", "2020-01-01", [28]), (11, "Eleven", "2021-01-01", [999, 7]), (12, "Twelve", None, None)], 0),
             page(2, 1, [(11, "Eleven!", "2021-01-01", [999, 7]), (30, "Thirty", "2019-01-01", [])], 5)]
    pages += [pages[1]] * 3  # repeated landings of one fetch

    def lookup(number, list_id, position, film, status, body, landed=0):
        return number, list_id, 1, position, film, status, T0, T0 + datetime.timedelta(hours=landed), json.dumps(body)

    details = [lookup(1, 2, 1, 10, 200, {"runtime": 90}, 9), lookup(2, 2, 2, 11, 200, {"genres": [{"id": 12}, {"id": 28}]}),
               lookup(3, 1, 1, 11, 200, {"genres": [5, {"id": "28"}, {"id": 999}, {"id": 28}, {"id": 12}, {"id": 28}]}),
               lookup(4, 1, 2, 30, 404, {"genres": [{"id": 28}]}), lookup(5, 2, 3, 12, 200, {"genres": [{"id": 12, "name": "x"}]})]
    return Landing(spark, "unused").with_tables(
        listing_pages=spark.createDataFrame(pages, PAGE_SCHEMA), detail_fetches=spark.createDataFrame(details, FETCH_SCHEMA),
        credit_fetches=spark.createDataFrame([], FETCH_SCHEMA), genre_list=spark.createDataFrame([(28, "Action"), (12, "Adventure")], "genre_id int, name string"))


def test_changes_since_half_of_the_pages_had_landed(landing):
    got = {r.movie_id: (r.change, r.changed_columns) for r in changes.refresh_change_report(landing).collect()}
    assert got == {10: ("changed", ["runtime"]), 11: ("changed", ["title"]), 30: ("added", [])}
    fact = warehouse.Star.build(landing).fact
    removed = changes.fact_changes(fact, fact.where("movie_id != 10").withColumn("date_id", F.lit(77))).collect()
    assert [tuple(r) for r in removed] == [(10, "removed", [])]
    late = int((T0 + datetime.timedelta(days=2)).replace(tzinfo=datetime.timezone.utc).timestamp() * 1_000_000)
    assert changes.refresh_change_report(landing, late).count() == 0


def test_genres_named_by_details_only(spark, landing):
    out = tempfile.mkdtemp(prefix="filmlake-genres-")
    got = {r.movie_id: r.genre_ids for r in jobs.complete_film_genres(landing, out).collect()}
    assert got == {11: "999,7,28,12", 12: "12"}
    star = warehouse.Star.build(landing)
    repaired = spark.read.parquet(out + "/fact_movies")
    assert [(r.movie_id, r.changed_columns) for r in changes.fact_changes(star.fact, repaired).orderBy("movie_id").collect()] == [
        (11, ["genre_ids"]), (12, ["genre_ids"])]
    assert repair.filled_genres(repaired, star.dim_genre, parse_detail_genres(landing.detail_fetches)).count() == 0
    counts = {r[0]: r[1] for r in reports.films_per_genre(warehouse.Star(star.dim_genre, star.dim_date, repaired)).collect()}
    assert counts == {"Action": 2, "Adventure": 2}


def test_effects_solve_the_equations_of_all_people(spark):
    rng = random.Random(3)
    cast = {film: {"everywhere"} | {f"p{rng.randint(0, 40)}" for _ in range(rng.randint(0, 5))} for film in range(120)}
    ratings = {film: round(rng.uniform(2, 9), 1) for film in range(125)}  # five films without people
    links = [(f, n) for f, names in cast.items() for n in names]
    frame = spark.createDataFrame(links + links[:50] + [(3, None), (4, ""), (999, "unrated")], "movie_id bigint, name string")
    rated = spark.createDataFrame([*ratings.items(), (1000, None)], "movie_id bigint, vote_average double")
    got = {r.name: r for r in people.person_rating_effects(frame, rated).collect()}

    names = sorted({n for _, n in links})
    shown = np.array([[n in cast[f] for n in names] for f in cast], float)
    apart = np.array([ratings[f] for f in cast]) - np.mean([ratings[f] for f in cast])
    want = np.linalg.solve(shown.T @ shown + 10 * np.eye(len(names)), shown.T @ apart)
    assert sorted(got) == names and [got[n].films for n in names] == shown.sum(axis=0).tolist()
    assert np.allclose([got[n].effect for n in names], want, atol=1e-4)
    assert people.person_rating_effects(frame.limit(0), rated).count() == 0
