"""Revenue forecasts and their ranges on made-up films whose revenue follows from budget and chance."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from filmlake.plans.forecast import forecast_revenue
from filmlake.plans.model import train_test_split

FILM = "title string, popularity double, runtime int, budget bigint, release_year int, original_language string, budget_category string"


@pytest.fixture(scope="module")
def films(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        budget = int(math.exp(rng.gauss(16, 1.5)))
        revenue = int(budget * math.exp(rng.gauss(1, 0.4))) + 1
        rows.append((i, f"T{i}", rng.random(), 90, budget, 2000 + i % 20, rng.choice(["en", None]), "Low", revenue))
    rows += [(9000, "no revenue", 1.0, 90, 5, 2000, "en", "Low", 0), (9001, "no runtime", 1.0, None, 5, 2000, "en", "Low", 5)]
    return spark.createDataFrame(rows, f"movie_id bigint, {FILM}, revenue bigint")


@pytest.fixture(scope="module")
def candidates(spark):
    new = [(1, "small", 0.5, 90, 1_000_000, 2030, "xx", None), (1, "small", 0.5, 90, 1_000_000, 2030, "xx", None),
           (2, "large", 0.5, 90, 100_000_000, 2030, "en", "Low"), (3, "no budget", 0.5, 90, None, 2030, None, "Low"), (4, "no year", 0.5, 90, 5, None, "en", "Low")]
    return spark.createDataFrame(new, f"candidate_id bigint, {FILM}")


def test_ranges_hold_four_fifths_of_the_held_out_films(films, candidates):
    got = forecast_revenue(films, candidates, num_trees=20).collect()
    known = films.where("revenue > 0 AND runtime IS NOT NULL")
    revenue = {r.movie_id: r.revenue for r in known.collect()}
    held = {r.id: r for r in got if r.kind == "held_out"}
    assert set(held) == {r.movie_id for r in train_test_split(known).where("is_test").collect()} and len(held) == 600
    assert 0.7 <= sum(r.low <= revenue[i] <= r.high for i, r in held.items()) / 600 <= 0.9
    middle = statistics.median(v for i, v in revenue.items() if i not in held)
    error = statistics.mean(abs(math.log(r.forecast / revenue[i])) for i, r in held.items())
    assert error < 0.5 * statistics.mean(abs(math.log(middle / revenue[i])) for i in held)

    new = {r.id: r for r in got if r.kind == "candidate"}
    assert len(got) == 604 and sorted(new) == [1, 2, 3, 4]
    assert new[1].high < new[2].low and new[4].forecast is new[4].low is new[4].high is None
    assert all(0 < r.low <= r.forecast <= r.high for r in got if r.id != 4 or r.kind == "held_out")


def test_nothing_to_learn_from(films, candidates):
    got = forecast_revenue(films.where("movie_id < 3"), candidates).collect()
    assert len(got) == 5 and all(r.forecast is None for r in got)
    assert forecast_revenue(films.limit(0), candidates.limit(0)).count() == 0
