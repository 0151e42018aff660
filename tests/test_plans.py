"""Plan shape: no Python in the query plans, broadcast only bounded dimensions, sketches checked."""

from __future__ import annotations

import math

from filmlake import queries as q
from filmlake.operators.warehouse import Star, genre_membership
from filmlake.plans import insights
from filmlake.sources.landing import Landing


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_udfs(spark, sf0001):
    for name in ["build_fact_movies", "films_per_genre", "extract_genres", "dashboard_cube",
                 "crawl_quality_report", "ml_train_test_split"]:
        text = plan_text(getattr(q, name)(spark, sf0001))
        assert "PythonUDF" not in text and "EvalPython" not in text, name


def test_genre_membership_is_a_broadcast_hash_join(spark, sf0001):
    star = Star.build(Landing.from_folder(spark, sf0001))
    text = plan_text(genre_membership(star.fact, star.dim_genre, ["movie_id"]))
    assert "BroadcastHashJoin" in text and "NestedLoop" not in text


def test_approx_percentiles_within_one_percent(spark, sf001):
    star = Star.build(Landing.from_folder(spark, sf001))
    got = {r.genre_name: r for r in insights.approx_rating_percentiles_by_genre(star).collect()}
    pairs = genre_membership(star.fact.where("vote_average is not null"), star.dim_genre,
                             ["movie_id", "vote_average"]).collect()
    by_genre = {}
    for p in pairs:
        by_genre.setdefault(p.genre_name, []).append(p.vote_average)
    assert set(got) == set(by_genre)
    for genre, ratings in by_genre.items():
        ratings.sort()
        n = len(ratings)
        row = got[genre]
        assert row.rated_count == n and row.p25 <= row.p50 <= row.p75
        slack = max(1, math.ceil(0.01 * n))
        for frac, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            exact = math.ceil(frac * n)
            ranks = [i + 1 for i, v in enumerate(ratings) if v == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack, (genre, frac)


def test_no_single_task_exchange_on_unbounded_data(spark, sf0001):
    """Slot-level plans never gather rows into one partition; the fact's only one is dim_date's numbering."""
    for name in ["listing_slots", "parse_credit_fetches", "enriched_records", "film_listing_history"]:
        df = getattr(q, name)(spark, sf0001)
        df.write.format("noop").mode("overwrite").save()
        assert "SinglePartition" not in plan_text(df), name
    fact = q.build_fact_movies(spark, sf0001)
    fact.write.format("noop").mode("overwrite").save()
    assert plan_text(fact).count("SinglePartition") <= 1


def test_scans_read_only_needed_columns(spark, sf0001):
    """Scans prune unused columns: the fact build never reads landed_at."""
    fact = q.build_fact_movies(spark, sf0001)
    fact.write.format("noop").mode("overwrite").save()
    scans = [line for line in plan_text(fact).splitlines() if "FileScan parquet" in line]
    assert scans and all("landed_at" not in line for line in scans)
