"""Business rules on small hand-made rows: buckets, rounding, dates, genres, directors."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from filmlake.functions import columns as C
from filmlake.operators import lookups
from filmlake.plans.summary import AVG_RATING, AVG_REVENUE, film_count, summarise


def values(df, col="v"):
    return [r[col] for r in df.collect()]


def test_budget_buckets(spark):
    df = spark.createDataFrame([(None,), (0,), (-1,), (1,), (9_999_999,), (10_000_000,),
                                (49_999_999,), (50_000_000,), (149_999_999,), (150_000_000,)], "b bigint")
    got = values(df.select(C.budget_category(F.col("b")).alias("v")))
    assert got == ["Unknown", "Unknown", "Low", "Low", "Low", "Medium", "Medium", "High", "High", "Blockbuster"]


def test_rating_buckets(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (0.0,), (4.999,), (5.0,), (6.99,), (7.0,), (8.0,), (10.0,)],
                               "r double")
    got = values(df.select(C.rating_category(F.col("r")).alias("v")))
    assert got == ["Unknown", "Unknown", "Poor", "Poor", "Average", "Average", "Good", "Excellent", "Excellent"]


def test_release_dates(spark):
    texts = ["1994-09-23", "2019-3-7", "", "unknown", "2019-02-30", "2020", None, " 2019-03-07", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = values(df.select(C.parse_release_date(F.col("t")).alias("v")))
    assert got == [datetime.date(1994, 9, 23), datetime.date(2019, 3, 7), None, None, None, None, None, None,
                   datetime.date(2024, 2, 29)]
    decades = values(spark.createDataFrame([(1994,), (2020,), (2009,)], "y int")
                     .select(C.decade_label(F.col("y")).alias("v")))
    assert decades == ["1990s", "2020s", "2000s"]


def test_roi_and_profit_match_published_examples(spark):
    # (budget, revenue, roi) pairs with known published answers.
    rows = [(9000000, 40060108, 4.45), (10000000, 262334251, 26.23), (50000000, 317854739, 6.36),
            (150000000, 1868208796, 12.45), (237000000, 2923706026, 12.34), (12, 131200046, 10933337.17),
            (120000000, 480678, 0.0)]
    df = spark.createDataFrame(rows, "budget bigint, revenue bigint, expected double")
    out = df.select(C.roi(F.col("revenue"), F.col("budget")).alias("roi"), "expected",
                    C.profit(F.col("revenue"), F.col("budget")).alias("profit"), "revenue", "budget").collect()
    for r in out:
        assert r.roi == r.expected
        assert r.profit == r.revenue - r.budget
    assert values(spark.createDataFrame([(5, 0)], "r bigint, b bigint")
                  .select(C.roi(F.col("r"), F.col("b")).alias("v"))) == [None]


def test_exact_mean_rounds_half_away_from_zero(spark):
    # 1.005 is stored just below 1.005, so rounding a binary mean would give 1.0;
    # the exact decimal mean is 1.005 and rounds up.  8.24 and 8.25 average to 8.245.
    df = spark.createDataFrame([("a", 8.24), ("a", 8.25), ("b", 1.005), ("b", 1.005), ("c", None),
                                ("d", 0.0), ("d", None)], "k string, vote_average double")
    out = summarise(df.groupBy("k"), ["k"], {"n": film_count()}, [AVG_RATING]).collect()
    got = {r.k: r.avg_rating for r in out}
    assert got == {"a": 8.25, "b": 1.01, "c": None, "d": 0.0}


def test_whole_number_mean(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 2), ("b", 3), ("c", None)],
                               "k string, revenue bigint")
    out = summarise(df.groupBy("k"), ["k"], {}, [AVG_REVENUE]).collect()
    assert {r.k: r.avg_revenue for r in out} == {"a": 2, "b": 2, "c": None}


def test_half_even_rounding_on_binary_value(spark):
    # As NumPy does: scale, round half to even, unscale.  1.015 * 100 lies below
    # 101.5, while 2.675 * 100 is exactly 267.5 and rounds to the even 268.
    df = spark.createDataFrame([(1.015,), (2.675,), (0.125,), (-1.005,)], "x double")
    got = values(df.select(C.round_half_even_binary(F.col("x"), 2).alias("v")))
    assert got == [1.01, 2.68, 0.12, -1.0]


def test_genre_text_and_tokens(spark):
    df = spark.createDataFrame([([28, 12],), ([],), (None,), ([28, 28],)], "g array<int>")
    assert values(df.select(C.genre_text(F.col("g")).alias("v"))) == ["28,12", None, None, "28,28"]
    assert values(df.select(C.genre_text_or_empty(F.col("g")).alias("v"))) == ["28,12", "", "", "28,28"]
    tokens = spark.createDataFrame([("28,28",), ("128",), ("x,12",), (None,), ("",)], "t string")
    assert values(tokens.select(C.genre_tokens(F.col("t")).alias("v"))) == [[28], [128], [12], [], []]


def test_director_is_first_exact_director(spark):
    # Crew lists made up for the test.
    bodies = [
        '{"crew":[{"name":"A","job":"Assistant Director"},{"name":"B","job":"Director"},{"name":"C","job":"Director"}]}',
        '{"crew":[{"name":"A","job":"director"},{"name":"D","job":"Director of Photography"}]}',
        '{"crew":[]}',
        '{"cast":[]}',
        '{"crew":[{"name":null,"job":"Director"},{"name":"E","job":"Director"}]}',
        '{"crew":"none"}',
        '{"crew":[{"name":"F","job":"Director"}',
    ]
    rows = [(1, 1, i + 1, 7, 200, datetime.datetime(2026, 1, 1), i, b) for i, b in enumerate(bodies)]
    rows.append((1, 1, 99, 7, 500, datetime.datetime(2026, 1, 1), 99, None))
    df = spark.createDataFrame(rows, "list_id bigint, page int, position int, movie_id bigint, "
                                     "status_code int, fetched_at timestamp, fetch_id bigint, body string")
    out = {r.position: (r.ok, r.director, r.crew_count)
           for r in lookups.parse_credit_fetches(df).collect()}
    assert out == {1: (True, "B", 3), 2: (True, None, 2), 3: (True, None, 0), 4: (True, None, 0),
                   5: (True, None, 2), 6: (True, None, 0), 7: (False, None, None), 99: (False, None, None)}


def test_detail_numbers_accept_digit_strings_only(spark):
    # Details payloads made up for the test.
    bodies = ['{"budget":"1500","revenue":3000000000,"runtime":90.5,"status":"Released","tagline":""}',
              '{"budget":"1.5e3","revenue":"-7","runtime":"x","status":3,"tagline":"  "}']
    rows = [(1, 1, i + 1, 7, 200, datetime.datetime(2026, 1, 1), i, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "list_id bigint, page int, position int, movie_id bigint, "
                                     "status_code int, fetched_at timestamp, fetch_id bigint, body string")
    out = {r.position: (r.budget, r.revenue, r.runtime, r.status, r.tagline)
           for r in lookups.parse_detail_fetches(df).collect()}
    assert out == {1: (1500, 3000000000, None, "Released", ""), 2: (None, -7, None, None, "  ")}


def test_earliest_fetch_wins(spark):
    # Landed lookups made up for the test: two fetches at the same time, one landed twice.
    rows = [(1, 1, 1, 7, 200, datetime.datetime(2026, 1, 2), 5, '{"budget":1}'),
            (1, 1, 1, 7, 200, datetime.datetime(2026, 1, 1), 9, '{"budget":2}'),
            (1, 1, 1, 7, 200, datetime.datetime(2026, 1, 1), 8, '{"budget":3}'),
            (1, 1, 1, 7, 200, datetime.datetime(2026, 1, 1), 8, '{"budget":3}')]
    df = spark.createDataFrame(rows, "list_id bigint, page int, position int, movie_id bigint, "
                                     "status_code int, fetched_at timestamp, fetch_id bigint, body string")
    assert [r.budget for r in lookups.parse_detail_fetches(df).collect()] == [3]


def test_top_rated_orders_null_ratings_first_and_excludes_thresholds(spark):
    from filmlake.plans import reports

    # Films made up for the test.
    fact = spark.createDataFrame(
        [(1, "a", 9.0, 101, 2000, "d"), (2, "b", None, 101, 2001, None), (3, "c", 9.5, 100, 2002, "d"),
         (4, "d", 9.0, 500, None, "e"), (5, "e", 2.0, None, 2003, "f")],
        "movie_id bigint, title string, vote_average double, vote_count int, release_year int, director string")
    got = [r.title for r in reports.top_rated_films(fact).collect()]
    assert got == ["b", "a", "d"]
