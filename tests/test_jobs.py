"""Jobs: landing files round trip, warehouse replacement, extracts, refresh resume and merge."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmlake import queries as q
from filmlake.operators.warehouse import Star
from filmlake.plans import extracts, jobs
from filmlake.sources import files
from filmlake.sources.landing import Landing
from tests.helpers import assert_same_rows


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="filmlake-job-")


def test_csv_round_trip_keeps_awkward_text(spark):
    # Text values made up for the test.
    rows = [(1, 1, 1, 5, 'Comma, "quoted" é 漢字 한글', "  spaced  ", "two\nlines", 1.5, None, 3, "", [28, 12],
             None, 3000000000, None, "", "x", None)]
    df = spark.createDataFrame(rows, files.ENRICHED_SCHEMA)
    out = fresh_dir()
    files.write_csv(files.flatten(df), out + "/csv")
    back = files.read_csv(spark, out + "/csv").first()
    assert back.title == 'Comma, "quoted" é 漢字 한글'
    assert back.original_language == "  spaced  " and back.overview == "two\nlines"
    assert back.genre_ids == "28,12" and back.budget == 3000000000
    files.write_json(df, out + "/json")
    assert files.read_json(spark, out + "/json").first() == df.first()


def test_roundtrip_query_matches(spark, odd):
    out = {r.format: (r.row_count, r.matches) for r in q.landed_files_roundtrip(spark, odd).collect()}
    n = q.enriched_records(spark, odd).count()
    assert out == {"json": (n, True), "csv": (n, True), "parquet": (n, True)}


def test_warehouse_replaces_only_after_checks(spark, sf0001):
    landing = Landing.from_folder(spark, sf0001)
    store = jobs.WarehouseStore(spark, fresh_dir())
    counts = {r.table_name: r.row_count for r in jobs.build_warehouse(landing, store).collect()}
    star = Star.build(landing)
    assert counts == {"dim_genre": star.dim_genre.count(), "dim_date": star.dim_date.count(),
                      "fact_movies": star.fact.count()}
    before = store.current_load()
    broken = Star(star.dim_genre.unionByName(star.dim_genre), star.dim_date, star.fact)
    with pytest.raises(jobs.ConstraintViolation):
        store.publish(broken)
    assert store.current_load() == before
    assert_same_rows(store.table("fact_movies").collect(), star.fact.collect())


def test_extract_files_keep_order_and_counts(spark, sf0001):
    star = Star.build(Landing.from_folder(spark, sf0001))
    out = fresh_dir()
    counts = {r.file_name: r.row_count for r in jobs.export_bi_extracts(star, out).collect()}
    assert set(counts) == set(extracts.EXTRACT_FILES)
    genres = files.read_csv(spark, out + "/genres.csv", extracts.extract_genres(star).schema).collect()
    assert [tuple(r) for r in genres] == [tuple(r) for r in extracts.extract_genres(star).collect()]
    assert counts["genres.csv"] == len(genres)
    text = "".join(open(p).read() for p in sorted(glob.glob(out + "/budget_revenue.csv/part-*.csv")))
    assert "E+" not in text and "E9" not in text


def test_refresh_resumes_after_failed_stage(spark, sf0001, monkeypatch):
    landing = Landing.from_folder(spark, sf0001)
    out = fresh_dir()
    real = jobs.export_bi_extracts

    def broken(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(jobs, "export_bi_extracts", broken)
    with pytest.raises(jobs.StageFailed) as err:
        jobs.refresh_all(landing, out)
    assert err.value.stage == "extracts"
    assert os.path.isdir(out + "/stages/warehouse") and not os.path.isdir(out + "/stages/extracts")
    monkeypatch.setattr(jobs, "export_bi_extracts", real)
    resumed = {r.artefact: r.row_count for r in jobs.refresh_all(landing, out).collect()}
    fresh = {r.artefact: r.row_count for r in jobs.refresh_all(landing, fresh_dir()).collect()}
    assert resumed == fresh and len(fresh) == 10


def test_merge_equals_full_build_and_is_idempotent(spark, sf001):
    landing = Landing.from_folder(spark, sf001)
    runs = [r.list_id for r in landing.listing_runs.collect()]
    cut = sorted(runs)[(len(runs) - 1) // 2]
    upto = landing.with_tables(**{n: landing.table(n).where(F.col("list_id") <= cut)
                                  for n in ("listing_pages", "detail_fetches", "credit_fetches")})
    store = jobs.WarehouseStore(spark, fresh_dir())
    jobs.build_warehouse(upto, store)
    merged = jobs.merge_new_listings(store, landing, cut).collect()
    full = Star.build(landing).fact.collect()
    assert_same_rows(merged, full)
    again = jobs.merge_new_listings(store, landing, cut).collect()
    assert_same_rows(again, full)


def test_sql_over_registered_star(spark, sf0001):
    from filmlake.plans import reports

    star = Star.build(Landing.from_folder(spark, sf0001))
    star.register_views()
    got = spark.sql("""
        SELECT title, vote_average, vote_count, release_year, director FROM fact_movies
        WHERE vote_count > 100 ORDER BY vote_average DESC NULLS FIRST, movie_id LIMIT 10""").collect()
    assert got == reports.top_rated_films(star.fact).collect()


def test_dashboard_slice_with_chosen_slicers(spark, sf0001):
    from filmlake.plans import dashboard

    star = Star.build(Landing.from_folder(spark, sf0001))
    films = star.fact_with_decade().collect()
    chosen = {"rating_category": ["Good", "Excellent"], "original_language": ["en"], "genre": ["Drama"]}
    got = sorted(r.movie_id for r in dashboard.dashboard_slice(star, chosen).collect())
    drama = {r.movie_id for r in star.dim_genre.where("genre_name = 'Drama'").join(
        star.fact.selectExpr("movie_id", "explode(split(genre_ids, ',')) as t").selectExpr(
            "movie_id", "cast(t as int) as genre_id"), "genre_id").collect()}
    expected = sorted(f.movie_id for f in films
                      if f.rating_category in ("Good", "Excellent") and f.original_language == "en"
                      and f.movie_id in drama)
    assert got == expected
    everything = dashboard.dashboard_slice(star, {}).count()
    assert everything == star.fact.count()


def test_constraint_counts_on_a_broken_star(spark):
    from filmlake.operators import warehouse

    # A tiny star made up for the test: a repeated film id, a dangling date id,
    # an over-long title and a null genre key.
    genres = spark.createDataFrame([(1, "A"), (None, "B")], "genre_id int, genre_name string")
    dates = spark.createDataFrame([(1, None, 2020, 1, 1, "2020s")],
                                  "date_id int, full_date date, release_year int, release_month int, "
                                  "release_day int, decade string")
    fact = spark.createDataFrame(
        [(7, "x" * 501, 1), (7, "ok", 9), (8, None, None)], "movie_id bigint, title string, date_id int")
    fact = fact.selectExpr("movie_id", "title", "CAST(NULL AS STRING) AS original_language",
                           "CAST(NULL AS STRING) AS status", "CAST(NULL AS STRING) AS director",
                           "CAST(NULL AS STRING) AS genre_ids", "'Unknown' AS budget_category",
                           "'Unknown' AS rating_category", "date_id")
    out = {(r.table_name, r.rule): r.violations
           for r in warehouse.check_constraints(warehouse.Star(genres, dates, fact)).collect()}
    assert out[("dim_genre", "pk_null")] == 1
    assert out[("fact_movies", "pk_duplicate")] == 2
    assert out[("fact_movies", "fk_date_id")] == 1
    assert out[("fact_movies", "length_title")] == 1
    assert out[("dim_date", "pk_duplicate")] == 0 and len(out) == 16


def test_landing_files_keep_their_formats(spark, sf0001):
    import json as jsonlib

    out = fresh_dir()
    records = jobs.ingest_catalogue(Landing.from_folder(spark, sf0001), out)
    n = records.count()
    lines = [ln for p in sorted(glob.glob(out + "/records.json/part-*.json")) for ln in open(p, encoding="utf-8")]
    assert len(lines) == n
    first = jsonlib.loads(lines[0])
    assert set(first) == set(records.columns) and isinstance(first["genre_ids"], (list, type(None)))
    assert any('"director":null' in ln or '"budget":null' in ln for ln in lines)
    header = open(sorted(glob.glob(out + "/records.csv/part-*.csv"))[0], encoding="utf-8").readline().strip()
    assert header.split(",") == records.columns
    flat = spark.read.parquet(out + "/records.parquet")
    assert dict(flat.dtypes)["genre_ids"] == "string" and flat.count() == n
    assert spark.read.parquet(out + "/quarantine/listing").columns == [
        "list_id", "page", "fetch_id", "status_code", "reason"]


def test_second_refresh_reads_changed_tables(spark, sf0001, monkeypatch):
    """A finished refresh starts anew, and a landing file replaced outside Spark is read again."""
    folder, out = fresh_dir(), fresh_dir()
    for name in ("genre_list", "listing_pages", "detail_fetches", "credit_fetches"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder)
    os.chmod(f"{folder}/listing_pages.parquet", 0o644)
    landing = Landing.from_folder(spark, folder)
    counts = {r.artefact: r.row_count for r in jobs.refresh_all(landing, out).collect()}
    assert counts["fact_movies"] > 0
    reports = [p for p in os.listdir(out + "/reports")]
    assert len(reports) == 5
    top = spark.read.option("header", True).csv(out + "/reports/top_10_highest_rated_movies")
    assert [r.title for r in top.collect()] == [r.title for r in q.top_rated_films(spark, folder).collect()]
    pages = pq.read_table(f"{folder}/listing_pages.parquet")
    pq.write_table(pages.slice(0, 0), f"{folder}/listing_pages.parquet")
    assert q.build_fact_movies(spark, folder).count() == 0
    again = {r.artefact: r.row_count for r in jobs.refresh_all(landing, out).collect()}
    assert again["fact_movies"] == 0 and again["dim_genre"] == counts["dim_genre"]


def test_stopped_load_leaves_the_old_star(spark, sf0001, monkeypatch):
    landing, store = Landing.from_folder(spark, sf0001), jobs.WarehouseStore(spark, fresh_dir())
    jobs.build_warehouse(landing, store)
    load, films = store.current_load(), store.star().fact.count()
    monkeypatch.setattr(jobs, "read_if_present", lambda *a: (_ for _ in ()).throw(OSError("stopped before the switch")))
    with pytest.raises(OSError):
        jobs.build_warehouse(landing, store)
    monkeypatch.undo()
    assert store.current_load() == load and store.star().fact.count() == films


def test_reports_read_only_what_they_use(spark, sf0001):
    def tables(frame):
        return {os.path.basename(f).split(".")[0] for f in frame.inputFiles()}

    assert tables(q.rating_by_year(spark, sf0001)) == {"listing_pages"}
    assert tables(q.build_dim_date(spark, sf0001)) == {"listing_pages"}
    assert tables(q.top_directors(spark, sf0001)) == {"listing_pages", "credit_fetches"}
