"""Every query of the library as a function of (spark, folder).

``folder`` holds the landed tables (one Parquet dataset per table).  Each
function returns a lazy DataFrame; nothing is collected.  Jobs that write files
take their output folder from the session setting ``filmlake.output.dir``,
falling back to a folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators import crawl, credits, enrich, history, lookups, payloads, quality, warehouse
from filmlake.plans import changes, dashboard, extracts, forecast, insights, jobs, model, outliers, people, reports
from filmlake.session import scratch_path
from filmlake.sources.landing import Landing


def _landing(spark: SparkSession, folder: str) -> Landing:
    return Landing.from_folder(spark, folder)


def _star(spark: SparkSession, folder: str) -> warehouse.Star:
    return warehouse.Star.build(_landing(spark, folder))


# Crawl and ingest.

def listing_slots(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.listing_slots(_landing(spark, folder).listing_pages)


def quarantine_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the pages that are not kept and write their landings to a quarantine folder."""
    return jobs.quarantine_pages(_landing(spark, folder), _output_folder(spark, "quarantine"))


def parse_detail_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.parse_detail_fetches(_landing(spark, folder).detail_fetches)


def parse_credit_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.parse_credit_fetches(_landing(spark, folder).credit_fetches)


def enriched_records(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enriched_records(_landing(spark, folder))


def enrich_capped(spark: SparkSession, folder: str, cap: int = 400) -> DataFrame:
    return enrich.enrich_capped(_landing(spark, folder), cap)


def film_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.film_listing_history(listing_slots(spark, folder))


def film_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.film_version_history(_landing(spark, folder).listing_pages)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    return payloads.payload_field_profile(landing.listing_pages, landing.detail_fetches, landing.credit_fetches)


def film_credits(spark: SparkSession, folder: str) -> DataFrame:
    return credits.film_credits(listing_slots(spark, folder), _landing(spark, folder).credit_fetches)


# Star schema.

def build_dim_genre(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.build_dim_genre(_landing(spark, folder).genre_list)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_date


def build_fact_movies(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact


def film_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return warehouse.film_genre_pairs(star.fact, star.dim_genre)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.check_constraints(_star(spark, folder))


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.profile_coverage(_star(spark, folder).fact)


# Reports.

def top_rated_films(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_rated_films(_star(spark, folder).fact)


def films_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return reports.films_per_genre(_star(spark, folder))


def genre_counts_substring(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_counts_substring(_star(spark, folder))


def rating_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_by_year(_star(spark, folder).fact)


def rating_recent_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_recent_years(_star(spark, folder).fact)


def budget_category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.budget_category_breakdown(_star(spark, folder).fact)


def budget_breakdown_brief(spark: SparkSession, folder: str) -> DataFrame:
    return reports.budget_breakdown_brief(_star(spark, folder).fact)


def popular_in_decade(spark: SparkSession, folder: str, decade: str = "2020s") -> DataFrame:
    return reports.popular_in_decade(_star(spark, folder), decade)


def top_directors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_directors(_star(spark, folder).fact)


def rating_category_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_category_share(_star(spark, folder).fact)


def top_roi_films(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_roi_films(_star(spark, folder).fact)


def top_roi_brief(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_roi_brief(_star(spark, folder).fact)


def decade_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.decade_summary(_star(spark, folder))


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_languages(_star(spark, folder).fact)


# BI extracts.

def extract_movies(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.extract_movies(_star(spark, folder))


def extract_genres(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.extract_genres(_star(spark, folder))


def extract_yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.extract_yearly_trends(_star(spark, folder).fact)


def extract_budget_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.extract_budget_revenue(_star(spark, folder).fact)


def extract_directors(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.extract_directors(_star(spark, folder).fact)


def extract_rating_budget_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.extract_rating_budget_matrix(_star(spark, folder).fact)


# Dashboard and analytics.

def dashboard_slice(spark: SparkSession, folder: str, slicers: dict | None = None) -> DataFrame:
    return dashboard.dashboard_slice(_star(spark, folder), slicers)


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_cube(_star(spark, folder))


def genre_yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return insights.genre_yearly_trends(_star(spark, folder))


def roi_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return insights.roi_by_genre(_star(spark, folder))


def language_decade_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return insights.language_decade_matrix(_star(spark, folder))


def director_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    return insights.director_genre_profile(_star(spark, folder))


def approx_rating_percentiles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_rating_percentiles_by_genre(_star(spark, folder))


def budget_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return insights.budget_rating_correlation(_star(spark, folder).fact)


# Rating model.  Queries over the same files share one fitted model within an application,
# the last one that was fitted.

_MODELS: dict[tuple, "model.RatingModel"] = {}


def _fitted(spark: SparkSession, folder: str) -> "model.RatingModel":
    landing = _landing(spark, folder)
    files = [landing.table(name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             for name in ("listing_pages", "detail_fetches", "credit_fetches")]
    checksum = F.sum(F.xxhash64("*").cast("decimal(38,0)"))
    key = (spark.sparkContext.applicationId, *(f.distinct().agg(checksum).first()[0] for f in files))
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = model.RatingModel.fit(_star(spark, folder).fact)
    return _MODELS[key]


def ml_training_set(spark: SparkSession, folder: str) -> DataFrame:
    return model.training_set(_star(spark, folder).fact)


def ml_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return model.train_test_split(ml_training_set(spark, folder))


def ml_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(spark, folder).vectors()


def ml_fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (once per folder and session) and save the forest; one row per tree with its size and depth."""
    fitted = _fitted(spark, folder)
    out = _output_folder(spark, "forest")
    fitted.features.write().overwrite().save(out + "/features")
    fitted.forest.write().overwrite().save(out + "/forest")
    forest = fitted.forest.stages[-1]
    rows = [(i, t.numNodes, t.depth) for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(rows, "tree int, nodes int, depth int")


def ml_predict_test(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(spark, folder).test_predictions().drop("split_rank")


def ml_metrics(spark: SparkSession, folder: str) -> DataFrame:
    fitted = _fitted(spark, folder)
    return model.metrics(fitted.test_predictions(), fitted.rows)


def ml_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return model.top_importances(_fitted(spark, folder).importances(spark))


def ml_example_predictions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return model.example_predictions(_fitted(spark, folder).test_predictions(), n)


def ml_score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return model.score_candidates(_fitted(spark, folder), _landing(spark, folder).candidate_films)


def candidate_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    return model.candidate_score_bands(_fitted(spark, folder), _landing(spark, folder).candidate_films)


def ml_actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    return model.actual_vs_predicted(_fitted(spark, folder).test_predictions())


def ml_feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    return model.feature_ablation(_star(spark, folder).fact)


# Jobs.  Each call writes below a fresh folder under the output root.

def _output_folder(spark: SparkSession, job: str) -> str:
    root = spark.conf.get("filmlake.output.dir", None) or scratch_path(spark, "output")
    return "/".join([root.rstrip("/"), job, uuid.uuid4().hex[:12]])


def ingest_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_catalogue(_landing(spark, folder), _output_folder(spark, "ingest"))


def landed_files_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.landed_files_roundtrip(_landing(spark, folder), _output_folder(spark, "roundtrip"))


def profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.profile_summary(enriched_records(spark, folder))


def crawl_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.crawl_quality_report(_landing(spark, folder))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    store = jobs.WarehouseStore(spark, _output_folder(spark, "warehouse"))
    return jobs.build_warehouse(_landing(spark, folder), store)


def export_bi_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_bi_extracts(_star(spark, folder).checkpointed(), _output_folder(spark, "extracts"))


def run_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    counts, _ = jobs.run_report_suite(_star(spark, folder), _output_folder(spark, "reports"))
    return counts


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh below the configured output folder, where a stopped run is resumed, or else below a new one."""
    root = spark.conf.get("filmlake.output.dir", None)
    return jobs.refresh_all(_landing(spark, folder), root.rstrip("/") + "/refresh" if root else _output_folder(spark, "refresh"))


def merge_new_listings(spark: SparkSession, folder: str, after_list: int | None = None) -> DataFrame:
    """Load lists up to ``after_list`` (default: the lower median list id), then merge the rest."""
    landing = _landing(spark, folder)
    if after_list is None:
        after_list = jobs.lower_median_list(landing.listing_runs)
    upto = landing.with_tables(**{
        name: landing.table(name).where(F.col("list_id") <= after_list)
        for name in ("listing_pages", "detail_fetches", "credit_fetches")
    })
    store = jobs.WarehouseStore(spark, _output_folder(spark, "merge"))
    jobs.build_warehouse(upto, store)
    return jobs.merge_new_listings(store, landing, after_list)


def recover_quarantined_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star, then add the films that only pages behind a failed one show; returns those."""
    landing = _landing(spark, folder)
    store = jobs.WarehouseStore(spark, _output_folder(spark, "recovery"))
    jobs.build_warehouse(landing, store)
    return jobs.recover_quarantined_pages(store, landing)


def repair_missing_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.repair_missing_lookups(_landing(spark, folder), _output_folder(spark, "repair"))


def complete_film_genres(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.complete_film_genres(_landing(spark, folder), _output_folder(spark, "genres"))


def refresh_change_report(spark: SparkSession, folder: str) -> DataFrame:
    return changes.refresh_change_report(_landing(spark, folder))


def backtest_unreleased_ratings(spark: SparkSession, folder: str, first_tested_year: int = 2024) -> DataFrame:
    return model.backtest_unreleased_ratings(_star(spark, folder).fact, first_tested_year)


def forecast_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_revenue(_star(spark, folder).fact, _landing(spark, folder).candidate_films)


def train_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    landing = _landing(spark, folder)
    return model.train_rating_model(_star(spark, folder).fact, landing.candidate_films,
                                    _output_folder(spark, "model"))


# Crawl monitoring and career analytics.

def landing_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.landing_delay_report(_landing(spark, folder))


def popularity_drift(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.popularity_drift(listing_slots(spark, folder))


def director_career_span(spark: SparkSession, folder: str) -> DataFrame:
    return insights.director_career_span(_star(spark, folder).fact)


def genre_share_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return insights.genre_share_by_decade(_star(spark, folder))


def language_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.language_share_trend(_star(spark, folder).fact)


def runtime_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return insights.runtime_by_genre(_star(spark, folder))


def crawl_run_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.crawl_run_gaps(_landing(spark, folder))


def suspect_money_values(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.suspect_money_values(_star(spark, folder).fact)


def person_rating_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of everyone credited for a film that was voted on."""
    rated = _star(spark, folder).fact.where("vote_count > 0").select("movie_id", "vote_average")
    return people.person_rating_effects(film_credits(spark, folder), rated)
