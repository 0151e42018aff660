"""Rating model laws: exact reproducible split, encoding, forest quality and outputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from filmlake.operators.warehouse import Star
from filmlake.plans import model
from filmlake.sources.landing import Landing


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    fact = Star.build(Landing.from_folder(spark, sf001)).fact
    return fact, model.RatingModel.fit(fact, num_trees=20, max_depth=6)


def test_split_is_exact_and_independent_of_partitioning(spark, fitted):
    fact, _ = fitted
    rows = model.training_set(fact)
    a = {r.movie_id: (r.is_test, r.split_rank) for r in model.train_test_split(rows).collect()}
    b = {r.movie_id: (r.is_test, r.split_rank)
         for r in model.train_test_split(rows.repartition(5, "title"), prefix_chars=2).collect()}
    assert a == b
    n = len(a)
    assert sorted(rank for _, rank in a.values()) == list(range(1, n + 1))
    assert sum(t for t, _ in a.values()) == math.ceil(n / 5)


def test_predictions_stay_in_label_range_and_beat_the_mean(fitted):
    _, m = fitted
    train = m.rows.where(~F.col("is_test"))
    lo, hi, mean = train.agg(F.min("vote_average"), F.max("vote_average"), F.avg("vote_average")).first()
    preds = m.test_predictions().collect()
    assert preds and all(lo - 1e-9 <= p.predicted_rating <= hi + 1e-9 for p in preds)
    mae = sum(abs(p.actual_rating - p.predicted_rating) for p in preds) / len(preds)
    baseline = sum(abs(p.actual_rating - mean) for p in preds) / len(preds)
    assert mae < baseline
    row = model.metrics(m.test_predictions(), m.rows).first()
    assert row.test_rows == len(preds) and abs(row.mae - mae) < 1e-9 and 0 < row.r2 <= 1


def test_feature_vectors_and_names(fitted):
    _, m = fitted
    vec = m.vectors()
    first = vec.first()
    assert len(first.features) == len(first.feature_names)
    assert first.feature_names[:5] == model.NUMERIC
    langs = [n for n in first.feature_names if n.startswith("original_language_")]
    assert langs == sorted(langs) or langs[0] == "original_language_null"
    assert all(sum(r.features[5:5 + len(langs)]) <= 1 for r in vec.collect())


def test_importances_sum_to_one(spark, fitted):
    _, m = fitted
    imp = m.importances(spark).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-6
    top = model.top_importances(m.importances(spark)).collect()
    assert len(top) == min(10, len(imp))
    assert [r.importance for r in top] == sorted((r.importance for r in top), reverse=True)


def test_unseen_category_encodes_as_zeros_and_missing_inputs_give_null(spark, fitted):
    _, m = fitted
    # Candidate films made up for the test.
    cands = spark.createDataFrame(
        [(1, "a", 10.0, 100, 1000, 0, 2027, "zz-unseen", "High"),
         (1, "a", 10.0, 100, 1000, 0, 2027, "zz-unseen", "High"),
         (2, "b", None, 100, None, None, 2027, None, None),
         (3, "c", 5.0, 90, None, None, 2026, None, None)],
        "candidate_id bigint, title string, popularity double, runtime int, budget bigint, vote_count int, "
        "release_year int, original_language string, budget_category string")
    out = {r.candidate_id: r.predicted_rating for r in model.score_candidates(m, cands).collect()}
    assert set(out) == {1, 2, 3} and out[2] is None and out[1] is not None and out[3] is not None
    vec = m.features.transform(model._filled(cands.where("candidate_id = 1"))).select("features").first()
    assert sum(vec.features.toArray()[5:]) == 1.0  # only the budget bucket indicator is set


def test_example_predictions_and_bins(fitted):
    _, m = fitted
    preds = m.test_predictions()
    ex = model.example_predictions(preds, 5).collect()
    assert len(ex) == 5
    for r in ex:
        assert r.predicted_rating == round(r.predicted_rating, 2)
    bins = model.actual_vs_predicted(preds).collect()
    assert sum(b.films for b in bins) == preds.count()
    actual = preds.agg(F.min("actual_rating"), F.max("actual_rating")).first()
    assert all((b.diag_min, b.diag_max) == tuple(actual) for b in bins)


def test_ablation_shows_vote_count_matters(spark, sf001):
    fact = Star.build(Landing.from_folder(spark, sf001)).fact
    out = {r.variant: r for r in model.feature_ablation(fact, num_trees=20, max_depth=6).collect()}
    assert out["with_vote_count"].r2 > out["without_vote_count"].r2
