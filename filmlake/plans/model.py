"""Rating model: predict a film's vote_average with a random-forest regressor.

Features are popularity, runtime, budget, vote_count and release_year
(unscaled), plus one-hot indicators of original_language and budget_category
learned from the training rows only.  The forest is MLlib's distributed
``RandomForestRegressor``; only the fitted model and scalar metrics reach the
driver.

The 80/20 split is reproducible and exact: the test set is the ceil(0.2 n) rows
with the smallest md5 digest of '42:<movie_id>'.  Ranking n rows needs no global
single-task sort: rows are bucketed by a digest prefix, bucket sizes give each
bucket's offset, and rows are ranked only within their bucket.  md5 spreads rows
evenly, so buckets stay balanced however skewed the catalogue is.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.session import reliable_checkpoint
from filmlake.functions import columns as C

NUMERIC = ["popularity", "runtime", "budget", "vote_count", "release_year"]
CATEGORICAL = ["original_language", "budget_category"]
LABEL = "vote_average"
MODEL_COLUMNS = ["movie_id", "title", "vote_average", "popularity", "runtime", "budget",
                 "vote_count", "release_year", "original_language", "budget_category"]
# Stand-in for a null category: a lone NUL character never occurs as a real value,
# sorts before every other text (so the null indicator comes first) and, unlike
# '', is accepted as an ML attribute name.
NULL_CATEGORY = "\u0000"


def training_set(fact: DataFrame) -> DataFrame:
    """Films with a rating, runtime and popularity, with the model columns."""
    usable = F.col("vote_average").isNotNull() & F.col("runtime").isNotNull() & F.col("popularity").isNotNull()
    return fact.where(usable).select(*MODEL_COLUMNS)


def split(rows: DataFrame, test_fraction: str = "0.2", seed: int = 42, prefix_chars: int = 3) -> DataFrame:
    """``rows`` with a release_year, each with ``is_test`` and ``split_rank``; all columns stay."""
    keyed = rows.where(F.col("release_year").isNotNull()).withColumn(
        "digest", F.md5(F.concat(F.lit(f"{seed}:"), F.col("movie_id").cast("string")))
    ).withColumn("bucket", F.substring("digest", 1, prefix_chars))
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "bucket",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
        F.sum("size").over(Window.partitionBy()).alias("n"),
    )
    # At most 16**prefix_chars rows: a proven bound, so the offsets are broadcast.
    ranked = keyed.join(F.broadcast(offsets), "bucket").withColumn(
        "split_rank",
        (F.col("offset") + F.row_number().over(
            Window.partitionBy("bucket").orderBy("digest", "movie_id"))).cast("bigint"),
    )
    test_size = F.ceil(F.col("n").cast("decimal(20,0)") * F.lit(Decimal(test_fraction)))
    return ranked.select(*rows.columns, (F.col("split_rank") <= test_size).alias("is_test"), "split_rank")


def train_test_split(rows: DataFrame, **split_args) -> DataFrame:
    """movie_id, is_test and split_rank (1-based position in ascending digest order).

    Rows with a null release_year are left out.  ``test_fraction`` is a decimal
    string so ceil(fraction * n) is computed exactly.
    """
    return split(rows.select("movie_id", "release_year"), **split_args).drop("release_year")


def model_rows(fact: DataFrame, **split_args) -> DataFrame:
    """Training-set rows with their split assignment.

    The rows are computed once and kept, as the split first counts and then ranks them.
    """
    return reliable_checkpoint(split(reliable_checkpoint(training_set(fact)), **split_args))


def _filled(df: DataFrame) -> DataFrame:
    """Null budget and vote_count become 0; null categories become the null stand-in."""
    return df.withColumns({
        **{c: F.coalesce(F.col(c), F.lit(0)) for c in ("budget", "vote_count") if c in df.columns},
        **{f"{c}_cat": F.coalesce(F.col(c), F.lit(NULL_CATEGORY)) for c in CATEGORICAL},
    })


def feature_pipeline(numeric: list[str]) -> Pipeline:
    """Indexer and one-hot encoder per category, then the assembler.

    Categories are indexed in ascending order; an unseen value takes the extra
    'keep' index, which the encoder drops, so it encodes as all zeros.
    """
    indexer = StringIndexer(
        inputCols=[f"{c}_cat" for c in CATEGORICAL], outputCols=[f"{c}_idx" for c in CATEGORICAL],
        handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        dropLast=True)
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in CATEGORICAL],
                                outputCol="features")
    return Pipeline(stages=[indexer, encoder, assembler])


def feature_names(features: PipelineModel, numeric: list[str]) -> list[str]:
    """Names in vector order: numeric columns, then '<column>_<value>' per indicator."""
    indexer = features.stages[0]
    names = list(numeric)
    for column, labels in zip(CATEGORICAL, indexer.labelsArray):
        names += [f"{column}_{'null' if v == NULL_CATEGORY else v}" for v in labels]
    return names


@dataclass
class RatingModel:
    """A fitted feature pipeline and forest, with the split it was fitted on."""

    features: PipelineModel
    forest: PipelineModel
    numeric: list[str]
    rows: DataFrame  # model rows with is_test and split_rank

    @classmethod
    def fit(cls, fact: DataFrame, numeric: list[str] | None = None, num_trees: int = 100,
            max_depth: int = 8, seed: int = 42, rows: DataFrame | None = None, label: str = LABEL) -> "RatingModel":
        numeric = list(numeric or NUMERIC)
        rows = rows if rows is not None else model_rows(fact)
        train = _filled(rows.where(~F.col("is_test")))
        features = feature_pipeline(numeric).fit(train)
        forest = RandomForestRegressor(
            featuresCol="features", labelCol=label, predictionCol="prediction",
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="all", seed=seed)
        vectors = features.transform(train).select("features", label)
        fitted = Pipeline(stages=[forest]).fit(vectors)
        return cls(features, fitted, numeric, rows)

    def names(self) -> list[str]:
        return feature_names(self.features, self.numeric)

    def vectors(self) -> DataFrame:
        """movie_id, is_test, label, features (array<double>), feature_names for every model row."""
        names = F.array(*[F.lit(n) for n in self.names()])
        out = self.features.transform(_filled(self.rows))
        return out.select(
            "movie_id", "is_test", F.col(LABEL).alias("label"),
            vector_to_array("features").alias("features"), names.alias("feature_names"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds ``prediction`` to rows carrying the model columns."""
        return self.forest.transform(self.features.transform(_filled(rows)))

    def test_predictions(self) -> DataFrame:
        """movie_id, title, actual_rating, predicted_rating for every test film (plus split_rank)."""
        test = self.rows.where("is_test")
        return self.predict(test).select(
            "movie_id", "title", F.col(LABEL).alias("actual_rating"),
            F.col("prediction").alias("predicted_rating"), "split_rank")

    def importances(self, spark: SparkSession) -> DataFrame:
        """(feature, importance) for every feature, from the forest's normalised impurity decrease."""
        values = self.forest.stages[-1].featureImportances.toArray().tolist()
        return spark.createDataFrame(list(zip(self.names(), [float(v) for v in values])),
                                     "feature string, importance double")


def metrics(predictions: DataFrame, rows: DataFrame) -> DataFrame:
    """train_rows, test_rows, mae and r2 (unrounded) of test predictions, in one aggregate."""
    trained = rows.where(~F.col("is_test")).select("is_test")
    scored = predictions.select("actual_rating", "predicted_rating", F.lit(True).alias("is_test")).unionByName(trained, allowMissingColumns=True)
    err = F.col("actual_rating") - F.col("predicted_rating")
    return scored.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("is_test")).alias("test_rows"),
        F.avg(F.abs(err)).alias("mae"),
        # Null when every test rating is equal (no variance to explain).
        (F.lit(1.0) - F.try_divide(F.sum(err * err),
                                   F.var_pop("actual_rating") * F.count("actual_rating"))).alias("r2"),
    )


def top_importances(importances: DataFrame, k: int = 10) -> DataFrame:
    return importances.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)


def example_predictions(predictions: DataFrame, n: int = 10) -> DataFrame:
    """The n test films first in split order, with rounded prediction and difference."""
    rounded = C.round_half_even_binary(F.col("predicted_rating"), 2)
    first = predictions.orderBy("split_rank").limit(n)
    return first.select(
        "title", "actual_rating", rounded.alias("predicted_rating"),
        C.round_half_even_binary(F.col("actual_rating") - rounded, 2).alias("difference"),
        "split_rank",
    ).orderBy("split_rank").drop("split_rank")


def actual_vs_predicted(predictions: DataFrame, width: float = 0.5) -> DataFrame:
    """Films per (actual bin, predicted bin), with the range of actual ratings."""
    def bin_of(c: Column) -> Column:
        return F.floor(c / F.lit(width)) * F.lit(width)

    bins = predictions.groupBy(
        bin_of(F.col("actual_rating")).cast("double").alias("actual_bin"),
        bin_of(F.col("predicted_rating")).cast("double").alias("predicted_bin"),
    ).agg(F.count(F.lit(1)).alias("films"), F.min("actual_rating").alias("lo"),
          F.max("actual_rating").alias("hi"))
    everything = Window.partitionBy()
    return bins.select(
        "actual_bin", "predicted_bin", "films",
        F.min("lo").over(everything).alias("diag_min"),
        F.max("hi").over(everything).alias("diag_max"),
    )


def score_candidates(model: RatingModel, candidates: DataFrame) -> DataFrame:
    """Predicted rating per candidate_id; null when popularity, runtime or release_year is null."""
    unique = candidates.dropDuplicates(["candidate_id"])
    complete = F.col("popularity").isNotNull() & F.col("runtime").isNotNull() & F.col("release_year").isNotNull()
    scored = model.predict(unique.where(complete)).select(
        "candidate_id", "title", F.col("prediction").alias("predicted_rating"))
    missing = unique.where(~complete).select(
        "candidate_id", "title", F.lit(None).cast("double").alias("predicted_rating"))
    return scored.unionByName(missing)


def candidate_score_bands(model: RatingModel, candidates: DataFrame) -> DataFrame:
    """Unreleased films per supplied budget bucket and predicted rating bucket.

    A candidate that can't be scored is in the bucket 'Unknown'; repeated rows count once.
    """
    supplied = candidates.dropDuplicates(["candidate_id"]).select("candidate_id", "budget_category")
    banded = score_candidates(model, candidates).join(supplied, "candidate_id")
    return banded.groupBy("budget_category", C.rating_category(F.col("predicted_rating")).alias("predicted_category")).agg(
        F.count(F.lit(1)).alias("films"))


def feature_ablation(fact: DataFrame, **fit_args) -> DataFrame:
    """mae and r2 with all features and without vote_count, on one shared split."""
    rows = model_rows(fact)
    out = None
    for variant, numeric in (("with_vote_count", NUMERIC),
                             ("without_vote_count", [c for c in NUMERIC if c != "vote_count"])):
        m = RatingModel.fit(fact, numeric=numeric, rows=rows, **fit_args)
        scores = metrics(m.test_predictions(), rows).select(
            F.lit(variant).alias("variant"), "mae", "r2")
        out = scores if out is None else out.unionByName(scores)
    return out


def backtest_unreleased_ratings(fact: DataFrame, first_tested_year: int = 2024, **fit_args) -> DataFrame:
    """How well films are rated before anyone has voted: mae and bias per variant and release year.

    Films released before ``first_tested_year`` train the forest; later ones with votes
    are scored.  ``unreleased`` sees no votes on them (a vote_count of 0),
    ``without_vote_count`` is fitted without that feature, and ``training_mean`` gives
    each the mean rating of the training films.  Bias is the mean of prediction minus
    rating.  There are no rows if there is nothing to train on or nothing to test.
    """
    older = F.col("release_year") < first_tested_year
    rows = reliable_checkpoint(training_set(fact).where(
        F.col("release_year").isNotNull() & (older | (F.col("vote_count") > 0))).withColumn("is_test", ~older))
    mean = rows.where(older).agg(F.avg(LABEL)).first()[0]
    tested = rows.where("is_test")
    predicted = tested.where(F.lit(False)).withColumn("prediction", F.lit(0.0)).withColumn("variant", F.lit(""))
    if mean is not None and not tested.isEmpty():
        full = RatingModel.fit(fact, rows=rows, **fit_args)
        blind = RatingModel.fit(fact, rows=rows, numeric=[c for c in NUMERIC if c != "vote_count"], **fit_args)
        for variant, scored in (
            ("unreleased", full.predict(tested.withColumn("vote_count", F.lit(0)))),
            ("without_vote_count", blind.predict(tested)),
            ("training_mean", tested.withColumn("prediction", F.lit(mean))),
        ):
            predicted = predicted.unionByName(scored.select(*tested.columns, "prediction", F.lit(variant).alias("variant")))
    error = F.col("prediction") - F.col(LABEL)
    return predicted.groupBy("variant", "release_year").agg(
        F.count(F.lit(1)).alias("films"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"))


def train_rating_model(fact: DataFrame, candidates: DataFrame, out: str) -> DataFrame:
    """Whole model job: fit once, save the model, write every side output, return the metrics row."""
    spark = fact.sparkSession
    fitted = RatingModel.fit(fact)
    fitted.features.write().overwrite().save(f"{out}/model/features")
    fitted.forest.write().overwrite().save(f"{out}/model/forest")
    predictions = fitted.test_predictions().persist()
    top_importances(fitted.importances(spark)).write.mode("overwrite").parquet(f"{out}/feature_importance")
    example_predictions(predictions).write.mode("overwrite").parquet(f"{out}/example_predictions")
    score_candidates(fitted, candidates).write.mode("overwrite").parquet(f"{out}/candidate_scores")
    actual_vs_predicted(predictions).write.mode("overwrite").parquet(f"{out}/actual_vs_predicted")
    scores = metrics(predictions, fitted.rows)
    scores.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")
