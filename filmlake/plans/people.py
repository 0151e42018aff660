"""How much each credited person raises or lowers film ratings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.session import reliable_checkpoint, scratch_path


def _bucketed(links: DataFrame, key: str) -> str:
    """Write ``links`` as a table in buckets of ``key`` and return its name.

    Joins and sums by ``key`` read such a table without shuffling it again.
    """
    spark, name = links.sparkSession, f"links_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", scratch_path(spark)).saveAsTable(name)
    return name


def person_rating_effects(people: DataFrame, ratings: DataFrame, pull: float = 10.0, tolerance: float = 0.001) -> DataFrame:
    """Split each film's distance from the mean rating among its ``people``: name, films, effect.

    ``people`` has a row per film and person (movie_id, name), ``ratings`` one per film
    (movie_id, vote_average).  The effects solve a ridge regression: ``pull`` times a
    person's effect equals what is left of the ratings of their films once the effects of
    all their people are taken out, to within ``tolerance``.  People with few films are
    thus drawn towards 0.

    The equations are solved by conjugate gradients.  A round sums the steps of each film's
    people and then of each person's films; both are joins and sums that Spark spreads
    over the cluster, and only sums over all people come to the driver.  Who worked on
    which film is kept in buckets of people and of films, so a round moves only sums.
    """
    named = people.where("name IS NOT NULL AND name != ''").select("movie_id", "name").distinct()
    links = reliable_checkpoint(named.join(ratings.where("vote_average IS NOT NULL"), "movie_id"))
    mean = links.groupBy("movie_id").agg(F.first("vote_average").alias("rating")).agg(F.avg("rating")).first()[0]
    state = links.groupBy("name").agg(F.count("*").alias("films"), F.sum(F.col("vote_average") - F.lit(mean)).alias("left"))
    weight = F.col("films") + F.lit(pull)
    state = reliable_checkpoint(state.withColumn("effect", F.lit(0.0)).withColumn("step", F.col("left") / weight))
    size, worst = F.sum(F.col("left") ** 2 / weight), F.max(F.abs("left"))
    before, open_ = state.agg(size, worst).first()
    pairs = links.select("movie_id", "name")
    tables = [_bucketed(pairs, key) for key in ("name", "movie_id")]
    by_name, by_film = map(links.sparkSession.table, tables)
    try:
        while open_ is not None and open_ > tolerance:
            films = by_name.join(state.select("name", "step"), "name").groupBy("movie_id").agg(F.sum("step").alias("total"))
            pushed = by_film.join(films, "movie_id").groupBy("name").agg(F.sum("total").alias("pushed"))
            state = reliable_checkpoint(state.join(pushed, "name").withColumn("pushed", F.col("pushed") + pull * F.col("step")))
            length = before / state.agg(F.sum(F.col("step") * F.col("pushed"))).first()[0]
            state = state.select(
                "name", "films", (F.col("effect") + length * F.col("step")).alias("effect"), (F.col("left") - length * F.col("pushed")).alias("left"), "step")
            after, open_ = state.agg(size, worst).first()
            state = state.withColumn("step", F.col("left") / weight + after / before * F.col("step"))
            before = after
    finally:
        for table in tables:
            links.sparkSession.sql(f"DROP TABLE {table}")
    return state.select("name", "films", "effect")
