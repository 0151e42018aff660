"""Exact medians of columns of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: An approximate rank is wrong by at most one in so many rows.
ACCURACY = 10_000


def middle_values(rows: DataFrame, by: list[str], column: str) -> DataFrame:
    """``by, lower, upper``: the middle value of each group, or the middle two of an even count.  Nulls don't count.

    Approximate quantiles enclose the middle of a large group.  Only the distinct values
    between them are put in order; the others are counted.  There may be a few groups at most.
    """
    rows = rows.where(F.col(column).isNotNull()).select(F.lit(0).alias("_all"), *by, F.col(column).alias("_value"))
    keys = ["_all", *by]
    near = F.percentile_approx("_value", [0.5 - 3 / ACCURACY, 0.5 + 3 / ACCURACY], ACCURACY)
    small = F.count("*") <= ACCURACY
    bounds = rows.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.when(small, F.min("_value")).otherwise(near[0]).alias("_from"),
        F.when(small, F.max("_value")).otherwise(near[1]).alias("_to"))
    counted = rows.join(F.broadcast(bounds), keys).where("_value <= _to").groupBy(*keys, "_rows", F.expr("CASE WHEN _value >= _from THEN _value END").alias("_value")).count()
    reached = counted.withColumn("_reached", F.sum("count").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_value"))))
    return reached.groupBy(*keys).agg(
        F.min(F.expr("CASE WHEN _reached >= (_rows + 1) div 2 THEN _value END")).alias("lower"),
        F.min(F.expr("CASE WHEN _reached >= _rows div 2 + 1 THEN _value END")).alias("upper")).select(*by, "lower", "upper")
