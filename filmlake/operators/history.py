"""Dated versions of what the listings say about each film.

A film's slots are ordered by the time their page was fetched.  One film may fill a large
share of all slots, so no task holds a whole film: its time line is cut into slices, runs
of equal values are found within each slice, and only a summary of each slice is used to
carry a run over the border to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.crawl import SLOT_KEY, kept_pages, slots_from_pages

VERSIONED = ["title", "release_date", "popularity", "vote_average", "vote_count"]


def film_versions(slots: DataFrame, slice_unit: str = "hour") -> DataFrame:
    """One row per film and version of its listed values, in time order.

    ``slots`` are listing slots with the ``fetched_at`` of their page.  A version starts
    wherever one of the values differs from the slot before; null equals only null.
    ``valid_to`` is the start of the next version, null for the last one.  The result is
    the same for every ``slice_unit`` that ``date_trunc`` knows.
    """
    values = F.struct(*VERSIONED)
    in_slice = Window.partitionBy("id", "slice").orderBy("fetched_at", *SLOT_KEY)
    marked = slots.select(
        "id", "fetched_at", *SLOT_KEY, values.alias("listed"), F.date_trunc(slice_unit, "fetched_at").alias("slice"),
    ).withColumn("starts", F.when(F.row_number().over(in_slice) == 1, True).otherwise(
        ~F.lag("listed").over(in_slice).eqNullSafe(F.col("listed"))))
    runs = marked.withColumn("run", F.sum(F.col("starts").cast("int")).over(in_slice)).groupBy("id", "slice", "run").agg(
        F.count(F.lit(1)).alias("slots"), F.min("fetched_at").alias("since"), F.first("listed").alias("listed"))

    over_time = Window.partitionBy("id").orderBy("slice")
    slices = runs.groupBy("id", "slice").agg(
        F.max("run").alias("runs"),
        F.min_by("listed", "run").alias("first_listed"), F.max_by("listed", "run").alias("last_listed"),
        F.min("since").alias("first_since"), F.min(F.when(F.col("run") == 2, F.col("since"))).alias("second_since"),
    ).withColumn("before", F.lag(F.struct("last_listed")).over(over_time)).withColumn(
        # 1 if the slice goes on with the last version of the one before.
        "carried", (F.col("before").isNotNull() & F.col("before.last_listed").eqNullSafe(F.col("first_listed"))).cast("int"))
    new_since = F.when(F.col("carried") == 1, F.col("second_since")).otherwise(F.col("first_since"))
    carry = slices.select(
        "id", "slice", "runs", "carried",
        (F.sum(F.col("runs") - F.col("carried")).over(over_time) - F.col("runs")).alias("offset"),
        F.first(new_since, ignorenulls=True).over(over_time.rowsBetween(1, Window.unboundedFollowing)).alias("next_since"))

    next_run = F.lead("since").over(Window.partitionBy("id", "slice").orderBy("run"))
    numbered = runs.withColumn("next_run", next_run).join(carry, ["id", "slice"]).select(
        "id", (F.col("offset") + F.col("run")).cast("int").alias("version"), "listed", "since", "slots",
        F.when(F.col("run") < F.col("runs"), F.col("next_run")).otherwise(F.col("next_since")).alias("until"))
    return numbered.groupBy("id", "version").agg(
        F.first("listed").alias("listed"), F.min("since").alias("valid_from"), F.min("until").alias("valid_to"),
        F.sum("slots").alias("slots"),
    ).select("id", "version", *[F.col("listed")[c].alias(c) for c in VERSIONED], "valid_from", "valid_to", "slots")


def film_version_history(listing_pages: DataFrame) -> DataFrame:
    """:func:`film_versions` of all slots on kept pages."""
    return film_versions(slots_from_pages(kept_pages(listing_pages), "fetched_at"))
