"""What a refresh changed in the fact, to explain report figures that moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.medians import middle_values
from filmlake.operators.warehouse import FACT_COLUMNS, Star
from filmlake.sources.landing import Landing

#: date_id is numbered anew by every refresh, so it tells nothing about a film.
COMPARED = sorted(set(FACT_COLUMNS) - {"movie_id", "date_id"})


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per film that differs between two versions of the fact: added, removed, or changed and in which columns."""
    both = old.select("movie_id", F.struct(*COMPARED).alias("old")).join(
        new.select("movie_id", F.struct(*COMPARED).alias("new")), "movie_id", "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in COMPARED]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select("movie_id", change.alias("change"), differing.alias("changed_columns")).where("size(changed_columns) > 0 OR change != 'changed'")
    return found.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))


def refresh_change_report(landing: Landing, landed_until: int | None = None) -> DataFrame:
    """Compare the fact over the rows that had landed by a time with the fact over all rows.

    ``landed_until`` is in microseconds since 1970 (UTC).  By default it is the time by which
    half of the listing pages had landed.
    """
    landed = F.unix_micros(F.col("landed_at").cast("timestamp"))
    if landed_until is None:
        pages = landing.listing_pages.groupBy("fetch_id").agg(F.min(landed).alias("landed"))
        landed_until = next((r.lower for r in middle_values(pages, [], "landed").collect()), None)
    before = landing.with_tables(**{
        name: landing.table(name).where(landed <= F.lit(landed_until)) for name in ("listing_pages", "detail_fetches", "credit_fetches")})
    return fact_changes(Star.build(before).fact, Star.build(landing).fact)
