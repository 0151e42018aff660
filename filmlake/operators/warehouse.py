"""The star schema: dim_genre, dim_date and fact_movies, plus its constraint checks.

fact_movies holds one row per film id, taken from the film's first slot in crawl
order (list_id, page, position).  That choice is a ``min`` aggregate keyed by
film id: it is combined on the map side, so a film that fills a large share of
all slots ships one row per input partition, not all its slots, to a single task.

dim_date numbers the distinct valid release dates 1..n by the crawl order of each
date's first slot.  The numbering is a single ordered window, which is safe
because the table holds at most one row per calendar day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions import columns as C
from filmlake.operators.crawl import SLOT_KEY, listing_slots
from filmlake.operators.enrich import enrich
from filmlake.operators.lookups import parse_credit_fetches, parse_detail_fetches
from filmlake.session import reliable_checkpoint
from filmlake.sources.landing import Landing

FACT_COLUMNS = [
    "movie_id", "title", "original_language", "overview", "popularity", "vote_average",
    "vote_count", "runtime", "budget", "revenue", "status", "tagline", "director",
    "genre_ids", "date_id", "release_date", "release_year", "release_month",
    "budget_category", "rating_category",
]
DIM_DATE_COLUMNS = ["date_id", "full_date", "release_year", "release_month", "release_day", "decade"]
DIM_GENRE_COLUMNS = ["genre_id", "genre_name"]

FACT_TEXT_COLUMNS = ["title", "original_language", "overview", "status", "tagline", "director"]

# Declared text length limits of the star, in characters.
TEXT_LIMITS = {
    "dim_genre": {"genre_name": 100},
    "dim_date": {"decade": 10},
    "fact_movies": {
        "title": 500, "original_language": 10, "status": 50, "director": 200,
        "genre_ids": 200, "budget_category": 20, "rating_category": 20,
    },
}
PRIMARY_KEYS = {"dim_genre": "genre_id", "dim_date": "date_id", "fact_movies": "movie_id"}


@dataclass
class Star:
    """The three warehouse tables."""

    dim_genre: DataFrame
    dim_date: DataFrame
    fact: DataFrame

    @classmethod
    def build(cls, landing: Landing) -> "Star":
        """The star over the landed tables as they are now.

        Dates and each film's first slot come from the listing alone.  Lookups are
        joined to first slots only, and a report that uses none of their columns
        doesn't read them.
        """
        slots = listing_slots(landing.listing_pages)
        dim_date = build_dim_date(slots)
        films = enrich(first_listing(slots), parse_detail_fetches(landing.detail_fetches),
                       parse_credit_fetches(landing.credit_fetches))
        return cls(build_dim_genre(landing.genre_list), dim_date, attach_date_id(fact_rows(films), dim_date))

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_genre": self.dim_genre, "dim_date": self.dim_date, "fact_movies": self.fact}

    def register_views(self) -> None:
        """Register the three tables as temporary views, so SQL text can query the star.

        ``spark.sql("SELECT ... FROM fact_movies JOIN dim_date USING (date_id)")``
        then runs through the same optimizer as the DataFrame reports.
        """
        for name, frame in self.tables().items():
            frame.createOrReplaceTempView(name)

    def checkpointed(self) -> "Star":
        """The same star with each table checkpointed to the shared checkpoint folder.

        This cuts the lineage back to the landing zone, so later jobs (and
        executors recomputing lost partitions) start from the materialised tables.
        """
        return Star(*(reliable_checkpoint(t) for t in (self.dim_genre, self.dim_date, self.fact)))

    def persisted(self) -> "Star":
        """The same star with each table persisted (memory, then local disk); see :meth:`unpersist`."""
        return Star(*(t.persist(StorageLevel.MEMORY_AND_DISK) for t in (self.dim_genre, self.dim_date, self.fact)))

    def unpersist(self) -> None:
        for t in (self.dim_genre, self.dim_date, self.fact):
            t.unpersist()

    def fact_with_decade(self) -> DataFrame:
        """The fact with each film's decade from dim_date; undated films get null."""
        return self.fact.join(date_keys(self.dim_date, "date_id", "decade"), "date_id", "left")


def build_dim_genre(genre_list: DataFrame) -> DataFrame:
    """One row per genre of the fixed genre list."""
    return genre_list.select(F.col("genre_id").cast("int"), F.col("name").alias("genre_name"))


def build_dim_date(records: DataFrame) -> DataFrame:
    """Distinct valid release dates of all listed records, repeats of films included."""
    dated = records.select(
        C.parse_release_date(F.col("release_date")).alias("full_date"),
        F.struct(*SLOT_KEY).alias("slot"),
    ).where(F.col("full_date").isNotNull())
    firsts = dated.groupBy("full_date").agg(F.min("slot").alias("first_slot"))
    numbered = firsts.withColumn(
        "date_id", F.row_number().over(Window.orderBy("first_slot")).cast("int"))
    year = F.year("full_date")
    return numbered.select(
        "date_id", "full_date",
        year.alias("release_year"),
        F.month("full_date").alias("release_month"),
        F.dayofmonth("full_date").alias("release_day"),
        C.decade_label(year).alias("decade"),
    )


def first_listing(records: DataFrame) -> DataFrame:
    """One record per film id: the one of its first slot in crawl order.

    The slot is chosen on keys, so only the columns that are used later travel.
    """
    firsts = records.groupBy("id").agg(F.min(F.struct(*SLOT_KEY)).alias("slot")).select("slot.*")
    return records.join(firsts, SLOT_KEY, "left_semi")


def fact_rows(firsts: DataFrame) -> DataFrame:
    """Fact columns (without date_id) from first-listing records."""
    release = C.parse_release_date(F.col("release_date"))
    cleaned = {c: C.empty_to_null(F.col(c)) for c in FACT_TEXT_COLUMNS}
    return firsts.select(
        F.col("id").alias("movie_id"),
        *[cleaned[c].alias(c) if c in cleaned else F.col(c)
          for c in ["title", "original_language", "overview", "popularity", "vote_average",
                    "vote_count", "runtime", "budget", "revenue", "status", "tagline", "director"]],
        C.genre_text(F.col("genre_ids")).alias("genre_ids"),
        release.alias("release_date"),
        F.year(release).alias("release_year"),
        F.month(release).alias("release_month"),
        C.budget_category(F.col("budget")).alias("budget_category"),
        C.rating_category(F.col("vote_average")).alias("rating_category"),
    )


def date_keys(dim_date: DataFrame, *columns: str) -> DataFrame:
    """Selected dim_date columns, broadcast.

    dim_date has at most one row per calendar day of a four-digit year (under
    3.7 million rows of a few bytes each), a proven bound, so it is broadcast:
    the fact side is never shuffled on a date, where one release date may be
    shared by a large share of films.
    """
    return F.broadcast(dim_date.select(*columns))


def attach_date_id(rows: DataFrame, dim_date: DataFrame) -> DataFrame:
    keys = date_keys(dim_date.withColumnRenamed("full_date", "release_date"), "release_date", "date_id")
    return rows.join(keys, "release_date", "left").select(*FACT_COLUMNS)


def build_fact_movies(records: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per film id with parsed dates, genre text, buckets and date_id."""
    return attach_date_id(fact_rows(first_listing(records)), dim_date)


def film_genre_pairs(fact: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """One row per film and distinct known genre it lists.

    The genre dimension is a fixed list of a few dozen rows at most, so it is
    broadcast; the fact side is never shuffled for this join.
    """
    tokens = fact.select("movie_id", F.explode(C.genre_tokens(F.col("genre_ids"))).alias("genre_id"))
    return tokens.join(F.broadcast(dim_genre), "genre_id").select("movie_id", "genre_id", "genre_name")


def genre_membership(fact: DataFrame, dim_genre: DataFrame, columns: list[str]) -> DataFrame:
    """Fact ``columns`` repeated once per known genre of each film, with genre_name."""
    tokens = fact.select(*columns, F.explode(C.genre_tokens(F.col("genre_ids"))).alias("genre_id"))
    return tokens.join(F.broadcast(dim_genre.select("genre_id", "genre_name")), "genre_id").drop("genre_id")


def check_constraints(star: Star) -> DataFrame:
    """Violation counts per (table_name, rule), zero counts included.

    Rules: pk_null and pk_duplicate on each table's key, fk_date_id on the fact,
    and length_<column> for each declared text limit (nulls never violate).
    Each table is scanned once with a single aggregate; duplicate keys take one
    extra aggregate by key, and the foreign key a left-anti join.
    """
    parts = []
    for table, frame in star.tables().items():
        key = PRIMARY_KEYS[table]
        limits = TEXT_LIMITS[table]
        rules = ["pk_null"] + [f"length_{c}" for c in limits]
        counts = frame.agg(
            F.count_if(F.col(key).isNull()).alias("pk_null"),
            *[F.count_if(F.char_length(F.col(c)) > n).alias(f"length_{c}") for c, n in limits.items()],
        )
        stack = ", ".join(f"'{r}', `{r}`" for r in rules)
        parts.append(counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)")
                     .withColumn("table_name", F.lit(table)))
        dup = (
            frame.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        )
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("pk_duplicate").alias("rule"),
                                "violations"))
        if table == "fact_movies":
            missing = frame.where(F.col("date_id").isNotNull()).join(
                star.dim_date.select("date_id"), "date_id", "left_anti").agg(
                F.count(F.lit(1)).alias("violations"))
            parts.append(missing.select(F.lit(table).alias("table_name"),
                                        F.lit("fk_date_id").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("bigint"))


def check_additions(star: Star, dates: DataFrame, films: DataFrame) -> DataFrame:
    """Key violations that new ``dates`` and ``films`` would bring into ``star``, per table and rule.

    New rows are grouped among themselves and looked up in the old keys; old rows are
    neither grouped nor checked again.
    """
    parts = []
    for table, old, new in (("dim_date", star.dim_date, dates), ("fact_movies", star.fact, films)):
        key = PRIMARY_KEYS[table]
        known = new.join(old.select(key), key, "left_semi")
        repeated = new.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        parts += [
            (table, "pk_null", new.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("n"))),
            (table, "pk_duplicate", known.select(F.lit(1).cast("bigint").alias("n")).unionByName(repeated.select("n")).agg(F.sum("n").alias("n"))),
        ]
    dated = films.where(F.col("date_id").isNotNull())
    unknown = dated.join(date_keys(star.dim_date.unionByName(dates), "date_id"), "date_id", "left_anti")
    parts.append(("fact_movies", "fk_date_id", unknown.agg(F.count(F.lit(1)).alias("n"))))
    out = None
    for table, rule, count in parts:
        row = count.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.coalesce("n", F.lit(0)).cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def profile_coverage(fact: DataFrame) -> DataFrame:
    """Films with a director, with budget and revenue both above 0, and with runtime."""
    counts = fact.agg(
        F.count_if(F.col("director").isNotNull()).alias("director"),
        F.count_if((F.col("budget") > 0) & (F.col("revenue") > 0)).alias("budget_and_revenue"),
        F.count_if(F.col("runtime").isNotNull()).alias("runtime"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.selectExpr(
        "stack(3, 'director', director, 'budget_and_revenue', budget_and_revenue, "
        "'runtime', runtime) as (check_name, present)", "total",
    ).select("check_name", F.col("present").cast("bigint"), F.col("total").cast("bigint"))

