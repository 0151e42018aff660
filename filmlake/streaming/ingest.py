"""Keep fact_movies and dim_date current while pages and lookups keep landing.

Input is one stream of landed rows of all three fetch tables, tagged by ``kind``, in any
order.  What has landed is kept in buckets of lists, parsed once: the fetch that counts
for each page and slot.  What the lists say about films is kept in cells, one for each
bucket of lists and of films.  A micro-batch

1. adds its rows to the buckets of their lists and lists those buckets' slots anew.  A page
   counts only when every lower page of its list is known and good, so late pages are
   waited for; a slot's lookups may land before or after its page;
2. writes each film's first slot in those lists to their cells;
3. decides anew on the films of those film buckets in which a cell changed.

It never reads a bucket that it doesn't touch.  Progress lies in the stream's checkpoint
and in the manifests of the tables, so a batch that is repeated after a stop counts once.
After all rows are read the fact equals a batch build over the whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmlake.functions import columns as C
from filmlake.operators import crawl, enrich, lookups, warehouse
from filmlake.operators.crawl import SLOT_KEY
from filmlake.streaming.state import BucketStore

FEED_SCHEMA = ("kind string, fetch_id bigint, list_id bigint, page int, position int, movie_id bigint, "
               "status_code int, fetched_at timestamp, landed_at timestamp, body string")
# How each kind of landed row is parsed on arrival, and what is kept of the fetch that counts.
KINDS = {
    "listing_pages": (crawl.parse_pages, ["list_id", "page"],
                      "list_id bigint, page int, fetch_id bigint, fetched_at timestamp, status_code int, results array<variant>"),
    "detail_fetches": (lookups.parse_detail_rows, SLOT_KEY,
                       "list_id bigint, page int, position int, movie_id bigint, fetch_id bigint, fetched_at timestamp, ok boolean, "
                       "runtime int, budget bigint, revenue bigint, status string, tagline string"),
    "credit_fetches": (lookups.parse_credit_rows, SLOT_KEY,
                       "list_id bigint, page int, position int, movie_id bigint, fetch_id bigint, fetched_at timestamp, ok boolean, "
                       "director string, crew_count int"),
}
RECORD = ("list_id bigint, page int, position int, id bigint, title string, original_language string, overview string, "
          "popularity double, vote_average double, vote_count int, release_date string, genre_ids array<int>, "
          "runtime int, budget bigint, revenue bigint, status string, tagline string, director string")
# So many lists with consecutive ids share a bucket.
NEIGHBOURS = 3
DATED = "list_id bigint, page int, position int, release_date string"


def tag_feed(pages: DataFrame, details: DataFrame, credits: DataFrame) -> DataFrame:
    """One feed of all three fetch tables (streaming or not), tagged by kind."""
    parts = [rows.withColumn("kind", F.lit(kind)) for kind, rows in zip(KINDS, (pages, details, credits))]
    feed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return feed.select(*[F.col(c.split()[0]) for c in FEED_SCHEMA.split(", ")])


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The landed feed as a file stream, oldest files first."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(path))


class ListingIngest:
    """The foreachBatch handler and the tables it maintains below ``out``.

    ``buckets`` is the number of buckets of films and, unless ``list_buckets`` is given, of
    lists.  Both are fixed for the life of ``out``; a bucket should fit the memory of a few
    tasks.  Lists with neighbouring ids share a bucket: they are crawled one after the
    other, so with many buckets a batch touches few.
    """

    def __init__(self, spark: SparkSession, out: str, buckets: int = 8, list_buckets: int | None = None):
        self.spark = spark
        self.out = out.rstrip("/")
        self.buckets = buckets
        self.list_buckets = list_buckets or buckets
        self.store = BucketStore(spark, f"{self.out}/state")

    def _bucket(self, column: str):
        if column == "list_id":
            return F.expr(f"pmod(list_id div {NEIGHBOURS}, {self.list_buckets})").cast("int")
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.batch:
            return  # it counted before the stream stopped
        touched = {r.b for r in batch.select(self._bucket("list_id").alias("b")).distinct().collect()}  # a few numbers
        if touched:
            for kind in KINDS:
                self.store.replace(kind, self.counting(kind, batch.where(F.col("kind") == kind), touched), touched)
            films = self._list_films(touched)
            self._decide(films)
        self.store.commit(batch_id)

    def counting(self, kind: str, landed: DataFrame, lists: set[int]) -> DataFrame:
        """The fetch that counts for each page or slot of the lists in ``lists``, with newly landed rows."""
        parse, key, schema = KINDS[kind]
        rows = self.store.read(kind, schema, lists).unionByName(parse(landed))
        columns = [c for c in rows.columns if c not in key]
        return crawl.first_fetch(rows, key, columns).select(*rows.columns, self._bucket("list_id").alias("bucket"))

    def _list_films(self, lists: set[int]) -> set[int]:
        """List the slots of these buckets anew; returns the film buckets in which that changed something."""
        records = enrich.enriched_from_parsed(*(self.store.read(kind, schema, lists) for kind, (_, _, schema) in KINDS.items()))
        by_list = records.withColumn("lists", self._bucket("list_id"))
        date = C.parse_release_date(F.col("release_date"))
        dates = by_list.where(date.isNotNull()).groupBy(F.col("lists").alias("bucket"), date.alias("date")).agg(
            F.min_by(F.struct(*[c.split()[0] for c in DATED.split(", ")]), F.struct(*SLOT_KEY)).alias("first"))
        self.store.replace("dates", dates.select("first.*", "bucket"), lists)

        cells = {b * self.buckets + f for b in lists for f in range(self.buckets)}
        before = self._checksums(cells)
        firsts = by_list.groupBy("id", "lists").agg(F.min(F.struct(*SLOT_KEY)).alias("slot")).select("slot.*")
        cell = F.col("lists") * self.buckets + self._bucket("id")
        self.store.replace("listed", by_list.join(firsts, SLOT_KEY, "left_semi").withColumn("bucket", cell).drop("lists"), cells)
        after = self._checksums(cells)
        return {c % self.buckets for c in cells if before.get(c) != after.get(c)}

    def _checksums(self, cells: set[int]) -> dict[int, tuple]:
        """The number of rows and a sum of row hashes for each cell: at most one row for each."""
        rows = self.store.read("listed", RECORD, cells)
        cell = self._bucket("list_id") * self.buckets + self._bucket("id")
        sums = rows.groupBy(cell.alias("cell")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("sum"))
        return {r.cell: (r.n, r["sum"]) for r in sums.collect()}

    def _decide(self, films: set[int]) -> None:
        """Choose the first listing of each film in the film buckets ``films`` from their cells."""
        if films:
            cells = {b * self.buckets + f for b in range(self.list_buckets) for f in films}
            listed = warehouse.first_listing(self.store.read("listed", RECORD, cells))
            self.store.replace("films", listed.withColumn("bucket", self._bucket("id")), films)

    def dim_date(self) -> DataFrame:
        """The date dimension over all lists, from one row for each date and bucket of lists."""
        return warehouse.build_dim_date(self.store.read("dates", DATED))

    def fact(self) -> DataFrame:
        """fact_movies as of the last batch.

        An early slot that lands late renumbers the dates, so their ids are looked up here.
        """
        return warehouse.attach_date_id(warehouse.fact_rows(self.store.read("films", RECORD)), self.dim_date())


def start_listing_ingest(feed: DataFrame, out: str, available_now: bool = True, buckets: int = 8, list_buckets: int = 64) -> tuple[StreamingQuery, ListingIngest]:
    """Start the maintenance stream over ``feed``; progress is kept in ``out/checkpoint``."""
    handler = ListingIngest(feed.sparkSession, out, buckets, list_buckets)
    writer = feed.writeStream.foreachBatch(handler.handle).option(
        "checkpointLocation", f"{handler.out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), handler


def run_listing_ingest(feed: DataFrame, out: str, buckets: int = 8) -> DataFrame:
    """Process everything landed so far (resuming from saved progress) and return the fact."""
    query, handler = start_listing_ingest(feed, out, available_now=True, buckets=buckets)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return handler.fact()
