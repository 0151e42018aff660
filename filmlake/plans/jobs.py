"""Whole jobs: ingest, warehouse load, BI export, report suite, refresh and merge.

Jobs write below an output folder.  Each function returns a small DataFrame
describing what it wrote (row counts), computed from the written data or from
observed metrics of the write itself, so no extra pass over the data is needed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.operators import crawl, enrich, lookups, repair, warehouse
from filmlake.operators.crawl import SLOT_KEY
from filmlake.operators.enrich import ENRICHED_COLUMNS
from filmlake.operators.medians import middle_values
from filmlake.plans import extracts, reports
from filmlake.sources import files
from filmlake.session import reliable_checkpoint
from filmlake.sources.landing import Landing


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _single(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Ingest.

def ingest_catalogue(landing: Landing, out: str) -> DataFrame:
    """Land enriched records as JSON lines, CSV and Parquet; set bad pages aside.

    Writes ``records.json``, ``records.csv``, ``records.parquet`` and
    ``quarantine`` (the raw rows of pages that were not kept, with the reason)
    below ``out``, overwriting earlier runs.  The records are computed once and
    written from a checkpoint, so the three writes do not repeat the parse and
    joins, and a lost executor recomputes only from the checkpoint.  Returns the
    checkpointed enriched records.
    """
    records = reliable_checkpoint(enrich.enriched_records(landing))
    files.write_json(records, _path(out, "records.json"))
    files.write_csv(files.flatten(records), _path(out, "records.csv"))
    files.write_parquet(files.flatten(records), _path(out, "records.parquet"))
    quarantine_pages(landing, _path(out, "quarantine"))
    return records


def quarantine_pages(landing: Landing, out: str) -> DataFrame:
    """Write every landing of each page that is not kept, with its reason, below ``out``.

    Returns the quarantine listing (one row per page with the counting fetch),
    read from what was written so the caller sees exactly the kept-aside pages.
    """
    spark = landing.spark
    files.write_parquet(crawl.quarantine_bad_pages(landing.listing_pages), _path(out, "listing"))
    listing = spark.read.parquet(_path(out, "listing"))
    bodies = landing.listing_pages.join(listing.select("list_id", "page", "reason"), ["list_id", "page"])
    files.write_parquet(bodies, _path(out, "pages"))
    return listing


def _null_safe_equal(a: DataFrame, b: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row: rows_b and mismatches between a and b matched by key (full outer, null-safe)."""
    left = a.select(*key, *[F.col(c).alias(f"a_{c}") for c in columns], F.lit(True).alias("in_a"))
    right = b.select(*key, *[F.col(c).alias(f"b_{c}") for c in columns], F.lit(True).alias("in_b"))
    both = left.join(right, key, "full_outer")
    same = F.coalesce(F.col("in_a"), F.lit(False)) & F.coalesce(F.col("in_b"), F.lit(False))
    for c in columns:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    return both.agg(F.count_if(F.col("in_b")).alias("row_count"), F.count_if(~same).alias("mismatches"))


def landed_files_roundtrip(landing: Landing, out: str) -> DataFrame:
    """Write the enriched records in each format, read them back and compare by slot."""
    spark = landing.spark
    records = reliable_checkpoint(enrich.enriched_records(landing))
    run = _path(out, f"roundtrip-{uuid.uuid4().hex[:8]}")
    columns = [c for c in ENRICHED_COLUMNS if c not in SLOT_KEY]
    results = []

    files.write_json(records, _path(run, "json"))
    results.append(("json", _null_safe_equal(records, files.read_json(spark, _path(run, "json")),
                                             SLOT_KEY, columns)))

    flat = files.flatten(records)
    files.write_csv(flat, _path(run, "csv"))
    texts = [f.name for f in files.FLAT_SCHEMA.fields if f.dataType.simpleString() == "string"]

    def blank_is_null(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in texts})

    results.append(("csv", _null_safe_equal(blank_is_null(flat),
                                            blank_is_null(files.read_csv(spark, _path(run, "csv"))),
                                            SLOT_KEY, columns)))

    files.write_parquet(flat, _path(run, "parquet"))
    results.append(("parquet", _null_safe_equal(flat, files.read_parquet(spark, _path(run, "parquet")),
                                                SLOT_KEY, columns)))
    out_df = None
    for fmt, check in results:
        row = check.select(F.lit(fmt).alias("format"), F.col("row_count").cast("bigint"),
                           (F.col("mismatches") == 0).alias("matches"))
        out_df = row if out_df is None else out_df.unionByName(row)
    return out_df


def profile_summary(records: DataFrame) -> DataFrame:
    """One row: total records, column names and the first five titles in crawl order.

    The five titles come from a top-k (each partition keeps its own first five);
    the count and the titles are two one-row aggregates merged by a union and a
    final aggregate.
    """
    names = F.array(*[F.lit(c) for c in records.columns])
    first5 = records.orderBy(*SLOT_KEY).limit(5).agg(
        F.sort_array(F.collect_list(F.struct(*SLOT_KEY, "title"))).alias("firsts"))
    total = records.agg(F.count(F.lit(1)).alias("total_movies"))
    merged = total.unionByName(first5, allowMissingColumns=True).agg(
        F.max("total_movies").alias("total_movies"), F.max("firsts").alias("firsts"))
    return merged.select(
        F.col("total_movies").cast("bigint"), names.alias("column_names"),
        F.coalesce(F.transform("firsts", lambda s: s["title"]), F.array().cast("array<string>"))
        .alias("sample_titles"),
    )


# Warehouse.

def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class ConstraintViolation(RuntimeError):
    """A key or foreign-key rule of the star is broken; nothing was replaced."""


KEY_RULES = ("pk_null", "pk_duplicate", "fk_date_id")


MANIFEST = "number bigint, load string, tables map<string,array<string>>"


@dataclass
class WarehouseStore:
    """Typed star tables below ``root``, replaced as a whole or added to.

    Every load writes its rows into a new folder and then adds a manifest with the next
    number to ``current``, which is never rewritten.  A manifest names all folders that
    make up each table.  Readers take the highest, so they see all of a load or nothing,
    and one that fails at any point leaves the previous star in place.
    """

    spark: SparkSession
    root: str

    def _manifests(self) -> DataFrame | None:
        return read_if_present(self.spark, _path(self.root, "current"))

    def _manifest(self):
        """The last manifest, or None before the first load."""
        manifests = self._manifests()
        return None if manifests is None else manifests.orderBy(F.desc("number")).first()

    def current_load(self) -> str | None:
        """The name of the last load, or None before the first."""
        last = self._manifest()
        return last and last.load

    def table(self, name: str) -> DataFrame:
        last = self._manifest()
        if last is None:
            raise FileNotFoundError(f"no warehouse load below {self.root}")
        return self.spark.read.parquet(*[_path(self.root, "loads", part, name) for part in last.tables[name]])

    def star(self) -> warehouse.Star:
        return warehouse.Star(self.table("dim_genre"), self.table("dim_date"), self.table("fact_movies"))

    def _write(self, load: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write each table below the folder of ``load`` and return its row count, observed on the way."""
        counts = {}
        for name, frame in tables.items():
            seen = Observation(f"rows_{name}_{load[:8]}")
            frame.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(_path(self.root, "loads", load, name))
            counts[name] = int(seen.get["n"])
        return counts

    def _switch(self, load: str, tables: dict[str, list[str]]) -> None:
        last = self._manifest()
        rows = [((last.number if last else 0) + 1, load, tables)]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(_path(self.root, "current"))

    def add(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Add rows to several tables in one step and return how many; columns are matched by name.

        If there are none at all, the star stays as it is.
        """
        last, load = self._manifest(), uuid.uuid4().hex
        counts = self._write(load, {name: rows.select(*self.table(name).columns) for name, rows in tables.items()})
        if any(counts.values()):
            self._switch(load, {name: parts + [load] * bool(counts.get(name)) for name, parts in last.tables.items()})
        return counts

    def publish(self, star: warehouse.Star) -> DataFrame:
        """Check constraints, write the three tables and switch to them.

        Key violations raise :class:`ConstraintViolation` before anything is
        written; length violations are only reported.  Returns the row count
        of each written table.
        """
        refuse_violations(warehouse.check_constraints(star).where(F.col("rule").isin(*KEY_RULES)), "star not replaced")
        load = uuid.uuid4().hex
        counts = self._write(load, star.tables())
        self._switch(load, {name: [load] for name in counts})
        return self.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def refuse_violations(checks: DataFrame, refusal: str) -> None:
    """Raise :class:`ConstraintViolation` if any of the checks counted something."""
    broken = checks.where("violations > 0").collect()
    if broken:
        raise ConstraintViolation(f"{refusal}: " + ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in broken))


def build_warehouse(landing: Landing, store: WarehouseStore) -> DataFrame:
    """Full refresh of dim_genre, dim_date and fact_movies from the landed tables."""
    return store.publish(warehouse.Star.build(landing).checkpointed())


# BI extracts and reports.

def export_bi_extracts(star: warehouse.Star, out: str) -> DataFrame:
    """Write the six extract files (CSV with header, in each query's order) and count their rows.

    Each extract is counted by an observation on its own write.  The flat ones (movies,
    budget_revenue) are written as many ordered parts.  The others have a row per genre,
    year, bucket or top director, so they go through the driver into a single part, which
    keeps their order.
    """
    spark = star.fact.sparkSession
    counts = []
    for file_name, query in extracts.EXTRACT_FILES.items():
        frame = query(star)
        if file_name not in ("movies.csv", "budget_revenue.csv"):
            frame = spark.createDataFrame(frame.collect(), frame.schema).coalesce(1)
        seen = Observation(f"rows_{file_name}_{uuid.uuid4().hex[:8]}")
        files.write_csv(frame.observe(seen, F.count(F.lit(1)).alias("n")), _path(out, file_name))
        counts.append((file_name, int(seen.get["n"])))
    return spark.createDataFrame(counts, "file_name string, row_count bigint")


def run_report_suite(star: warehouse.Star, out: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run the five standard reports over one shared (checkpointed) fact.

    Returns (report, row_count) rows and the reports themselves, each in its
    own order.  With ``out``, each report is also written there as one CSV file in
    that order; a report has a row per year, genre or bucket at most.
    """
    spark = star.fact.sparkSession
    shared = star.checkpointed()
    results = {name: run(shared) for name, run in reports.REPORT_SUITE.items()}
    counts = []
    for name, df in results.items():
        rows = df.collect()
        counts.append((name, len(rows)))
        if out:
            files.write_csv(spark.createDataFrame(rows, df.schema).coalesce(1), _path(out, name.lower().replace(" ", "_")))
    return spark.createDataFrame(counts, "report string, row_count bigint"), results


# Refresh.

STAGES = ("ingest", "warehouse", "extracts", "reports")


def refresh_all(landing: Landing, out: str) -> DataFrame:
    """Run ingest, warehouse load, BI export and the report suite in order.

    Each finished stage leaves a marker with its run and counts below ``out/stages``.
    If the last run stopped early, a rerun skips the stages that it finished and
    resumes at the failed one; after a finished run, the next one does all stages
    anew.  A failure raises :class:`StageFailed` naming the stage.
    """
    spark = landing.spark
    state = _path(out, "stages")

    def last_run(name: str) -> str | None:
        marker = read_if_present(spark, _path(state, name))
        row = None if marker is None else marker.select("run").first()
        return row and row.run

    run = last_run("begun")
    if run is None or run == last_run(STAGES[-1]):
        run = uuid.uuid4().hex
        spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("overwrite").parquet(_path(state, "begun"))

    def done(stage: str) -> DataFrame | None:
        return spark.read.parquet(_path(state, stage)).drop("run") if last_run(stage) == run else None

    def finish(stage: str, rows: DataFrame) -> DataFrame:
        rows.withColumn("run", F.lit(run)).coalesce(1).write.mode("overwrite").parquet(_path(state, stage))
        return spark.read.parquet(_path(state, stage)).drop("run")

    store = WarehouseStore(spark, _path(out, "warehouse"))
    artefacts = {}
    for stage in STAGES:
        prior = done(stage)
        if prior is not None:
            artefacts[stage] = prior
            continue
        try:
            if stage == "ingest":
                records = ingest_catalogue(landing, _path(out, "landed"))
                rows = records.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit("enriched_records").alias("artefact"), "row_count")
            elif stage == "warehouse":
                rows = build_warehouse(landing, store).select(
                    F.col("table_name").alias("artefact"), "row_count")
            elif stage == "extracts":
                rows = export_bi_extracts(store.star(), _path(out, "extracts")).select(
                    F.col("file_name").alias("artefact"), "row_count")
            else:
                counts, _ = run_report_suite(store.star(), _path(out, "reports"))
                rows = counts.select(F.concat(F.lit("report:"), "report").alias("artefact"), "row_count")
            artefacts[stage] = finish(stage, rows)
        except Exception as err:
            raise StageFailed(stage, err) from err
    out_df = None
    for stage in ("ingest", "warehouse", "extracts"):
        out_df = artefacts[stage] if out_df is None else out_df.unionByName(artefacts[stage])
    return out_df


class StageFailed(RuntimeError):
    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"refresh stopped in stage '{stage}': {cause}")
        self.stage = stage


# Additions to an existing star.

def add_listed_films(store: WarehouseStore, slots: DataFrame, landing: Landing) -> DataFrame:
    """Add the films of ``slots`` that the star lacks, and the release dates it lacks, in one step.

    A film is built from its first slot among ``slots`` with that slot's lookups.  New
    dates take the ids after the current maximum, in order of first slot.  Existing rows
    stay, so the cost follows the additions, and adding the same slots again changes
    nothing.  Only the additions are checked.  Returns the added fact rows.
    """
    old = store.star()
    fresh_dates = warehouse.build_dim_date(slots).join(old.dim_date.select("full_date"), "full_date", "left_anti")
    top = old.dim_date.agg(F.max("date_id")).first()[0] or 0
    # The window covers only new dates, at most one row per calendar day.
    dates = reliable_checkpoint(fresh_dates.withColumn(
        "date_id", (F.row_number().over(Window.orderBy("date_id")) + F.lit(top)).cast("int")
    ).select(*warehouse.DIM_DATE_COLUMNS))
    absent = warehouse.first_listing(slots).join(old.fact.select(F.col("movie_id").alias("id")), "id", "left_anti")
    enriched = enrich.enrich(absent, lookups.parse_detail_fetches(landing.detail_fetches),
                             lookups.parse_credit_fetches(landing.credit_fetches))
    films = reliable_checkpoint(warehouse.attach_date_id(warehouse.fact_rows(enriched), old.dim_date.unionByName(dates)))
    refuse_violations(warehouse.check_additions(old, dates, films), "nothing added")
    store.add({"dim_date": dates, "fact_movies": films})
    return films


def merge_new_listings(store: WarehouseStore, landing: Landing, after_list: int) -> DataFrame:
    """Add the films of lists above ``after_list`` to the current star and return the merged fact.

    Film ids absent from fact_movies are inserted from their first slot among the new
    lists; existing rows stay.
    """
    newer = landing.with_tables(**{
        name: landing.table(name).where(F.col("list_id") > after_list)
        for name in ("listing_pages", "detail_fetches", "credit_fetches")
    })
    add_listed_films(store, crawl.listing_slots(newer.listing_pages), newer)
    return store.star().fact


def recover_quarantined_pages(store: WarehouseStore, landing: Landing) -> DataFrame:
    """Add the films that only good pages behind a list's failed page show; returns the added fact rows.

    The failed page itself and other bad pages stay out.
    """
    return add_listed_films(store, crawl.slots_from_pages(crawl.recovered_pages(landing.listing_pages)), landing)


def repair_missing_lookups(landing: Landing, out: str) -> DataFrame:
    """Fill films whose own lookups failed from a good lookup of the same film in another slot.

    Writes the whole repaired fact to ``out/fact_movies`` and returns the films that
    changed, from ``out/repairs``.  See :func:`filmlake.operators.repair.repaired_films`.
    """
    dim_date = warehouse.build_dim_date(crawl.listing_slots(landing.listing_pages))
    films = reliable_checkpoint(repair.repaired_films(landing))
    files.write_parquet(warehouse.attach_date_id(warehouse.fact_rows(films), dim_date), _path(out, "fact_movies"))
    files.write_parquet(repair.repairs(films), _path(out, "repairs"))
    return landing.spark.read.parquet(_path(out, "repairs"))


def complete_film_genres(landing: Landing, out: str) -> DataFrame:
    """Give films whose listing names no known genre the genres of their details.

    Writes the whole repaired fact to ``out/fact_movies`` and returns the films that
    changed, from ``out/repairs``.  Repairing the repaired fact changes nothing.
    """
    star = warehouse.Star.build(landing)
    fact = reliable_checkpoint(star.fact)
    files.write_parquet(repair.filled_genres(fact, star.dim_genre, lookups.parse_detail_genres(landing.detail_fetches)), _path(out, "repairs"))
    repairs = landing.spark.read.parquet(_path(out, "repairs"))
    both = fact.join(repairs.withColumnRenamed("genre_ids", "completed"), "movie_id", "left")
    files.write_parquet(both.withColumn("genre_ids", F.coalesce("completed", "genre_ids")).select(fact.columns), _path(out, "fact_movies"))
    return repairs


def lower_median_list(listing_runs: DataFrame) -> int:
    """The lower median of the crawl lists' ids."""
    return int(middle_values(listing_runs, [], "list_id").first().lower)
