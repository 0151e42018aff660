"""The crawl landing zone: raw responses of the film-metadata API as landed.

Each table is one Parquet dataset below a folder.  Tables are read lazily, so a
job touching only listing pages never scans the lookup tables, and Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "genre_list",
    "listing_runs",
    "listing_pages",
    "detail_fetches",
    "credit_fetches",
    "candidate_films",
)


@dataclass
class Landing:
    """Lazy handles on the landed tables below ``folder``."""

    spark: SparkSession
    folder: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        return cls(spark, folder)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self._read(name)

    def _read(self, name: str) -> DataFrame:
        """Read ``<folder>/<name>.parquet``, or ``<folder>/<name>`` when that is how it landed.

        Existence is checked by Spark's own path resolution, so the same code
        works on local disks, HDFS and object stores.
        """
        base = self.folder.rstrip("/") + "/" + name
        try:
            return self.spark.read.parquet(base + ".parquet")
        except AnalysisException:
            return self.spark.read.parquet(base)

    def with_tables(self, **tables: DataFrame) -> "Landing":
        """A copy where the named tables are replaced by the given frames."""
        merged = dict(self.overrides)
        merged.update(tables)
        return Landing(self.spark, self.folder, merged)

    @property
    def genre_list(self) -> DataFrame:
        return self.table("genre_list")

    @property
    def listing_runs(self) -> DataFrame:
        return self.table("listing_runs")

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def detail_fetches(self) -> DataFrame:
        return self.table("detail_fetches")

    @property
    def credit_fetches(self) -> DataFrame:
        return self.table("credit_fetches")

    @property
    def candidate_films(self) -> DataFrame:
        return self.table("candidate_films")
