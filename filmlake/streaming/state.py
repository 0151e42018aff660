"""Tables that a stream keeps in buckets and replaces bucket by bucket."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.plans.jobs import read_if_present

MANIFEST = "batch bigint, tables map<string,map<int,string>>"


class BucketStore:
    """Bucketed tables below ``root``, of which each batch replaces the buckets that it touches.

    Buckets are written to new folders.  A batch counts once its manifest is there, which
    names the folder of every bucket of every table, so one that stops at any point leaves
    the tables as they were, and one that is repeated after it counted is told apart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        manifests = read_if_present(spark, f"{self.root}/manifests")
        last = None if manifests is None else manifests.orderBy(F.desc("batch")).first()
        self.batch: int = -1 if last is None else last.batch
        self.tables: dict[str, dict[int, str]] = {} if last is None else last.tables

    def read(self, table: str, schema, buckets: set[int] | None = None) -> DataFrame:
        """The rows of ``table`` in the given buckets (None: all); no other bucket's files are opened."""
        held = self.tables.get(table, {})
        paths = [f"{self.root}/{folder}/{table}/bucket={b}" for b, folder in held.items() if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, table: str, rows: DataFrame, buckets: set[int]) -> None:
        """Write ``rows``, which have a ``bucket``, as all that ``buckets`` hold from the next commit on."""
        folder = uuid.uuid4().hex
        path = f"{self.root}/{folder}/{table}"
        # Rebalancing splits a large bucket over several tasks and files.
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        written = read_if_present(self.spark, path)
        filled = [] if written is None or "bucket" not in written.columns else [r.bucket for r in written.select("bucket").distinct().collect()]
        kept = {b: f for b, f in self.tables.get(table, {}).items() if b not in buckets}
        self.tables = self.tables | {table: kept | dict.fromkeys(filled, folder)}

    def commit(self, batch: int) -> None:
        self.spark.createDataFrame([(batch, self.tables)], MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/manifests")
        self.batch = batch
