"""Landed record files: JSON lines, CSV and Parquet, with lossless round trips.

The enriched records are written in three formats.  JSON keeps ``genre_ids`` as
a list and writes null fields explicitly; CSV and Parquet carry it as text
('28,12,16', '' for an empty list).  The CSV dialect doubles quotes inside
quoted fields, keeps leading and trailing spaces, writes nulls as empty fields
and quotes fields with line breaks, so free text survives a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.functions import columns as C

ENRICHED_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.IntegerType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("director", T.StringType()),
])
FLAT_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType()) if f.name == "genre_ids" else f for f in ENRICHED_SCHEMA.fields
])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def flatten(records: DataFrame) -> DataFrame:
    """Records with genre_ids joined into text, for CSV and Parquet."""
    return records.withColumn("genre_ids", C.genre_text_or_empty(F.col("genre_ids")))


def write_json(records: DataFrame, path: str) -> None:
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENRICHED_SCHEMA).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = FLAT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
