"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  Its result is written to the shared
checkpoint folder and read again, so a lost executor never sets back more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm import quality
from filmlake.llm.decontamination import drop_contaminated
from filmlake.llm.frames import stored
from filmlake.llm.line_dedup import drop_repeated_lines
from filmlake.llm.minhash_dedup import drop_near_duplicates
from filmlake.llm.packing import packed_sequences
from filmlake.llm.queries import marked_trusted


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a language model of the trusted ones finds too surprising for their language."""
    marked = marked_trusted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.drop_poor_text(marked, F.col("_trusted")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that recur across documents, and count the characters anew."""
    left = drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a training sequence."""
    return packed_sequences(docs)


STAGES = [
    ("quality", drop_poor_text),
    ("lines", drop_boilerplate),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
