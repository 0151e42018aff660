"""Each corpus operator applied to a folder of tables.

Every function takes a session and a folder that holds ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels`` as Parquet, reads the table it needs in
full and returns one row per document, page, vector or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm import (
    collocations, decontamination, embedding_dedup, lexical_search, license_scan, line_dedup, minhash_dedup, packing, quality, substring_dedup, suffix_dedup,
    toxicity, url_filter,
)
from filmlake.llm.frames import joined

URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow: page_id, host, path, rule, verdict."""
    return url_filter.judged_urls(_table(spark, folder, "pages"), URL_RULES)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item: doc_id, item_id, n_shared, containment."""
    found = decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.drop("text_key")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score, predicted.

    A fifth of the documents is held out by a checksum of the id; the scorer learns from
    a bounded random sample of each label among the others.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    known = labels.where(~held_out & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sample = toxicity.labelled_sample(known)
    model = toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), weight_col="weight")
    return toxicity.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more: vec_id, n_links, component_id, kept."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.9)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words or more that an earlier one holds.

    Returns doc_id, n_words, n_removed and the SHA-256 of the words left.
    """
    left = substring_dedup.remove_repeated(_table(spark, folder, "documents"), width=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long lines that recur in five documents or more.

    Returns doc_id, n_lines, n_dropped and the SHA-256 of the text left.
    """
    left = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles: doc_id, n_shingles, component_id, kept."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"), width=4, percent=80).drop("text_key")


def licenses_named(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents: doc_id, line, license, dice."""
    return license_scan.license_notices(_table(spark, folder, "documents")).drop("text_key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096: one row per piece."""
    return packing.packed_sequences(_table(spark, folder, "documents"), capacity=4096)


def marked_trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``_trusted``: whether a label calls the document good."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id", F.lit(True).alias("_trusted")).distinct()
    return joined(docs.drop("_trusted"), good, "doc_id", "left")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How surprising each document is to a model of the trusted ones: doc_id, lang, perplexity, threshold, accepted."""
    docs = marked_trusted(_table(spark, folder, "documents").select("doc_id", "lang", "text"), _table(spark, folder, "labels"))
    return quality.judged(docs, F.col("_trusted")).drop("text_key", "trusted")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases per language whose words belong together most: lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(_table(spark, folder, "documents"), longest=4, least=30, inside=80, top=2000)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the terms of each benchmark item: item_id, rank, doc_id, score."""
    return lexical_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=20)


def byte_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that start earlier in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes left.
    """
    left = suffix_dedup.remove_repeated(_table(spark, folder, "documents"), width=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
