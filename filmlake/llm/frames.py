"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.session import scratch_path

#: Texts are handed to Python in batches of at most this many bytes.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return a reader of the written rows.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and never a recomputation of what came before.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Keep Arrow batches to ``most`` bytes, however long the texts are, unless they are set smaller."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(spark.conf.get(key).rstrip("bB"))
    if now > most or now <= 0:
        spark.conf.set(key, str(most))


#: A table of short rows is sent to the texts if it has at most this many; 500,000 take about 50 MB.
SENT_ROWS = 500_000


def joined(texts: DataFrame, table: DataFrame, on, how: str) -> DataFrame:
    """Join texts with a table of short rows, which is counted first.

    A small table goes to where the texts are, which then need not move; with a larger
    one both sides are shuffled.
    """
    return texts.join(F.broadcast(table) if table.count() <= SENT_ROWS else table, on, how)


def row_key(id_col: str, text_col: str) -> list:
    """Columns that tell rows apart when ids repeat: the id and a hash of the text.

    Rows that agree in both have equal texts, hence equal results.
    """
    return [F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_key")]


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of ``schema`` from arrays or sequences."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema,
    )
