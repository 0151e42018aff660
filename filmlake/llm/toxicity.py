"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of words and word beginnings is learnt from labelled texts.  The features
are its densities, how near its words stand to words that address the reader, and the
rates of capitals, punctuation and obfuscated spellings.  Isotonic regression turns
the trees' output into a probability.  Lexicon, trees and calibration each learn from
their own share of the labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.llm.frames import bound_batches, stored
from filmlake.llm.words import PLAIN, slices

#: Labelled texts that are learnt from at most, and terms of each kind in the lexicon.
LABELLED, TERMS = 20_000, 1_000
STEM = 4
#: Insults that count in any corpus.
INSULTS = frozenset(
    "abschaum arschloch bastard clown connard crétin dumm dummkopf débile disgusting dreck dumb escoria estúpido freak garbage idiot idiota "
    "idiote imbécile imbécil inútil loser moron pathetic patético salaud scum stupid stupide trash trottel ugly worthless".split()
)
#: Words that address the reader.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti usted ustedes vosotros".split())
NEAR = 5

FEATURES = [
    "words", "term_density", "terms", "term_weight", "stem_density", "stems", "stem_weight", "insult_density", "addressed",
    "capitals", "punctuation", "exclamations", "digits", "obfuscated",
]
_TABLE = PLAIN.tobytes()
_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_KINDS = np.stack([
    [chr(b).isupper() and b < 128 for b in range(256)], [b < 128 and chr(b).isprintable() and not chr(b).isalnum() and b != 32 for b in range(256)],
    [b in b"!?" for b in range(256)], [chr(b).isdigit() and b < 128 for b in range(256)],
]).astype(np.int64)
_INSIDE_WORD = np.array([b in b"*@$#%0123456789!|+_" for b in range(256)])


class Lexicon(NamedTuple):
    """Words and word beginnings with their log-odds of a toxic text."""

    words: dict[bytes, float]
    stems: dict[bytes, float]


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a partition each word and word beginning occurs."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for rows in batches:
        for text, label in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            words = set(_words(text))
            counts[label].update((False, w) for w in words)
            counts[label].update((True, s) for s in {w[:STEM] for w in words if len(w) > STEM})
    terms = list(counts[1])  # a term that is in no toxic text here can still be in others elsewhere
    terms += [t for t in counts[0] if t not in counts[1]]
    for part in range(0, len(terms), 50_000):
        some = terms[part : part + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([t[0] for t in some], pa.bool_()), pa.array([t[1] for t in some], pa.binary()),
             pa.array([counts[1][t] for t in some], pa.int64()), pa.array([counts[0][t] for t in some], pa.int64())],
            names=["stem", "term", "toxic", "other"])


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The words and word beginnings most typical of toxic texts in ``labelled(text, label)``."""
    totals = labelled.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, other = (float(x or 0) for x in totals)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    counted = labelled.select("text", "label").mapInArrow(_terms, "stem boolean, term binary, toxic long, other long")
    typical = counted.groupBy("stem", "term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).withColumn(
        "odds", odds).where("toxic >= 3 and odds > 2")
    kinds = [typical.where(F.col("stem") == kind).orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(TERMS).collect() for kind in (False, True)]
    return Lexicon(*({bytes(r.term): r.odds for r in rows} for rows in kinds))


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    out = np.zeros((len(texts), len(FEATURES)))
    insults, readers = ({w.encode() for w in some} for some in (INSULTS, SECOND_PERSON))
    terms, stems = lexicon
    known = terms.keys() | insults
    for i, text in enumerate(texts.to_pylist()):
        words = _words(text)
        n = max(len(words), 1)
        hits = [k for k, w in enumerate(words) if w in known]
        weights = [terms[words[k]] for k in hits if words[k] in terms]
        begun = [stems[s] for s in [w[:STEM] for w in words if len(w) > STEM] if s in stems]
        near = sum(not readers.isdisjoint(words[max(0, k - NEAR) : k + NEAR + 1]) for k in hits)
        out[i, :9] = (
            math.log1p(len(words)), len(weights) / n, math.log1p(len(weights)), math.log1p(sum(weights)), len(begun) / n,
            math.log1p(len(begun)), math.log1p(sum(begun)), sum(words[k] in insults for k in hits) / n, near / n,
        )
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    full = np.flatnonzero(size)
    if len(full):
        data = np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode(), np.uint8)
        first = (np.cumsum(size) - size)[full]
        for j, kind in enumerate(_KINDS):
            out[full, 9 + j] = np.add.reduceat(kind[data], first) / size[full]
        inside = np.zeros(len(data), np.int64)
        inside[1:-1] = _INSIDE_WORD[data[1:-1]] & _LETTER[data[:-2]] & _LETTER[data[2:]]
        inside[first] = inside[first + size[full] - 1] = 0  # the next byte on one side is another text's
        out[full, 13] = np.add.reduceat(inside, first) / size[full]
    return out


def with_features(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with a column for each feature in place of the text."""
    bound_batches(docs.sparkSession)
    others = [f for f in docs.schema if f.name != text_col]
    docs = docs.select(F.col(text_col).cast("string").alias("_text"), *[f.name for f in others])
    names = [f.name for f in others] + FEATURES

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start, texts in slices(rows.column(0)):
                table = features(texts, lexicon)
                yield pa.RecordBatch.from_arrays([c.slice(start, len(texts)) for c in rows.columns[1:]] + [pa.array(x) for x in table.T.copy()], names=names)

    schema = StructType(others)
    for name in FEATURES:
        schema = schema.add(name, "double")
    return docs.mapInArrow(add, schema)


def labelled_sample(known: DataFrame, most: int = LABELLED) -> DataFrame:
    """At most so many rows of ``known(doc_id, label)``, with the ``weight`` that gives each label its true share.

    The rarer label gets up to half of the places, however rare it is.
    """
    counts = {r.label: r["count"] for r in known.where(F.col("label").isin(0, 1)).groupBy("label").count().collect()}
    toxic, other = counts.get(1, 0), counts.get(0, 0)
    taken = min(toxic, max(most // 2, most - other))

    def drawn(label: int, n: int, total: int) -> DataFrame:
        some = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        return some.withColumn("weight", F.lit(total / max(n, 1)))

    return drawn(1, taken, toxic).union(drawn(0, min(other, most - taken), other))


def fit(labelled: DataFrame, *, text_col: str = "text", label_col: str = "label", weight_col: str | None = None) -> ToxicityModel:
    """Learn from ``labelled`` texts; 1 marks a toxic one.

    Rows with a null text or label are left out, and equal texts count once.  With
    fewer than three texts of a label, every text scores the share of toxic ones.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label"),
        (F.col(weight_col) if weight_col else F.lit(1)).cast("double").alias("weight"))
    rows = stored(rows.dropDuplicates(["text"]).withColumn("share", F.pmod(F.xxhash64("text"), F.lit(10))))

    def weights(rows: DataFrame) -> dict[tuple[int, int], float]:
        part = F.when(F.col("share") < 4, 0).when(F.col("share") < 8, 1).otherwise(2).alias("part")
        return {(r.part, r.label): r.weight for r in rows.groupBy(part, "label").agg(F.sum("weight").alias("weight")).collect()}

    present = weights(rows)
    if len(present) < 6:
        # A rare label left a share empty, so the texts of each label are dealt out in turn.
        turns = F.array(*(F.lit(x) for x in (0, 4, 8, 1, 5, 9, 2, 6, 3, 7)))
        order = Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
        rows = stored(rows.withColumn("share", F.get(turns, (F.row_number().over(order) - 1) % 10)))
        present = weights(rows)
    total = sum(present.values())
    prior = sum(n for (_, label), n in present.items() if label) / total if total else 0.0
    lexicon = learn_lexicon(rows.where("share < 4"))
    if len(present) < 6:
        return ToxicityModel(lexicon, None, None, prior)
    table = stored(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(rows.where("share >= 4"), lexicon)).select("share", "label", "weight", "features"))
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=25, maxDepth=4, stepSize=0.2, seed=11).fit(table.where("share < 8"))
    raw = trees.transform(table.where("share >= 8")).select(F.col("label").cast("double"), "weight", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(labelCol="label", weightCol="weight", featuresCol="raw", predictionCol="calibrated").fit(raw), prior)


def scored(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) in place of the text.

    Null and empty texts are scored like any other, from features that are all zero.
    Columns of ``docs`` that are named like a feature or the score are dropped.
    """
    made = [*FEATURES, "features", "rawPrediction", "probability", "prediction", "raw", "calibrated", "score"]
    docs = docs.drop(*(c for c in made if c != text_col))
    kept = [c for c in docs.columns if c != text_col]
    if model.trees is None:
        return docs.select(*kept, F.lit(model.prior).alias("score"))
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(docs, model.lexicon, text_col))
    raw = model.trees.transform(table).withColumn("raw", vector_to_array("probability")[1])
    # Where the calibration is flat, a thousandth of the raw value keeps the order of the texts.
    score = 0.999 * F.col("calibrated") + 0.001 * F.col("raw")
    return model.calibration.transform(raw).select(*kept, F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias("score"))
