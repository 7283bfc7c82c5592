"""Text quality by a sparse rule ensemble.

A text is described by a few statistics of its words and characters. A forest
of small trees is fitted on labelled texts; each path from a root to a leaf is
a rule, a conjunction of limits on the statistics. Lasso logistic regression
weighs the rules and leaves few of them, which become one Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.repetition import byte_counts, repeated_lines
from tessera.llm.tables import corpus, stored
from tessera.llm.words import chunks, split_words
from tessera.operators.trees import leaf_rules

TRAIN_DOCS = 10_000
TREES, DEPTH = 16, 3
PENALTY = 0.001
STATISTICS = [
    "words", "word_length", "distinct_words", "stuttered_words", "symbols", "digits", "capitals", "exclamations",
    "bars", "sentence_marks", "repeated_lines", "words_a_line",
]
_KINDS = {
    "symbols": "#*$%&|<>", "digits": "0123456789", "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "exclamations": "!", "bars": "|",
    "sentence_marks": ".,;:?", "lines": "\n", "spaces": " \t\n\x0b\f\r",
}
_BYTES = {name: np.isin(np.arange(256), [ord(c) for c in marks]) for name, marks in _KINDS.items()}


class Rules(NamedTuple):
    """Weighted rules over ``STATISTICS``, and the constant of their sum."""

    weights: dict[str, float]
    constant: float


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        texts = pc.fill_null(part.column("text"), "")
        words, marks = split_words(texts), byte_counts(texts, _BYTES)
        n, owner = np.diff(words.starts), words.owner
        different = np.unique(owner * max(len(words.distinct), 1) + words.codes) // max(len(words.distinct), 1)
        again = owner[1:][(words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])]
        many, size = np.maximum(n, 1), pc.binary_length(texts).to_numpy(zero_copy_only=False)
        lines = marks["lines"] + 1
        values = {
            "words": n,
            "word_length": (size - marks["spaces"]) / many,
            "distinct_words": np.bincount(different, minlength=len(n)) / many,
            "stuttered_words": np.bincount(again, minlength=len(n)) / many,
            "repeated_lines": repeated_lines(texts) / lines,
            "words_a_line": n / lines,
        }
        values |= {name: marks[name] / many for name in STATISTICS if name not in values}
        kept = [name for name in part.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), *(pa.array(values[s].astype(float)) for s in STATISTICS)], [*kept, *STATISTICS])


def described(docs: DataFrame, *others: str) -> DataFrame:
    """``STATISTICS`` of each whole text, beside the columns ``others``; null texts count as empty."""
    rows = docs.select(*others, F.col("text").cast("string").alias("text"))
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(_described, ", ".join([*kept, *(f"{name} double" for name in STATISTICS)]))


def fit(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> Rules:
    """Rules from a table with ``STATISTICS`` and ``label`` (1: good).

    With labels of one kind only, every text gets that label's share.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Rules({}, 0.0 if not counts else 4.0 if 1 in counts else -4.0)
    data = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=11)
    rules = sorted({rule for tree in forest.fit(data).trees for rule in leaf_rules(tree, STATISTICS) if rule != "true"})
    held = labelled.select("label", array_to_vector(F.expr(f"array({', '.join(f'double({rule})' for rule in rules)})")).alias("held"))
    lasso = LogisticRegression(featuresCol="held", labelCol="label", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=40, tol=1e-4)
    found = lasso.fit(held)
    weights = {rule: float(w) for rule, w in zip(rules, found.coefficients.toArray(), strict=True) if w}
    return Rules(weights, float(found.intercept))


def score(rules: Rules) -> Column:
    """The chance of a good text, over ``STATISTICS`` columns."""
    total = F.expr(" + ".join([f"{rules.constant!r}D", *(f"IF({rule}, {weight!r}D, 0D)" for rule, weight in rules.weights.items())]))
    return 1 / (1 + F.exp(-total))


def training_set(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """``STATISTICS`` and ``label`` of about ``train_docs`` labelled documents, chosen by a hash of ``doc_id``."""
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int").alias("label")).dropna().distinct()
    share = min(1.0, train_docs / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("label", "text")
    return stored(described(texts, "label"), "quality-training")


def _remainder() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; rules are learned from two thirds of the labels."""
    docs, labels = corpus(spark, data_dir), corpus(spark, data_dir, "labels")
    rules = fit(training_set(docs, labels.filter(_remainder() != 1)))
    scored = described(docs, "doc_id").select("doc_id", (_remainder() == 1).alias("held_out"), score(rules).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
