import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.quality import Rules, described, fit, score, training_set

from .rows import documents, odd, prose


def test_rules_tell_held_out_texts_apart(spark):
    good = [(2 * i, prose(i, 30 + i % 90)) for i in range(400)]
    bad = [(2 * i + 1, " ".join(f"{w}##" if i % 2 else w.upper() for w in prose(i, 60).split())) for i in range(400)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in good + bad if i % 3] + [(5, None), (None, 1)], "doc_id long, quality int")
    rules = fit(training_set(docs, labels))
    assert 0 < len(rules.weights) < 60
    found = described(docs, "doc_id").select("doc_id", score(rules).alias("score")).filter("doc_id % 3 = 0").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in found]) > 0.98


def test_odd_texts_have_scores(spark):
    rules = Rules({"words <= 5.0 and symbols > 0.1": -2.0, "digits > 0.5": 1.0}, 0.5)
    found = described(documents(spark, odd()), "doc_id").select("doc_id", score(rules).alias("score")).collect()
    assert len(found) == 8 and all(0 <= r["score"] <= 1 for r in found)


def test_labels_of_one_kind(spark):
    table = described(documents(spark, odd()), "doc_id").withColumn("label", F.lit(1))
    assert fit(table).constant > 0 and fit(table.limit(0)) == Rules({}, 0.0)
    assert described(documents(spark, [(1, "a a b\na a b")]), "doc_id").first()["stuttered_words"] == pytest.approx(2 / 6)
