import numpy as np

from tessera.llm.language import codewords, predict, train, with_language

from .rows import FRENCH, documents, odd, prose


def test_held_out_texts_get_their_language(spark):
    rows = [(i, prose(i, 40, FRENCH) if i % 2 else prose(i, 40)) for i in range(400)]
    labelled = spark.createDataFrame([(text, "fr" if i % 2 else "en") for i, text in rows[:200]] + [(None, "fr"), ("x", None)], "text string, lang string")
    model = train(labelled)
    found = {r["doc_id"]: r for r in predict(documents(spark, rows[200:] + odd()), model).collect()}
    right = [found[i]["lang_pred"] == ("fr" if i % 2 else "en") for i, _ in rows[200:]]
    assert np.mean(right) > 0.98
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and found[904]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    kept = with_language(documents(spark, odd()), model)
    assert sorted(r["doc_id"] for r in kept.collect()) == [903, 905, 906, 906] and kept.columns == documents(spark, odd()).columns


def test_without_labels_nothing_is_learned(spark):
    model = train(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in predict(documents(spark, odd()), model).collect()} == {"und"}


def test_codewords_differ():
    for count in (1, 2, 4, 5, 12):
        assert len({tuple(row) for row in codewords(count)}) == count
