import random

import numpy as np
import pyarrow as pa

from tessera.llm.components import components
from tessera.llm.near_dedup import BANDS, CELL, ROWS, _cell_blocks, _links_within, _merged, _neighbour_blocks, band_keys, dart_signatures, keep_first, near_duplicates
from tessera.llm.words import shingles, split_words, word_hashes

from .rows import documents, odd, prose


def changed(text, count, seed):
    words, draw = text.split(), random.Random(seed)
    for place in draw.sample(range(len(words)), count):
        words[place] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_exact_and_near_copies_form_classes(spark):
    originals = {i: prose(i, 200) for i in range(0, 200, 10)}
    rows = [*originals.items(), *((i + 1, t) for i, t in originals.items()), *((i + 2, changed(t, 3, i)) for i, t in originals.items())]
    rows += [(i + 3, changed(t, 60, i)) for i, t in originals.items()]
    found = {r["doc_id"]: r for r in near_duplicates(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i in originals:
        assert found[i]["class_id"] == found[i + 1]["class_id"] == found[i + 2]["class_id"] == i and found[i]["class_size"] == 3
        assert found[i + 3]["class_id"] == i + 3 and found[i + 3]["links"] == 0
    kept = {r["doc_id"] for r in keep_first(documents(spark, rows)).collect()}
    assert kept == {i + k for i in originals for k in (0, 3)}


def test_many_copies_changed_in_different_places(spark):
    original = prose(1, 200)
    rows = [(5, original)] + [(100 + i, changed(original, 4, i)) for i in range(300)]
    found = near_duplicates(documents(spark, rows)).toPandas()
    assert (found["class_id"] == 5).mean() > 0.99


def test_no_link_of_a_band_is_missed_without_an_original(spark):
    original = prose(2, 200)
    texts = [changed(original, 3, i) for i in range(400)]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(spark, enumerate(texts))).collect()}
    words = [text.split() for text in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(196)} for w in words]
    alike = [(i, j) for i in range(400) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(alike) > 500 and sum(found[i] != found[j] for i, j in alike) <= 0.002 * len(alike)
    hashed = [split_words(pa.array([text]), plain=True) for text in texts]
    signed = np.concatenate([dart_signatures(shingles(word_hashes(w), w.starts, 5)[0], None, np.array([0, 196]), BANDS * ROWS) for w in hashed])
    keys = band_keys(signed, BANDS, ROWS)
    assert all(found[i] == found[j] for i, j in alike if (keys[i] == keys[j]).any())


def test_texts_of_a_large_band_all_meet(spark):
    texts = {i.to_bytes(2): np.arange(100, dtype=np.int32) + 1000 * i for i in range(900)}
    texts[(899).to_bytes(2)] = np.append(texts[(3).to_bytes(2)][:95], [-1])  # made-up shingles, alike in one pair only
    root = lambda i: (10 if 10 <= i < 500 else i).to_bytes(2)  # one class is large
    mixed = spark.createDataFrame([(7, i.to_bytes(2), root(i)) for i in range(900)], "band long, node binary, root binary")
    blocks = _cell_blocks(mixed).toPandas()
    members = [set(map(bytes, nodes)) for nodes in blocks.groupby("block")["node"].agg(list)]
    assert max(map(len, members)) < 4 * CELL
    met = np.zeros((900, 900), bool)
    for block in members:
        at = [int.from_bytes(node) for node in block]
        met[np.ix_(at, at)] = True
    own = np.array([int.from_bytes(root(i)) for i in range(900)])
    assert met[own[:, None] != own].all()
    sets = spark.createDataFrame([(node, values.tolist()) for node, values in texts.items()], "node binary, shingles array<int>")
    links = _links_within(_cell_blocks(mixed), sets, 0.8).collect()
    assert [(int.from_bytes(r["a"]), int.from_bytes(r["b"])) for r in links] == [(3, 899)]


def test_small_bands_are_not_cut(spark):
    rows = [(band, 20, bytes([i]) + band.to_bytes(2), band * i) for band in range(700) for i in range(20)]
    mixed = spark.createDataFrame([(*row[:3], row[2]) for row in rows], "band long, n int, node binary, root binary")
    texts = spark.createDataFrame([(row[2], [row[0], row[3]]) for row in rows], "node binary, bands array<long>")
    together, size = {}, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    spark.conf.set(size, 70)  # bands go on in the next batch
    blocks = _neighbour_blocks(mixed, texts).collect()
    spark.conf.set(size, usual)
    for r in blocks:
        together.setdefault((r["block"], bytes(r["node"][1:])), set()).add(bytes(r["node"]))
    assert {band for (_, band), nodes in together.items() if len(nodes) == 20} == {band.to_bytes(2) for band in range(700)}


def test_classes_merge_as_if_searched_at_once(spark):
    name = lambda pairs: spark.createDataFrame([(a.to_bytes(1), b.to_bytes(1)) for a, b in pairs], "a binary, b binary")
    first, more = [(1, 2), (2, 3), (5, 6), (8, 9)], [(3, 6), (6, 7), (10, 11)]
    merged = _merged(components(name(first)), name(more))
    assert sorted(merged.collect()) == sorted(components(name(first + more)).select("node", "root").collect())


def test_odd_rows_and_an_empty_table(spark):
    docs = documents(spark, odd())
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert all(found[i]["class_id"] == i for i in (900, 901, 903, 905, 906)) and found[906]["class_size"] == 2
    kept = keep_first(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [900, 901, 902, 903, 904, 905, 906]
    assert near_duplicates(docs.limit(0)).count() == 0 and keep_first(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_weighted_sets(spark):
    draw = np.random.default_rng(2)
    elements = draw.integers(0, 2**63, 120).astype(np.uint64)
    one, two = draw.uniform(0.2, 3, 100), draw.uniform(0.2, 3, 100)
    signed = dart_signatures(np.concatenate([elements[:100], elements[20:]]), np.concatenate([one, two]), np.array([0, 100, 200]), 4000)
    full = np.zeros((2, 120))
    full[0, :100], full[1, 20:] = one, two
    assert abs((signed[0] == signed[1]).mean() - np.minimum(*full).sum() / np.maximum(*full).sum()) < 0.04
