import numpy as np

from tessera.llm.decontaminate import leaks, tiles, without_leaks

from .rows import documents, odd, prose


def plain_tiles(doc, item, least):
    """Greedy string tiling straight from its definition; only the covered length is compared."""
    used_doc, used_item, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                k = 0
                while i + k < len(doc) and j + k < len(item) and doc[i + k] == item[j + k] and i + k not in used_doc and j + k not in used_item:
                    k += 1
                best = max(best, (k, -i, -j))
        if best[0] < least:
            return covered
        used_doc.update(range(-best[1], -best[1] + best[0]))
        used_item.update(range(-best[2], -best[2] + best[0]))
        covered += best[0]


def test_tiles_cover_as_much_as_a_plain_search():
    draw = np.random.default_rng(5)
    for _ in range(60):
        doc, item = draw.integers(0, 3, 40).tolist(), draw.integers(0, 3, 20).tolist()
        pairs = [(i, j) for i in range(38) for j in range(18) if doc[i : i + 3] == item[j : j + 3]]
        if pairs:
            found = tiles(*(np.array(side) for side in zip(*pairs, strict=True)), 3)
            assert sum(t[0] for t in found) == plain_tiles(doc, item, 3)


def test_items_are_found_whole_and_reordered(spark):
    items = [(i, prose(500 + i, 40)) for i in range(20)] + [(90, None), (91, ""), (0, prose(500, 40))]
    words = items[3][1].split()
    rows = [(1, f"{prose(1, 50)} {items[2][1].upper()}! {prose(2, 50)}"), (2, " ".join([*words[20:], "between", *words[:20]])), (3, " ".join(words[:15]))]
    rows += [(4, prose(4, 300)), *odd()]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**6, 100):
        found = {(r["doc_id"], r["item_id"]): r for r in leaks(documents(spark, rows), benchmark, block_words=block).collect()}
        assert set(found) == {(1, 2), (2, 3)} and found[2, 3]["tiles"] == 2 and found[1, 2]["coverage"] == 1
    kept = without_leaks(documents(spark, rows), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, _ in rows if i > 2)
    assert leaks(documents(spark, rows), benchmark.limit(0)).count() == 0
