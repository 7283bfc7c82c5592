import zlib

from tessera.llm.sharding import shard_by_bytes

from .rows import documents, odd, prose


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rows = [(i, prose(i, 20 + i % 60)) for i in range(3000)] + [(5000 + i, prose(i % 40, 30)) for i in range(400)]
    found = shard_by_bytes(documents(spark, rows), shards=8).toPandas()
    texts = dict(rows)
    assert sorted(found["doc_id"]) == sorted(texts)
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in found.itertuples())
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert (found.groupby("text_crc32")["shard"].nunique() == 1).all()


def test_a_text_with_a_third_of_all_rows_is_cut(spark):
    rows = [(i, prose(i, 40)) for i in range(2000)] + [(10_000 + i, prose(1, 40)) for i in range(1000)]
    sizes = shard_by_bytes(documents(spark, rows), shards=8).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()


def test_odd_rows_and_an_empty_table(spark):
    found = shard_by_bytes(documents(spark, odd()), shards=4).toPandas()
    assert len(found) == 8 and found[found["doc_id"] == 900]["size"].tolist() == [1]
    assert shard_by_bytes(documents(spark, odd()).limit(0)).count() == 0
