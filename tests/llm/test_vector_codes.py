import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.vector_codes import compress, digest, embedding_codes, nearest


def plain(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = [(i, [math.floor(256 * v) for v in x], label) for i, x, label in rows if x and all(v is not None and math.isfinite(v) for v in x)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = lambda x, p: x[p * width : (p + 1) * width]
    books = [[cut(x, p) for _, x, _ in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((s - t) ** 2 for s, t in zip(a, b, strict=True))
    assign = lambda: [[min((far(cut(x, p), e), i) for i, e in enumerate(books[p])) for p in range(parts)] for _, x, _ in kept]
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                members = [cut(x, p) for (_, x, _), f in zip(kept, found, strict=True) if f[p][1] == e]
                if members:
                    books[p][e] = [sum(v) // len(members) for v in zip(*members, strict=True)]
    final = assign()
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), label) for (i, _, label), f in zip(kept, final, strict=True)}, books


def test_nearest_equals_a_full_comparison_with_ties():
    draw = np.random.default_rng(3)
    for _ in range(30):
        points, entries = draw.integers(-4, 5, (300, 3)), draw.integers(-4, 5, (20, 3))
        far = ((points[:, None] - entries[None]) ** 2).sum(2)
        best, least = nearest(points, entries, draw.integers(0, 20, 300))
        assert (best == far.argmin(1)).all() and (least == far.min(1)).all()


def vectors(spark, path=None):
    draw = np.random.default_rng(5)
    rows = [(int(i), [float(np.float32(v)) for v in draw.normal(0, 0.2, 32)], int(i % 3) if i % 7 else None) for i in draw.permutation(400)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(200)]
    rows += [(2000, None, 1), (2001, [0.1] * 31 + [None], 2), (2002, [math.nan] * 32, 0), (2003, [math.inf] + [0.0] * 31, 0)]
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, codes string, scaled int")


def test_codes_equal_a_plain_version(spark, tmp_path):
    rows, table = vectors(spark)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, books = plain(rows)
    found = embedding_codes(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == {i: v[:2] for i, v in expected.items()} and len(found) == len(expected)
    by_label = {}
    for _, error, label in expected.values():
        by_label[label] = by_label.get(label, 0) + error
    assert {r["vec_id"]: r["label_error"] for r in found} == {i: by_label[v[2]] for i, v in expected.items()}
    text = ",".join(str(v) for part in books for entry in part for v in entry)
    assert {r["codebooks_sha256"] for r in found} == {hashlib.sha256(text.encode()).hexdigest()}


def test_repeated_ids_odd_lengths_and_empty_tables(spark):
    _, table = vectors(spark)
    codes, books = compress(table.limit(0))
    assert codes.count() == 0 and digest(books) == hashlib.sha256(b"").hexdigest()
    short = spark.createDataFrame([(i % 5, [0.5 * i, 1.0, -1.0]) for i in range(10)] + [(7, [1.0]), (8, [])], "vec_id long, embedding array<double>")
    codes, books = compress(short, parts=2, entries=3)
    assert codes.count() == 10 and books.shape == (2, 3, 2)
    assert codes.filter(F.size("codes") != 2).isEmpty()
