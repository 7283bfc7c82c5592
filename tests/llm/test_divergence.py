import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tessera.llm import divergence as module
from tessera.llm.divergence import divergence, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain(rows, top=200):
    """The same table by comparing every two sources over every term."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in rows):
        terms = ["".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text)]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        total = Counter({t: sum(counts[lang, s][t] for s in sources) for t in kept})

        def share(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (n + len(kept)) for t in kept}

        p, q = {s: share(counts[lang, s]) for s in sources}, share(total)
        f = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked) if part == "pair" or i < top]
    return sorted(out)


def texts(sources, seed=1):
    draw = random.Random(seed)
    words = ["The", "the", "été", "Été", "x_y", "don't", "naïve", " ", "\u0080", "𝄞a", "[b]", "Zz"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(40))), draw.choice(["en", "de", None]), f"s{draw.randrange(sources)}") for _ in range(250)]
    rows += [("the same words " * 30, "en", "s1")] * 100  # a busy source with copies
    return rows + [(None, "en", "empty"), ("", "en", None), ("one two", "few", "a"), ("", "few", "b"), ("a\tb\nc " * 5000, "en", "s2")]


@pytest.mark.parametrize("block", [(32, 4096), (3, 20)])
def test_divergence_equals_a_plain_version(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(module, "SOURCES_A_BLOCK", block[0])
    monkeypatch.setattr(module, "TERMS_A_BLOCK", block[1])
    rows = texts(9)
    table = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string, term string, p int")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, source_divergence(spark, str(tmp_path)).collect())) == plain(rows)


def test_top_terms_and_empty_tables(spark):
    table = spark.createDataFrame(texts(4, seed=2), "text string, lang string, source string")
    assert sorted(map(tuple, divergence(table, top=5).collect())) == plain(texts(4, seed=2), top=5)
    assert divergence(table.limit(0)).count() == 0


def test_counting_many_texts_takes_little_memory():
    size = 3000  # texts of about 10 KB, with words made up for the test
    text = pa.array([" ".join(f"w{chr(97 + (i + j) % 26)}" for j in range(2500)) for i in range(size)])
    batch = pa.RecordBatch.from_arrays([text, pa.array(["en"] * size), pa.array([f"s{i % 3}" for i in range(size)])], ["text", "lang", "source"])
    tracemalloc.start()
    try:
        total = sum(pc.sum(part["n"]).as_py() for part in module._counted(iter([batch])))
        assert total == size * 2500 and tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()
