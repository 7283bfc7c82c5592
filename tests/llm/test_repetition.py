import re
from collections import Counter

from tessera.llm.repetition import repetition

from .rows import documents, odd, prose

PASSAGE = prose(99, 30)
TEXTS = [
    prose(1, 100), f"{PASSAGE} {prose(2, 10)} {PASSAGE}", "a b c " * 40, "one\ntwo\none\n \n \none ", "x y z w v u t s " * 2, "é#$ |<b> ¤\x1fa b \x0b c",
    f"{prose(3, 400)} {PASSAGE} {prose(4, 100)} {PASSAGE}", prose(5, 19), prose(6, 20),
]


def expected(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_reading(spark):
    rows = [*enumerate(TEXTS), *odd()]
    for r in repetition(documents(spark, rows)).collect():
        text = dict(rows)[r["doc_id"]] or ""
        n, *rest = expected(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n, *rest), r["doc_id"]
        assert r["base_failed"] == (n < 20 or 100 * rest[-1] > 30 * n) and not (r["kept"] and r["base_failed"])
        assert sum(s["end"] - s["start"] for s in r["repeats"]) == r["n_repeat_words"]


def test_longest_repeat_decides(spark):
    long, short = prose(11, 120), prose(12, 9)
    rows = [(0, f"{long} {prose(13, 2000)} {long}"), (1, f"{short} {prose(14, 500)} {short}")]
    found = {r["doc_id"]: r for r in repetition(documents(spark, rows)).collect()}
    assert found[0]["longest_repeat"] == 120 and not found[0]["base_failed"] and not found[0]["kept"]
    assert found[1]["longest_repeat"] == 9 and found[1]["kept"]
