import os

import numpy as np

from tessera.llm.packing import END, Levels, pack

from .rows import documents, odd, prose


def test_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i, prose(i, i * 7)) for i in range(300)] + [(500, "Grüße <|endoftext|> 𝄞\r\n\r\n   it's 12345"), (501, "a" * 3000)]
    rows += [row for row in odd() if row[0] != 905] + [(905, prose(7, 5000))]
    found = pack(documents(spark, rows).repartition(3)).toPandas()
    texts = dict(rows)
    for doc_id, pieces in found[found["doc_id"] != 906].groupby("doc_id"):
        pieces = pieces.sort_values("start")
        ids = np.concatenate([np.frombuffer(t, "<u4") for t in pieces["tokens"]])
        assert ids.tolist() == [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, END]
        assert pieces["start"].tolist() == (pieces["length"].cumsum() - pieces["length"]).tolist()
        assert (pieces["doc_tokens"] == len(ids)).all()
    assert set(found["doc_id"]) == set(texts)
    for _, pieces in found.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert pieces["offset"].tolist() == (pieces["length"].cumsum() - pieces["length"]).tolist()
        assert pieces["length"].sum() <= 1024
    full = found.groupby("sequence_id")["length"].sum()
    assert (full < 1024).sum() <= 3  # one for each partition
    assert pack(documents(spark, rows).limit(0)).count() == 0


def test_a_piece_goes_where_the_sum_of_squares_grows_least():
    draw = np.random.default_rng(3)
    levels = Levels(16)
    for number in range(400):
        size, before = int(draw.integers(1, 16)), levels.counts.copy()
        best = None
        for level in [0, *np.flatnonzero(before)]:
            after = before.copy()
            after[level] -= level > 0
            if level + size > 16:
                continue
            after[level + size] += level + size < 16
            best = min(x for x in (best, int((after**2).sum())) if x is not None)
        levels.place(size, number)
        assert int((levels.counts**2).sum()) == best


def test_a_million_blanks_are_packed(spark):
    text = "a" + " " * 1_000_100 + "b"
    rows = pack(documents(spark, [(1, text)])).orderBy("start").collect()
    assert sum(r["length"] for r in rows) == rows[0]["doc_tokens"] > 1000
