"""Small made-up documents with the odd cases that every operator has to take."""

import random

ENGLISH = "the river ran under a bridge where people waited for morning trains and talked about weather prices or music".split()
FRENCH = "le chat était dans la maison près du jardin où les enfants jouaient avec une balle rouge pendant que nous parlions".split()


def prose(seed: int, words: int, vocabulary=ENGLISH) -> str:
    """Sentences without long repeats: each word gets a running suffix now and then."""
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) + (chr(97 + draw.randrange(26)) if draw.random() < 0.4 else "") for _ in range(words))


def documents(spark, rows):
    """``doc_id`` and ``text``, with extra columns whose names operators use inside."""
    full = [(i, text, f"n{i}", i % 3, b"x", 1.5) for i, text in rows]
    return spark.createDataFrame(full, "doc_id long, text string, node string, band int, key binary, range double")


def odd(first_id: int = 900):
    """A null, an empty and a blank text, one word, symbols only, a very long text and a repeated row."""
    texts = [None, "", " \n\t ", "word", "§§ 123 $$ …", prose(7, 60_000), prose(8, 80), prose(8, 80)]
    ids = [*range(first_id, first_id + 7), first_id + 6]
    return list(zip(ids, texts, strict=True))
