"""Language of a text by error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
letter n-grams tells the languages whose codeword has the bit from the others.
A text gets the language whose codeword costs the least, where each bit
weighs as much as its classifier is sure; when two codewords cost nearly the
same, the text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus, matching
from tessera.llm.words import chunks

TRAIN_DOCS = 4000
BUCKETS = 1 << 15
UNKNOWN = "und"
CLOSE = 0.6
_CHUNK = 2 << 20
_BLANK = 32
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else _BLANK for b in range(256)], np.uint32)


class Model(NamedTuple):
    """Codewords (languages x bits, -1 or 1) and a weight for each n-gram bucket and bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(count: int) -> np.ndarray:
    """A row of -1 and 1 for each language.

    Up to five languages get every split into two sides; more get the random
    code, out of 50, whose closest rows differ most, with 12 bits for each
    doubling of their number.
    """
    if count <= 5:
        splits = np.arange(1, 2 ** max(count - 1, 1))
        return np.array([[1 if (s >> i) & 1 else -1 for s in splits] for i in range(count)], float).reshape(count, -1)
    bits, rng = int(np.ceil(12 * np.log2(count))), np.random.default_rng(7)
    drawn = [np.where(rng.random((count, bits)) < 0.5, -1.0, 1.0) for _ in range(50)]
    return max(drawn, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(count)))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and where each text starts; ``BUCKETS`` stands for no n-gram."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    starts = np.frombuffer(lower.buffers()[1], np.int32)[lower.offset : lower.offset + len(lower) + 1].astype(np.int64)
    raw = lower.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[starts[0] : starts[-1]] if raw else np.zeros(0, np.uint8)
    starts = starts - starts[0]
    marks = _LETTERS[data]
    code = marks.copy()
    code[:-1] |= marks[1:] << np.uint32(8)
    code[:-2] |= marks[2:] << np.uint32(16)
    bucket = ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)
    bucket[code == _BLANK * 0x10101] = BUCKETS
    for back in (1, 2):  # runs over the end of a text
        ends = starts[1:] - back
        bucket[ends[ends >= starts[:-1]]] = BUCKETS
    return bucket, starts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of each n-gram in a text, summed by language."""
    sums: dict[str, np.ndarray] = {}
    for part in chunks(batches, most=_CHUNK):
        bucket, starts = _grams(part.column("text"))
        for i, lang in enumerate(part.column("lang").to_pylist()):
            counts = np.bincount(bucket[starts[i] : starts[i + 1]], minlength=BUCKETS + 1)[:BUCKETS]
            if counts.any():
                sums[lang] = sums.get(lang, 0) + counts / counts.sum()
    for lang, sum_ in sums.items():
        at = np.flatnonzero(sum_)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(sum_[at])], ["lang", "gram", "share"])


def train(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> Model:
    """Fit on columns ``text`` and ``lang``.

    About ``train_docs`` documents of each language are used, chosen by a hash
    of their text; languages without a letter in those are not learned.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((0, 0)), np.zeros((BUCKETS + 1, 0), np.float32))
    rates = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, train_docs / n))))
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rates[F.col("lang")] * (1 << 20))
    grams = sample.mapInArrow(_counted, "lang string, gram long, share double").groupBy("lang", "gram").agg(F.sum("share").alias("share")).toPandas()
    languages = sorted(grams["lang"].unique())
    shares = np.zeros((len(languages), BUCKETS))
    for i, lang in enumerate(languages):
        own = grams[grams["lang"] == lang]
        shares[i, own["gram"]] = own["share"] / own["share"].sum()
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS + 1, codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        one, other = (shares[codes[:, bit] == side].mean(axis=0) if (codes[:, bit] == side).any() else 0 for side in (1, -1))
        weights[:BUCKETS, bit] = np.log((one + 1e-5) / (other + 1e-5))
    return Model(languages, codes, weights)


def _decoded(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in chunks(batches, most=_CHUNK):
            texts = part.column("text")
            bucket, starts = _grams(texts)
            counted = np.concatenate([[0], np.cumsum(bucket != BUCKETS)])
            total = counted[starts[1:]] - counted[starts[:-1]]
            costs = np.zeros((part.num_rows, len(model.languages)))
            for bit in range(model.codes.shape[1]):
                running = np.concatenate([[0.0], np.cumsum(model.weights[:, bit][bucket], dtype=float)])
                sure = 10 * (running[starts[1:]] - running[starts[:-1]]) / (total + 5)  # short texts are less sure
                costs += np.logaddexp(0, -sure[:, None] * model.codes[None, :, bit])
            written = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if model.languages:
                best = costs.argmin(axis=1)
                odds = np.exp(costs.min(axis=1, keepdims=True) - costs)
                score = np.where(written, 1 / odds.sum(axis=1), 0.0)
                names = np.where(written, np.array(model.languages, object)[best], UNKNOWN)
            else:
                score, names = np.zeros(part.num_rows), np.full(part.num_rows, UNKNOWN, object)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_crc32"), pa.array(names, pa.string()), pa.array(score), pa.array(score < CLOSE)],
                ["doc_id", "text_crc32", "lang_pred", "score", "ambiguous"],
            )

    return run


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``text_crc32``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each row of ``docs``.

    A null text or one without a letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.crc32(text).alias("text_crc32")).mapInArrow(
        _decoded(shared), "doc_id long, text_crc32 long, lang_pred string, score double, ambiguous boolean"
    )


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without documents that have no language: nulls, and texts without a letter."""
    return matching(docs, predict(docs, model).filter(F.col("lang_pred") == UNKNOWN), "left_anti")


def _remainder(parts: int) -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    docs = corpus(spark, data_dir)
    model = train(docs.filter(_remainder(4) != 2))
    return predict(docs, model).select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")
