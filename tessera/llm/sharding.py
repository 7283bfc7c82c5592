"""Shards of nearly equal size by sampled splitters.

Every document has a 64-bit key: a hash of its text above, a hash of its
``doc_id`` below. Keys are drawn with a chance that grows with the document's
size, their quantiles become range boundaries, and the ranges are weighed
exactly. A range that turns out too large is sampled again and subdivided,
until none is left that can be cut. Shards are runs of whole ranges.

Copies of a text have neighbouring keys. They stay in one shard, unless there
are so many that their group has to be cut to keep the shards even.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import corpus, stored

RANGES = 128
DRAWS = 16
SLACK = 0.02  # of a shard's size, to keep the copies of a text together
_OWN_BITS = 20  # of a key, for the document; the rest is for its text


class Ranges(NamedTuple):
    """Sorted first keys of the ranges, and the bytes and rows in each."""

    firsts: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32`` and ``key`` of each row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), F.lit(1)), 64 - _OWN_BITS)
    of_text = F.shiftleft(F.shiftright(F.xxhash64(text), _OWN_BITS), _OWN_BITS)
    return docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        of_text.bitwiseOR(own).alias("key"),
    )


def range_of(firsts: np.ndarray, key: Column) -> Column:
    """Number of the range that holds a key."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, keys.to_numpy(), side="right") - 1)

    return find(key)


def boundaries(drawn: np.ndarray, count: int, known: np.ndarray) -> np.ndarray:
    """First keys of ``count`` ranges with equally many drawn keys, added to the ``known`` ones.

    A boundary moves to the first key of its text; only where that is taken,
    because the copies of one text fill more than a range, does it cut them.
    """
    firsts = set(known.tolist())
    for key in np.sort(drawn)[np.linspace(0, len(drawn), count, endpoint=False).astype(int)].tolist():
        start = key >> _OWN_BITS << _OWN_BITS
        firsts.add(key if start in firsts else start)
    return np.array(sorted(firsts), np.int64)


def weighed(keys: DataFrame, firsts: np.ndarray) -> Ranges:
    """Exact bytes and rows of each range."""
    found = keys.groupBy(range_of(firsts, F.col("key")).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    sizes, rows = np.zeros(len(firsts), np.int64), np.zeros(len(firsts), np.int64)
    sizes[found["range"]], rows[found["range"]] = found["size"], found["rows"]
    return Ranges(firsts, sizes, rows)


def split_ranges(keys: DataFrame, wanted: int) -> Ranges:
    """Ranges of at most about twice the bytes of one of ``wanted`` equal ones.

    About ``DRAWS`` keys for each range travel to the Spark driver. Only a
    single key or document larger than that stays in one piece.
    """
    found = weighed(keys, np.array([np.iinfo(np.int64).min]))
    most = max(int(found.sizes.sum()) // wanted, 1)
    while len(over := np.flatnonzero(found.sizes > 2 * most)):
        chance = F.col("size") * (DRAWS / most)
        luck = F.shiftrightunsigned(F.xxhash64("key", F.lit(len(found.firsts))), 11) / 2.0**53
        in_over = range_of(found.firsts, F.col("key")).isin(over.tolist()) if len(found.firsts) > 1 else F.lit(True)
        draws = keys.filter(in_over & (luck < chance)).select("key", F.greatest(F.floor(chance), F.lit(1)).alias("times")).toPandas()
        drawn = np.sort(np.repeat(draws["key"].to_numpy(), draws["times"]))
        firsts, at = found.firsts, np.searchsorted(found.firsts, drawn, side="right") - 1
        for number in over.tolist():
            own = drawn[at == number]
            if len(own):
                firsts = boundaries(own, int(-(-found.sizes[number] // most)), firsts)
        if len(firsts) == len(found.firsts):
            break
        found = weighed(keys, firsts)
    return found


def _cuts(found: Ranges, shards: int) -> np.ndarray:
    """First range of each shard but the first: the nearest that begins a text, or any range if that is too far off."""
    begins, share = np.cumsum(found.sizes) - found.sizes, found.sizes.sum() / shards
    whole = np.flatnonzero(found.firsts % (1 << _OWN_BITS) == 0)
    cuts = []
    for target in share * np.arange(1, shards):
        near = whole[np.argmin(np.abs(begins[whole] - target))]
        cuts.append(near if abs(begins[near] - target) <= SLACK * share else np.argmin(np.abs(begins - target)))
    return np.array(cuts, np.int64)


def assign(keys: DataFrame, shards: int, ranges: int = RANGES) -> DataFrame:
    """Columns ``shard`` and ``slot`` for a table of ``keyed`` documents.

    Slots count from 0 in each shard without gaps. ``ranges`` is the number of
    ranges for each shard: sizes of shards differ by about one part in it.
    """
    found = split_ranges(keys, shards * ranges)
    shard = np.searchsorted(_cuts(found, shards), np.arange(len(found.firsts)), side="right")
    before = np.cumsum(found.rows) - found.rows
    base = before - before[np.searchsorted(shard, shard)]
    table = keys.sparkSession.createDataFrame(
        pd.DataFrame({"range": np.arange(len(shard), dtype=np.int32), "shard": shard.astype(np.int32), "base": base.astype(np.int64)})
    )
    order = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32"))
    placed = keys.withColumn("range", range_of(found.firsts, F.col("key"))).withColumn("place", order)
    return placed.join(F.broadcast(table), "range").withColumn("slot", F.col("base") + F.col("place") - 1).drop("range", "place", "base")


def shard_by_bytes(docs: DataFrame, shards: int = 16, ranges: int = RANGES) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each row of ``docs``.

    Shards hold nearly the same number of bytes. A null text counts as empty,
    and an empty text as one byte. Rows that are equal in ``doc_id`` and text
    stay together; so do copies of a text, unless they would make a shard more
    than ``SLACK`` larger.
    """
    return assign(stored(keyed(docs), "shard-keys"), shards, ranges).drop("key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document of the corpus, 16 shards of equal bytes."""
    placed = shard_by_bytes(corpus(spark, data_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
