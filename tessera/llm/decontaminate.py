"""Benchmark passages inside documents, found by greedy string tiling.

A document and a benchmark item are compared when they share a run of
``seed`` words, found by rolling Karp-Rabin hashes. Their longest common runs
are then marked one after the other, each word once, so a passage is found
again when its parts were reordered. A document leaks an item when the tiles
cover enough of the item's words.

Items travel to the documents in blocks of bounded size: every document meets
every block, and an item is never split between blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus, matching
from tessera.llm.words import chunks, shingles, split_words, word_hashes

SEED = 5
COVERAGE = 0.5
BLOCK_WORDS = 1_000_000
_OUT = "doc_id long, text_crc32 long, item_id long, coverage double, tiles int, longest int, first_word int, last_word int"


def tiles(doc_at: np.ndarray, item_at: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from shared seeds: (length, first document word, first item word), longest first.

    The arrays hold the positions of each run of ``seed`` words that both
    sides share. Equal lengths are taken in order of position.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    d, i = doc_at[order], item_at[order]
    cut = np.flatnonzero((np.diff(d) != 1) | (np.diff(d - i) != 0)) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(d)]])
    heap = [(-(int(b - a) + seed - 1), int(d[a]), int(i[a])) for a, b in zip(first, last, strict=True)]
    heapq.heapify(heap)
    in_doc: set[int] = set()
    in_item: set[int] = set()
    found = []
    while heap:
        length, x, y = heapq.heappop(heap)
        free = [k for k in range(-length) if x + k not in in_doc and y + k not in in_item]
        if len(free) == -length:
            found.append((-length, x, y))
            in_doc.update(range(x, x - length))
            in_item.update(range(y, y - length))
            continue
        for part in np.split(np.array(free, int), np.flatnonzero(np.diff(free) != 1) + 1) if free else []:
            if len(part) >= seed:  # what is left of a run that a longer one overlaps
                heapq.heappush(heap, (-len(part), x + int(part[0]), y + int(part[0])))
    return found


def _matcher(items, seed: int, coverage: float):
    """Tiles the documents of each batch against one block of items, broadcast as sorted seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, places, lengths, names = items.value
        for part in chunks(batches):
            words = split_words(part.column("text"), plain=True)
            values, at = shingles(word_hashes(words), words.starts, seed)
            low = np.searchsorted(keys, values)
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == values)
            if not len(hit):
                continue
            many = np.searchsorted(keys, values[hit], side="right") - low[hit]
            seeds = np.repeat(low[hit], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            place = np.repeat(at[hit], many)
            doc = np.searchsorted(words.starts, place, side="right") - 1
            order = np.lexsort((owners[seeds], doc))
            doc, place, seeds = doc[order], place[order] - words.starts[doc[order]], seeds[order]
            cut = np.flatnonzero((np.diff(doc) != 0) | (np.diff(owners[seeds]) != 0)) + 1
            rows = []
            for a, b in zip([0, *cut], [*cut, len(doc)], strict=True):
                item = owners[seeds[a]]
                span = min(seed, int(lengths[item]))
                if len(np.unique(places[seeds[a:b]])) + (span - 1) * (b - a) < coverage * lengths[item]:
                    continue
                found = tiles(place[a:b], places[seeds[a:b]], span)
                share = sum(x[0] for x in found) / lengths[item]
                if share >= coverage:
                    ends = (min(x[1] for x in found), max(x[1] + x[0] for x in found))
                    rows.append((doc[a], names[item], float(share), len(found), found[0][0], *ends))
            if rows:
                columns = list(zip(*rows, strict=True))
                picked = part.take(pa.array(columns[0]))
                kinds = [pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [picked.column("doc_id"), picked.column("text_crc32"), *(pa.array(x, t) for x, t in zip(columns[1:], kinds, strict=True))],
                    [x.split()[0] for x in _OUT.split(", ")],
                )

    return run


def _hashed(seed: int):
    """Seeds of each benchmark item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part.column("text"), plain=True)
            values, at = shingles(word_hashes(words), words.starts, seed)
            item = np.searchsorted(words.starts, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(item)), pa.array(values.view(np.int64)), pa.array(at - words.starts[item]), pa.array(np.diff(words.starts)[item])],
                ["item_id", "seed", "place", "words"],
            )

    return run


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the tiling's figures.

    Columns: ``doc_id``, ``text_crc32``, ``item_id``, ``coverage`` (share of
    the item's words inside tiles), ``tiles``, ``longest`` (words), and the
    document's words from ``first_word`` up to ``last_word`` that hold them.
    Words are compared without case and punctuation. Null and empty texts
    match nothing; an item shorter than ``seed`` words only matches a
    document of the same words; repeated rows give repeated pairs. ``block_words``
    bounds what is sent to each task at once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_crc32", F.crc32("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null").distinct()
    seeds = items.mapInArrow(_hashed(seed), "item_id long, seed long, place long, words long")
    blocks = max(1, -(-seeds.count() // block_words))
    found = []
    for block in range(blocks):
        own = seeds.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        if not len(own):
            continue
        starts = (own["place"] == 0).to_numpy().cumsum() - 1  # an item's seeds follow each other
        order = np.argsort(own["seed"].to_numpy().view(np.uint64), kind="stable")
        firsts = own[own["place"] == 0]
        table = (
            own["seed"].to_numpy().view(np.uint64)[order],
            starts[order],
            own["place"].to_numpy()[order],
            firsts["words"].to_numpy(),
            firsts["item_id"].to_numpy(),
        )
        found.append(texts.mapInArrow(_matcher(spark.sparkContext.broadcast(table), seed, coverage), _OUT))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], _OUT)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return matching(docs, leaks(docs, benchmark, **settings), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a corpus document and a benchmark item that it contains."""
    return leaks(corpus(spark, data_dir), corpus(spark, data_dir, "benchmark"))
