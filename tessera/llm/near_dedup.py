"""Near-duplicate documents by weighted dart signatures.

Each shingle of a document owns a region whose width is its weight. Hashing
throws the same darts into the same region in every document that has the
shingle; a document keeps, for each signature coordinate, the dart that
arrives first among those inside its weights. Two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity.

Signatures are cut into bands. Documents that share a band are first compared
with two of its members: the one that shares most bands with others, which is
the original where copies were changed in different places, and one at random.
Those that are similar enough by an exact comparison of shingle sets are linked;
linked documents form a class. Where a band then still holds several classes, all
its members of different classes are compared, so that no link within a band is
lost. Members are put in the order of their further bands, so that the most similar
ones stand together, and first compared with their neighbours. All members of a
small band meet that way. A large one is left with few classes, and so with few
pairs that have not met. Only where many members of a band are all unlike does the
work grow with their pairs; it is then cut into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.tables import corpus, marked, matching, stored
from tessera.llm.words import chunks, mix, shingles, split_words, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
FURTHER = 4  # bands by which the members of a band are ordered
BLOCK = 64  # neighbours in that order that are compared at once
CELL = 256  # members of a large band that meet as many others at once
CHUNK = 1 << 20  # bytes of text signed at once, each of which needs about a hundred
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def dart_signatures(elements: np.ndarray, weights: np.ndarray | None, starts: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each weighted set.

    Set ``i`` holds ``elements[starts[i]:starts[i + 1]]`` (64-bit hashes);
    ``weights`` are positive and default to 1. An element may be listed
    repeatedly when all weights are 1. Rows of empty sets hold only the
    largest value.
    """
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(counts)), counts)
    cell = np.zeros(len(elements), np.uint64)
    limit = np.ones(len(elements))
    if weights is not None:  # a region is made of cells of width 1, the last one filled in part
        cells = np.ceil(weights).astype(np.int64)
        first = np.repeat(np.cumsum(cells) - cells, cells)
        elements, owner, limit = (np.repeat(x, cells) for x in (elements, owner, np.asarray(weights, float)))
        cell = (np.arange(len(elements)) - first).astype(np.uint64)
        limit = limit - cell
    total = np.bincount(owner, weights=np.minimum(limit, 1.0), minlength=len(counts))
    out = np.full((len(counts), size), _EMPTY)
    seeds = mix(elements + cell * np.uint64(0xD6E8FEB86659FD93))
    until = size * (np.log(size) + 2) / np.maximum(total, 1e-12)
    wanted = total > 0
    while wanted.any():
        _throw(seeds, owner, limit, until, wanted, out)
        wanted = wanted & (out == _EMPTY).any(axis=1)
        until = until * 2
        if wanted.any():
            keep = wanted[owner]
            seeds, owner, limit = seeds[keep], owner[keep], limit[keep]
    return out


def _throw(seeds, owner, limit, until, wanted, out) -> None:
    """Throw each cell's darts in order of arrival, up to the time that its set has."""
    flat, size = out.reshape(-1), out.shape[1]
    last = until[owner]
    arrived = np.zeros(len(seeds))
    state = seeds
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        arrived = arrived - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
        live = arrived <= last
        state, arrived, last, owner, limit = state[live], arrived[live], last[live], owner[live], limit[live]
        dart = mix(state ^ np.uint64(0xA0761D6478BD642F))
        inside = ((dart >> np.uint64(40)).astype(float) / 2.0**24) < limit
        ranks = arrived[inside].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        place = owner[inside] * size + (dart[inside] % np.uint64(size)).astype(np.int64)
        np.minimum.at(flat, place, ranks | (state[inside] & np.uint64(0xFFFFFFFF)))


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates."""
    keys = np.zeros((len(signatures), bands), np.uint64)
    for row in range(rows):
        keys = mix(keys + signatures[:, row::rows][:, :bands])
    return mix(keys + np.arange(bands, dtype=np.uint64))


def _signed(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, most=CHUNK):
            words = split_words(part.column("text"), plain=True)
            values, at = shingles(word_hashes(words), words.starts, width)
            starts = np.searchsorted(at, words.starts)
            keys = band_keys(dart_signatures(values, None, starts, bands * rows), bands, rows).view(np.int64)
            sizes = np.where(np.diff(starts) > 0, bands, 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(keys[sizes > 0].reshape(-1))
            )
            names = ["doc_id", "text_crc32", "node"]
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names), lists], [*names, "bands"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, most=CHUNK):
            words = split_words(part.column("text"), plain=True)
            values, at = shingles(word_hashes(words), words.starts, width)
            owner = np.searchsorted(words.starts, at, side="right") - 1
            pairs = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (values >> np.uint64(32)))
            ends = np.searchsorted(pairs, np.arange(part.num_rows + 1, dtype=np.uint64) << np.uint64(32))
            lists = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
            )
            yield pa.RecordBatch.from_arrays([part.column("node"), lists], ["node", "shingles"])

    return run


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Class of each document: ``doc_id``, ``class_id``, ``class_size``, ``links`` and ``text_crc32``.

    ``class_id`` is the lowest ``doc_id`` of the class.

    One row for each row of ``docs`` (columns ``doc_id`` and ``text``; others
    are ignored). Documents are linked when the Jaccard similarity of their
    sets of ``width``-word shingles is at least ``similarity``; words are
    compared without case and punctuation. ``links`` counts the different
    texts that were found similar to it and hold the class together. Equal texts, empty ones
    included, are one class; a null text is a class of its own row's
    ``doc_id``. A text shorter than a shingle counts as one shingle.
    """
    rows_in = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = rows_in.withColumns({"node": F.unhex(F.md5("text")), "text_crc32": F.crc32("text")})
    signed = stored(
        named.filter("text is not null").mapInArrow(_signed(width, bands, rows), "doc_id long, text_crc32 long, node binary, bands array<long>"),
        "signatures",
    )
    texts = signed.groupBy("node").agg(F.min("doc_id").alias("low"), F.any_value("bands").alias("bands"), F.count("*").alias("n"))
    members = texts.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(members.join(sizes, "band"), "bands")
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    ends = shared.join(company, "node").groupBy("band").agg(
        F.max(F.struct("company", "node"))["node"].alias("centre"), F.min(F.struct(F.xxhash64("node", "band"), "node"))["node"].alias("other")
    )
    hubs = ends.select("band", F.explode(F.array_distinct(F.array("centre", "other"))).alias("hub"))
    near = shared.join(hubs, "band").filter("node != hub")
    pairs = stored(near.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(), "pairs")
    sources = marked(named.select("node", "text"), F.col("node"), shared.select("node")).filter("likely").select("node", "text")
    sets = stored(sources.mapInArrow(_sets(width), "node binary, shingles array<int>").dropDuplicates(["node"]), "shingles")
    links = _links(pairs, sets, similarity)
    classes = components(links)
    blocks = _neighbour_blocks(_mixed(shared.filter("n > 2"), classes), texts)  # two members have met
    more = _links_within(blocks, sets, similarity)
    links, classes = links.union(more), _merged(classes, more)
    large = shared.filter(F.col("n") > BLOCK // 2)
    if not large.isEmpty():
        more = _links_within(_cell_blocks(_mixed(large, classes)), sets, similarity)
        links, classes = links.union(more), _merged(classes, more)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    labels = classes.join(degrees, "node")
    groups = texts.select("node", "low", "n").join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named_classes = groups.groupBy("root").agg(F.min("low").alias("class_id"), F.sum("n").alias("class_size"))
    by_node = groups.join(named_classes, "root").select("node", "class_id", "class_size", F.coalesce("links", F.lit(0)).alias("links"))
    alone = rows_in.filter("text is null").selectExpr(
        "doc_id", "doc_id AS class_id", "1L AS class_size", "0L AS links", "CAST(NULL AS BIGINT) AS text_crc32"
    )
    return (
        signed.select("doc_id", "text_crc32", "node")
        .join(by_node, "node")
        .select("doc_id", "class_id", "class_size", "links", "text_crc32")
        .union(alone)
    )


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of shingles are similar enough."""
    both = F.size(F.array_intersect("x", "y"))
    return stored(
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .filter(both >= similarity * (F.size("x") + F.size("y") - both))
        .select("a", "b"),
        "links",
    )


def _links_within(blocks: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the texts of each block that hold its classes together."""
    found = blocks.join(sets, "node").groupBy("block").applyInArrow(_block_links(similarity), "a binary, b binary")
    return stored(found.distinct(), "more-links")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``node`` and ``root``) with those that ``links`` connect made one; only their roots are searched."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = stored(classes.join(ends, "node", "full").select("node", F.coalesce("root", "node").alias("root")), "classes")
    root_of = lambda end: known.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
    between = links.join(root_of("a"), "a").join(root_of("b"), "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
    lowest = components(between).select(F.col("node").alias("root"), F.col("root").alias("lowest"))
    return stored(known.join(lowest, "root", "left").select("node", F.coalesce("lowest", "root").alias("root")), "classes")


def _mixed(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose band holds several classes, with the class of each text as ``root``."""
    classed = shared.join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = classed.groupBy("band").agg(F.min("root").alias("one"), F.max("root").alias("other")).filter("one != other").select("band")
    return stored(classed.join(several, "band"), "mixed-bands")


def _neighbour_blocks(mixed: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts with their neighbours in the order of their bands: ``block``, ``node`` and ``root``, with several roots in each block.

    The members of a band of up to ``BLOCK // 2`` texts all stand in one block.
    """
    further = F.expr(f"slice(concat(bands, bands), CAST(array_position(bands, band) AS INT) + 1, {FURTHER})")
    ordered = stored(mixed.join(texts.select("node", "bands"), "node").select("band", "n", further.alias("further"), "node", "root"), "open-bands")
    parts = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = F.when(F.col("n") > BLOCK // 2, F.struct("further", "node"))  # only large bands may be spread over partitions
    in_order = ordered.repartitionByRange(parts, "band", cut).sortWithinPartitions("band", "further", "node")
    return stored(in_order.select("node", "root").mapInArrow(_blocks, "block long, node binary, root binary"), "blocks")


def _cell_blocks(mixed: DataFrame) -> DataFrame:
    """Blocks in which any two texts meet that share a band but no class: ``block``, ``node`` and ``root``.

    The texts of a band are cut into cells of about ``CELL``, and any two cells
    make a block. A large class has cells of its own, which do not meet each other.
    """
    shared_home = F.unhex(F.lit(""))
    classes = mixed.groupBy("band", "root").agg(F.count("*").alias("texts"))
    homes = classes.withColumn("home", F.when(F.col("texts") > CELL, F.col("root")).otherwise(shared_home))
    sizes = homes.groupBy("band", "home").agg(F.ceil(F.sum("texts") / CELL).alias("cells"))
    cell = F.struct("home", F.pmod(F.xxhash64("node"), F.col("cells")).alias("number")).alias("cell")
    placed = stored(mixed.join(homes, ["band", "root"]).join(sizes, ["band", "home"]).select("band", "node", "root", cell), "cells")
    cells = placed.select("band", "cell").distinct()
    met = cells.join(cells.select("band", F.col("cell").alias("other")), "band").filter(
        (F.col("cell") <= F.col("other")) & ((F.col("cell.home") != F.col("other.home")) | (F.col("cell.home") == shared_home))
    )
    blocks = met.select("band", F.xxhash64("band", "cell", "other").alias("block"), F.explode(F.array_distinct(F.array("cell", "other"))).alias("cell"))
    return placed.join(blocks, ["band", "cell"]).select("block", "node", "root")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows that follow each other, each half in the one before, where they hold several roots."""
    number, step, rest = TaskContext.get().partitionId() << 32, BLOCK // 2, None
    for batch in chain(batches, [None]):
        rows = rest if batch is None else batch if rest is None else pa.concat_batches([rest, batch])
        if rows is None:
            return
        first = 0
        while first + BLOCK <= rows.num_rows or (batch is None and first < rows.num_rows):
            block = rows.slice(first, BLOCK)
            if len(pc.unique(block.column("root"))) > 1:
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array(np.full(block.num_rows, number)), *block.columns], ["block", "node", "root"])
            first += step
        rest = rows.slice(first)


def _block_links(similarity: float):
    """Links between similar texts of a block, as few as hold their classes together."""

    def run(block: pa.Table) -> pa.Table:
        rows = block.combine_chunks()
        node = rows["node"].combine_chunks().dictionary_encode()
        first = np.unique(node.indices.to_numpy(), return_index=True)[1]  # a text may stand in several bands
        rows = rows.take(pa.array(first))
        lists = rows["shingles"].combine_chunks()
        sizes = pc.list_value_length(lists).to_numpy()
        shingle = lists.flatten().dictionary_encode()
        text, number = np.repeat(np.arange(len(sizes)), sizes), shingle.indices.to_numpy()
        order = np.argsort(number, kind="stable")
        both = np.zeros((len(sizes), len(sizes)), np.float32)
        for low in range(0, len(shingle.dictionary), 8192):  # long texts have many shingles
            part = order[slice(*np.searchsorted(number, [low, low + 8192], sorter=order))]
            has = np.zeros((len(sizes), 8192), np.float32)
            has[text[part], number[part] - low] = 1
            both += has @ has.T
        root = rows["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        apart = root[:, None] != root
        alike = np.argwhere(np.triu(apart & (both >= similarity * (sizes[:, None] + sizes - both)), 1))
        links = []
        for i, j in alike:
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                links.append((i, j))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        a, b = rows["node"].take(pa.array(a)).to_pylist(), rows["node"].take(pa.array(b)).to_pylist()
        return pa.table({"a": pa.array(map(min, a, b), pa.binary()), "b": pa.array(map(max, a, b), pa.binary())})

    return run


def keep_first(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: that with the lowest ``doc_id``.

    Repeated rows of that document are reduced to one. Rows with a null text stay.
    """
    classes = near_duplicates(docs, **settings).filter("text_crc32 is not null")
    seen = stored(classes.groupBy("doc_id", "text_crc32").agg(F.min("class_id").alias("class_id"), F.count("*").alias("times")), "classes")
    again = stored(seen.filter("doc_id = class_id and times > 1"), "repeated-rows")
    rest = matching(docs, seen.filter("doc_id != class_id or times > 1"), "left_anti")
    return rest if again.isEmpty() else rest.union(matching(docs, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicates(corpus(spark, data_dir))
