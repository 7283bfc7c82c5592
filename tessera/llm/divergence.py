"""How the sources of a language differ in the words they use.

Each source of a language has a share for every term of that language, and two
sources differ by the squared differences of their shares, weighed by the other
source's share and summed over all terms. The work is a cube with two axes of
sources and one of terms. Axes are cut into blocks, and a task owns one cell: it
gets the slices of two blocks of sources for one block of terms and computes
their partial sums. Sums over the term axis give the result. A cell has a
bounded size, whatever the number of terms and sources.

Shares are whole numbers of billionths, and all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import corpus, stored
from tessera.llm.words import chunks

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SOURCES_A_BLOCK, TERMS_A_BLOCK = 32, 4096
WHOLE = 1_000_000_000
CHUNK = 4 << 20  # bytes of text counted at once; counting takes about ten times as much memory


def _letters() -> np.ndarray:
    """For each byte of UTF-8: letters in lower case, bytes of other characters as they are, all else a blank."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = ord(" ")
    lower = np.arange(ord("a"), ord("z") + 1)
    table[lower] = table[lower - 32] = lower
    return table


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Terms of several texts, and the number of the text that each is in.

    A term is a run of ASCII letters, put into lower case, and of characters
    beyond ASCII. Null texts have none.
    """
    filled = pa.concat_arrays([pc.fill_null(texts, "")]).cast(pa.large_string())
    _, offsets, data = filled.buffers()
    plain = _letters()[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    lists = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(filled), offsets, pa.py_buffer(plain), offset=filled.offset))
    terms = lists.flatten()
    some = pc.not_equal(terms, "")
    owner = np.repeat(np.arange(len(filled)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return terms.filter(some), owner[some.to_numpy(zero_copy_only=False)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a group has each term, and in how many documents, for each chunk of texts."""
    for part in chunks(batches, most=CHUNK):
        terms, owner = split_terms(part.column("text"))
        if not len(terms):
            continue
        coded = terms.dictionary_encode()
        size = len(coded.dictionary)
        groups = part.select(["lang", "source"]).to_pandas().groupby(["lang", "source"], sort=False).ngroup().to_numpy()
        row = np.zeros(groups.max() + 1, np.int64)
        row[groups] = np.arange(len(groups))  # a document of each group
        in_document, times = np.unique(owner * size + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
        place, back = np.unique(groups[in_document // size] * size + in_document % size, return_inverse=True)
        of, term = pa.array(row[place // size]), pa.array(place % size)
        counts = [np.bincount(back, times, len(place)).astype(np.int64), np.bincount(back, minlength=len(place)).astype(np.int64)]
        yield pa.RecordBatch.from_arrays(
            [part.column("lang").take(of), part.column("source").take(of), coded.dictionary.take(term).cast(pa.string()), *map(pa.array, counts)],
            ["lang", "source", "term", "n", "documents"],
        )


def _share(count: str, total: str) -> Column:
    """Billionths of ``total`` occurrences, from 1 on, if each of the ``terms`` terms occurred once more."""
    wide = "CAST({} AS DECIMAL(18, 0))"
    return F.expr(f"1L + (CAST({WHOLE} AS DECIMAL(10, 0)) * ({wide.format(count)} + 1)) div ({wide.format(total)} + terms)")


def term_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Shares of terms in each source, and the sources.

    ``docs`` has ``text``, ``lang`` and ``source``, nulls counting as empty texts;
    other columns are ignored and repeated rows count each. A language keeps
    the terms that at least ``least`` of its documents have.

    The first table has a row for each kept term that a source has: ``lang``,
    ``source``, ``term``, its share ``p`` there and its share ``q`` in the language. The
    second has every source: ``lang``, ``source``, ``terms`` (kept in the language),
    ``sources`` (in the language) and ``absent``, the share of a term it lacks.
    """
    rows = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = rows.mapInArrow(_counted, "lang string, source string, term string, n long, documents long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("in")).filter(F.col("in") >= least).drop("in")
    used = stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    found = rows.groupBy("lang", "source").agg(F.lit(0).alias("zero")).join(used.groupBy("lang", "source").agg(F.sum("n").alias("source_total")), ["lang", "source"], "left")
    known = found.join(languages, "lang", "left").join(found.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
    sources = stored(known.drop("zero").na.fill(0, ["terms", "lang_total", "source_total"]), "sources")
    shares = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "source_total").alias("p"), _share("total", "lang_total").alias("q")
    )
    absent = F.when(F.col("terms") > 0, _share("0", "source_total")).otherwise(1)
    return shares, sources.select("lang", "source", "terms", "sources", absent.alias("absent"))


def _cell(cell: pa.Table) -> pa.Table:
    """Partial sums of a cell: for each two sources of its blocks, over the terms that any of its sources has.

    A row without a term stands for a source and has its share of absent terms.
    """
    cell = cell.combine_chunks()
    heads = cell.filter(pc.is_null(cell["term"]))
    rows = cell.filter(pc.is_valid(cell["term"]))
    names, block, absent = heads["source"], heads["block"].to_numpy(), heads["p"].to_numpy()
    terms = pc.unique(rows["term"])
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[pc.index_in(rows["source"], pc.unique(names)).to_numpy(), pc.index_in(rows["term"], terms).to_numpy()] = rows["p"].to_numpy()
    one, other, value, rest = [], [], [], []
    inside = bool((block == block[0]).all()) and cell["low"][0].as_py() == cell["high"][0].as_py()
    for i in range(len(block)):
        j = np.flatnonzero((np.arange(len(block)) != i) if inside else (block != block[i]))
        one.append(np.full(len(j), i))
        other.append(j)
        value.append(((shares[i] - shares[j]) ** 2 // shares[j]).sum(axis=1))
        rest.append((absent[i] - absent[j]) ** 2 // absent[j])
    one, other, value, rest = (np.concatenate(x).astype(np.int64) for x in (one, other, value, rest))
    return pa.table(
        {
            "lang": pa.array([cell["lang"][0].as_py()] * len(one), pa.string()), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
            "value": value, "seen": np.full(len(one), len(terms), np.int64), "rest": rest, "terms": np.full(len(one), heads["terms"][0].as_py(), np.int64),
        }
    )


def source_pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of each source from each other source of its language: ``lang``, ``source``, ``item``, ``value``."""
    blocks = F.ceil(F.col("sources") / SOURCES_A_BLOCK)
    slots = F.greatest(F.ceil(F.col("terms") / TERMS_A_BLOCK), F.lit(1))
    placed = sources.select("lang", "source", "terms", "absent", blocks.alias("blocks"), F.pmod(F.xxhash64("source"), blocks).alias("block"), slots.alias("slots"))
    columns = ["lang", "source", "terms", "blocks", "block", "slot", "term", "p"]
    heads = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("slot"), F.lit(None).cast("string").alias("term"), F.col("absent").alias("p"))
    slices = shares.join(placed, ["lang", "source"]).withColumn("slot", F.pmod(F.xxhash64("term"), F.col("slots")))
    copies = heads.select(columns).union(slices.select(columns)).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = copies.select("lang", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "slot", "source", "block", "terms", "term", "p")
    partial = cells.groupBy("lang", "low", "high", "slot").applyInArrow(
        _cell, "lang string, source string, item string, value long, seen long, rest long, terms long"
    )
    total = F.sum("value") + (F.max("terms") - F.sum("seen")) * F.max("rest")
    return partial.groupBy("lang", "source", "item").agg(total.alias("value"))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source differs from the others of its language and from the language.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows with part
    ``pair`` have another source as item, and its divergence as value. Rows with
    part ``term`` have the ``top`` terms that are more frequent in the source than in
    its language and differ most. See :func:`term_counts` for odd rows; a source
    without terms is compared like any other.
    """
    shares, sources = term_counts(docs, least)
    typical = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value"))
    parts = {"pair": _ranked(source_pairs(shares, sources)), "term": _ranked(typical).filter(F.col("rank") <= top)}
    pairs, terms = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pairs.union(terms)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of the corpus, language by language."""
    return divergence(corpus(spark, data_dir))
