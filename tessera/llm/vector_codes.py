"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Vectors are scaled to integers and cut into equal parts. Each part position has
its own codebook, fitted by ball k-means: an entry and the parts assigned to it
form a ball, and the ball's radius says which other entries can be nearer to any
of its parts. A part closer to its entry than half the way to the next one stays
without further work. Any other part lies in a ring around its entry, which
admits only the entries up to a certain distance, and is compared with those.

Distances are integers, so the result does not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus, stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
SPREAD = 64  # a label's rows meet its sum in so many groups
_CELLS = 1 << 22  # numbers held at once when parts are compared


def nearest(points: np.ndarray, entries: np.ndarray, current: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point and its squared distance, ties to the lower entry.

    ``current`` is an entry for each point, any at all; the nearer it is, the
    fewer others are tried.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(2)
    own = ((points - entries[current]) ** 2).sum(1)
    best, least = current.copy(), own.copy()
    to_next = np.where(np.eye(len(entries), dtype=bool), np.iinfo(np.int64).max, between).min(1)
    moving = np.flatnonzero(4 * own >= to_next[current])
    moving = moving[np.argsort(current[moving], kind="stable")]
    balls, starts = np.unique(current[moving], return_index=True)
    for ball, members in zip(balls, np.split(moving, starts[1:]), strict=False):
        reach = 4 * own[members]
        neighbours = np.flatnonzero(between[ball] <= reach.max())
        neighbours = neighbours[np.argsort(between[ball, neighbours], kind="stable")]
        ring = np.searchsorted(between[ball, neighbours], reach, side="right")
        point = np.repeat(members, ring)
        begin = np.cumsum(ring) - ring
        entry = neighbours[np.arange(len(point)) - np.repeat(begin, ring)]
        far = ((points[point] - entries[entry]) ** 2).sum(1)
        least[members] = np.minimum.reduceat(far, begin)
        tied = np.where(far == np.repeat(least[members], ring), entry, len(entries))
        best[members] = np.minimum.reduceat(tied, begin)
    return best, least


def _numbers(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _assigned(books: np.ndarray):
    """Tasks that move each vector's parts to the nearest of the entries ``books[part, entry]``."""
    parts, entries, width = books.shape
    step = max(1, _CELLS // (entries * width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, step):
                batch = whole.slice(first, step)
                n = batch.num_rows
                values = _numbers(batch.column("scaled"), n).astype(np.int64).reshape(n, parts, width)
                codes = _numbers(batch.column("codes"), n).astype(np.int64)
                error = np.zeros(n, np.int64)
                for part in range(parts):
                    codes[:, part], far = nearest(values[:, part], books[part], codes[:, part])
                    error += far
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * parts, pa.int32()), pa.array(codes.reshape(-1), pa.int32()))
                columns = {"codes": lists, "error": pa.array(error)}
                yield pa.RecordBatch.from_arrays([columns.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)

    return run


def _sums(shape: tuple[int, int, int]):
    """Tasks that add up the parts of each entry: one row for each entry in use."""
    parts, entries, width = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if batch.num_rows:
                place = (_numbers(batch.column("codes"), batch.num_rows) + np.arange(parts) * entries).reshape(-1)
                np.add.at(total, place, _numbers(batch.column("scaled"), batch.num_rows).reshape(-1, width))
                count += np.bincount(place, minlength=len(count))
        used = np.flatnonzero(count)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * width, pa.int32()), pa.array(total[used].reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), lists], ["place", "n", "total"])

    return run


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The entries moved to the floor of the mean of their parts; unused ones stay."""
    sums = assigned.select("codes", "scaled").mapInArrow(_sums(books.shape), "place long, n long, total array<long>")
    by_place = sums.groupBy("place").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(books.shape[2])))
    moved = books.reshape(-1, books.shape[2]).copy()
    for place, n, *total in by_place.collect():  # at most one row for each entry
        moved[place] = [t // n for t in total]
    return moved.reshape(books.shape)


def scaled_vectors(vectors: DataFrame, parts: int = PARTS) -> tuple[DataFrame, int]:
    """Usable rows as ``vec_id``, ``label`` and integers ``scaled``, and the length of a part.

    Left out are null vectors, those with a null, NaN or infinite component,
    those with another length than most (ties: the longer), and those so large
    that squared distances do not fit into 64 bits (for 64 components: beyond
    700,000). Vectors that the parts do not divide evenly end in zeros.
    """
    label = F.col("label").cast("string") if "label" in vectors.columns else F.lit(None).cast("string")
    rows = vectors.select(F.col("vec_id").cast("long"), label.alias("label"), F.col("embedding").cast("array<double>").alias("x"))
    lengths = rows.filter("size(x) > 0").groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else parts
    width = -(-length // parts)
    largest = (2**61 / (width * parts)) ** 0.5 / SCALE
    usable = rows.filter((F.size("x") == length) & F.forall("x", lambda v: F.coalesce(F.abs(v) <= largest, F.lit(False))))
    whole = F.transform("x", lambda v: F.floor(v * SCALE).cast("int"))
    padding = F.array_repeat(F.lit(0), width * parts - length)
    return usable.select("vec_id", "label", F.concat(whole, padding).alias("scaled")), width


def _first_entries(rows: DataFrame, parts: int, entries: int, width: int) -> np.ndarray:
    """Parts of the vectors with the lowest ids; of a repeated id, the lowest vector."""
    ids = [r["vec_id"] for r in rows.select("vec_id").filter("vec_id is not null").distinct().orderBy("vec_id").limit(entries).collect()]
    first = rows.filter(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("scaled").alias("scaled")).orderBy("vec_id").collect() if ids else []
    return np.array([r["scaled"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of the usable vectors, and the codebooks as an array (part, entry, position).

    ``vectors`` has ``vec_id``, ``embedding`` and perhaps ``label``; other columns
    are ignored, and :func:`scaled_vectors` says which rows are usable. Codes
    are rows of ``vec_id``, ``label`` (as text), ``codes`` (an entry for each part)
    and ``error``, the squared distance between the scaled vector and its
    entries. Repeated rows get a code each. Codebooks start as the vectors with
    the lowest ids; without usable rows with an id, there are no codes.
    """
    rows, width = scaled_vectors(vectors, parts)
    books = _first_entries(rows, parts, entries, width)
    state = rows.withColumns({"codes": F.array_repeat(F.lit(0), parts), "error": F.lit(0).cast("long")})
    if not books.size:
        return state.select("vec_id", "label", "codes", "error").limit(0), books
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assigned(books), state.schema), "vector-codes")
        books = _means(state, books)
    return stored(state.mapInArrow(_assigned(books), state.schema).drop("scaled"), "vector-codes"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of each label."""
    coded, books = compress(corpus(spark, data_dir, "embeddings"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    turns = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("turn")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select(F.col("label").alias("of"), "label_error", turns)
    rows = coded.withColumn("at", F.pmod(F.xxhash64("vec_id", "codes"), F.lit(SPREAD)))
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of")) & (F.col("at") == F.col("turn"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
