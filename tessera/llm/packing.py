"""Documents as token sequences of a fixed window, by sum-of-squares packing.

Every task packs the documents of its own partition. Whole windows are cut
off the front of a document; its rest goes to the open sequence whose fill
level leaves the smallest sum of squared counts of open sequences by level,
so that no level piles up and rests keep finding partners. What is still open
at the end is joined and cut into windows, which leaves one sequence to pad in
a partition.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus
from tessera.llm.words import chunks

WINDOW = 1024
VOCABULARY = "byte_bpe_50k.tiktoken"
END = 0
# How the vocabulary splits a text before merging, and its one special token.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = {"<|endoftext|>": 50256}
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
_COLUMNS = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def encoder(path: str):
    """The byte-level BPE vocabulary of a rank file."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=_SPECIAL)


@lru_cache(maxsize=2)
def thorough_encoder(path: str):
    """The same vocabulary for texts that ``encoder`` refuses: those with a million blanks or more in a row."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """Ids of a text; ``path`` is the rank file, with the full tokenizer beside it."""
    try:
        return encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        ids = thorough_encoder(path.removesuffix(".tiktoken") + ".json").encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)


class Levels:
    """Open sequences by fill level; ``counts[level]`` of them are filled up to ``level``."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list] = defaultdict(list)

    def place(self, size: int, piece) -> list | None:
        """Put a piece shorter than the window where the sum of squares grows least; a sequence that gets full is returned.

        Moving a sequence from level h to h + size changes the sum by
        2 (counts[h + size] - counts[h] + 1); a new one changes it by
        2 counts[size] + 1, and one that gets full by 1 - 2 counts[h]. Equal
        levels are settled in favour of the fullest sequence.
        """
        counts, rest = self.counts, self.window - size
        change = 2 * (counts[size:] - counts[: rest + 1] + 1)
        change[0] = 2 * counts[size] + 1
        change[rest] = 1 - 2 * counts[rest]
        change[1:][counts[1 : rest + 1] == 0] = np.iinfo(np.int64).max
        level = rest - int(np.argmin(change[::-1]))
        pieces = self.open[level].pop() if level else []
        pieces.append(piece)
        counts[level] -= level > 0
        if level == rest:
            return pieces
        counts[level + size] += 1
        self.open[level + size].append(pieces)
        return None

    def rest(self) -> list:
        """Pieces of all sequences still open, the fullest sequences first."""
        return [piece for level in sorted(self.open, reverse=True) for pieces in self.open[level] for piece in pieces]


def _packed(path: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels(window)
        number = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def close(pieces: list) -> None:
            nonlocal number
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), ids.tobytes(), total, number, offset))
                offset += len(ids)
            number += 1

        def batch() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _SCHEMA.types, strict=True)], schema=_SCHEMA)
            rows.clear()
            return out

        for part in chunks(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                ids = np.append(token_ids(path, text or ""), np.uint32(END)).astype("<u4")
                whole = len(ids) - len(ids) % window
                for start in range(0, whole, window):
                    close([(doc_id, start, ids[start : start + window], len(ids))])
                if whole < len(ids) and (full := levels.place(len(ids) - whole, (doc_id, whole, ids[whole:].copy(), len(ids)))):
                    close(full)
            if rows:
                yield batch()
        room, pieces = window, []
        for doc_id, start, ids, total in levels.rest():
            while len(ids):
                pieces.append((doc_id, start, ids[:room], total))
                start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                if not room:
                    close(pieces)
                    room, pieces = window, []
        if pieces:
            close(pieces)
        if rows:
            yield batch()

    return run


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens.

    One row for each piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Every
    document ends with the id 0; a null or empty text is that id alone.
    Repeated rows are packed as often as they occur. ``tokenizer_dir`` is the
    folder of the vocabulary on every machine (default: ``TOKENIZER_DIR``).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_packed(path, window), _COLUMNS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each corpus document lies in the packed sequences, with a checksum of its ids."""
    return pack(corpus(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
