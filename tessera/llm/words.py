"""Words and word shingles of Arrow text batches, as NumPy arrays.

Text work inside tasks is done on a whole batch at once: texts are split by
Arrow, distinct words get a 64-bit hash once, and shingles are arithmetic on
those hashes. Batches are cut by bytes, so memory does not depend on how long
the documents of a table are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts, one after the other.

    ``codes`` index ``distinct``; text ``i`` holds words ``starts[i]`` to
    ``starts[i + 1]``.
    """

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``most`` bytes of text each; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64) + 64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(first, last - first)
            first = last


def split_words(texts: pa.Array, plain: bool = False) -> Words:
    """Words between ASCII white space; null texts have none.

    ``plain`` compares words without case and punctuation, and leaves out
    words that hold neither a letter nor a digit.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = flat.dictionary_encode()
    codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    if plain:
        folded = pc.replace_substring_regex(pc.utf8_lower(distinct), r"[^\pL\pM\pN]+", "")
        again = folded.dictionary_encode()
        codes, distinct = again.indices.to_numpy(zero_copy_only=False)[codes], again.dictionary
    keep = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[codes] if len(distinct) else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(counts)), counts)[keep]
    starts = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.bincount(owner, minlength=len(counts)), out=starts[1:])
    return Words(codes[keep].astype(np.int64), distinct, starts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a reversible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, alike in every task."""
    if not len(words.distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)[words.codes]


def shingles(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and its first word's position.

    A text with fewer words than that, but at least one, has one shingle of all its words.
    """
    counts = np.diff(starts)
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    for step in range(min(width, n)):
        rolled[: n - step] = rolled[: n - step] * _GOLDEN + hashes[step:]
    last = np.repeat(starts[1:], counts)
    at = np.flatnonzero(np.arange(n) + width <= last)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for step in range(width - 1):
            has = counts[short] > step
            whole[has] = whole[has] * _GOLDEN + hashes[starts[short[has]] + step]
        places = np.concatenate([at, starts[short]])
        values = np.concatenate([rolled[at], mix(whole + counts[short].astype(np.uint64))])
        order = np.argsort(places, kind="stable")
        return mix(values[order]), places[order]
    return mix(rolled[at]), at
