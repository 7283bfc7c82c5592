"""Repeated passages inside a document, from the suffix array of its words.

Two neighbours in the suffix array share the longest prefix that either shares
with anything, so these prefixes are the maximal repeated substrings. Their
spans are united; a document is dropped when repeats cover too much of it or
when one repeat is too long. Positions whose opening words occur once cannot
open a repeat and are left out before the suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus
from tessera.llm.words import Words, chunks, mix, shingles, split_words, word_hashes

WINDOW = 8
MOST_COVERED = 0.3
MOST_REPEATED = 100
FEWEST_WORDS = 20
_SPACE = [9, 10, 11, 12, 13, 32]
_COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, repeats array<struct<start: int, end: int>>"
)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the common prefix of each with the next.

    Ranks of passages of 1, 2, 4, ... symbols are kept; they also give the
    prefix lengths. The last symbol must occur once.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1]
    ranks, step = [rank], 1
    while rank.max(initial=0) + 1 < n:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        ranks.append(rank)
        step *= 2
    order = np.argsort(rank)
    first, second = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        jump = (ranks[k][first] == ranks[k][second]) * (1 << k)
        common, first, second = common + jump, np.minimum(first + jump, n - 1), np.minimum(second + jump, n - 1)
    return order, common


def repeat_lengths(words: Words, least: int) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and occurs again in its text.

    Passages of fewer than ``least`` words count as 0.
    """
    out = np.zeros(len(words.codes), np.int64)
    values, at = shingles(word_hashes(words), words.starts, least)
    owner = np.searchsorted(words.starts, at, side="right") - 1
    values = mix(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return out
    at = at[twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values]
    inside = _covered(at, np.full(len(at), least), len(out))
    place = np.flatnonzero(inside)
    owner = words.owner[place]
    run = np.concatenate([[0], np.cumsum((np.diff(place) != 1) | (np.diff(owner) != 0))])
    # the runs of words that can repeat, each followed by a symbol of its own
    spot = np.arange(len(place)) + run
    symbols = np.zeros(len(place) + run[-1] + 1, np.int64)
    symbols[spot] = owner * len(words.distinct) + words.codes[place]
    ends = np.setdiff1d(np.arange(len(symbols)), spot, assume_unique=True)
    symbols[ends] = -1 - np.arange(len(ends))
    order, common = suffix_array(symbols)
    longest = np.zeros(len(symbols), np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    out[place] = np.where(longest[spot] >= least, longest[spot], 0)
    return out


def _covered(at: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the spans."""
    edges = np.bincount(at, minlength=n + 1) - np.bincount(at + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def byte_counts(texts: pa.Array, tables: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """For each text, how many of its bytes each table of 256 truth values marks."""
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[starts[0] : starts[-1]] if raw else np.zeros(0, np.uint8)
    ends = starts - starts[0]
    counted = {}
    for name, marked in tables.items():
        running = np.concatenate([[0], np.cumsum(marked[data], dtype=np.int64)])
        counted[name] = running[ends[1:]] - running[ends[:-1]]
    return counted


def _marked(wanted) -> np.ndarray:
    return np.array([wanted(b) for b in range(256)])


BYTES = {
    "word_chars": _marked(lambda b: b not in _SPACE and b & 0xC0 != 0x80),  # first bytes of characters
    "n_symbols": _marked(lambda b: chr(b) in "#*$%&|<>"),
}


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, its lines that hold a word and equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    coded = lists.flatten().dictionary_encode()
    worded = pc.not_equal(pc.ascii_trim_whitespace(coded.dictionary), "").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner, codes = owner[worded[codes]], codes[worded[codes]]
    distinct = np.unique(owner * max(len(worded), 1) + codes) // max(len(worded), 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _measured(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = pc.fill_null(part.column("text"), "")
            words = split_words(texts)
            lengths = repeat_lengths(words, least)
            at = np.flatnonzero(lengths)
            inside = _covered(at, lengths[at], len(lengths))
            owner = words.owner
            place = np.flatnonzero(inside)
            cut = (np.diff(place) != 1) | (np.diff(owner[place]) != 0)
            first, last = place[np.concatenate([[True], cut])[: len(place)]], place[np.concatenate([cut, [True]])[: len(place)]] + 1
            offsets = np.searchsorted(first, words.starts)
            base = words.starts[owner[first]]
            spans = pa.StructArray.from_arrays([pa.array(first - base, pa.int32()), pa.array(last - base, pa.int32())], ["start", "end"])
            longest = np.zeros(part.num_rows, np.int64)
            np.maximum.at(longest, owner[at], lengths[at])
            counted = byte_counts(texts, BYTES)
            columns = [
                part.column("doc_id"),
                pa.array(np.diff(words.starts)),
                pa.array(counted["word_chars"]),
                pa.array(counted["n_symbols"]),
                pa.array(repeated_lines(texts)),
                pa.array(np.bincount(owner, weights=inside, minlength=part.num_rows).astype(np.int64)),
                pa.array(longest),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            ]
            names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "repeats"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def repetition(
    docs: DataFrame, most_covered: float = MOST_COVERED, most_repeated: int = MOST_REPEATED, fewest_words: int = FEWEST_WORDS, window: int = WINDOW
) -> DataFrame:
    """Word and repeat counts of each row of ``docs``, and whether it is fit to keep.

    ``repeats`` are the united spans (first word, word after the last) of
    passages of at least ``window`` words that occur twice or more in the
    text; ``n_repeat_words`` is their size and ``longest_repeat`` the longest
    passage. ``base_failed`` marks texts with fewer than ``fewest_words`` words
    or with more than 30% repeated; ``kept`` also asks for at most
    ``most_covered`` of the words repeated and no repeat over
    ``most_repeated`` words. A null text has no words, and fails.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = rows.mapInArrow(_measured(window), _COLUMNS)
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    fit = (F.col("n_repeat_words") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= most_repeated)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fit)


def repetition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and verdict for every document of the corpus."""
    return repetition(corpus(spark, data_dir)).drop("repeats")
