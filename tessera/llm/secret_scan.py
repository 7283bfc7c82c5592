"""Secrets in texts, also those wrapped in encodings.

Patterns look for assigned passwords and tokens, access keys and long
hexadecimal keys. A worklist then unwraps the text: percent and Unicode escapes
are replaced, base64 is decoded, and compressed data in it is unpacked. Each new
layer is searched by the same patterns and unwrapped in turn, until nothing is
left to unwrap. Every character of a layer knows which characters of the
original text it came from, so that a secret's place is always given there.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus

PIECE = 1 << 20  # bytes unpacked at once


class Kind(NamedTuple):
    """A kind of secret: its pattern, and how many characters group ``counted`` needs."""

    name: str
    pattern: re.Pattern
    counted: int
    least: int


KINDS = [
    Kind("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    Kind("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    Kind("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
FOUND = "array<struct<start:int,`order`:int,`end`:int,kind:string,layers:string>>"

# A letter as %41 (escaped again any number of times: %2541), as \x41, \u0041 or \u{41}, and as &#x41; or &#65;
_ESCAPE = re.compile(
    r"%(?:25)*([0-9A-Fa-f]{2})|\\(?:x([0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4})|u\{0*([0-9A-Fa-f]{1,5})\})|&#(?:[xX]0*([0-9A-Fa-f]{1,5})|0*([0-9]{1,6}));"
)
# Runs in one line, or in lines of 64 or 76 characters. No secret is shorter than 12 bytes, which take 16 characters.
_BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{64}\r?\n|[A-Za-z0-9+/]{76}\r?\n)+[A-Za-z0-9+/_-]*|[A-Za-z0-9+/_-]{16,}")
_PLAIN = str.maketrans("-_", "+/", "\r\n")


class Layer(NamedTuple):
    """A text and, for each character, the first and last original character it came from."""

    text: str
    first: np.ndarray
    last: np.ndarray
    route: tuple[str, ...]


def _character(match: re.Match) -> str:
    return chr(int(match[match.lastindex], 10 if match.lastindex == 6 else 16))


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """Each line that has escapes, with these replaced. No secret goes over a line's end."""
    text, at = layer.text, 0
    while found := _ESCAPE.search(text, at):
        begin = text.rfind("\n", 0, found.start()) + 1
        end = text.find("\n", found.end())
        at = len(text) if end < 0 else end
        line = text[begin:at]
        spans = np.array([m.span() for m in _ESCAPE.finditer(line)])
        inside = np.zeros(len(line) + 1, np.int64)
        np.add.at(inside, spans[:, 0] + 1, 1)
        np.add.at(inside, spans[:, 1], -1)
        keep = np.cumsum(inside[:-1]) == 0
        last = layer.last[begin:at].copy()
        last[spans[:, 0]] = last[spans[:, 1] - 1]
        yield Layer(_ESCAPE.sub(_character, line), layer.first[begin:at][keep], last[keep], (*layer.route, "escaped"))


def _unpacker(data: bytes) -> Callable | None:
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and data[1:2] in (b"\x01", b"\x5e", b"\x9c", b"\xda")):
        return lambda: zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor
    return lzma.LZMADecompressor if data[:6] == b"\xfd7zXZ\0" else None


def _unpacked(pieces: Iterator[bytes], unpacker: Callable) -> Iterator[bytes]:
    """Unpack as far as the data is sound, a piece at a time."""
    state = unpacker()
    for data in pieces:
        while not state.eof:
            try:
                out = state.decompress(data, PIECE)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return
            data = getattr(state, "unconsumed_tail", b"")
            if out:
                yield out
            elif not data:
                break


def _opened(data: bytes) -> tuple[Iterator[bytes], int]:
    """The data in pieces, unpacked as often as it is packed, and how often that was. Data that unpacks to itself is left."""
    pieces, seen = iter([data]), set()
    while True:
        head = next(pieces, b"")
        pieces = chain([head], pieces)
        unpacker = _unpacker(head)
        if not unpacker or head in seen:
            return pieces, len(seen)
        seen.add(head)
        pieces = _unpacked(pieces, unpacker)


def _lines(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The same data in pieces that end where a line does."""
    rest: list[bytes] = []
    for piece in pieces:
        whole, end, more = piece.rpartition(b"\n")
        if end:
            yield b"".join([*rest, whole, end])
            rest = []
        rest.append(more)
    yield b"".join(rest)


def _decoded(layer: Layer) -> Iterator[Layer]:
    """What each run of base64 holds. A run may begin with up to three characters that are not part of it."""
    for found in _BASE64.finditer(layer.text):
        run = found[0].translate(_PLAIN)
        places = np.arange(*found.span())
        if len(run) < len(places):
            places = places[[c not in "\r\n" for c in found[0]]]
        for skip in range(4):
            digits = run[skip:]
            data = base64.b64decode(digits[: len(digits) - (len(digits) % 4 == 1)] + "=" * (-len(digits) % 4 % 3))
            pieces, packed = _opened(data)
            if packed:
                first, last = layer.first[found.start()], layer.last[found.end() - 1]
                for piece in _lines(pieces):
                    n = len(piece)
                    yield Layer(piece.decode("latin-1"), np.broadcast_to(first, n), np.broadcast_to(last, n), (*layer.route, "base64", *["packed"] * packed))
                continue
            codes = np.frombuffer(data, np.uint8)
            byte = np.flatnonzero(codes)  # without the zeros of wide characters
            first, last = layer.first[places[skip + byte * 8 // 6]], layer.last[places[skip + (byte * 8 + 7) // 6]]
            yield Layer(codes[byte].tobytes().decode("latin-1"), first, last, (*layer.route, "base64"))


def _matches(text: str) -> Iterator[tuple[int, int, int]]:
    for order, kind in enumerate(KINDS):
        for found in kind.pattern.finditer(text):
            if len(found[kind.counted]) >= kind.least:
                yield found.start(), order, found.end()


def find_secrets(text: str) -> list[tuple[int, int, int, str, str]]:
    """Secrets of a text as (start, number of the kind, end, kind, layers), sorted.

    Positions are code points from 0, the end exclusive. ``layers`` is empty for
    a secret in the text itself; others say how they were wrapped, outermost
    first, such as ``base64>packed``, and have the place of their wrapped form.
    A secret that several layers show at one place is listed once.
    """
    found = {match: () for match in _matches(text)}
    if _ESCAPE.search(text) or _BASE64.search(text):
        whole = np.arange(len(text))
        todo, seen = [iter([Layer(text, whole, whole, ())])], set()
        while todo:
            layer = next(todo[-1], None)
            if layer is None:
                todo.pop()
                continue
            if not layer.text or (known := (hash(layer.text), len(layer.text), int(layer.first[0]), int(layer.last[-1]))) in seen:
                continue
            seen.add(known)
            if layer.route:
                for start, order, end in _matches(layer.text):
                    found.setdefault((int(layer.first[start]), order, int(layer.last[end - 1]) + 1), layer.route)
            todo.append(chain(_unescaped(layer), _decoded(layer)))
    return [(start, order, end, KINDS[order].name, ">".join(route)) for (start, order, end), route in sorted(found.items())]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ["start", "order", "end", "kind", "layers"]
    kind = pa.list_(pa.struct(list(zip(fields, [pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.string()], strict=True))))
    for batch in batches:
        found = [[dict(zip(fields, one, strict=True)) for one in find_secrets(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` for each row of ``docs``: the secrets of its text, see :func:`find_secrets`.

    Null and empty texts have none; repeated rows are searched each; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_searched, f"doc_id long, found {FOUND}")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document of the corpus: counts by kind and places of those in plain sight, and all places."""
    plain = F.filter("found", lambda s: s["layers"] == "")
    count = lambda name: F.size(F.filter(plain, lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return secrets(corpus(spark, data_dir)).select(
        "doc_id",
        *(count(kind.name) for kind in KINDS),
        F.sha2(_written(plain), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["layers"] != "")).cast("long").alias("n_wrapped"),
    )
