"""Find credentials in texts, also where they are encoded, and mask them.

A text is scanned as written.  Then a worklist unwraps it: percent escapes, backslash escapes, base64
runs, also over several lines, are replaced by what they stand for, each result is scanned again and
unwrapped further until nothing new appears.  Every layer keeps, for each character, the range of the
original text it came from, so a finding is reported where it stands in the original.

Compressed data can be far larger than the text that holds it.  It is inflated and scanned piece by
piece, and only the kinds of credentials in it are kept; each is reported at the whole compressed run.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_LENGTH = 6

# An escape character that was itself escaped many times loses all but the last of these at once.
_PERCENT = re.compile(r"(?:%(?:25)+(?=[0-9A-Fa-f]{2})|%[0-9A-Fa-f]{2})+")
_PERCENT_UNIT = re.compile(r"%(?:25)+\Z|%[0-9A-Fa-f]{2}")
_BACKSLASH = re.compile(r"(?:\\(?:u005[Cc]|x5[Cc])+(?=u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BACKSLASH_UNIT = re.compile(r"\\(?:u005[Cc]|x5[Cc])+\Z|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_BASE64_BLOCK = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
_BASE64_MORE = re.compile(r"[ \t]*(?:[A-Za-z0-9+/_-]+|[\r\n]+[ \t]*)*")
_NO_BASE64 = re.compile(r"[^A-Za-z0-9+/]+")
#: Compressed data is inflated and scanned in pieces of about this many characters.
PIECE = 1 << 19
#: Of every piece, this much is read again with the next: more than a credential needs to be told, also if encoded.
CARRIED = 1 << 12
#: Compressed data within compressed data is followed this deep, as some files inflate to new ones for ever.
MOST_LAYERS = 100


def findings(text: str) -> list[tuple[str, int, int]]:
    """Credentials in a text as (kind, start, end), in order of start, then of ``KINDS``."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return in_order(found)


def in_order(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def outermost(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The findings that lie in no other of their kind."""
    kept, reach = [], dict.fromkeys(KINDS, -1)
    for kind, s, e in sorted(found, key=lambda x: (x[1], -x[2])):
        if e > reach[kind]:
            reach[kind] = e
            kept.append((kind, s, e))
    return in_order(kept)


@dataclass
class Layer:
    """A text and, for each of its characters, the range of the original it came from."""

    text: str
    start: np.ndarray
    end: np.ndarray


def _decoded(data: bytes) -> tuple[str, list[int]] | None:
    """Bytes as text with each character's first byte; None if they are empty or not UTF-8."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return (text, np.cumsum([0] + [len(c.encode()) for c in text]).tolist()) if text else None


def _percent(run: str) -> tuple[str, list[int]]:
    units = _PERCENT_UNIT.findall(run)
    at = np.cumsum([0] + [len(u) for u in units]).tolist()
    data = bytes(int(u[1:3], 16) for u in units)
    text, cuts = _decoded(data) or (data.decode("latin-1"), range(len(data) + 1))
    return text, [at[k] for k in cuts]


def _backslash(run: str) -> tuple[str, list[int]] | None:
    units = _BACKSLASH_UNIT.findall(run)
    at = np.cumsum([0] + [len(u) for u in units]).tolist()
    codes = [int(u[2 : 6 if u[1] == "u" else 4], 16) for u in units]
    text, cuts, k = "", [], 0
    while k < len(codes):
        pair = 0xD800 <= codes[k] < 0xDC00 and k + 1 < len(codes) and 0xDC00 <= codes[k + 1] < 0xE000
        code = 0x10000 + ((codes[k] - 0xD800) << 10) + codes[k + 1] - 0xDC00 if pair else codes[k]
        text += "�" if 0xD800 <= code < 0xE000 else chr(code)
        cuts.append(at[k])
        k += 1 + pair
    return text, [*cuts, at[-1]]


def _is_compressed(data: bytes) -> bool:
    """Whether data starts like gzip or zlib."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0)


class ByteScan:
    """Adds to ``kinds`` what credentials stand in bytes that come in pieces, after inflating compressed ones.

    Inflated bytes may be compressed again.  ``outer`` holds how the layers around these bytes begin: data that inflates
    to itself, or to ever new layers beyond ``MOST_LAYERS``, is not followed further.
    """

    def __init__(self, kinds: set[str], outer: tuple[bytes, ...] = ()):
        self.kinds, self.text, self.decoder = kinds, TextScan(kinds), codecs.getincrementaldecoder("utf-8")("replace")
        self.head, self.inflater, self.plain, self.outer, self.inner = b"", None, False, outer, None

    def _inflated(self, piece: bytes) -> None:
        if piece and not self.inner:
            start = hashlib.sha256(piece).digest()
            self.inner = ByteScan(self.kinds, (*self.outer, start))
            self.inner.plain = start in self.outer or len(self.outer) >= MOST_LAYERS
        if piece:
            self.inner.feed(piece)

    def feed(self, data: bytes, last: bool = False) -> None:
        data, self.head = self.head + data, b""
        while data and len(self.kinds) < len(KINDS):
            if not self.plain and not self.inflater:
                if len(data) < 3 and not last:
                    self.head = data
                    return
                self.plain = not _is_compressed(data)
                self.inflater = None if self.plain else zlib.decompressobj(zlib.MAX_WBITS | 32)
            if self.plain:
                piece, data = data, b""
            else:
                try:
                    piece = self.inflater.decompress(data, PIECE)
                    data = self.inflater.unconsumed_tail
                    if len(piece) == PIECE and not data:
                        piece += self.inflater.decompress(b"")
                except zlib.error:
                    # Text may start like compressed data, and damaged data may go on readably.
                    self.plain = True
                    continue
                if self.inflater.eof:
                    data, self.inflater = self.inflater.unused_data, None
                self._inflated(piece)
                continue
            self.text.feed(self.decoder.decode(piece))
        if last:
            if self.inner:
                self.inner.feed(b"", True)
            self.text.feed(self.decoder.decode(b"", True), True)


class Base64Scan:
    """The same for base64 that comes in pieces, with or without line breaks."""

    def __init__(self, kinds: set[str]):
        self.bytes, self.rest = ByteScan(kinds), ""

    def feed(self, text: str, last: bool = False) -> None:
        text = self.rest + _NO_BASE64.sub("", text.replace("-", "+").replace("_", "/"))
        whole = len(text) // 4 * 4
        self.rest = text[whole:]
        data = base64.b64decode(text[:whole])
        if last and len(self.rest) > 1:
            data += base64.b64decode(self.rest + "=" * (4 - len(self.rest)))
        self.bytes.feed(data, last)


class TextScan:
    """The same for text that comes in pieces.  Base64 longer than a piece is decoded as it comes."""

    def __init__(self, kinds: set[str]):
        self.kinds, self.rest, self.long = kinds, "", []

    def feed(self, text: str, last: bool = False) -> None:
        if len(self.kinds) == len(KINDS):
            return
        if self.long:
            end = _BASE64_MORE.match(text).end()
            ended = last or end < len(text)
            for scan in self.long:
                scan.feed(text[:end], ended)
            self.long = [] if ended else self.long
        text = self.rest + text
        if len(text) < 2 * PIECE and not last:
            self.rest = text
            return
        base = findings(text)
        self.kinds.update(kind for kind, _, _ in base + encoded_findings(text, base))
        start, block = max(0, len(text) - CARRIED), None
        for block in _BASE64_BLOCK.finditer(text):
            pass
        if not last and block and block.start() < start and not text[block.end() :].strip():
            if len(text) - block.start() <= PIECE:
                start = block.start()
            elif not self.long:
                # The first line may be a word before the block.
                line = text.find("\n", block.start())
                self.long = [Base64Scan(self.kinds) for _ in range(1 + (line >= 0))]
                for scan, at in zip(self.long, (block.start(), line), strict=False):
                    scan.feed(text[at:])
        self.rest = text[start:]


def _base64(run: str) -> tuple[str, list[int]] | set[str] | None:
    """What base64 stands for or, if that is compressed, the kinds of credentials in it."""
    bare = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(bare) % 4 == 1:
        return None
    try:
        data = base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except binascii.Error:
        return None
    if found := _decoded(data):
        return found[0], [min(len(run), 4 * k // 3) for k in found[1][:-1]] + [len(run)]
    if not _is_compressed(data):
        return None
    kinds: set[str] = set()
    ByteScan(kinds).feed(data, True)
    return kinds


def _runs(pattern: re.Pattern, decode: Callable) -> Callable:
    """A decoder of texts from one of runs: the places of each run's characters, and what it stands for."""

    def pieces(text: str) -> Iterator[tuple[np.ndarray, tuple[str, list[int]] | set[str]]]:
        for m in pattern.finditer(text):
            if found := decode(m[0]):
                yield np.arange(*m.span()), found

    return pieces


def _wrapped_base64(text: str) -> Iterator[tuple[np.ndarray, tuple[str, list[int]] | set[str]]]:
    """Base64 that goes on over several lines, which are equally long but for the first and the last."""
    for m in _BASE64_BLOCK.finditer(text):
        lines = [x.span() for x in _BASE64_LINE.finditer(text, *m.span())]
        size, k = [e - s for s, e in lines], 0
        while k < len(lines) - 1:
            end = k + 2
            while end < len(lines) and size[k + 1] == size[end - 1] >= max(size[end], size[k]):
                end += 1
            # A word before or after the block may look like a line of it.
            for first, last in ((k, end), (k, end - 1), (k + 1, end), (k + 1, end - 1)):
                if last - first > 1 and (found := _base64("".join(text[s:e] for s, e in lines[first:last]))):
                    yield np.concatenate([np.arange(s, e) for s, e in lines[first:last]]), found
                    end = last + 1
                    break
            k = end - 1


_DECODERS = (_runs(_PERCENT, _percent), _runs(_BACKSLASH, _backslash), _runs(_BASE64, _base64), _wrapped_base64)


def _unwrapped(layer: Layer, pieces: Callable) -> tuple[Layer | None, list[tuple[str, int, int]]]:
    """The layer with every run of one encoding replaced by its meaning, and findings in compressed runs.

    The layer is None if nothing was replaced; compressed runs stay as they are.
    """
    texts, starts, ends, packed, at = [], [], [], [], 0
    for places, found in pieces(layer.text):
        s, e = int(places[0]), int(places[-1]) + 1
        if isinstance(found, set):
            packed += [(kind, int(layer.start[s]), int(layer.end[e - 1])) for kind in sorted(found)]
            continue
        text, cuts = found[0], np.array(found[1])
        texts += [layer.text[at:s], text]
        starts += [layer.start[at:s], layer.start[places[cuts[:-1]]]]
        ends += [layer.end[at:s], layer.end[places[np.maximum(cuts[1:] - 1, cuts[:-1])]]]
        at = e
    if not texts:
        return None, packed
    return Layer("".join(texts) + layer.text[at:], np.concatenate([*starts, layer.start[at:]]), np.concatenate([*ends, layer.end[at:]])), packed


def encoded_findings(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Credentials that appear only in decoded layers, at their places in ``text``.

    A finding whose whole range is already known for its kind says nothing new and is left out.
    """
    if not any(p.search(text) for p in (_PERCENT, _BACKSLASH, _BASE64)):
        return []
    known, more = {kind: np.zeros(len(text), bool) for kind in KINDS}, []
    for kind, s, e in base:
        known[kind][s:e] = True
    seen = {text}
    work = [Layer(text, np.arange(len(text)), np.arange(1, len(text) + 1))]
    while work:
        layer = work.pop()
        for pieces in _DECODERS:
            inner, spans = _unwrapped(layer, pieces)
            if inner is not None and inner.text not in seen:
                seen.add(inner.text)
                work.append(inner)
                spans += [(kind, int(inner.start[s]), int(inner.end[e - 1])) for kind, s, e in findings(inner.text)]
            for kind, start, end in spans:
                if not known[kind][start:end].all():
                    known[kind][start:end] = True
                    more.append((kind, start, end))
    return outermost(more)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secrets(docs: DataFrame) -> DataFrame:
    """Add columns ``found`` and ``encoded``: credentials as written, and those only in decoded layers.

    Both are arrays of (kind, start, end), in characters with the end excluded, empty for NULL texts.
    Only doc_id and text are kept beside them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, encoded = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found.append(findings(text))
                encoded.append(encoded_findings(text, found[-1]))
            spans = [pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in row] for row in rows], _SPANS) for rows in (found, encoded)]
            yield pa.record_batch([*batch.columns, *spans], ["doc_id", "text", "found", "encoded"])

    spans = "array<struct<kind string, start long, end long>>"
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, f"doc_id long, text string, found {spans}, encoded {spans}")


def masked(text: str | None) -> str | None:
    """The text with every credential, also an encoded one, replaced by ``[secret]``."""
    if not text:
        return text
    base = findings(text)
    spans = sorted((s, e) for _, s, e in base + encoded_findings(text, base))
    parts, at = [], 0
    for s, e in spans:
        if s >= at:
            parts += [text[at:s], "[secret]"]
        at = max(at, e)
    return "".join([*parts, text[at:]]) if spans else text


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with credentials in ``text`` masked, all other columns and rows as they are.

    An ``n_chars`` column follows the new text.
    """
    mask = F.udf(masked, "string", useArrow=True)
    clean = docs.withColumn("text", mask("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
