"""Secrets in texts, in plain sight or below layers of encoding.

A worklist holds the layers of a text, first the text itself. Each layer is
searched for secrets and then unwrapped: percent escapes, Unicode escapes, and
runs of base64, which may hold text or compressed data. What comes out is a layer
of its own, until nothing new appears. A layer that has been seen at the same
place is not unwrapped again, so data that unpack to themselves end.

Every layer knows where its characters come from, so each secret is reported by
its place in the text as it stands. Compressed data has no such places: what lies
in it is reported by the whole run of base64 around it.
"""

from __future__ import annotations

import binascii
import bz2
import io
import lzma
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from hashlib import blake2b
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from flatbed.llm.frames import map_slices

#: Kinds of secrets, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
#: One of these stands in every match of `ASSIGN`; they are quicker to look for.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ASSIGNED_CHARS = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: One escaped character each: up to four bytes of UTF-8, or one or two units of UTF-16.
PERCENT = re.compile(
    r"%[C-Dc-d][0-9A-Fa-f]%[89ABab][0-9A-Fa-f]|%[Ee][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){2}"
    r"|%[Ff][0-7](?:%[89ABab][0-9A-Fa-f]){3}|%[0-9A-Fa-f]{2}"
)
UNICODE = re.compile(
    r"\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"
    r"|\\u[0-9A-Fa-f]{4}|\\U00[01][0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\x[0-9A-Fa-f]{2}"
)

#: A run of base64, or of its form for urls, with the lines right below it.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_CHARS = 16
#: Lines of at least this length belong to one run if all but the last are equally long.
WRAPPED_CHARS = 60

#: Compressed data is read in pieces of this many bytes, each with the end of the one before it.
PIECE, OVERLAP = 4 << 20, 64 << 10
#: Bytes unpacked for one text. Texts that hold more are marked as `unfinished`.
MOST_UNPACKED = 1 << 30


class Layer:
    """Text on the worklist: `above` maps its spans to the original text, `path` names the encodings around it."""

    __slots__ = ("text", "above", "path")

    def __init__(self, text: str, above: Callable[[int, int], tuple[int, int]], path: tuple[str, ...] = ()):
        self.text, self.above, self.path = text, above, path


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and stop of the secrets in plain sight; those of one kind do not overlap."""
    small = text.lower()
    if any(hint in small for hint in ASSIGN_HINTS):
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= ASSIGNED_CHARS:
                yield "assign", *match.span()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for match in pattern.finditer(text):
            yield kind, *match.span()


def percent_char(escape: str) -> str:
    data = bytes.fromhex(escape.replace("%", ""))
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")


def unicode_char(escape: str) -> str:
    units = re.findall(r"[0-9A-Fa-f]{2,}|(?<=\{)[0-9A-Fa-f]", escape)
    return "".join(chr(int(unit, 16)) for unit in units).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def unescape(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str], name: str) -> Layer | None:
    """The layer with all escapes of one kind decoded, or None if it has none."""
    parts, at, length = [], 0, 0
    # Where each decoded escape stands in the new text and in the layer, after an empty one at the start.
    starts, stops, begins, ends = (array("q", [0]) for _ in range(4))
    for match in pattern.finditer(layer.text):
        plain, decoded = layer.text[at : match.start()], decode(match[0])
        parts += [plain, decoded]
        starts.append(length + len(plain))
        length += len(plain) + len(decoded)
        stops.append(length)
        begins.append(match.start())
        at = match.end()
        ends.append(at)
    if not parts:
        return None

    def above(start: int, stop: int) -> tuple[int, int]:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, stop - 1) - 1
        start = begins[first] if start < stops[first] else ends[first] + start - stops[first]
        return layer.above(start, ends[last] + max(0, stop - stops[last]))

    return Layer("".join([*parts, layer.text[at:]]), above, (*layer.path, name))


class Inflated(io.RawIOBase):
    """Data in zlib's format or gzip's as a file that gives all it can, even if the end is missing."""

    def __init__(self, file: BinaryIO, bits: int = zlib.MAX_WBITS):
        self.file, self.bits, self.inner, self.rest = file, bits, zlib.decompressobj(bits), b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data:
            if self.inner.eof:
                self.rest, self.inner = self.inner.unused_data, zlib.decompressobj(self.bits)
            self.rest = self.rest or self.file.read(OVERLAP)
            if not self.rest:
                break
            data = self.inner.decompress(self.rest, len(buffer))
            self.rest = self.inner.unconsumed_tail
        buffer[: len(data)] = data
        return len(data)


#: First bytes of compressed data, the format's name, and what reads it.
FORMATS: list[tuple[bytes, str, Callable[[BinaryIO], BinaryIO]]] = [
    (b"\x1f\x8b\x08", "gzip", lambda file: Inflated(file, zlib.MAX_WBITS | 16)),
    (b"\x78\x01", "zlib", Inflated),
    (b"\x78\x5e", "zlib", Inflated),
    (b"\x78\x9c", "zlib", Inflated),
    (b"\x78\xda", "zlib", Inflated),
    (b"BZh", "bzip2", bz2.BZ2File),
    (b"\xfd7zXZ\x00", "xz", lzma.LZMAFile),
    (b"\x28\xb5\x2f\xfd", "zstd", lambda file: zstandard.ZstdDecompressor().stream_reader(file)),
]
BROKEN = (OSError, EOFError, zlib.error, lzma.LZMAError, zstandard.ZstdError)


def base64_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of base64, each as the places of its lines."""
    for match in BASE64.finditer(text):
        lines, at = [], match.start()
        for line in match[0].split("\n"):
            lines.append((at, at + len(line.rstrip("\r="))))
            at += len(line) + 1
        while lines:
            full, count = lines[0][1] - lines[0][0], 1
            while full >= WRAPPED_CHARS and count < len(lines) and lines[count - 1][1] - lines[count - 1][0] == full:
                if lines[count][1] - lines[count][0] > full:
                    break
                count += 1
            if full >= BASE64_CHARS:
                yield lines[:count]
            lines = lines[count:]


def from_base64(chars: str) -> bytes:
    chars = chars.replace("-", "+").replace("_", "/")
    chars = chars[: len(chars) - (len(chars) % 4 == 1)]
    return binascii.a2b_base64(chars + "=" * (-len(chars) % 4))


class Scan:
    """The worklist of one text: `found` has the path of each (start, kind, stop), empty for plain sight."""

    def __init__(self, text: str, most_unpacked: int = MOST_UNPACKED):
        self.left, self.unfinished = most_unpacked, False
        self.found: dict[tuple[int, int, int], str] = {}
        self.seen: set[tuple[int, int, bytes]] = set()
        waiting = [iter([Layer(text, lambda start, stop: (start, stop))])]
        while waiting:
            layer = next(waiting[-1], None)
            if layer is None:
                waiting.pop()
                continue
            for kind, start, stop in find_secrets(layer.text):
                start, stop = layer.above(start, stop)
                self.found.setdefault((start, KINDS.index(kind), stop), "/".join(layer.path))
            waiting.append(self.unwrap(layer))

    def is_new(self, place: tuple[int, int], data: bytes) -> bool:
        """Whether these bytes have not been unwrapped at this place before."""
        key = *place, blake2b(data, digest_size=16).digest()
        new = key not in self.seen
        self.seen.add(key)
        return new

    def unwrap(self, layer: Layer) -> Iterator[Layer]:
        """The layers right below one, each made when its turn comes."""
        if layer.path and not self.is_new(layer.above(0, len(layer.text)), layer.text.encode("utf-8", "replace")):
            return
        if "%" in layer.text and (inner := unescape(layer, PERCENT, percent_char, "url")):
            yield inner
        if "\\" in layer.text and (inner := unescape(layer, UNICODE, unicode_char, "unicode")):
            yield inner
        for lines in base64_runs(layer.text):
            inner = list(self.decoded(layer, lines))
            yield from inner
            if not inner and len(lines) == 1:
                # Such a run may be a path or a name of which only a part is encoded.
                start, stop = lines[0]
                for part in re.finditer(r"[A-Za-z0-9+]{16,}", layer.text[start:stop]):
                    if part.end() - part.start() < stop - start:
                        yield from self.decoded(layer, [(start + part.start(), start + part.end())])

    def decoded(self, layer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
        """What a run of base64 holds; nothing if that is neither text nor compressed."""
        data = from_base64("".join(layer.text[a:b] for a, b in lines))
        if any(data.startswith(head) for head, _, _ in FORMATS):
            yield from self.unpacked(data, layer.above(lines[0][0], lines[-1][1]), (*layer.path, "base64"))
            return
        try:
            text = data.decode()
        except UnicodeDecodeError:
            return

        def place(char: int) -> int:
            for a, b in lines:
                if char < b - a:
                    return a + char
                char -= b - a
            return lines[-1][1] - 1

        def above(start: int, stop: int) -> tuple[int, int]:
            first = len(text[:start].encode())
            last = first + len(text[start:stop].encode()) - 1
            return layer.above(place(first * 4 // 3), place(last * 4 // 3 + 1) + 1)

        yield Layer(text, above, (*layer.path, "base64"))

    def unpacked(self, data: bytes, place: tuple[int, int], path: tuple[str, ...]) -> Iterator[Layer]:
        """Compressed data, piece by piece, below as many formats as there are."""
        file = io.BufferedReader(io.BytesIO(data), OVERLAP)
        with suppress(*BROKEN):
            while kind := next(((name, read) for head, name, read in FORMATS if file.peek(8).startswith(head)), None):
                if not self.is_new(place, file.peek(OVERLAP)):
                    return
                file, path = io.BufferedReader(kind[1](file), OVERLAP), (*path, kind[0])
        before = b""
        for data in pieces(file):
            self.left -= len(data)
            if self.left < 0:
                self.unfinished = True
                return
            yield Layer((before + data).decode("utf-8", "replace"), lambda start, stop: place, path)
            before = data[-OVERLAP:]


def pieces(file: io.BufferedReader) -> Iterator[bytes]:
    """A file's bytes in pieces of bounded size; a damaged one ends where it can no longer be read."""
    held, size = [], 0
    with suppress(*BROKEN):
        while data := file.read1(OVERLAP):
            held.append(data)
            size += len(data)
            if size >= PIECE:
                yield b"".join(held)
                held, size = [], 0
    if held:
        yield b"".join(held)


def scan(docs: DataFrame, most_unpacked: int = MOST_UNPACKED) -> DataFrame:
    """One row for each row of `docs`: doc_id, secrets, unfinished.

    `secrets` lists kind, start, stop (characters, stop exclusive) and layers,
    the encodings around it, by start and then by kind. A secret that several
    layers show at one place is listed once. Null and empty texts have none.
    `unfinished` is true if compressed data in the text unpack to more than
    `most_unpacked` bytes, of which the rest was not searched.
    """
    kinds = pa.array(KINDS)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scans = [Scan(text or "", most_unpacked) for text in batch.column("text").to_pylist()]
        rows = [(*key, path) for each in scans for key, path in sorted(each.found.items())]
        start, kind, stop, layers = zip(*rows, strict=True) if rows else ((),) * 4
        ends = [0]
        for each in scans:
            ends.append(ends[-1] + len(each.found))
        values = [kinds.take(pa.array(kind, pa.int32())), pa.array(start, pa.int64()), pa.array(stop, pa.int64()), pa.array(layers, pa.string())]
        spans = pa.StructArray.from_arrays(values, names=["kind", "start", "stop", "layers"])
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)
        return pa.record_batch(
            [batch.column("doc_id"), found, pa.array([each.unfinished for each in scans])], names=["doc_id", "secrets", "unfinished"]
        )

    spans = "array<struct<kind: string, start: long, stop: long, layers: string>>"
    return map_slices(docs.select("doc_id", "text"), "text", run, f"doc_id long, secrets {spans}, unfinished boolean")
