"""Secret scan that also looks through encodings.

Three patterns are searched in a text as it stands.  Then a worklist unwraps what is
encoded: percent and backslash escapes are decoded line by line, base64 runs are decoded,
each alone and, where they go on in the next lines, joined, also from behind a path or a
hyphen that looks like a part of them; and compressed content is inflated piece by piece.  Bytes that are no text are replaced, so they hide nothing.  Every layer found is searched and unwrapped again
until nothing new turns up; a layer seen before at its place is not entered twice.  Each character of a
layer remembers the part of the document it came from, so every find has a place there;
behind base64 that is the whole run from where it was decoded.

Defined cases: null and empty texts hold nothing; finds are in order of start, then kind,
then end; repeated rows are scanned alike; other columns are left alone.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")

ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
ESCAPE_HINT = re.compile(r"%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: The next line of a wrapped base64 run, perhaps indented or quoted.
NEXT_LINE = re.compile(r"[ \t]?\r?\n[ \t>]*([A-Za-z0-9+/_-]+={0,2})")
#: Separators in paths and names, which are base64 characters too.
SEPARATOR = re.compile(r"[/_-]")
#: How base64 of a gzip or zlib stream begins.
PACKED = ("H4sI", "eAE", "eF4", "eJw", "eNo")
#: Bytes that are inflated at a time, which bounds a worker's memory.
PIECE = 1 << 20
#: Where inflated content can be cut: after bytes that are in no pattern or encoding, and
#: after lines that cannot be part of a wrapped run.
CUT = re.compile(rb"[^\t\n\r\x20-\x7e]+|\n(?<![A-Za-z0-9+/_-]{16}\n)(?<![A-Za-z0-9+/_-]{16}[ \t\r]\n)(?<![A-Za-z0-9+/_-]{16}[ \t]\r\n)")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("encoded", T.BooleanType())]))


def matches(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of every pattern match in a text as it stands."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in ACCESS.finditer(text)]
    return found + [(2, *m.span()) for m in HEX.finditer(text)]


def _unescape(run: str) -> str:
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
    return chr(int(run[2:], 16))


def _inflate(data: bytes, more: Iterator[bytes], rest: list[bytes]) -> Iterator[bytes]:
    """Content of the gzip or zlib stream that begins with ``data``; what follows the stream
    goes to ``rest``.  Data that cannot be inflated is given as it is."""
    stream = zlib.decompressobj(47)
    while not stream.eof:
        try:
            piece = stream.decompress(data, PIECE)
        except zlib.error:
            yield data
            yield from more
            return
        if piece:
            yield piece
        data = stream.unconsumed_tail or (b"" if len(piece) == PIECE else next(more, b""))
        if not data and len(piece) < PIECE:
            break
    rest.append(stream.unused_data)


def _content(chunks: Iterator[bytes], around: tuple[bytes, ...] = ()) -> Iterator[bytes]:
    """Bytes with all compressed streams in them, one after the other, inflated as often as
    needed.  ``around`` has the streams being inflated, since one can hold itself."""
    data = next(chunks, b"")
    while data:
        data = data if len(data) > 1 else data + next(chunks, b"")
        if (data[:2] != b"\x1f\x8b" and data[:1] != b"\x78") or data in around:
            yield data
            yield from chunks
            return
        rest: list[bytes] = []
        yield from _content(_inflate(data, chunks, rest), (*around, data))
        data = b"".join(rest) or next(chunks, b"")


def _decode(run: str) -> Iterator[str]:
    """What is behind a base64 run, in pieces that no secret or encoding crosses."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[:-1] if len(body) % 4 == 1 else body
    held = bytearray()
    for chunk in _content(iter([binascii.a2b_base64(body + "=" * (-len(body) % 4))])):
        held += chunk
        if len(held) > PIECE:
            end = 0
            for cut in CUT.finditer(held, len(held) - len(chunk)):
                end = cut.end()
            if end:
                yield held[:end].decode("utf-8", "replace")
                held = held[end:]
    yield held.decode("utf-8", "replace")


def _starts(run: str, end: int) -> set[int]:
    """Where to decode a run from: its start, and behind separators before ``end``.

    Four characters hold three bytes, so starts that are a multiple of four apart show the
    same text and the first one is enough; a compressed stream needs its exact start.
    """
    first = {0: 0}
    exact = set()
    for m in SEPARATOR.finditer(run, 0, max(0, min(end, len(run) - 16))):
        first.setdefault(m.end() % 4, m.end())
        if run.startswith(PACKED, m.end()):
            exact.add(m.end())
    return exact.union(first.values())


def _runs(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Base64 runs with their start, end and the length of their first line: each alone, and
    wrapped ones joined.

    A wrapped run's lines are equally long but for the last, and perhaps the first, which can
    begin within a line.  A word at the end of the line before looks like such a first
    part, so lines are joined both with it and without.
    """
    joined = 0
    for m in BASE64.finditer(text):
        yield m[0], *m.span(), len(m[0])
        if m.start() < joined:
            continue
        lines = [(m[0], *m.span())]
        while lines[-1][0][-1] != "=" and (len(lines) == 1 or len(lines[-1][0]) >= 16) and (n := NEXT_LINE.match(text, lines[-1][2])):
            lines.append((n[1], *n.span(1)))
        joined = lines[-1][2]
        first = 0
        groups = {(0, len(lines))}
        for i in range(1, len(lines) + 1):
            if i == len(lines) or len(lines[i][0]) != len(lines[first][0]):
                groups.add((first, min(i + 1, len(lines))))
                first = i
        for a, b in sorted(groups):
            if b - a > 1:
                yield "".join(line[0] for line in lines[a:b]), lines[a][1], lines[b - 1][2], len(lines[a][0])


def _layers(text: str, place: Callable[[int, int], tuple[int, int]]) -> Iterator[tuple[str, Callable[[int, int], tuple[int, int]]]]:
    """Decoded layers of a text, each with a function that places its parts in the document."""
    if ESCAPE_HINT.search(text):
        at = 0
        for line in text.split("\n"):
            if ESCAPE_HINT.search(line):
                out, origin, last = [], [], 0
                for m in ESCAPE.finditer(line):
                    out.append(line[last:m.start()])
                    origin += [place(at + i, at + i + 1) for i in range(last, m.start())]
                    plain = _unescape(m[0])
                    out.append(plain)
                    origin += [place(at + m.start(), at + m.end())] * len(plain)
                    last = m.end()
                out.append(line[last:])
                origin += [place(at + i, at + i + 1) for i in range(last, len(line))]
                yield "".join(out), lambda a, b, origin=origin: (origin[a][0], origin[b - 1][1])
            at += len(line) + 1
    for run, start, end, line in _runs(text):
        for skipped in sorted(_starts(run, line)):
            whole = place(start + skipped, end)
            for plain in _decode(run[skipped:]):
                if plain:
                    yield plain, lambda a, b, whole=whole: whole


def scan(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All finds in a text: kind, start, end, and whether an encoding hid it."""
    text = text or ""
    base = set(matches(text))
    hidden, seen, work = set(), set(), [_layers(text, lambda a, b: (a, b))]
    while work:
        layer, place = next(work[-1], (None, None))
        if layer is None:
            work.pop()
            continue
        known = (hashlib.blake2b(layer.encode("utf-8", "surrogatepass"), digest_size=16).digest(), place(0, len(layer)))
        if known in seen:
            continue
        seen.add(known)
        hidden |= {(kind, *place(a, b)) for kind, a, b in matches(layer)}
        work.append(_layers(layer, place))
    # What a single line gives away is part of the find in the lines joined.
    wrapped = [find for find in hidden if "\n" in text[find[1]:find[2]]]
    hidden = {(k, a, b) for k, a, b in hidden if not any(k == kind and start <= a and b <= end and b - a < end - start for kind, start, end in wrapped)}
    finds = [(start, kind, end, False) for kind, start, end in base] + [(start, kind, end, True) for kind, start, end in hidden - base]
    return [(KINDS[kind], start, end, encoded) for start, kind, end, encoded in sorted(finds)]


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every find replaced by a mark; null stays null."""
    out, last = [], 0
    for _, start, end, _ in scan(text):
        if start >= last:
            out += [text[last:start], mark]
        last = max(last, end)
    return "".join([*out, text[last:]]) if out else text


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([scan(text) for text in texts], dtype=object)


@F.pandas_udf(T.StringType())
def without_secrets(texts: pd.Series) -> pd.Series:
    return pd.Series([redact(text) for text in texts], dtype=object)
