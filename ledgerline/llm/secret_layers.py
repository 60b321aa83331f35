"""Find secrets in a text and in what is encoded inside it, layer by layer."""

from __future__ import annotations

import re
import zlib
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import islice
from typing import NamedTuple

import numpy as np

KINDS = ("assign", "access", "hex")
PIECE = 1 << 20
LARGEST_PIECE = 1 << 26
OVERLAP = 1 << 12

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SHORTEST_VALUE = 6

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#([0-9]{1,7});|&#[xX]([0-9A-Fa-f]{1,6});")
_SHORTEST_RUN = 16  # twelve bytes, as in token=abc123
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_BREAK = re.compile(r"[\t ]*(?:\r?\n|(?:\\r)?\\n)[\t ]*")
_WRAPPED = re.compile(
    rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{{16}}|[A-Za-z0-9+/_-]++{_BREAK.pattern}[A-Za-z0-9+/_-])"
    rf"[A-Za-z0-9+/_-]++(?:{_BREAK.pattern}[A-Za-z0-9+/_-]++)*+={{0,2}}")
_PACKED = re.compile(r"(?:(?<![A-Za-z0-9])|(?<=\\n))(?:H4s|e[A-P])")
_URL_SAFE = str.maketrans("-_", "+/")
_RUN_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=\r\n"
_TEXT = re.compile(rb"(?:[\0\t\n\r\x20-\x7E]++|[\xC2-\xF4][\x80-\xBF]{1,3}+)++")
_SHORTEST_TEXT = 12
_WIDE = re.compile(rb"(?:[^\0]\0{1,3}){4,}")
_BAD_BYTE = re.compile("[\uDC80-\uDCFF]")
_UNREADABLE = re.compile("[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F-\\x9F\uFFFD]")


class Span(NamedTuple):
    """A secret's place in the original text, in code points, and how many layers deep it lay."""

    kind: str
    start: int
    end: int
    depth: int


class Layer(NamedTuple):
    """A decoded text; character ``k`` stems from ``starts[k]`` to ``ends[k]`` of the original.

    ``run`` marks what was decoded from one base64 run alone. ``inline`` marks a text in
    which decoded runs stand in their old places; each of their characters stems from
    the whole run.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    depth: int
    run: bool = False
    inline: bool = False

    def in_one_run(self, start: int, end: int) -> bool:
        """Whether an inline text's stretch lies in a single run, which is also searched alone."""
        return self.inline and self.starts[start] == self.starts[end - 1] and self.ends[start] == self.ends[end - 1]


def plain_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets that stand openly in the text: leftmost, not overlapping, for each kind."""
    for match in _ASSIGN.finditer(text):
        if match.end(1) - match.start(1) >= _SHORTEST_VALUE:
            yield "assign", match.start(), match.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for match in pattern.finditer(text):
            yield kind, match.start(), match.end()


def _layer_secrets(layer: Layer) -> Iterator[tuple[str, int, int]]:
    """The layer's secrets by their places in the original text.

    Secrets of a kind share out the readable text around them in a base64 run, so that
    no torn code is left of it.
    """
    hits = list(plain_secrets(layer.text))
    odd = [-1, *(x.start() for x in _UNREADABLE.finditer(layer.text)), len(layer.text)] if hits and layer.run else []
    for k, (kind, start, end) in enumerate(hits):
        if layer.in_one_run(start, end):
            continue
        if layer.run:
            after = int(np.searchsorted(odd, start))
            if k == 0 or hits[k - 1][0] != kind or hits[k - 1][2] <= odd[after - 1]:
                start = odd[after - 1] + 1
            following = hits[k + 1][1] if k + 1 < len(hits) and hits[k + 1][0] == kind else len(layer.text)
            end = min(odd[after], following)
        yield kind, int(layer.starts[start]), int(layer.ends[end - 1])


def _text(data: bytes) -> tuple[str, np.ndarray]:
    """The bytes as text, and the first byte of each character.

    Bytes that aren't UTF-8 become U+FFFD. Zeros that pad the characters of UTF-16 and
    UTF-32 are left out.
    """
    at = np.arange(len(data))
    if _WIDE.search(data):
        values, kept = np.frombuffer(data, np.uint8), np.ones(len(data), bool)
        for match in _WIDE.finditer(data):
            kept[match.start():match.end()] = values[match.start():match.end()] != 0
        data, at = values[kept].tobytes(), at[kept]
    text = data.decode("utf-8", "surrogateescape")
    if len(text) < len(data) or not text.isascii():
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        sizes[(codes >= 0xDC80) & (codes < 0xDD00)] = 1
        at = at[np.cumsum(sizes) - sizes]
    return _BAD_BYTE.sub("\uFFFD", text), at


def _texts(data: bytes) -> Iterator[tuple[str, np.ndarray]]:
    """The stretches of text in the data, other bytes left out; none is too short for a secret.

    A secret has no byte outside of such a stretch, in whatever way it is encoded there.
    """
    for match in _TEXT.finditer(data):
        if match.end() - match.start() >= _SHORTEST_TEXT:
            text, at = _text(match[0])
            yield text, at + match.start()


def _replaced(layer: Layer, pattern: re.Pattern,
              decode: Callable[[re.Match], tuple[str, np.ndarray, np.ndarray] | None]) -> Layer | None:
    """The layer with each match decoded in place; None if nothing was.

    ``decode`` returns a text and the first and last place in the match that each of its
    characters stems from.
    """
    text, starts, ends, done = [], [], [], 0
    for match in pattern.finditer(layer.text):
        decoded = decode(match)
        if decoded is not None:
            a, b = match.span()
            text += [layer.text[done:a], decoded[0]]
            starts += [layer.starts[done:a], layer.starts[a + decoded[1]]]
            ends += [layer.ends[done:a], layer.ends[a + decoded[2]]]
            done = b
    if not text:
        return None
    return layer._replace(text="".join([*text, layer.text[done:]]), starts=np.concatenate([*starts, layer.starts[done:]]),
                          ends=np.concatenate([*ends, layer.ends[done:]]), depth=layer.depth + 1)


def _from_percent(match: re.Match) -> tuple[str, np.ndarray, np.ndarray]:
    data = bytes.fromhex(match[0].replace("%", ""))
    text, at = _text(data)
    return text, at * 3, np.append(at[1:], len(data)) * 3 - 1


def _from_escape(match: re.Match) -> tuple[str, np.ndarray, np.ndarray] | None:
    code = int(match[3]) if match[3] else int(match[1] or match[2] or match[4], 16)
    if code >= 0x110000 or 0xD800 <= code < 0xE000:
        return None
    return chr(code), np.array([0]), np.array([len(match[0]) - 1])


def _is_packed(data: bytes) -> bool:
    """Whether the data starts like gzip or zlib."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0)


def _inflated(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Undo gzip or zlib compression, member after member, as far as the data is sound."""
    engine, data = None, b""
    for part in (chunk[at:at + OVERLAP] for chunk in chunks for at in range(0, len(chunk), OVERLAP)):
        data, full = data + part, False
        while data or full:
            if engine is None:
                data = data.lstrip(b"\0")
                if len(data) < 2:
                    break
                if not _is_packed(data):
                    return
                engine = zlib.decompressobj(wbits=47)
            try:
                out = engine.decompress(data, PIECE)
            except zlib.error:
                return
            yield out
            full, data = len(out) == PIECE, engine.unconsumed_tail
            if engine.eof:
                engine, full, data = None, False, engine.unused_data


def _unpacked(chunks: Callable[[], Iterator[bytes]]) -> Iterator[bytes]:
    """All of the data in pieces of bounded size, then what is compressed in it once more.

    A piece starts with the end of the one before, back to the start of a base64 run
    that reaches there unless the run exceeds ``LARGEST_PIECE``.
    """
    parts, size, most, head = [], 0, PIECE, b""
    for chunk in chunks():
        head = head if len(head) > 1 else head + chunk[:2]
        parts.append(chunk)
        size += len(chunk)
        if size >= most:
            piece = b"".join(parts)
            yield piece
            cut = min(len(piece) - OVERLAP, len(piece.rstrip(_RUN_BYTES)))
            parts = [piece[cut if len(piece) - cut < LARGEST_PIECE else -OVERLAP:]]
            size = len(parts[0])
            most = max(PIECE, size) + size
    if size:
        yield b"".join(parts)
    if _is_packed(head):
        yield from _unpacked(lambda: _inflated(chunks()))


def _from_base64(match: re.Match) -> tuple[str, np.ndarray, np.ndarray] | None:
    """A readable text to stand in the run's place."""
    body = match[0].rstrip("=").translate(_URL_SAFE)
    if len(body) % 4 == 1:
        return None
    data = b64decode(body + "=" * (-len(body) % 4))
    if _is_packed(data):
        pieces = list(islice(_unpacked(lambda: _inflated([data])), 2))
        data = pieces[0] if len(pieces) == 1 else data
    if not _TEXT.fullmatch(data):
        return None
    text, _ = _text(data)
    if _UNREADABLE.search(text):
        return None
    return text, np.zeros(len(text), int), np.full(len(text), len(match[0]) - 1)


def _runs(layer: Layer) -> Iterator[Layer]:
    """What each base64 run holds, its lines joined, as layers of their own.

    A run may start with a path or a word that isn't part of the code, so it is
    decoded from each of its first four characters. Compressed data is looked for
    at its start and after line breaks and punctuation.
    """
    for match in _WRAPPED.finditer(layer.text):
        a, b = match.span()
        if layer.in_one_run(a, b):
            continue
        kept = np.ones(b - a, bool)
        for gap in _BREAK.finditer(match[0]):
            kept[slice(*gap.span())] = False
        places = a + np.flatnonzero(kept)
        body = _BREAK.sub("", match[0]).rstrip("=").translate(_URL_SAFE)
        if len(body) < _SHORTEST_RUN:
            continue
        packed = np.searchsorted(places, [a + x.start() for x in _PACKED.finditer(match[0])])
        for skipped in range(4):
            code = body[skipped:]
            code = code[:-1] if len(code) % 4 == 1 else code
            data = b64decode(code + "=" * (-len(code) % 4))
            for text, at in _texts(data):
                first = skipped + at // 3 * 4
                yield Layer(text, layer.starts[places[first]],
                            layer.ends[places[np.minimum(first + 3, len(places) - 1)]], layer.depth + 1, run=True)
            for start in packed[packed % 4 == skipped]:
                inner = data[(start - skipped) // 4 * 3:]
                if _is_packed(inner):
                    for piece in _unpacked(partial(_inflated, [inner])):
                        for text, _ in _texts(piece):
                            yield Layer(text, np.broadcast_to(layer.starts[places[start]], len(text)),
                                        np.broadcast_to(layer.ends[b - 1], len(text)), layer.depth + 1, run=True)


def _inner_layers(layer: Layer) -> Iterator[Layer]:
    for pattern, decode in ((_PERCENT, _from_percent), (_ESCAPE, _from_escape), (_BASE64, _from_base64)):
        inner = _replaced(layer, pattern, decode)
        if inner is not None:
            yield inner._replace(inline=True) if decode is _from_base64 else inner
    yield from _runs(layer)


def secret_spans(text: str) -> list[Span]:
    """All secrets in the text and in its decoded layers, by start, then in order of ``KINDS``.

    Each way of decoding that changes a layer gives new ones, which are searched in
    turn unless the same text from the same place was read before, so the search ends
    once nothing new turns up. Layers are decoded only when their turn comes, and
    compressed data piece by piece, so that memory stays bounded. A secret in a layer is
    mapped back to the encoded characters that it stems from; one that also stands
    openly at the same place is listed once.
    """
    found = {key: 0 for key in plain_secrets(text)}
    places = np.arange(len(text) + 1)
    waiting, seen = [_inner_layers(Layer(text, places[:-1], places[1:], 0))], set()
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
        elif layer.text:
            mark = (blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(),
                    int(layer.starts[0]), int(layer.ends[-1]), layer.inline)
            if mark not in seen:
                seen.add(mark)
                for key in _layer_secrets(layer):
                    found[key] = min(found.get(key, layer.depth), layer.depth)
                waiting.append(_inner_layers(layer))
    spans = [Span(*key, depth) for key, depth in found.items()]
    return sorted(spans, key=lambda x: (x.start, KINDS.index(x.kind), x.end))
