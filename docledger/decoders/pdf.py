"""Extract text from simple PDFs: uncompressed or Flate-compressed pages in a Windows-1252 font."""

import re
import zlib
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

_OBJECT_HEADER_PATTERN = rb"(?:[^se]++|(?!\bstream\r?\n|endobj).)*+"
_OBJECT_PATTERN = re.compile(
    rb"(?<!\d)(\d++)\s++\d++\s++obj\b(%s)(?:(stream)\r?\n|endobj|\Z)"
    % _OBJECT_HEADER_PATTERN
)
_DIRECT_LENGTH_PATTERN = re.compile(rb"/Length\s+(\d++)(?!\s+\d+\s+R)")
_STREAM_END_PATTERN = re.compile(rb"\s*endstream")
# Match a string without escapes or nesting, plus its Tj and optional T* operator, as one token.
_TOKEN_PATTERN = re.compile(
    rb"\(([^()\\]*+)\)\s*+Tj(?:\s++T\*)?(?![A-Za-z'\"*])"
    rb"|%[^\r\n]*|<<|<[0-9A-Fa-f\s]*>|\(|/[^\s()<>\[\]/%]*|[A-Za-z'\"*]+"
)
_REFERENCE_PATTERN = re.compile(rb"(\d+)\s+\d+\s+R")
_STRING_DELIMITER_PATTERN = re.compile(rb"\\.|[()]", re.S)
_ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", re.S)
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_CP1252_CHARMAP = bytes(range(256)).decode("cp1252", "replace")
_SHOW_TEXT_OPERATORS = (b"Tj", b"TJ", b"'", b'"')


class _PdfObject(NamedTuple):
    head: bytes
    stream: bytes


def decode_pdf(content: bytes) -> list[list[str]]:
    """Extract the text strings of each page, in page tree order."""
    if not content.startswith(b"%PDF"):
        raise ValueError("not a PDF")
    if not content.rstrip(b"\0\t\n\f\r ").endswith(b"%%EOF"):
        raise ValueError("the PDF is cut off")
    if _get_references(content[content.rfind(b"endobj") :], b"Encrypt"):
        raise ValueError("the PDF is password protected")
    objects = dict(_iter_objects(content))
    pages = []
    for page in _iter_page_contents(
        objects, _get_references(content[content.rfind(b"/Root") :], b"Root")
    ):
        stream = b"\n".join(
            _decompress_stream(objects[obj_id])
            for obj_id in _get_references(page, b"Contents")
        )
        pages.append(
            [
                charmap_decode(text, "strict", _CP1252_CHARMAP)[0]
                for text in _extract_text_strings(stream)
            ]
        )
    return pages


def _iter_objects(content: bytes) -> Iterator[tuple[int, _PdfObject]]:
    position = 0
    while match := _OBJECT_PATTERN.search(content, position):
        position = start = match.end()
        if match[3]:
            length_match = _DIRECT_LENGTH_PATTERN.search(match[2])
            position += int(length_match[1]) if length_match else 0
            if not _STREAM_END_PATTERN.match(content, position):
                position = content.index(b"endstream", start)
        yield int(match[1]), _PdfObject(match[2], content[start:position])


def _get_references(header: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced by the dictionary entry ``key``."""
    entry = _entry_pattern(key).search(header)
    return (
        [int(obj_id) for obj_id in _REFERENCE_PATTERN.findall(entry[1])]
        if entry
        else []
    )


@cache
def _entry_pattern(key: bytes) -> re.Pattern:
    return re.compile(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)")


def _iter_page_contents(
    objects: dict[int, _PdfObject], obj_ids: list[int]
) -> Iterator[bytes]:
    for obj_id in obj_ids:
        if obj_id not in objects:
            raise ValueError("the page tree is compressed or damaged")
        # Remove visited nodes so that a cycle in the page tree raises an error.
        header = objects.pop(obj_id).head
        if re.search(rb"/Type\s*/Page\b", header):
            yield header
        else:
            yield from _iter_page_contents(
                objects,
                _get_references(header, b"Kids") or _get_references(header, b"Pages"),
            )


def _decompress_stream(obj: _PdfObject) -> bytes:
    if b"/Filter" not in obj.head:
        return obj.stream
    decompressor = zlib.decompressobj()
    decompressed = decompressor.decompress(obj.stream)
    if not decompressor.eof:
        raise ValueError("a page is cut off")
    return decompressed


def _extract_text_strings(stream: bytes) -> Iterator[bytes]:
    operands, position = [], 0
    while match := _TOKEN_PATTERN.search(stream, position):
        token, position = match[0], match.end()
        if match.lastindex:
            yield b"".join(operands) + match[1]
            operands = []
        elif token == b"(":
            end = _find_string_end(stream, position)
            operands.append(_ESCAPE_PATTERN.sub(_unescape, stream[position:end]))
            position = end + 1
        elif token[:1] == b"<" and token != b"<<":
            digits = b"".join(token[1:-1].split()).decode()
            operands.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif token[:1] != b"%":
            if token in _SHOW_TEXT_OPERATORS:
                yield b"".join(operands)
            operands = []


def _find_string_end(stream: bytes, start: int) -> int:
    depth = 1
    for delimiter in _STRING_DELIMITER_PATTERN.finditer(stream, start):
        depth += (delimiter[0] == b"(") - (delimiter[0] == b")")
        if depth == 0:
            return delimiter.start()
    raise ValueError("a string is never closed")


def _unescape(escape: re.Match) -> bytes:
    octal, character = escape.groups(b"")
    return (
        bytes([int(octal, 8) % 256])
        if octal
        else _CONTROL_ESCAPES.get(character, character)
    )
