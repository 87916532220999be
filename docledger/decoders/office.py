"""Extract paragraphs from DOCX and PPTX files, and table rows from DOCX files."""

import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from xml.etree import ElementTree

_RELATIONSHIP_ID = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)
_WHITESPACE_BY_TAG = {"tab": "\t", "br": "\n"}
_BYTES_AT_ONCE = 16 << 10


def decode_docx(content: bytes) -> list[list[str]]:
    """Decode the document body as a single page, since DOCX has no fixed pagination."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return [
            list(_iter_lines(_stream_elements(archive, "word/document.xml", "p", "tr")))
        ]


def decode_pptx(content: bytes) -> list[list[str]]:
    """Decode each slide as one page, in presentation order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        paths_by_id = {
            rel.get("Id"): posixpath.normpath(
                posixpath.join("/ppt", rel.get("Target"))
            )[1:]
            for rel in _read_xml_part(archive, "ppt/_rels/presentation.xml.rels")
        }
        slides = _read_xml_part(archive, "ppt/presentation.xml").iterfind(
            "{*}sldIdLst/{*}sldId"
        )
        slide_paths = [paths_by_id[slide.get(_RELATIONSHIP_ID)] for slide in slides]
        return [
            list(_iter_lines(_stream_elements(archive, path, "p")))
            for path in slide_paths
        ]


def _read_xml_part(archive: zipfile.ZipFile, path: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(path))


def _stream_elements(
    archive: zipfile.ZipFile, path: str, *tags: str
) -> Iterator[ElementTree.Element]:
    """Yield the outermost elements matching ``tags``, parsing incrementally to limit memory use."""
    parser = ElementTree.XMLPullParser(["start"])
    roots = []
    with archive.open(path) as stream:
        while chunk := stream.read(_BYTES_AT_ONCE):
            yield from _iter_outermost_elements(
                _detach_completed_elements(roots, tags), tags
            )
            parser.feed(chunk)
            start_events = list(parser.read_events())
            roots = roots or [node for _, node in start_events[:1]]
    parser.close()
    # The parser may defer events until it is closed.
    roots += [node for _, node in parser.read_events()]
    yield from _iter_outermost_elements(list(roots[0]), tags)


def _detach_completed_elements(
    nodes: Sequence[ElementTree.Element], tags: Sequence[str]
) -> list[ElementTree.Element]:
    """Detach and return fully parsed elements. Only the last node at each depth can be open."""
    completed = []
    while len(nodes) and _local_name(nodes[-1].tag) not in tags:
        nodes = nodes[-1]
        completed += nodes[:-1]
        del nodes[:-1]
    return completed


def _iter_outermost_elements(
    nodes: list[ElementTree.Element], tags: Sequence[str]
) -> Iterator[ElementTree.Element]:
    stack = nodes[::-1]
    while stack:
        node = stack.pop()
        if _local_name(node.tag) in tags:
            yield node
        else:
            stack += node[::-1]


@lru_cache(maxsize=1024)
def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _iter_lines(nodes: Iterable[ElementTree.Element]) -> Iterator[str]:
    for child in nodes:
        if _local_name(child.tag) == "p":
            yield "".join(_iter_text_runs(child))
        elif _local_name(child.tag) == "tr":
            yield " | ".join(
                " ".join(_iter_lines(cell))
                for cell in child
                if _local_name(cell.tag) == "tc"
            )
        else:
            yield from _iter_lines(child)


def _iter_text_runs(node: ElementTree.Element) -> Iterator[str]:
    for child in node:
        name = _local_name(child.tag)
        if name == "t":
            yield child.text or ""
        elif name in _WHITESPACE_BY_TAG:
            yield _WHITESPACE_BY_TAG[name]
        elif name not in ("pPr", "Fallback"):
            yield from _iter_text_runs(child)
