"""Decoders that convert a file's bytes into pages of text lines.

A decoder is any callable ``bytes -> pages``, where a page is a sequence of lines and the cells of a
table row are separated by ``|``. It raises an exception if the content cannot be decoded.
"""

from collections.abc import Callable, Mapping, Sequence

from docledger.decoders.office import decode_docx, decode_pptx
from docledger.decoders.pdf import decode_pdf

Decoder = Callable[[bytes], Sequence[Sequence[str]]]

TEXT_DECODERS: Mapping[str, Decoder] = {
    "pdf": decode_pdf,
    "docx": decode_docx,
    "pptx": decode_pptx,
}
