"""Tests for decoding file bytes into text lines. All corrupt files are synthetic."""

import io
import subprocess
import sys
import tracemalloc
import zipfile
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.decoders.office import decode_docx, decode_pptx
from docledger.decoders.pdf import decode_pdf
from docledger.decoders.scans import CommandDecoder
from tests.builders import (
    docx,
    build_docx_from_body,
    pdf,
    build_pdf_from_content_streams,
    pptx,
)

WORDS = [*"()\\% <&", " | ", "€ä", "Tj", "endstream", "9 0 obj", "%%EOF", "7"]
LINES = st.lists(st.lists(st.sampled_from(WORDS), max_size=6).map("".join), max_size=5)
PAGES = st.lists(LINES, min_size=1, max_size=12)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(PAGES, st.booleans())
def test_pdf_round_trip(pages, compressed):
    assert decode_pdf(pdf(*pages, compressed=compressed)) == pages


@no_deadline
@given(LINES)
def test_docx_round_trip(lines):
    assert decode_docx(docx(lines)) == [lines]


@no_deadline
@given(PAGES)
def test_pptx_round_trip(slides):
    assert decode_pptx(pptx(*slides)) == slides


def test_pptx_table_cells_decode_as_separate_paragraphs():
    assert decode_pptx(pptx(["x | y"], tables=True)) == [["x", "y"]]


def test_pdf_decodes_all_string_notations():
    content_stream = (
        rb"BT (a (nested) \101\t\200) Tj % (comment) Tj"
        b"\n[(Ker) -20 (ned)] TJ <48 69> Tj (one\\\nline) ' /Span << /Alt (unseen) >> BDC ET"
    )
    assert decode_pdf(build_pdf_from_content_streams(content_stream)) == [
        ["a (nested) A\t€", "Kerned", "Hi", "oneline"]
    ]


def test_pdf_emits_literal_strings_only_on_exact_operator_match():
    content_stream = b"(a) (b) Tj T* (c) Tjx () Tj (d)Tj T*x (e) TjT* (f) % note\n Tj"
    assert decode_pdf(build_pdf_from_content_streams(content_stream)) == [
        ["ab", "", "d", "f"]
    ]


@pytest.mark.parametrize(
    ("decode", "build", "most"), [(decode_pdf, pdf, 2), (decode_docx, docx, 20)]
)
def test_python_calls_per_plain_text_line_are_bounded(decode, build, most):
    lines = [f"Total: {number}" for number in range(1_000)]
    events = []
    content = build(lines)
    assert decode(content) == [lines]
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        decode(content)
    finally:
        sys.setprofile(None)
    assert events.count("call") < most * len(lines)


@no_deadline
@given(LINES, st.integers(1, 200))
def test_office_decoding_is_independent_of_chunk_size(lines, chunk_size):
    with mock.patch("docledger.decoders.office._BYTES_AT_ONCE", chunk_size):
        assert decode_docx(docx(lines)) == decode_pptx(pptx(lines)) == [lines]


def test_pdf_tolerates_incorrect_stream_length():
    content = pdf(["text"], compressed=True).replace(b"/Length ", b"/Length 9")
    assert decode_pdf(content) == [["text"]]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (pdf(["text"])[:-4], "cut off"),
        (docx(["text"]), "not a PDF"),
        (pdf(["text"]).replace(b"/Kids [3", b"/Kids [2"), "page tree"),
        (pdf(["text"]).replace(b"/Root", b"/Encrypt 9 0 R /Root"), "password"),
    ],
    ids=["cut off", "misnamed", "loop", "encrypted"],
)
def test_unreadable_pdf_raises_descriptive_error(content, message):
    with pytest.raises(ValueError, match=message):
        decode_pdf(content)


def test_docx_preserves_tabs_and_ignores_tab_stops_and_deleted_text():
    body = (
        "<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr><w:r><w:t>a</w:t><w:tab/></w:r>"
        "<w:del><w:r><w:delText>x</w:delText></w:r></w:del>"
        "<w:hyperlink><w:r><w:t>b</w:t></w:r></w:hyperlink></w:p>"
    )
    assert decode_docx(build_docx_from_body(body)) == [["a\tb"]]


def test_large_docx_is_fully_decoded_with_bounded_memory():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        with archive.open("word/document.xml", "w") as part:
            part.write(b"<body>")
            for _ in range(270):
                part.write(b"<drawing>%s</drawing>" % (b"0" * (1 << 20)))
            part.write(b"<p><t>end</t></p></body>")
    tracemalloc.start()
    try:
        assert decode_docx(buffer.getvalue()) == [["end"]]
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def test_command_decoder_runs_subprocess_and_enforces_timeout():
    uppercase_decoder = CommandDecoder(
        [sys.executable, "-c", "import sys; print(sys.stdin.read().upper())"]
    )
    assert uppercase_decoder(b"one\ntwo\fthree\f") == [["ONE", "TWO"], ["THREE"]]
    with pytest.raises(subprocess.TimeoutExpired):
        CommandDecoder([sys.executable, "-c", "import time; time.sleep(60)"], 0.2)(b"")
