"""Builders for test rows and files. All names, numbers and amounts are synthetic."""

import hashlib
import io
import json
import zipfile
import zlib
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from docledger.operators.headers import validate_documents
from docledger.schema import PARSED_DOCUMENT_SCHEMA

BASE_TIMESTAMP = datetime(2024, 3, 10, 12, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
PARSED_SCHEMA = pa.schema(
    {
        "document_id": pa.string(),
        "source_file_path": pa.string(),
        "source_file_name": pa.string(),
        "file_extension": pa.string(),
        "file_size_bytes": pa.int64(),
        "source_modified_at": _TIMESTAMP_TYPE,
        "ingested_at": _TIMESTAMP_TYPE,
        "parsed_document": to_arrow_type(PARSED_DOCUMENT_SCHEMA),
        "parsed_at": _TIMESTAMP_TYPE,
    }
)
EXTRACTED_SCHEMA = pa.schema(
    [
        *PARSED_SCHEMA,
        ("extracted_document", pa.string()),
        ("extracted_at", _TIMESTAMP_TYPE),
    ]
)
REVIEWS_SCHEMA = (
    "document_id string, document_type string, document_number string, document_date date, "
    "seller_name string, total_amount decimal(18,2)"
)


def item(**changes) -> dict:
    """Build a line item whose default amount equals quantity times unit price."""
    fields = {
        "description": "small ring",
        "quantity": 4,
        "unit_price": 25,
        "amount": 100,
    }
    return {name: {"value": value} for name, value in (fields | changes).items()}


def invoice(**changes) -> str:
    """Build the extraction JSON for an invoice whose default amounts sum to its total of 110."""
    fields = {
        "document_type": "invoice",
        "document_number": "INV-1",
        "invoice_number": "INV-1",
        "purchase_order_number": "PO-1",
        "document_date": "2024-03-09",
        "currency": "USD",
        "seller_name": "Acme",
        "subtotal": 100,
        "tax_amount": 8,
        "shipping_amount": 5,
        "discount_amount": 3,
        "total_amount": 110,
    } | changes
    items = fields.pop("line_items", [item()])
    response = {name: {"value": value} for name, value in fields.items()}
    return json.dumps(
        {"response": response | {"line_items": items}}, ensure_ascii=False
    )


def order(**changes) -> str:
    """Build the extraction JSON for the purchase order that matches :func:`invoice`."""
    fields = {
        "document_type": "purchase_order",
        "document_number": "PO-1",
        "invoice_number": None,
    }
    return invoice(**(fields | changes))


def overrides_for_total(total: float) -> dict:
    """Return field overrides that make a document's amounts sum to ``total``."""
    null_amounts = dict.fromkeys(("tax_amount", "shipping_amount", "discount_amount"))
    return null_amounts | {"subtotal": total, "total_amount": total}


def file_row(path: str, **changes) -> dict:
    """Build a row with the file metadata columns common to all stored file records."""
    return {
        "document_id": hashlib.sha256(path.encode()).hexdigest(),
        "source_file_path": path,
        "source_file_name": path,
        "file_extension": "pdf",
        "file_size_bytes": 100,
        **dict.fromkeys(
            ("source_modified_at", "ingested_at", "parsed_at", "extracted_at"),
            BASE_TIMESTAMP,
        ),
    } | changes


def document(
    name: str, builder=invoice, day: int = 0, total: float = 100, **changes
) -> dict:
    """Build an extracted row with ``name`` as its ID and path, dated ``day`` days after 2024-01-01."""
    document_date = str(date(2024, 1, 1) + timedelta(day))
    fields = {
        "document_date": document_date,
        "buyer_name": "Us",
        **overrides_for_total(total),
        **changes,
    }
    return file_row(name, document_id=name, extracted_document=builder(**fields))


def receipt(name: str, paid_invoice_number: str, **changes) -> dict:
    """Build a :func:`document` row for a receipt that references ``paid_invoice_number``."""
    fields = {
        "document_type": "receipt",
        "invoice_number": paid_invoice_number,
        "purchase_order_number": None,
    }
    return document(name, **fields | changes)


def parsed_row(path: str, *pages: Sequence[str | None], **changes) -> dict:
    """Build a parsed row with the given text lines on each page."""
    lines = [(page, text) for page, texts in enumerate(pages, 1) for text in texts]
    elements = [
        (index, page, "table_row" if "|" in (text or "") else "text", text)
        for index, (page, text) in enumerate(lines)
    ]
    parsed_document = {"page_count": len(pages), "elements": elements}
    return file_row(path, **({"parsed_document": parsed_document} | changes))


def build_parsed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), PARSED_SCHEMA))


def build_extracted_table(*rows: dict | str | None) -> pa.Table:
    """Build an Arrow table, wrapping each raw extraction in a row with its index as the path."""
    records = [
        (
            row
            if isinstance(row, dict)
            else file_row(f"{index:05d}", extracted_document=row)
        )
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, EXTRACTED_SCHEMA)


def build_extracted_df(spark: SparkSession, *rows: dict | str | None) -> DataFrame:
    return spark.createDataFrame(build_extracted_table(*rows))


def build_silver_df(spark: SparkSession, *rows: dict | str | None) -> DataFrame:
    return validate_documents(build_extracted_df(spark, *rows))


def reviews(spark: SparkSession, **labels: dict) -> DataFrame:
    """Build a DataFrame of manual review labels, keyed by document ID."""
    rows = [
        {"document_id": document_id, **fields} for document_id, fields in labels.items()
    ]
    return spark.createDataFrame(rows, REVIEWS_SCHEMA)


def write_extracted(path: Path, *rows: dict | str | None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_extracted_table(*rows), path)


def collect_column_by_path(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by source file path."""
    return [row[column] for row in df.orderBy("source_file_path").collect()]


def pdf(*pages: Sequence[str], compressed: bool = False) -> bytes:
    def encode_line(line: str) -> bytes:
        escaped = line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        return b"(" + escaped.encode("cp1252") + b") Tj T*\n"

    content_streams = [
        b"BT /F1 9 Tf\n" + b"".join(map(encode_line, lines)) + b"ET" for lines in pages
    ]
    return build_pdf_from_content_streams(*content_streams, compressed=compressed)


def build_pdf_from_content_streams(
    *content_streams: bytes, compressed: bool = False
) -> bytes:
    """Build a PDF with its objects reversed, so only the page tree gives the correct page order."""
    page_refs = b" ".join(
        b"%d 0 R" % (3 + 2 * page) for page in range(len(content_streams))
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] >>" % page_refs,
    ]
    for content in content_streams:
        stream = zlib.compress(content) if compressed else content
        codec = b"/Filter /FlateDecode" if compressed else b""
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d %s >>\nstream\n%s\nendstream" % (len(stream), codec, stream)
        )
    numbered_objects = [
        b"%d 0 obj\n%s\nendobj\n" % entry for entry in enumerate(objects, 1)
    ]
    return (
        b"%PDF-1.4\n"
        + b"".join(reversed(numbered_objects))
        + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"
    )


def docx(lines: Sequence[str]) -> bytes:
    return build_docx_from_body(
        "".join(_render_office_line("w", line) for line in lines)
    )


def build_docx_from_body(body: str) -> bytes:
    document_xml = f'<w:document xmlns:w="urn:w"><w:body>{body}</w:body></w:document>'
    return _build_zip_archive({"word/document.xml": document_xml})


def pptx(*slides: Sequence[str], tables: bool = False) -> bytes:
    """Build a PPTX with parts numbered in reverse, so only the slide list gives the correct order."""
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    part_numbers = range(len(slides), 0, -1)
    slide_ids = "".join(f'<p:sldId r:id="r{n}"/>' for n in part_numbers)
    relationships = "".join(
        f'<Relationship Id="r{n}" Target="slides/slide{n}.xml"/>' for n in part_numbers
    )
    parts = {
        "ppt/presentation.xml": (
            f'<p:all xmlns:p="urn:p" xmlns:r="{rels_namespace}"><p:sldIdLst>{slide_ids}</p:sldIdLst></p:all>'
        ),
        "ppt/_rels/presentation.xml.rels": f"<Relationships>{relationships}</Relationships>",
    }
    for number, lines in zip(part_numbers, slides, strict=True):
        body = "".join(_render_office_line("a", line, tables) for line in lines)
        parts[f"ppt/slides/slide{number}.xml"] = f'<sld xmlns:a="urn:a">{body}</sld>'
    return _build_zip_archive(parts)


def build_document_text_lines(
    title: str, number: str, total: str, *extra_lines: str
) -> list[str]:
    """Build the text lines of a single-item document using the plain English vocabulary."""
    return [
        title,
        f"{title} Number: {number}",
        "Date: Mar 9, 2024",
        "Currency: $",
        "Vendor: Acme",
        "Description | Qty | Price | Amount",
        "small ring | 4 | 25.00 | 100.00",
        "Subtotal: $100.00",
        f"Total: ${total}",
        *extra_lines,
    ]


def _render_office_line(prefix: str, line: str, tables: bool = True) -> str:
    def render_tag(name: str, body: str) -> str:
        return f"<{prefix}:{name}>{body}</{prefix}:{name}>"

    def render_paragraph(text: str) -> str:
        return render_tag(
            "p",
            "".join(
                render_tag("r", render_tag("t", escape(run)))
                for run in (text[:3], text[3:])
            ),
        )

    if not tables or " | " not in line:
        return render_paragraph(line)
    return render_tag(
        "tbl",
        render_tag(
            "tr",
            "".join(
                render_tag("tc", render_paragraph(cell)) for cell in line.split(" | ")
            ),
        ),
    )


def _build_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()
