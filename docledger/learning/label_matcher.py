"""A lightweight local extraction model that also serves as an example of the model interface."""

import hashlib
import re
import unicodedata
from collections.abc import Sequence

from docledger.operators.model_extraction import ExtractionSchema
from docledger.schema import (
    INVOICE,
    OTHER,
    NUMBER_FIELD_BY_TYPE,
    PURCHASE_ORDER,
    RECEIPT,
)
from docledger.sources.vocabulary import Vocabulary

_LABEL_END_PATTERN = re.compile(r":|\s\s")

# Maps characters that OCR often confuses to a canonical letter.
_OCR_CONFUSABLES = str.maketrans(
    {"0": "o", "1": "l", "i": "l", "5": "s", "8": "b", "c": "e"}
)

# Maps common currency symbols and names to ISO 4217 codes.
_CURRENCY_ALIASES = {
    **dict.fromkeys(("$", "us$", "us dollar"), "USD"),
    **dict.fromkeys(("€", "euro"), "EUR"),
    **dict.fromkeys(("£", "pound sterling"), "GBP"),
    **dict.fromkeys(("c$", "canadian dollar"), "CAD"),
    **dict.fromkeys(("sfr", "swiss franc"), "CHF"),
    **dict.fromkeys(("¥", "yen"), "JPY"),
}


class LabelMatcher:
    """Extracts fields by matching normalized labels, tolerating OCR errors and missing colons.

    The document type is inferred from its number fields, so no title is needed. A receipt may
    reference an invoice and an invoice a purchase order, so types take precedence in that order.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._headers = {
            _normalize_label(label): f.name
            for label, f in vocabulary.header_labels.items()
        }
        self._columns = {
            _normalize_label(label): f.name
            for label, f in vocabulary.column_labels.items()
        }
        self.name = (
            "label-matcher-" + hashlib.sha256(repr(vars(self)).encode()).hexdigest()[:8]
        )

    def __call__(self, texts: Sequence[str], schema: ExtractionSchema) -> list[dict]:
        return [self._read(text) for text in texts]

    def _read(self, text: str) -> dict:
        fields, line_items, columns = {}, [], []
        for line in map(str.strip, text.split("\n")):
            if "|" in line:
                cells = [cell.strip() for cell in line.split("|")]
                if all(_normalize_label(cell) in self._columns for cell in cells):
                    columns = [self._columns[_normalize_label(cell)] for cell in cells]
                elif len(cells) == len(columns):
                    line_items.append(dict(zip(columns, cells, strict=True)))
            elif separator := _LABEL_END_PATTERN.search(line):
                field_name = self._headers.get(
                    _normalize_label(line[: separator.start()])
                )
                if field_name and (value := line[separator.end() :].lstrip(": ")):
                    fields.setdefault(field_name, value)
        if raw_currency := fields.get("currency"):
            fields["currency"] = _CURRENCY_ALIASES.get(
                raw_currency.lower(), raw_currency
            )
        candidate_types = (
            t
            for t in (RECEIPT, INVOICE, PURCHASE_ORDER)
            if NUMBER_FIELD_BY_TYPE[t] in fields
        )
        return {
            **fields,
            "document_type": next(candidate_types, OTHER),
            "line_items": line_items,
        }


def _normalize_label(label: str) -> str:
    decomposed = unicodedata.normalize("NFKD", label.strip().lower())
    unaccented = "".join(
        character for character in decomposed if not unicodedata.combining(character)
    )
    return unaccented.replace("rn", "m").translate(_OCR_CONFUSABLES)
