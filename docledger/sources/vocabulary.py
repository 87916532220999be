"""Mappings from printed labels, column headers, titles and currencies to canonical values."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from docledger.schema import BUSINESS_TYPES, HEADER_FIELDS, ITEM_FIELDS, Field

# The vocabulary is manually maintained config embedded in the query plan, so its size is capped.
MAX_ENTRIES = 20_000


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables keyed by lowercase printed text."""

    header_labels: Mapping[str, Field]
    column_labels: Mapping[str, Field]
    titles: Mapping[str, str]
    currencies: Mapping[str, str]

    def __hash__(self) -> int:
        return hash(
            tuple(frozenset(mapping.items()) for mapping in vars(self).values())
        )

    @classmethod
    def from_tables(
        cls,
        field_labels: DataFrame | None = None,
        value_aliases: DataFrame | None = None,
    ) -> "Vocabulary":
        """Load a vocabulary from the two config tables, treating an omitted table as empty.

        ``field_labels`` has ``printed_label``, ``field_name``, ``field_type``, ``field_scope``
        (header or line) and optionally a ``description`` for models. ``value_aliases`` has
        ``printed_value``, ``field_name`` (document_type or currency) and ``meaning``.
        """
        labels = _collect_sorted_entries(field_labels)
        aliases = _collect_sorted_entries(value_aliases)

        def to_field(row: Row) -> Field:
            return Field(
                row.field_name, row.field_type, row.asDict().get("description") or ""
            )

        def get_labels(scope: str) -> dict[str, Field]:
            return {
                row.printed_label: to_field(row)
                for row in labels
                if row.field_scope == scope
            }

        def get_aliases(name: str) -> dict[str, str]:
            return {
                row.printed_value: row.meaning
                for row in aliases
                if row.field_name == name
            }

        return cls(
            get_labels("header"),
            get_labels("line"),
            get_aliases("document_type"),
            get_aliases("currency"),
        )

    @classmethod
    def plain_english(cls) -> "Vocabulary":
        """Build a baseline English vocabulary from field names and their common abbreviations."""

        def build_labels(fields: tuple[Field, ...]) -> dict[str, Field]:
            return {
                label: field
                for field in fields
                for label in (
                    field.name.replace("_", " "),
                    *_FIELD_ABBREVIATIONS.get(field.name, ()),
                )
            }

        return cls(
            header_labels=build_labels(HEADER_FIELDS),
            column_labels=build_labels(ITEM_FIELDS),
            titles={
                doc_type.replace("_", " "): doc_type for doc_type in BUSINESS_TYPES
            },
            currencies={"$": "USD", "€": "EUR", "£": "GBP"},
        )

    def extended(
        self,
        header: Mapping[str, Field] | None = None,
        line: Mapping[str, Field] | None = None,
    ) -> "Vocabulary":
        """Return a copy with added labels for existing or new fields, overriding duplicates."""
        return replace(
            self,
            header_labels={**self.header_labels, **(header or {})},
            column_labels={**self.column_labels, **(line or {})},
        )

    @property
    def header_fields(self) -> tuple[Field, ...]:
        """The standard header fields, followed by custom fields defined by header labels."""
        return _merge_fields(HEADER_FIELDS, self.header_labels.values())

    @property
    def item_fields(self) -> tuple[Field, ...]:
        """The standard line item fields, followed by custom fields defined by column labels."""
        return _merge_fields(ITEM_FIELDS, self.column_labels.values())


_FIELD_ABBREVIATIONS = {
    "invoice_number": ("invoice no",),
    "purchase_order_number": ("po number", "po no"),
    "receipt_number": ("receipt no",),
    "document_date": ("date",),
    "seller_name": ("seller", "vendor"),
    "buyer_name": ("buyer", "customer"),
    "bill_to_address": ("bill to",),
    "ship_to_address": ("ship to",),
    "payment_terms": ("terms",),
    "tax_amount": ("tax",),
    "shipping_amount": ("shipping", "freight"),
    "discount_amount": ("discount",),
    "total_amount": ("total",),
    "line_number": ("line",),
    "quantity": ("qty",),
    "unit_price": ("price",),
}


def _merge_fields(
    standard_fields: tuple[Field, ...], label_fields: Iterable[Field]
) -> tuple[Field, ...]:
    """Merge fields by name, keeping the first type and the last non-empty description."""
    fields = {field.name: field for field in standard_fields}
    for field in label_fields:
        existing = fields.get(field.name, field)
        fields[field.name] = existing._replace(
            meaning=field.meaning or existing.meaning
        )
    return tuple(fields.values())


def _collect_sorted_entries(df: DataFrame | None) -> list[Row]:
    rows = [] if df is None else df.take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(f"a vocabulary table may hold at most {MAX_ENTRIES} rows")
    return sorted(rows, key=lambda row: [value or "" for value in row])
