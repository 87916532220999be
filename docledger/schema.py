"""Document field definitions, and the data types and columns shared by all pipeline stages."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
MEASURE_TYPE = "decimal(18,4)"
MEASURE_SUM_TYPE = "decimal(28,4)"

DEFAULT_TOLERANCE = Decimal("0.02")

INVOICE = "invoice"
PURCHASE_ORDER = "purchase_order"
RECEIPT = "receipt"
OTHER = "other"
BUSINESS_TYPES = (INVOICE, PURCHASE_ORDER, RECEIPT)
SPEND_TYPES = (INVOICE, RECEIPT)

VALID = "VALID"


class Field(NamedTuple):
    """A field to extract. ``kind`` is string, date, number, integer or currency."""

    name: str
    kind: str
    meaning: str = ""


HEADER_FIELDS = (
    Field(
        "document_type", "string", "One of invoice, purchase_order, receipt and other"
    ),
    Field(
        "document_number",
        "string",
        "The number that the issuer filed this document under",
    ),
    Field(
        "invoice_number",
        "string",
        "Number of this invoice, or of the invoice being paid",
    ),
    Field(
        "purchase_order_number",
        "string",
        "Number of this order, or of the order being billed",
    ),
    Field("receipt_number", "string", "Number of this receipt"),
    Field("document_date", "date", "Day of issue"),
    Field("due_date", "date", "Last day to pay"),
    Field(
        "requested_ship_date", "date", "Day by which the goods should leave the seller"
    ),
    Field("currency", "currency", "ISO 4217 code of all amounts"),
    Field("seller_name", "string", "Party that supplies and is paid"),
    Field("buyer_name", "string", "Party that orders and pays"),
    Field("bill_to_address", "string", "Where the bill is sent"),
    Field("ship_to_address", "string", "Where the goods are sent"),
    Field(
        "payment_method",
        "string",
        "How it was paid, with at most four digits of any card",
    ),
    Field("payment_terms", "string", "Conditions of payment in the issuer's words"),
    Field("notes", "string", "Free remarks of the issuer"),
    Field("subtotal", "number", "Value of the items alone"),
    Field("tax_amount", "number", "All taxes together"),
    Field("shipping_amount", "number", "Cost of delivery"),
    Field("discount_amount", "number", "All reductions together, with either sign"),
    Field("total_amount", "number", "What is owed or was paid in the end"),
)

ITEM_FIELDS = (
    Field("line_number", "integer", "Number printed beside the item"),
    Field("description", "string", "What was bought"),
    Field("quantity", "number", "How many units"),
    Field("unit_price", "number", "Cost of one unit"),
    Field("amount", "number", "Cost of all units"),
)

HEADER_NAMES = tuple(field.name for field in HEADER_FIELDS)

# Maps each document type to the field that holds its identifying number.
NUMBER_FIELD_BY_TYPE = {
    INVOICE: "invoice_number",
    PURCHASE_ORDER: "purchase_order_number",
    RECEIPT: "receipt_number",
}

FILE_COLUMNS = (
    "document_id",
    "source_file_path",
    "source_file_name",
    "file_extension",
    "file_size_bytes",
    "source_modified_at",
)

TEXT = "text"
TABLE_ROW = "table_row"

ELEMENT_SCHEMA = (
    StructType()
    .add("index", IntegerType())
    .add("page", IntegerType())
    .add("type", StringType())
    .add("text", StringType())
)

PARSED_DOCUMENT_SCHEMA = (
    StructType()
    .add("page_count", IntegerType())
    .add("error", StringType())
    .add("elements", ArrayType(ELEMENT_SCHEMA))
)
