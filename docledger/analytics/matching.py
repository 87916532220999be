"""Invoice reconciliation summaries, computed without generating every invoice-order pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from docledger.functions import wildcards
from docledger.functions.keys import (
    normalize_document_number,
    non_blank,
    order_key,
    vendor_key,
)
from docledger.functions.measures import safe_divide
from docledger.functions.rules import first_matching_outcome
from docledger.operators.gold import is_valid, filter_by_type, valid_documents
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import first_per_key
from docledger.schema import INVOICE, PURCHASE_ORDER
from docledger.sources.scratch import checkpoint

STATUSES_BY_PRIORITY = (
    "MATCHED",
    "INVOICE_EXCEEDS_PO",
    "CURRENCY_MISMATCH",
    "VENDOR_MISMATCH",
    "PO_NOT_FOUND",
    "INVOICE_HAS_NO_PO_NUMBER",
)


def summarize_reconciliation(valid_docs: DataFrame) -> DataFrame:
    """Aggregate invoices by vendor, currency and best match status, counting each invoice once."""
    priority = array_position(lit(list(STATUSES_BY_PRIORITY)), col("match_status"))
    tiebreakers = (
        desc("total_amount"),
        asc_nulls_last("vendor_key"),
        asc_nulls_last("currency"),
    )
    invoices = first_per_key(
        get_best_match_statuses(valid_docs), ["document_id"], [priority, *tiebreakers]
    )
    summary = invoices.groupBy(
        "vendor_key", col("currency").alias("invoice_currency"), "match_status"
    ).agg(
        count("*").alias("invoice_count"), F.sum("total_amount").alias("invoice_amount")
    )
    # Each window partition holds only one row per status.
    total_invoices = F.sum("invoice_count").over(
        Window.partitionBy("vendor_key", "invoice_currency")
    )
    return summary.withColumn(
        "invoice_share", safe_divide("invoice_count", total_invoices)
    )


def get_best_match_statuses(valid_docs: DataFrame) -> DataFrame:
    """Return each distinct invoice row's best ``match_status`` across orders with its PO number.

    The best status depends only on the largest order with a compatible vendor and currency. Orders
    are therefore pre-aggregated to that maximum under a few join keys, and each invoice looks up its
    compatible keys. The cost stays linear under skew, even if one number is on a third of all rows.
    """
    documents = checkpoint(
        filter_by_type(valid_docs, INVOICE, PURCHASE_ORDER).select(
            "document_id",
            "document_type",
            order_key(),
            vendor_key(),
            "currency",
            "total_amount",
        )
    )
    join_keys = ["po_number", "vendors", "currencies"]
    max_order_totals = (
        filter_by_type(documents, PURCHASE_ORDER)
        .withColumn("vendors", explode(wildcards.index_keys_for("vendor_key")))
        .withColumn("currencies", explode(wildcards.index_keys_for("currency")))
        .groupBy(*join_keys)
        .agg(F.max("total_amount").alias("order_total"))
    )

    def get_max_order_total(match_level: str) -> Column:
        return F.max(when(col("agreement") == match_level, col("order_total")))

    status_rules = {
        "INVOICE_HAS_NO_PO_NUMBER": isnull("po_number"),
        "PO_NOT_FOUND": get_max_order_total("number").isNull(),
        "VENDOR_MISMATCH": get_max_order_total("vendor").isNull(),
        "CURRENCY_MISMATCH": get_max_order_total("currency").isNull(),
        "INVOICE_EXCEEDS_PO": col("total_amount") > get_max_order_total("currency"),
    }
    return (
        lookup(
            _build_order_lookup_keys(filter_by_type(documents, INVOICE)),
            max_order_totals,
            join_keys,
        )
        .groupBy("document_id", "po_number", "vendor_key", "currency", "total_amount")
        .agg(first_matching_outcome(status_rules, "MATCHED").alias("match_status"))
    )


def diagnose_po_not_found(documents: DataFrame) -> DataFrame:
    """Return the cause and an example order for each referenced PO number missing from gold."""
    docs_with_po = checkpoint(
        filter_by_type(documents, INVOICE, PURCHASE_ORDER)
        .select(
            "document_id",
            "document_type",
            "validation_status",
            order_key(),
            upper("purchase_order_number").alias("specific_number"),
        )
        .filter(isnotnull("po_number"))
    )
    orders = filter_by_type(docs_with_po, PURCHASE_ORDER)
    unmatched = (
        filter_by_type(valid_documents(docs_with_po), INVOICE)
        .groupBy("po_number")
        .agg(count_distinct("document_id").alias("invoice_count"))
        .join(
            valid_documents(orders).select("po_number").distinct(),
            "po_number",
            "left_anti",
        )
    )
    po_number = col("po_number")
    normalized_number = non_blank(normalize_document_number("po_number"))
    # Map each cause to its order-side and invoice-side join keys.
    keys_by_cause = {
        "ORDER_REJECTED": (when(~is_valid(), po_number), po_number),
        "OTHER_NUMBER_FIELD": (when(is_valid(), col("specific_number")), po_number),
        "PUNCTUATION": (when(is_valid(), normalized_number), normalized_number),
    }
    for cause, (order_join_key, invoice_join_key) in keys_by_cause.items():
        example_orders = orders.groupBy(order_join_key.alias("sought")).agg(
            F.min("document_id").alias(cause)
        )
        unmatched = lookup(
            unmatched.withColumn("sought", invoice_join_key),
            example_orders.dropna(),
            ["sought"],
        )
    return unmatched.select(
        "po_number",
        "invoice_count",
        first_matching_outcome(
            {cause: isnotnull(cause) for cause in keys_by_cause}, "UNKNOWN"
        ).alias("cause"),
        coalesce(*keys_by_cause).alias("order_document_id"),
    )


def _build_order_lookup_keys(invoices: DataFrame) -> DataFrame:
    """Explode invoices into join keys per match level: PO number, plus vendor, plus currency."""
    wildcard = lit([wildcards.WILDCARD_KEY])
    vendor_keys = wildcards.lookup_keys_for("vendor_key")
    match_levels = {
        "number": (wildcard, wildcard),
        "vendor": (vendor_keys, wildcard),
        "currency": (vendor_keys, wildcards.lookup_keys_for("currency")),
    }
    lookup_keys = [
        struct(
            lit(level).alias("agreement"),
            vendors.alias("vendors"),
            currencies.alias("currencies"),
        )
        for level, (vendors, currencies) in match_levels.items()
    ]
    return (
        invoices.select(
            "*", inline_outer(when(isnotnull("po_number"), array(*lookup_keys)))
        )
        .withColumn("vendors", explode_outer("vendors"))
        .withColumn("currencies", explode_outer("currencies"))
    )
