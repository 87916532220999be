"""Detect invoices at risk of duplicate payment even though their source files differ."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    struct,
    unix_date,
    upper,
    when,
)

from docledger.functions.keys import number_key, vendor_key
from docledger.operators.copies import get_valid_originals
from docledger.scaling.joins import lookup
from docledger.scaling.running import accumulate, max_before, sum_before
from docledger.schema import INVOICE
from docledger.sources.scratch import checkpoint

INVOICE_KEYS = ("vendor_key", "number_key")


def with_invoice_keys(invoices: DataFrame) -> DataFrame:
    """Add the :data:`INVOICE_KEYS` columns and drop invoices missing a vendor or a number."""
    keyed_invoices = invoices.select("*", vendor_key(), number_key())
    return keyed_invoices.filter((col("vendor_key") != "") & (col("number_key") != ""))


def find_duplicate_invoices(
    documents: DataFrame, *, deduplicated: bool = False
) -> DataFrame:
    """Return invoices that repeat an earlier file's vendor and number, with the original's ID."""
    invoices = checkpoint(
        with_invoice_keys(
            get_valid_originals(documents, INVOICE, deduplicated=deduplicated)
        ).select(
            *INVOICE_KEYS, "ingested_at", "document_id", "total_amount", "currency"
        )
    )
    earliest = F.min(struct("ingested_at", "document_id", "total_amount", "currency"))
    groups = invoices.groupBy(*INVOICE_KEYS).agg(
        earliest.alias("original"), count("*").alias("n")
    )
    duplicates = lookup(invoices, groups.filter(col("n") > 1), INVOICE_KEYS, "inner")
    has_same_total = col("total_amount") == col("original.total_amount")
    return duplicates.filter(col("document_id") != col("original.document_id")).select(
        "document_id",
        col("original.document_id").alias("original_document_id"),
        *INVOICE_KEYS,
        "total_amount",
        (has_same_total & equal_null("currency", "original.currency")).alias(
            "same_amount"
        ),
    )


def find_suspected_double_billing(documents: DataFrame, max_days: int = 7) -> DataFrame:
    """Find invoices that repeat a vendor, buyer and amount within ``max_days`` under another number.

    Duplicates are counted over a sliding window instead of with a self-join. Each invoice emits a +1
    event on its date and a -1 event when it leaves the window. Its duplicate count is the running
    count for the charge minus the running count for its own invoice number.
    """
    charge_keys = ["vendor_key", "buyer_key", "currency", "total_amount"]
    invoices = checkpoint(
        with_invoice_keys(get_valid_originals(documents, INVOICE))
        .withColumns(
            {"buyer_key": upper("buyer_name"), "day": unix_date("document_date")}
        )
        .select(*charge_keys, "number_key", "day", "document_id")
        .dropna()
        .filter(col("total_amount") > 0)
    )
    has_multiple_numbers = F.min("number_key") != F.max("number_key")
    candidate_charges = (
        invoices.groupBy(*charge_keys)
        .agg(has_multiple_numbers.alias("keep"))
        .filter("keep")
    )
    step = col("step")
    events = (
        lookup(invoices, candidate_charges, charge_keys, "left_semi")
        .withColumn("step", explode(lit([1, -1])))
        .withColumn("day", col("day") + when(step < 0, max_days + 1).otherwise(0))
    )

    sort_keys = ["day", "step", "document_id"]
    entry_event = when(step > 0, struct("day", "document_id", "number_key"))
    events = accumulate(
        events,
        charge_keys,
        sort_keys,
        recent=sum_before(step),
        last=max_before(entry_event),
    )
    # The most recent duplicate is the invoice just before the current run of equal invoice numbers.
    is_run_start = (step > 0) & (col("last.number_key") != col("number_key"))
    run_predecessor = when(is_run_start, col("last"))
    events = accumulate(
        events,
        [*charge_keys, "number_key"],
        sort_keys,
        resent=sum_before(step),
        twin=max_before(run_predecessor),
    )

    last_duplicate = coalesce(run_predecessor, "twin")
    duplicate_count = col("recent") - col("resent")
    return events.filter((step > 0) & (duplicate_count > 0)).select(
        "document_id",
        "vendor_key",
        "currency",
        "total_amount",
        duplicate_count.alias("twin_count"),
        last_duplicate["document_id"].alias("previous_document_id"),
        (col("day") - last_duplicate["day"]).alias("days_apart"),
    )
