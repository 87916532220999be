"""Resolve cross-document references into invoice replacement chains and related-document clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    upper,
    when,
)

from docledger.functions.keys import (
    invoice_key,
    non_blank,
    replaced_invoice_key,
    vendor_key,
)
from docledger.operators.copies import get_valid_originals
from docledger.scaling.graphs import find_roots, build_token_edges, with_components
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import first_per_key
from docledger.schema import BUSINESS_TYPES, INVOICE, PURCHASE_ORDER, RECEIPT
from docledger.sources.scratch import checkpoint


def resolve_replacement_chains(
    documents: DataFrame, *, deduplicated: bool = False
) -> DataFrame:
    """Map each invoice number to the original invoice it replaces, directly or transitively.

    ``depth`` is the number of hops to the original. Chains that lead into a cycle have no original.
    """
    key_columns = ["vendor_key", "invoice_key"]
    documents = documents.withColumn("replaces_key", replaced_invoice_key())
    keyed_invoices = (
        get_valid_originals(documents, INVOICE, deduplicated=deduplicated)
        .select("*", vendor_key(), invoice_key())
        .filter((col("vendor_key") != "") & (col("invoice_key") != ""))
    )
    invoices = checkpoint(
        first_per_key(
            keyed_invoices, key_columns, ["ingested_at", "document_id"]
        ).select(*key_columns, "document_id", "replaces_key")
    )
    nodes = invoices.withColumn("node", struct(*key_columns))
    parents = nodes.selectExpr(
        "vendor_key", "invoice_key AS replaces_key", "node AS parent"
    )
    corrections = nodes.filter(isnotnull("replaces_key"))
    matched_corrections = lookup(
        corrections, parents, ["vendor_key", "replaces_key"], "inner"
    )
    edges = checkpoint(matched_corrections.select("node", "parent"))
    superseded = edges.filter("node != parent").selectExpr(
        "parent AS node", "true AS found"
    )

    roots = find_roots(edges).selectExpr("node", "struct(root, depth) AS walk")
    root_info = coalesce("walk", expr("struct(node AS root, 0L AS depth)"))
    return lookup(
        lookup(nodes, roots, ["node"]), superseded.distinct(), ["node"]
    ).select(
        *invoices.columns,
        root_info["root"]["invoice_key"].alias("original_key"),
        root_info["depth"].cast("int").alias("depth"),
        isnotnull("found").alias("is_superseded"),
    )


def cluster_related_documents(documents: DataFrame) -> DataFrame:
    """Group valid documents into connected components by shared order and invoice numbers."""
    originals = get_valid_originals(
        documents.withColumn("tokens", _reference_keys()), *BUSINESS_TYPES
    )
    nodes = checkpoint(
        originals.selectExpr("document_id AS node", "document_type", "tokens")
    )
    node_tokens = nodes.select("node", explode("tokens").alias("token"))
    node_components = with_components(
        nodes.drop("tokens"), build_token_edges(node_tokens)
    )

    type_by_alias = {
        "order_count": PURCHASE_ORDER,
        "invoice_count": INVOICE,
        "receipt_count": RECEIPT,
    }
    component_stats = node_components.groupBy("component").agg(
        F.min("node").alias("family_id"),
        count("*").alias("family_size"),
        *[
            count_if(col("document_type") == doc_type).alias(name)
            for name, doc_type in type_by_alias.items()
        ],
    )
    clustered_nodes = lookup(node_components, component_stats, ["component"], "inner")
    return clustered_nodes.drop("component").withColumnRenamed("node", "document_id")


def _reference_keys() -> Column:
    """Build a document's reference keys: global order numbers and vendor-scoped invoice numbers.

    Values without a digit are skipped, as placeholders such as "N/A" would link unrelated documents.
    """
    doc_type = col("document_type")

    def build_token(number: Column, issuer: Column) -> Column:
        is_usable = number.rlike("[0-9]") & issuer.isNotNull()
        return when(
            is_usable, struct(issuer.alias("issuer"), upper(number).alias("number"))
        )

    global_scope = lit("")
    vendor_scope = non_blank(vendor_key())
    tokens = array(
        build_token(col("purchase_order_number"), global_scope),
        build_token(
            when(doc_type == PURCHASE_ORDER, col("business_document_number")),
            global_scope,
        ),
        build_token(col("invoice_number"), vendor_scope),
        build_token(when(doc_type == INVOICE, replaced_invoice_key()), vendor_scope),
    )
    return array_distinct(array_compact(tokens))
