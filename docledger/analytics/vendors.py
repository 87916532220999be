"""Entity resolution for spelling variants of vendor names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from docledger.functions.measures import zero_if_null
from docledger.operators.copies import ARRIVAL_ORDER, get_valid_originals
from docledger.scaling.graphs import build_token_edges, with_components
from docledger.scaling.joins import repartition_for_fanout, lookup
from docledger.scaling.ranking import most_frequent
from docledger.schema import MONEY_SUM_TYPE, SPEND_TYPES
from docledger.sources.scratch import checkpoint, scratch_table

# Legal entity suffixes, which do not help identify a company.
LEGAL_FORMS = ("LTD", "INC", "LLC", "GMBH", "CO", "CORP")

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]"


def name_key(name: Column) -> Column:
    """Uppercase a name and strip accents, punctuation, spaces and a trailing legal suffix."""

    @arrow_udf(StringType())
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFKD")

    unaccented = upper(regexp_replace(decompose(name), r"\p{M}+", ""))
    words = trim(regexp_replace(unaccented, f"{_SEPARATOR_PATTERN}+", " "))
    return regexp_replace(words, rf"(?:\A| )(?:{'|'.join(LEGAL_FORMS)})\z| ", "")


def cluster_vendor_names(documents: DataFrame) -> DataFrame:
    """Map each seller name to a canonical name, the most frequent one in its cluster.

    Clusters are connected components of name keys linked by an edit distance of at most one. This
    needs no pairwise comparison: two keys are within one edit if and only if they share a token
    from :func:`_generate_edit_patterns`.
    """
    names = (
        documents.filter(isnotnull("seller_name"))
        .groupBy("seller_name")
        .agg(count_distinct("document_id").alias("document_count"))
        .select(
            "seller_name",
            name_key(col("seller_name")).alias("name_key"),
            "document_count",
        )
    )
    nodes = (
        checkpoint(names)
        .filter(col("name_key") != "")
        .withColumn("node", _digest("name_key"))
    )
    keys = repartition_for_fanout(nodes.select("node", "name_key").distinct(), ["node"])
    # Each key explodes into about 50 rows. Materialize them, or Spark may try to broadcast them.
    patterns = scratch_table(_generate_edit_patterns(keys))

    members = with_components(nodes, build_token_edges(patterns))
    clusters = members.groupBy("component").agg(
        most_frequent(col("seller_name"), "document_count").alias("canonical_name"),
        count("*").alias("cluster_size"),
    )
    return lookup(members, clusters, ["component"], "inner").drop("node", "component")


def consolidate_vendor_spend(documents: DataFrame) -> DataFrame:
    """Aggregate spend by canonical vendor and currency over deduplicated documents.

    ``variant_spend`` is the spend under non-canonical spellings, which exact-name reports miss.
    """
    columns = (
        "document_type",
        "validation_status",
        "seller_name",
        "currency",
        "total_amount",
    )
    documents = checkpoint(documents.select("document_id", *ARRIVAL_ORDER, *columns))
    spend_by_name = (
        get_valid_originals(documents, *SPEND_TYPES)
        .groupBy("seller_name", "currency")
        .agg(count("*").alias("documents"), F.sum("total_amount").alias("spend"))
    )
    canonical_names = cluster_vendor_names(documents).select(
        "seller_name", "canonical_name"
    )
    variant_spend = when(col("seller_name") != col("canonical_name"), col("spend"))
    return (
        lookup(spend_by_name, canonical_names, ["seller_name"])
        .groupBy(
            coalesce("canonical_name", "seller_name").alias("vendor_name"), "currency"
        )
        .agg(
            count("*").alias("spelling_count"),
            F.sum("documents").alias("document_count"),
            F.sum("spend").cast(MONEY_SUM_TYPE).alias("total_spend"),
            zero_if_null(F.sum(variant_spend))
            .cast(MONEY_SUM_TYPE)
            .alias("variant_spend"),
        )
    )


def _generate_edit_patterns(keys: DataFrame) -> DataFrame:
    """Generate a ``token`` for every single-wildcard substitution or insertion in each key.

    A token holds the hashes of the prefix and suffix around the wildcard. Each is a cumulative XOR
    over characters hashed with their offset from that end, so the cost is linear in the key length
    rather than quadratic.
    """
    # Append a sentinel so the insertion point after the last character gets a row.
    padded_keys = keys.select("node", concat("name_key", lit("?")).alias("key"))
    characters = padded_keys.withColumn("size", length("key")).select(
        "node", "size", posexplode(split("key", "")).alias("place", "character")
    )
    end_offset = col("size") - col("place") - 1
    forward = xxhash64("character", "place")
    backward = xxhash64("character", end_offset)
    window = Window.partitionBy("node").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hashed = characters.withColumns(
        {
            "before": bit_xor(forward)
            .over(window.orderBy("place"))
            .bitwiseXOR(forward),
            "after": bit_xor(backward).over(window.orderBy(desc("place"))),
        }
    )
    substitution = struct("before", col("after").bitwiseXOR(backward).alias("after"))
    tokens = array(struct("before", "after"), when(end_offset > 0, substitution))
    return hashed.select("node", explode(tokens).alias("token")).filter(
        isnotnull("token")
    )


def _digest(column_name: str) -> Column:
    """Hash a string column to 128 bits to avoid quadratic shuffle size for very long names."""
    return substring(unhex(sha2(column_name, 256)), 1, 16)
