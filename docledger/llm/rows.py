"""Document keys and helpers for joining per-document results back to the source rows.

``doc_id`` may be null or duplicated, so documents use a composite key of id and text hash. Unlike a
row number, this key is stable across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from docledger.scaling.joins import lookup

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")

_NUM_SALT_BUCKETS = 64


def select_keyed_texts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the document key, ``extra_columns`` as strings and ``text`` (empty if null)."""
    text = coalesce(make_valid_utf8(documents["text"].cast("string")), lit(""))
    return documents.select(*_key_parts(documents, extra_columns), text.alias("text"))


def document_key(documents: DataFrame, *extra_columns: str) -> Column:
    """Return the document key and ``extra_columns`` as a struct for null-safe comparison."""
    return struct(*_key_parts(documents, extra_columns))


def exclude_documents(
    documents: DataFrame, excluded: DataFrame, *extra_columns: str
) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on the document key and ``extra_columns``."""
    keys = excluded.select(
        struct(*DOCUMENT_KEY_COLUMNS, *extra_columns).alias("unwanted")
    )
    return documents.join(
        keys, document_key(documents, *extra_columns) == keys["unwanted"], "left_anti"
    )


def filter_duplicate_key_rows(
    df: DataFrame, key: str, salt_by: str, **aggregations: Column
) -> DataFrame:
    """Return rows with a duplicate ``key``, adding their group's ``size`` and ``aggregations``.

    Groups are partially aggregated before the shuffle. The join back is salted on ``salt_by``, and
    each group's aggregates are replicated only to the salts its rows use, so salting adds no
    overhead for small groups.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(_NUM_SALT_BUCKETS)).cast("int")
    )
    groups = salted.groupBy(key).agg(
        count("*").alias("size"),
        expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        *[aggregation.alias(name) for name, aggregation in aggregations.items()],
    )
    used_salts = expr(
        f"filter(sequence(0, {_NUM_SALT_BUCKETS - 1}), bit -> bit_get(salts, bit) = 1)"
    )
    replicated = (
        groups.filter("size > 1").withColumn("salt", explode(used_salts)).drop("salts")
    )
    # Force a sort-merge join: Spark's size estimates ignore exploded rows and may cause a broadcast.
    return lookup(salted, replicated.hint("merge"), [key, "salt"], "inner").drop("salt")


def _key_parts(documents: DataFrame, extra_columns: tuple[str, ...]) -> list[Column]:
    return [
        documents["doc_id"].cast("long").alias("doc_id"),
        xxhash64(documents["text"].cast("string")).alias("text_hash"),
        *[documents[column].cast("string").alias(column) for column in extra_columns],
    ]
