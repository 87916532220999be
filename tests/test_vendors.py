"""Tests that vendor name clustering matches a brute-force pairwise comparison."""

import itertools
import random

from pyspark.sql.functions import col

from docledger.analytics.vendors import (
    consolidate_vendor_spend,
    name_key,
    cluster_vendor_names,
)
from docledger.queries import spend
from tests.builders import file_row, invoice, build_silver_df


def test_name_key_normalizes_vendor_names(spark):
    cases = {
        "Müller & Söhne, GmbH.": "MULLERSOHNE",
        "Müller Straße\tInc": "MULLERSTRASSE",
        "Co Op Co Ltd": "COOPCO",
        "Tesco": "TESCO",
        "ﬁve² Ｂ": "FIVE2B",
        "Заря ヴェ": "ЗАРЯウェ",
        "(Ltd)": "",
    }
    names_df = spark.createDataFrame([(name,) for name in cases], "name string")
    assert dict(names_df.select("name", name_key(col("name"))).collect()) == cases


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right, strict=True)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_clusters_equal_all_pairs(rows):
    cluster_by_row = {row: frozenset([row]) for row in rows}
    for left, right in itertools.combinations(rows, 2):
        if one_edit_apart(left.name_key, right.name_key):
            merged = cluster_by_row[left] | cluster_by_row[right]
            cluster_by_row.update(dict.fromkeys(merged, merged))
    for row, members in cluster_by_row.items():
        canonical = min(
            members, key=lambda member: (-member.document_count, member.seller_name)
        )
        assert (row.canonical_name, row.cluster_size) == (
            canonical.seller_name,
            len(members),
        )
    assert 1 < len(set(cluster_by_row.values())) < len(rows)


def test_clusters_of_similar_synthetic_names_match_brute_force(spark, scattered):
    rng = random.Random(8)
    names = [
        "".join(rng.choices("abAя𠮷 ", k=rng.randrange(3, 10))) for _ in range(150)
    ]
    names += ["x" * 900, "x" * 899 + "y", "Ltd", "", None]
    rows = [(str(rng.randrange(3)), name) for name in names * 2]
    documents_df = spark.createDataFrame(rows, ["document_id", "seller_name"])
    clusters = cluster_vendor_names(documents_df).collect()
    assert {row.seller_name for row in clusters} == {
        n for n in names if n and n.strip()
    } - {"Ltd"}
    assert_clusters_equal_all_pairs(clusters)


def test_long_names_are_compared_without_truncation(spark):
    padding = "".join(random.Random(0).choices("ABCDEFGH", k=15_000))
    names = [f"{padding}{middle}{padding}" for middle in ("", "X", "ZZZ")]
    documents_df = spark.createDataFrame(
        list(zip("abc", names)), ["document_id", "seller_name"]
    )
    sizes = dict(
        cluster_vendor_names(documents_df)
        .select("seller_name", "cluster_size")
        .collect()
    )
    assert [sizes[name] for name in names] == [2, 2, 1]


def test_clusters_of_sample_vendors_match_brute_force(spark, medium_dir):
    assert_clusters_equal_all_pairs(
        spend.vendor_name_clusters(spark, medium_dir).collect()
    )


def test_spend_aggregates_name_variants_and_excludes_duplicates(spark):
    names = ["Acme Ltd", "Acme Ltd", "ACME", "Acne Inc", "Bolt", None]
    extraction = invoice(seller_name="Bolt")
    duplicates = [
        file_row(path, document_id="one", extracted_document=extraction)
        for path in "ab"
    ]
    documents_df = build_silver_df(
        spark, *[invoice(seller_name=name) for name in names], *duplicates
    )
    totals = {
        row.vendor_name: row[2:]
        for row in consolidate_vendor_spend(documents_df).collect()
    }
    assert totals == {
        "Acme Ltd": (3, 4, 440, 220),
        "Bolt": (1, 2, 220, 0),
        None: (1, 1, 110, 0),
    }
