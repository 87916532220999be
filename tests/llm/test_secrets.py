"""Tests that the secret scanner's trigram index has no false negatives. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.llm import queries, secrets
from docledger.llm.secrets import RULES, Rule, scan_secrets
from docledger.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)
from tests.comparison import get_final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, build_documents_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", ".", r"\b", "(?=ab)", "(?!ca)", "é"]
    ),
    lambda subpattern: st.one_of(
        st.lists(subpattern, min_size=2, max_size=4).map("".join),
        st.lists(subpattern, min_size=2, max_size=3).map("|".join).map("({})".format),
        st.builds(
            "(?:{}){}".format,
            subpattern,
            st.sampled_from(["?", "*", "+", "{2}", "{0,2}"]),
        ),
    ),
    max_leaves=8,
)


def scan_by_brute_force(text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for _, _, span in findings)
    counts = [spans.count(kind) for kind, *_ in REFERENCE_RULES]
    return *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


@settings(max_examples=500, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "b", "B", "abc", "cab", " ", "é"]), max_size=7),
)
def test_trigram_query_has_no_false_negatives(pattern, fragments):
    text = "".join(fragments)
    if re.search(pattern, text):
        assert any(
            all(trigram in text.lower() for trigram in clause)
            for clause in build_trigram_query(pattern)
        )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("AKIA[A-Z]+", [{"aki", "kia"}]),
        ("ab[cd]e", [{"abc", "bce"}, {"abd", "bde"}]),
        (r"(key|pin)\d*=>x", [{"key", "=>x"}, {"pin", "=>x"}]),
        ("key|[0-9]+", [set()]),
    ],
)
def test_builds_trigram_queries_for_simple_patterns(pattern, expected):
    assert build_trigram_query(pattern) == set(map(frozenset, expected))


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_matches_brute_force_on_fuzzed_and_edge_case_rows(spark, folder_of):
    fragments = [
        *"=: \"'\n😀İ",
        "=",
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret = ",
        "toKen=",
        "AKIA",
        "MADEUP7",
        "0123abcd",
        "ef",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(120)))) for n in range(600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, "token=secret = 0123456789ab"),
        (-2, "é 0123456789abcdef" * 20_000),
    ]
    result = queries.secret_scan(spark, folder_of(rows)).collect()
    assert Counter(map(tuple, result)) == Counter(
        (doc_id, *scan_by_brute_force(text)) for doc_id, text in rows
    )
    assert all(any(row[f"n_{kind}"] for row in result) for kind, *_ in REFERENCE_RULES)


def test_detects_additional_secret_formats_without_python_udfs(spark, stored_plans):
    samples = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "stripe": "sk_live_" + "x" * 20,
        "google": "AIza" + "x" * 35,
        "jwt": ".".join(["eyJ" + "x" * 9] * 3),
    }
    text = " é ".join(samples.values())
    plans = stored_plans(secrets)
    result_df = scan_secrets(build_documents_df(spark, [(1, text)]))
    assert {
        f.kind: text[f.start : f.end] for f in result_df.first().findings
    } == samples
    assert not re.search(
        "Python|Pandas|InArrow", "".join([*plans, get_final_plan(result_df)])
    )


def test_full_index_supports_new_rule_and_limits_scan_to_candidates(spark):
    input_df = build_documents_df(
        spark, [(1, "PIN-42"), (2, "pin in-"), (3, "pin"), (4, "PIN-43")]
    )
    postings_df = build_index(input_df.where("doc_id < 4"))
    rule = Rule("pin", r"PIN-\d+")
    candidates_df = search_index(
        postings_df, {"pin": build_trigram_query(rule.pattern)}
    )
    assert {row.doc_id for row in candidates_df.collect()} == {1, 2}
    result = scan_secrets(input_df, [rule], postings_df).collect()
    assert [row.doc_id for row in result if row.findings] == [1]


def test_supports_rules_without_trigrams(spark):
    row = scan_secrets(
        build_documents_df(spark, [(1, "a 12 b 3")]), [Rule("number", r"\d+")]
    ).first()
    assert [(finding.start, finding.end) for finding in row.findings] == [
        (2, 4),
        (7, 8),
    ]


def test_empty_input(spark, folder_of):
    assert queries.secret_scan(spark, folder_of([])).collect() == []
