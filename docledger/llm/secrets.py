"""Scan texts for credentials, using a trigram index to prefilter candidates for each rule.

Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from docledger.functions.binding import with_columns_evaluated_once, let
from docledger.llm.rows import DOCUMENT_KEY_COLUMNS, select_keyed_texts
from docledger.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
    get_query_trigrams,
)
from docledger.scaling.joins import lookup
from docledger.sources.scratch import scratch_table


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting one kind of secret.

    Reports the leftmost non-overlapping matches of ``pattern`` whose capture ``group`` has at least
    ``min_length`` characters. The pattern must behave the same in Java and Python, and must not
    match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the published formats of some common credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
)


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings`` (``start``, ``rule``, ``kind``, ``end``).

    A finding spans the full match, with code point offsets and an exclusive end. Findings are
    sorted by start and then by ``rule``, the index into ``rules``; findings from different rules
    may overlap. A rule with no required trigrams scans every text. Pass ``postings`` to reuse a
    precomputed index of these documents.

    Null and empty texts have no findings, and long texts are never truncated. Null and duplicate
    ids are preserved, empty input produces empty output, and other columns are ignored.
    """
    if not 0 < len({rule.kind for rule in rules}) == len(rules):
        raise ValueError(
            "there must be at least one rule, and each needs a kind of its own"
        )
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    if postings is None:
        index = build_index(documents, get_query_trigrams(indexed_queries.values()))
        postings = scratch_table(index.sortWithinPartitions("trigram"))
    texts = lookup(
        select_keyed_texts(documents),
        scratch_table(search_index(postings, indexed_queries)),
        DOCUMENT_KEY_COLUMNS,
    )

    rule_findings = []
    for rule_index, rule in enumerate(rules):
        is_candidate = array_contains("candidate_for", rule.kind) | lit(
            rule.kind not in indexed_queries
        )
        rule_findings.append(when(is_candidate, _find_rule_matches(rule, rule_index)))
    findings = sort_array(flatten(array_compact(array(*rule_findings))))
    return with_columns_evaluated_once(texts, findings=findings).select(
        "doc_id", "findings"
    )


def _find_rule_matches(rule: Rule, rule_index: int) -> Column:
    """Return the findings for one rule.

    Spark does not return match offsets, so they are derived from the lengths of matches and gaps.
    """

    def extract_all(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, F.size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches, _prefix_sums(offset_deltas, F.size(matches)), build_finding
        )
        captures = extract_all(rule.group) if rule.group else matches
        valid_spans = zip_with(spans, captures, apply_min_length)
        return when(F.size(matches) > 0, array_compact(valid_spans))

    def build_finding(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        rule_fields = lit(rule_index).alias("rule"), lit(rule.kind).alias("kind")
        return struct(start, *rule_fields, end.alias("end"))

    def apply_min_length(span: Column, value: Column) -> Column:
        return when(length(value) >= rule.min_length, span)

    return let(extract_all(0), locate_matches)


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute inclusive prefix sums with a doubling (Hillis-Steele) scan.

    Building the result by appending would copy the array once per element.
    """

    def add_shifted(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return aggregate(sequence(lit(0), floor(log2(size))), values, add_shifted)
