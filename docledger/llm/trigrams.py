"""Trigram inverted index for prefiltering documents in regex search (Cox, 2012).

A query is a set of alternatives, each a set of trigrams. A text can only match if it contains all
trigrams of at least one alternative, ignoring case. The index is built and searched with built-in
Spark functions; only the regex analysis runs in plain Python.
"""

import itertools
from collections.abc import Iterable, Mapping
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    col,
    collect_set,
    exists,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
)

from docledger.llm.rows import DOCUMENT_KEY_COLUMNS, select_keyed_texts

Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset([frozenset()])

# Subexpressions exceeding these limits are treated as unknown, which only broadens the query.
_MAX_STRINGS = 16
_MAX_ALTERNATIVES = 64

_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


def build_trigram_query(pattern: str) -> Query:
    """Build a query that all texts matching ``pattern`` satisfy; ``MATCH_ALL`` if unconstrained."""
    strings, query = _analyse_sequence(_parser.parse(pattern))
    return _and_queries(query, _query_from_strings(strings))


def build_index(
    documents: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Return one posting per lowercase ``trigram`` and document (``doc_id``, ``text_hash``).

    If ``trigrams`` is given, only those are indexed, which is enough for a known set of queries.
    Otherwise the index supports arbitrary queries but is many times larger.
    """
    pattern = (
        "(?s)..." if trigrams is None else _build_trie_regex(sorted(set(trigrams)))
    )
    matches = regexp_extract_all("text", lit(f"(?i)(?=({pattern}))"), 1)
    lowercased = array_distinct(
        transform(array_distinct(matches), lambda gram: lower(gram))
    )
    return select_keyed_texts(documents).select(
        explode(lowercased).alias("trigram"), *DOCUMENT_KEY_COLUMNS
    )


def search_index(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return documents satisfying any of ``queries``, with the query names in ``candidate_for``.

    Posting lists are intersected by grouping on the document key, which avoids skew from very
    common trigrams. ``MATCH_ALL`` queries are not supported.
    """

    def satisfies(query: Query) -> Column:
        alternatives = array(
            *[lit(sorted(trigrams)) for trigrams in sorted(query, key=sorted)]
        )
        return exists(
            alternatives, lambda required: size(array_except(required, "held")) == 0
        )

    matched_names = [
        when(satisfies(query), lit(name)) for name, query in queries.items()
    ]
    return (
        postings.filter(col("trigram").isin(get_query_trigrams(queries.values())))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set("trigram").alias("held"))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            array_compact(array(*matched_names).cast("array<string>")).alias(
                "candidate_for"
            ),
        )
        .filter(size("candidate_for") > 0)
    )


def get_query_trigrams(queries: Iterable[Query]) -> list[str]:
    """Return the sorted, distinct trigrams in ``queries``."""
    return sorted(
        {trigram for query in queries for required in query for trigram in required}
    )


def _analyse_sequence(nodes: Iterable) -> tuple[set[str] | None, Query]:
    """Return the strings ``nodes`` can match, if few enough, and a query of other constraints."""
    literals, query, is_exact = {""}, MATCH_ALL, True
    for opcode, value in nodes:
        strings, node_query = _analyse_node(opcode, value)
        query = _and_queries(query, node_query)
        if strings is not None and len(literals) * len(strings) <= _MAX_STRINGS:
            literals = {prefix + suffix for prefix in literals for suffix in strings}
        else:
            literals, query, is_exact = (
                strings or {""},
                _and_queries(query, _query_from_strings(literals)),
                False,
            )
    return (
        (literals, query)
        if is_exact
        else (None, _and_queries(query, _query_from_strings(literals)))
    )


def _analyse_node(opcode, value) -> tuple[set[str] | None, Query]:
    if opcode is syntax.LITERAL:
        return _expand_character_class([(opcode, value)]), MATCH_ALL
    if opcode is syntax.IN:
        return _expand_character_class(value), MATCH_ALL
    if opcode in _ZERO_WIDTH_OPS:
        return {""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyse_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in branches):
            return set().union(*[strings for strings, _ in branches]), MATCH_ALL
        queries = [
            _and_queries(query, _query_from_strings(strings))
            for strings, query in branches
        ]
        return None, _simplify_query(itertools.chain.from_iterable(queries))
    if opcode in _REPEAT_OPS:
        min_repeats, max_repeats, body = value
        strings, query = _analyse_sequence(body)
        if min_repeats == 0:
            return (
                strings | {""} if max_repeats == 1 and strings is not None else None
            ), MATCH_ALL
        return None, _and_queries(query, _query_from_strings(strings))
    return None, MATCH_ALL


def _expand_character_class(members: Iterable) -> set[str] | None:
    """Expand a small ASCII class, or return None. Non-ASCII case folding varies between engines."""
    code_points = set()
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.add(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_STRINGS:
            code_points.update(range(value[0], value[1] + 1))
        else:
            return None
    characters = {chr(code_point).lower() for code_point in code_points}
    return (
        characters
        if max(code_points) < 128 and len(characters) <= _MAX_STRINGS
        else None
    )


def _query_from_strings(strings: set[str] | None) -> Query:
    if strings is None:
        return MATCH_ALL
    return _simplify_query(
        frozenset(text[start : start + 3] for start in range(len(text) - 2))
        for text in strings
    )


def _and_queries(left_query: Query, right_query: Query) -> Query:
    if (
        MATCH_ALL not in (left_query, right_query)
        and len(left_query) * len(right_query) > _MAX_ALTERNATIVES
    ):
        return min(left_query, right_query, key=len)
    return _simplify_query(left | right for left in left_query for right in right_query)


def _simplify_query(alternatives: Iterable[frozenset[str]]) -> Query:
    """Drop redundant alternatives that are strict supersets of another."""
    distinct = set(alternatives)
    return frozenset(
        clause for clause in distinct if not any(other < clause for other in distinct)
    )


def _build_trie_regex(strings: list[str]) -> str:
    """Build a regex for sorted, equal-length strings that tests each common prefix only once."""
    if strings == [""]:
        return ""
    branches = [
        f"\\x{ord(first_char):02x}{_build_trie_regex([string[1:] for string in group])}"
        for first_char, group in itertools.groupby(
            strings, key=lambda string: string[0]
        )
    ]
    return f"(?:{'|'.join(branches)})" if branches else "(?!)"
