"""Deduplicate runs of consecutive lines across a corpus by winnowing over line hashes.

A run qualifies for deduplication if it has at least ``min_lines`` lines or ``min_words`` words. A
*window* is such a run of at most ``min_lines`` lines. The minimum line hash in a window is its
fingerprint, so duplicate runs always share a fingerprint (Schleimer, Wilkerson and Aiken, 2003).
This step shuffles only fingerprints. Duplicate fingerprints are then extended in both directions.

Extensions are compared with all earlier positions by grouping on their hash, so a line shared by a
million documents costs a million rows and no pairwise comparisons. An extension never needs to
exceed one window, because the next fingerprint of a longer run falls within that distance and
continues the match.

Shorter runs, such as menus and footers, qualify if they appear in at least ``min_documents``
documents. They might not contain a fingerprint, so they are counted separately by hash.

This module uses only built-in Spark functions.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docledger.functions.binding import let
from docledger.llm.rows import document_key, filter_duplicate_key_rows
from docledger.sources.scratch import scratch_table

MIN_LINES = 3
MIN_WORDS = 50
MIN_DOCUMENTS = 100


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence of each.

    All rows and columns are preserved. ``removed_lines`` lists the 0-based numbers of the removed
    lines and overwrites any existing column of that name. Occurrences are ordered by ``doc_id``
    (nulls first), then text hash, then line number. Rows with the same ID and text are treated as
    one document and get the same result.

    Lines are split on ``\\n``, trimmed and compared by a 64-bit hash. Blank lines do not count
    towards or interrupt a run, and are removed with it. Null and empty texts are unchanged; a fully
    duplicated text becomes empty. Texts of any length are processed in full.
    """
    removals_df = (
        find_repeated_windows(documents, min_lines, min_words, min_documents)
        .select("document", explode(sequence("first_line", "last_line")).alias("line"))
        .groupBy("document")
        .agg(sort_array(collect_set("line")).alias("removed"))
    )
    keyed_df = documents.select(
        struct("*").alias("row"), document_key(documents).alias("document")
    )
    text = col("row.text").cast("string")
    removed_lines = col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    deduplicated_text = when(removed_lines.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
    row = col("row").withField("text", deduplicated_text)
    row = row.withField(
        "removed_lines", coalesce(removed_lines, array().cast("array<int>"))
    )
    return (
        keyed_df.join(removals_df, "document", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def find_repeated_windows(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the windows that duplicate an earlier occurrence.

    Output columns are ``document``, ``first_line``, ``last_line`` and ``source_doc_id``. Windows
    may overlap, and together they cover exactly the later occurrences of all qualifying runs.
    """
    if min(min_lines, min_words, min_documents) < 1:
        raise ValueError("min_lines, min_words and min_documents must be at least 1")
    radius = max(min_lines - 1, 1)
    lines_df = _with_neighbours(scratch_table(_hash_lines(documents)), radius)
    windows = _build_candidate_windows(radius, min_lines, min_words)

    is_window_min = [window["least"] == col("fingerprint") for window in windows]
    fingerprints_df = lines_df.filter(functools.reduce(operator.or_, is_window_min))
    matched_df = filter_duplicate_key_rows(fingerprints_df, "fingerprint", "document")

    candidates_df = scratch_table(
        matched_df.select("document", inline(array(*windows))).dropna().drop("least")
    )
    position = struct("document", "first_line")
    boilerplate_df = filter_duplicate_key_rows(
        _find_short_runs(lines_df, radius, min_words),
        "content",
        "document",
        earliest=F.min(position),
        holders=count_distinct("document"),
    ).filter(col("holders") >= min_documents)
    return (
        filter_duplicate_key_rows(
            candidates_df, "content", "document", earliest=F.min(position)
        )
        .unionByName(boilerplate_df.drop("holders"))
        .filter(position > col("earliest"))
        .withColumn("source_doc_id", col("earliest.document.doc_id"))
        .select("document", "first_line", "last_line", "source_doc_id")
    )


def _hash_lines(documents: DataFrame) -> DataFrame:
    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            xxhash64(btrim(line, lit(" \t\r\v\f"))).alias("hash"),
            regexp_count(line, lit(r"\S+")).alias("words"),
            line_number.alias("number"),
        )

    lines = transform(split(documents["text"].cast("string"), "\n"), build_line_struct)
    return documents.select(
        document_key(documents).alias("document"),
        F.filter(lines, lambda line: line["words"] > 0).alias("lines"),
    )


def _with_neighbours(hashed_df: DataFrame, radius: int) -> DataFrame:
    """Explode to one row per line, with its context in ``near``, null-padded at text boundaries."""

    def build_context_struct(line: Column, index: Column) -> Column:
        neighbours = [
            get("lines", index + offset) for offset in range(-radius, radius + 1)
        ]
        return struct(
            line["hash"].alias("fingerprint"), array(*neighbours).alias("near")
        )

    return hashed_df.select(
        "document", inline(transform("lines", build_context_struct))
    )


def _build_candidate_windows(
    radius: int, min_lines: int, min_words: int
) -> list[Column]:
    """Build a column per span containing the middle line of ``near``, null for invalid windows."""
    windows = []
    for first in range(radius + 1):
        for last in range(radius, first + radius + 1):
            lines = [col("near")[index] for index in range(first, last + 1)]
            hashes = [line["hash"] for line in lines]
            word_count = functools.reduce(
                operator.add, [line["words"] for line in lines]
            )
            window = struct(
                xxhash64(*hashes, word_count).alias("content"),
                array_min(array(*hashes)).alias("least"),
                lines[0]["number"].alias("first_line"),
                lines[-1]["number"].alias("last_line"),
            )
            windows.append(
                when(word_count >= (min_words if len(lines) < min_lines else 0), window)
            )
    return windows


def _find_short_runs(lines_df: DataFrame, radius: int, min_words: int) -> DataFrame:
    """Find single lines, and pairs separated by blank lines, with fewer than ``min_words`` words.

    These cover any longer run, including its blank lines, and occur in at least as many documents.
    """
    line = col("near")[radius]
    next_line = col("near")[radius + 1]

    def build_run(*run_lines: Column) -> Column:
        word_count = functools.reduce(
            operator.add, [run_line["words"] for run_line in run_lines]
        )
        window = struct(
            xxhash64(*[run_line["hash"] for run_line in run_lines], word_count).alias(
                "content"
            ),
            run_lines[0]["number"].alias("first_line"),
            run_lines[-1]["number"].alias("last_line"),
        )
        return when(word_count < min_words, window)

    blank_separated_pair = when(
        next_line["number"] > line["number"] + 1, build_run(line, next_line)
    )
    return lines_df.select(
        "document", inline(array(build_run(line), blank_separated_pair))
    ).dropna()
