"""Tests that line deduplication removes the same repeated spans as a brute-force comparison."""

import random
import re
from collections import Counter

import pytest

from docledger.llm import line_dedup, queries
from docledger.llm.line_dedup import remove_repeated_lines, find_repeated_windows
from tests.comparison import get_final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, build_documents_df, generate_prose


def get_line_spans(text):
    lines = tuple(line.strip() for line in text.split("\n") if line.strip())
    return {lines[start:end] for end in range(len(lines) + 1) for start in range(end)}


def deduplicate_by_brute_force(texts, min_lines, min_words):
    doc_frequencies = Counter(span for text in texts for span in get_line_spans(text))
    seen, result = set(), []
    for text in texts:
        lines = [
            (n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()
        ]
        removed = set()
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                span = tuple(line for _, line in lines[first : last + 1])
                meets_min_length = (
                    len(span) >= min_lines or len(" ".join(span).split()) >= min_words
                )
                if (meets_min_length or doc_frequencies[span] >= 100) and span in seen:
                    removed.update(range(lines[first][0], lines[last][0] + 1))
                seen.add(span)
        result.append(sorted(removed))
    return result


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (4, 9)])
def test_matches_brute_force_on_repetitive_texts(
    spark, scattered, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        *[generate_prose(size, size, 99) for size in (1, 2, 3, 4, 6, 30, 49, 50)],
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(15))) for _ in range(150)]
    rows = remove_repeated_lines(
        build_documents_df(spark, enumerate(texts)), min_lines, min_words
    ).collect()
    expected = deduplicate_by_brute_force(texts, min_lines, min_words)
    assert len(rows) == len(texts) and any(expected)
    for row in rows:
        assert row.removed_lines == expected[row.doc_id]
        lines = enumerate(texts[row.doc_id].split("\n"))
        assert row.text == "\n".join(
            line for n, line in lines if n not in row.removed_lines
        )


def test_keeps_repeated_passage_only_in_first_document(spark, folder_of):
    passage = generate_prose(0, 51, 99)
    rows = [
        (n, f"Home\n{generate_prose(n, 20)}\n{passage}\n{generate_prose(-n, 21)}")
        for n in range(1, 300)
    ]
    result = queries.line_dedup(spark, folder_of(rows)).orderBy("doc_id").collect()
    assert result[0].text == rows[0][1]
    expected_texts = [
        f"{generate_prose(n, 20)}\n{generate_prose(-n, 21)}" for n, _ in rows[1:]
    ]
    assert [row.text for row in result[1:]] == expected_texts
    source_ids_df = (
        find_repeated_windows(build_documents_df(spark, rows))
        .select("source_doc_id")
        .distinct()
    )
    assert source_ids_df.collect() == [(1,)]


def test_deduplicates_short_spans_found_in_100_documents(spark):
    rows = [(n, f"Menu\n\nLog in\ntop {n}\nFooter\nend {n}") for n in range(99)]
    rows += [
        (99, "Menu\n\nLog in"),
        rows[5],
        (100, "\n".join(f"Yes\n{n}" for n in range(200))),
    ]
    result = remove_repeated_lines(build_documents_df(spark, rows)).collect()
    expected = [(doc_id, [0, 1, 2] if 0 < doc_id < 100 else []) for doc_id, _ in rows]
    assert sorted((row.doc_id, row.removed_lines) for row in result) == sorted(expected)


def test_preserves_edge_case_rows_and_extra_columns_without_python_udfs(
    spark, stored_plans
):
    plans = stored_plans(line_dedup)
    input_df = build_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (9999, dict(EDGE_CASE_ROWS)[9006]), (1, "same\n" * 50_000)],
    )
    result_df = remove_repeated_lines(input_df)
    assert result_df.columns == input_df.columns
    rows = result_df.collect()
    expected = [*EDGE_CASE_ROWS, (9999, ""), (1, "same\n")]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert {(row["a.b"], row.document, row.row, row.removed) for row in rows} == {
        ("extra",) * 4
    }
    assert not re.search(
        "Python|Pandas|InArrow", "".join([*plans, get_final_plan(result_df)])
    )


def test_empty_input(spark):
    assert remove_repeated_lines(build_documents_df(spark, [])).collect() == []
