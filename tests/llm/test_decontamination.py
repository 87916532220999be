"""Tests for detection of copied and paraphrased benchmark items, and for indexed search recall."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.llm import latent_space, queries
from docledger.llm.batches import split_terms
from docledger.llm.decontamination import (
    Settings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    compute_weighted_lcs,
)
from docledger.llm.latent_space import Passages, fit_latent_space
from docledger.llm.term_index import TermIndex
from tests.llm.corpus import EDGE_CASE_ROWS, build_documents_df, generate_prose

TERMS = st.lists(st.integers(1, 4), min_size=1, max_size=8)


def embed_passage(seed, passage):
    return f"{generate_prose(seed, 40 + seed % 64)} {passage} {generate_prose(seed + 10**6, 70)}"


def replace_every_nth_word(text, interval):
    return " ".join(
        "other" if n % interval == 1 else word for n, word in enumerate(text.split())
    )


def build_benchmark_df(spark, texts):
    return spark.createDataFrame(
        pa.table({"item_id": range(len(texts)), "text": texts})
    )


@settings(deadline=None, database=None)
@given(TERMS, TERMS)
def test_weighted_lcs_matches_recursive_definition(probe, passage):
    def recursive_lcs(left, right):
        if not left or not right:
            return 0
        match_score = (
            left[0] + recursive_lcs(left[1:], right[1:]) if left[0] == right[0] else 0
        )
        return max(
            match_score, recursive_lcs(left[1:], right), recursive_lcs(left, right[1:])
        )

    actual = compute_weighted_lcs(
        np.array([probe]), np.array([probe]), np.array([passage])
    )
    assert actual.tolist() == [recursive_lcs(probe, passage)]


def test_randomized_svd_approximates_exact_svd(spark):
    texts = [generate_prose(seed, 64) for seed in range(200)]
    vocabulary = split_terms(pa.array(texts)).values.unique()
    corpus_df = build_documents_df(spark, enumerate(texts))
    space = fit_latent_space(
        corpus_df, corpus_df, vocabulary, rank=20, fit_passages=1_000
    )
    terms = Passages.of(pa.array(texts), vocabulary).whole()
    tfidf = (
        np.array([np.bincount(row, minlength=len(space.idf)) for row in terms])
        * space.idf
    )
    doc_frequencies = (tfidf[:, 1:] > 0).sum(axis=0)
    assert np.allclose(space.idf[1:], np.log(202 / (doc_frequencies + 1)))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    singular_values = np.linalg.svd(tfidf, compute_uv=False)[:20]
    components = space.basis / np.linalg.norm(space.basis, axis=0)
    assert np.allclose(components.T @ components, np.eye(20), atol=1e-4)
    assert np.sum((tfidf @ components) ** 2) > 0.9 * np.sum(singular_values**2)


def test_latent_space_spans_all_texts_with_small_fit_batches(spark):
    texts = [f"left{n} right{n} right{n}" for n in range(40)]
    vocabulary = split_terms(pa.array(texts)).values.unique()
    corpus_df = build_documents_df(spark, enumerate(texts))
    focus_df = build_documents_df(spark, [(0, texts[0])])
    space = fit_latent_space(corpus_df, focus_df, vocabulary, rank=40, fit_passages=4)
    passage_vectors = np.hstack(
        [np.zeros((40, 1)), np.kron(np.eye(40), [1, 2])]
    ) / np.sqrt(5)
    components = space.basis / np.linalg.norm(space.basis, axis=0)
    assert np.allclose(
        np.linalg.norm(passage_vectors @ components, axis=1), 1, atol=1e-4
    )


def test_common_term_products_are_not_recomputed_per_iteration(spark, monkeypatch):
    original_gram_product = latent_space._gram_product
    n_bytes = []

    def gram_product_spy(matrix_df, *args):
        n_bytes.append(matrix_df.toArrow().nbytes)
        return original_gram_product(matrix_df, *args)

    monkeypatch.setattr(latent_space, "_gram_product", gram_product_spy)
    texts = [generate_prose(seed, 64) for seed in range(300)]
    vocabulary = split_terms(pa.array(texts)).values.unique()
    corpus_df = build_documents_df(spark, enumerate(texts))
    focus_df = build_documents_df(spark, [(0, texts[0])])
    fit_latent_space(corpus_df, focus_df, vocabulary, rank=20, fit_passages=1_000)
    n_terms = sum(
        len(set(row)) for row in Passages.of(pa.array(texts), vocabulary).whole()
    )
    assert len(n_bytes) == 4 and max(n_bytes) < n_terms


@pytest.mark.parametrize(
    ("common_cells", "max_columns"),
    [(9_000, 9_999), (200_000, 9_999), (10**7, 9_999), (999, 64)],
)
def test_fit_matches_dense_power_iteration_for_any_common_term_limit(
    spark, monkeypatch, common_cells, max_columns
):
    monkeypatch.setattr(latent_space, "_COMMON_CELLS", common_cells)
    monkeypatch.setattr(latent_space, "MAX_COLUMNS", max_columns)
    items = [generate_prose(seed, 40) for seed in range(30)]
    texts = [generate_prose(seed, 3 * seed) for seed in range(80)] + [
        "unknown words",
        "?!",
        *items[:2] * 9,
    ]
    vocabulary = split_terms(pa.array(items)).values.unique()
    corpus_df, focus_df = (
        build_documents_df(spark, enumerate(dataset)) for dataset in (texts, items)
    )
    space = fit_latent_space(corpus_df, focus_df, vocabulary, rank=20, fit_passages=100)

    n_features = min(len(space.idf), max_columns)
    gram = np.zeros((n_features, n_features))
    for dataset in texts, items:
        terms = Passages.of(pa.array(dataset), vocabulary).whole()
        tfidf = (
            np.array([np.bincount(row, minlength=len(space.idf)) for row in terms])
            * space.idf
        )
        tfidf = (
            latent_space.normalize_rows(tfidf)
            @ np.eye(n_features)[np.arange(len(space.idf)) % n_features]
        )
        gram += tfidf.T @ tfidf / len(tfidf)
    sketch = np.random.default_rng(0).standard_normal((n_features, 30), np.float32)
    for _ in range(4):
        q = np.linalg.qr(sketch).Q
        sketch = gram @ q
    eigenvalues, eigenvectors = np.linalg.eigh(q.T @ sketch)
    basis = (
        q
        @ eigenvectors[:, -20:]
        / np.sqrt(np.maximum(eigenvalues[-20:], 1 / len(items)))
    )
    assert np.allclose(space.basis @ space.basis.T, basis @ basis.T, atol=1e-3)


def test_indexed_search_recall_against_exhaustive_search(spark):
    items = [generate_prose(5000 + n, 15 + n % 60) for n in range(300)]
    rows = [
        (n, embed_passage(n, replace_every_nth_word(item, 4 + n % 9)))
        for n, item in enumerate(items[:150])
    ]
    rows += [(1000 + n, generate_prose(n, 150)) for n in range(50)]

    def find_leak_pairs(search_settings):
        leaks_df = find_leaks(
            build_documents_df(spark, rows),
            build_benchmark_df(spark, items),
            search_settings,
        )
        return {(leak.doc_id, leak.item_id) for leak in leaks_df.collect()}

    indexed = find_leak_pairs(Settings())
    exhaustive = find_leak_pairs(Settings(min_cosine=-2))
    assert indexed <= exhaustive <= {(n, n) for n in range(150)}
    assert len(exhaustive) > 140 and len(indexed) >= 0.97 * len(exhaustive)


@settings(deadline=None, database=None)
@given(st.lists(TERMS, min_size=1, max_size=5), TERMS, st.floats(0, 1))
def test_term_index_returns_all_probes_meeting_overlap_threshold(
    probes, passage, min_overlap
):
    idf = np.array([0, 0.1, 1, 2.5, 9], np.float32)
    terms = np.array([probe + [0] * (8 - len(probe)) for probe in probes])
    overlaps = (idf[terms] * np.isin(terms, passage)).sum(axis=1) / idf[terms].sum(
        axis=1
    )
    is_candidate = TermIndex.of(terms, idf, min_overlap - 1e-3).may_hold(
        np.array([passage])
    )[0]
    assert is_candidate[overlaps >= min_overlap].all()


def test_detects_all_short_items_in_large_benchmark(spark):
    items = [generate_prose(5000 + n, 5 + n % 40) for n in range(4000)]
    rows = [(n, embed_passage(n, items[n])) for n in range(200)]
    rows += [
        (n, embed_passage(n, replace_every_nth_word(items[n], 6)))
        for n in range(200, 400)
        if n % 40 >= 10
    ]
    leaks = find_leaks(
        build_documents_df(spark, rows), build_benchmark_df(spark, items)
    ).collect()
    assert {leak.doc_id for leak in leaks if leak.doc_id == leak.item_id} == set(
        dict(rows)
    )


def test_widely_spaced_words_match_only_above_cosine_threshold(spark):
    words = [f"word{n}" for n in range(6)]
    rows = [
        (
            gap,
            f" {generate_prose(gap, gap)} ".join(words) + f" {generate_prose(99, 60)}",
        )
        for gap in (0, 1, 9)
    ]
    benchmark_df = build_benchmark_df(spark, [" ".join(words)])

    def get_overlaps(min_cosine):
        leaks_df = find_leaks(
            build_documents_df(spark, rows),
            benchmark_df,
            Settings(min_cosine=min_cosine),
        )
        return {leak.doc_id: leak.overlap for leak in leaks_df.collect()}

    assert get_overlaps(min_cosine=2) == {0: 1, 1: 1}
    assert get_overlaps(min_cosine=-2) == {0: 1, 1: 1, 9: 1}


def test_low_overlap_paraphrase_requires_answer_match(spark):
    question = " ".join(f"word{n}" for n in range(25))
    schema = "item_id long, text string, solution string"
    benchmark_df = spark.createDataFrame([(7, question, "Forty-two")], schema)
    rows = [
        (1, embed_passage(1, replace_every_nth_word(question, 2) + " FORTY TWO")),
        (2, embed_passage(2, replace_every_nth_word(question, 2))),
        (3, embed_passage(3, "forty two")),
        (4, "é😀 " + embed_passage(4, question.upper().replace(" ", ",\n"))),
        (5, generate_prose(5, 20_000)),
    ]
    leaks_df = find_leaks(
        build_documents_df(spark, rows), benchmark_df, answer_column="solution"
    )
    leaks = sorted(leaks_df.collect())
    assert [(leak.doc_id, leak.answer_found) for leak in leaks] == [
        (1, True),
        (4, False),
    ]
    # The 13 unchanged words occur in more documents than the other 12, so their IDF is lower.
    assert 0.45 < leaks[0].overlap < 13 / 25 and leaks[1].overlap == 1
    assert rows[3][1][leaks[1].start : leaks[1].end].count("WORD") == 25


def test_handles_edge_case_rows_and_items_across_multiple_blocks(spark):
    texts = dict(EDGE_CASE_ROWS)
    long_item = f"{generate_prose(1, 900)} {texts[-5]} {generate_prose(2, 900)}"
    items = [
        None,
        "",
        "one",
        "?!",
        texts[9006][-200:],
        generate_prose(9008, 20),
        generate_prose(9008, 20),
        long_item,
    ]
    options = {
        "benchmark": build_benchmark_df(spark, items),
        "settings": Settings(block_chars=200),
    }
    flagged = flag_contaminated(
        build_documents_df(spark, EDGE_CASE_ROWS), **options
    ).collect()
    assert Counter(row.doc_id for row in flagged) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    matches = [
        (doc_id, [leak.item_id for leak in leaks])
        for doc_id, contaminated, leaks in flagged
        if contaminated
    ]
    assert sorted(matches) == [(-5, [7]), (9006, [4]), (9008, [5, 6]), (9008, [5, 6])]


def test_benchmark_without_words_drops_no_rows(spark):
    input_df = build_documents_df(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(input_df, build_benchmark_df(spark, ["?!"]))
    assert clean_df.dtypes == input_df.dtypes and clean_df.count() == len(
        EDGE_CASE_ROWS
    )


def test_flags_match_substring_search_on_sample_corpus(spark, medium_dir):
    items = [
        row.text
        for row in spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    ]
    rows = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    expected = {row.doc_id: any(item in row.text for item in items) for row in rows}
    assert (
        dict(queries.decontamination(spark, medium_dir).drop("leaks").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [generate_prose(0, 20)]), (EDGE_CASE_ROWS, [])]
)
def test_empty_corpus_or_benchmark(spark, folder_of, rows, items):
    result = queries.decontamination(spark, folder_of(rows, benchmark=items)).collect()
    assert [(row.contaminated, row.leaks) for row in result] == [(False, [])] * len(
        rows
    )
