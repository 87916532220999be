"""Tests that packing puts each token in exactly one chunk and fills sequences by subset sum."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.llm import queries
from docledger.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    solve_subset_sum,
    pack_documents,
    assign_chunks_to_sequences,
    plan_sequences,
    split_plan,
)
from docledger.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from tests.comparison import collect_row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents_df,
    generate_prose,
    get_reference_token_ids,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=5)


def sequence_sizes(chunks):
    sizes = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert sorted(sizes) == list(range(len(sizes)))
    return sizes


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 90))
def test_subset_sum_is_optimal(histogram, capacity):
    options = [
        range(0, length * count + 1, length) for length, count in histogram.items()
    ]
    optimal_total = max(
        total for total in map(sum, itertools.product(*options)) if total <= capacity
    )
    selected = solve_subset_sum(histogram, capacity)
    assert selected <= Counter(histogram) and sum(selected.elements()) == optimal_total


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_plan_uses_each_chunk_once(histogram):
    planned_counts = Counter()
    for lengths, repeats in plan_sequences(histogram, 40):
        assert sum(lengths.elements()) <= 40
        planned_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert planned_counts == histogram


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([0, 0.01, 0.2]))
def test_padding_is_bounded_for_any_lengths(histogram, max_padding):
    well_filled, underfilled = split_plan(
        list(plan_sequences(histogram, 40)), 40, max_padding
    )
    n_tokens = sum(Counter(histogram).elements())
    n_repacked_tokens = sum(
        sum(lengths.elements()) * repeats for lengths, repeats in underfilled
    )
    n_sequences = sum(repeats for _, repeats in well_filled) + math.ceil(
        n_repacked_tokens / 40
    )
    assert 0 <= 40 * n_sequences - n_tokens <= max_padding * n_tokens + 40


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    plan = list(
        plan_sequences(
            {length: rng.randrange(10**9) + 1 for length in range(1, 2049)}, 2048
        )
    )
    assert len(plan) < 5_000


def test_edge_case_rows_round_trip_through_sequences(spark, scattered):
    rows = (
        [(n, generate_prose(n, n)) for n in range(80)]
        + [(n, "copy") for n in range(100, 190)]
        + EDGE_CASE_ROWS
    )
    chunks_df = tokenize_and_chunk(
        build_documents_df(spark, rows),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        1,
        100,
    )
    assigned_df = assign_chunks_to_sequences(chunks_df, 100)
    sizes = sequence_sizes(assigned_df.collect())
    assert max(sizes.values()) == 100 and sizes.total() > 99.8 * len(sizes)

    actual = Counter()
    for sequence in assemble_sequences(assigned_df, 7, 100).collect():
        token_ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(token_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )
        assert set(token_ids[sequence.n_tokens :]) <= {7}
        actual.update(
            (c.doc_id, c.start, *token_ids[c.offset :][: c.length])
            for c in sequence.pieces
        )
    assert actual == Counter(
        (doc_id, start, *token_ids[start : start + 100])
        for (doc_id, _), token_ids in zip(
            rows, get_reference_token_ids([text for _, text in rows], 1)
        )
        for start in range(0, len(token_ids), 100)
    )


@pytest.mark.parametrize("with_ids", [False, True])
def test_splits_texts_just_over_half_sequence_length_to_limit_padding(
    spark, scattered, with_ids
):
    rows = [(n, f"{n}{' one two three' * 18}") for n in range(60)]
    rows += [(60, None), (61, ""), (62, "long " * 230)]
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    chunks = pack_documents(
        build_documents_df(spark, rows), tokenizer_path, 1, 100, with_ids=with_ids
    ).collect()
    sizes = sequence_sizes(chunks)
    assert max(sizes.values()) == 100 and 100 * (len(sizes) - 1) <= 1.01 * sizes.total()
    assert len(chunks) <= len(rows) + len(sizes)

    token_ids = get_reference_token_ids([text for _, text in rows], 1)
    next_start = [0] * len(rows)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        expected_ids = np.array(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length], ID_TYPE
        )
        assert (chunk.start, chunk.ids_crc32) == (
            next_start[chunk.doc_id],
            zlib.crc32(expected_ids),
        )
        assert chunk.asDict().get("ids") == (
            expected_ids.tobytes() if with_ids else None
        )
        next_start[chunk.doc_id] += chunk.length
    assert next_start == list(map(len, token_ids))


def test_chunk_assignment_is_independent_of_partitioning(spark, configure):
    columns = (
        "id AS doc_id",
        "0L AS start",
        "id % 7 + 1 AS length",
        "'x' AS rank",
        "'x' AS offset",
    )
    chunks_df = spark.range(500).selectExpr(*columns)
    expected = collect_row_multiset(assign_chunks_to_sequences(chunks_df, 16))
    configure({"spark.sql.shuffle.partitions": "9"})
    assert (
        collect_row_multiset(assign_chunks_to_sequences(chunks_df.repartition(5), 16))
        == expected
    )
    with pytest.raises(ValueError, match="between 1 and 6"):
        assign_chunks_to_sequences(chunks_df, 6)


def test_sample_corpus_padding_is_under_one_percent(spark, medium_dir):
    chunks = queries.packing(spark, medium_dir).collect()
    sizes = sequence_sizes(chunks)
    assert max(sizes.values()) == 2048 and sizes.total() > 0.99 * 2048 * len(sizes)
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    token_ids = dict(zip(texts, get_reference_token_ids(texts.values(), 1)))
    assert sizes.total() == sum(map(len, token_ids.values()))
    for chunk in chunks:
        expected_ids = np.array(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length], ID_TYPE
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(token_ids[chunk.doc_id]),
        )


def test_empty_input(spark, folder_of):
    assert queries.packing(spark, folder_of([])).collect() == []
