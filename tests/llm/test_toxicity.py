"""Tests for maximal segment search and toxic passage detection on unseen text."""

import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.llm import queries
from docledger.llm.segments import find_maximal_segments
from docledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, build_documents_df, generate_prose

# Synthetic insults used only as test data.
INSULTS = ["grumbo", "snarkle", "wretchet", "blörg"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_prose(seed, 120).split(" ")
    for index in rng.sample(range(len(words)), 4):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


EXAMPLES = [
    (n, generate_toxic_text(n) if n % 6 == 0 else generate_prose(n, 120))
    for n in range(480)
]
LABELS = [(n, int(n % 6 == 0)) for n, _ in EXAMPLES]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (n, f"{generate_toxic_text(1000)} quokka {n}") for n in range(1000, 1200)
    ]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (9002, 1),
        (9008, 0),
        (123456, 1),
    ]
    labels = [*LABELS, *[(n, 1) for n, _ in near_duplicates], *edge_case_labels]
    return fit_toxicity(
        build_documents_df(spark, [*EXAMPLES, *near_duplicates, *EDGE_CASE_ROWS]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def find_segments_by_brute_force(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = itertools.combinations(range(start, end + 1), 2)
    best_start, best_end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[best_start:best_end]) <= 0:
        return []
    left_segments = find_segments_by_brute_force(scores, start, best_start)
    right_segments = find_segments_by_brute_force(scores, best_end, end)
    return [
        *left_segments,
        (best_start, best_end - 1, sum(scores[best_start:best_end])),
        *right_segments,
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *itertools.accumulate(scores)]
    positive_steps = [
        (n, prefix_sums[n], prefix_sums[n + 1])
        for n, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == find_segments_by_brute_force(
        scores, 0, len(scores)
    )


def test_locates_each_toxic_passage_in_long_text(spark, model):
    toxic_passages = [
        "Grumbo, you SNARKLE of a grumbo blörg",
        "wretchet — blörg snarkle grumbo",
    ]
    text = f"İ😀 {generate_prose(-1, 9000)} «{toxic_passages[0]}» {generate_prose(-2, 9000)} {toxic_passages[1]}"
    row = score_toxicity(build_documents_df(spark, [(1, text)]), model).first()
    assert row.score > 0.9
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages


def test_edge_cases_and_benign_words_from_duplicated_toxic_text_are_not_flagged(
    spark, model
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "quokka quokka quokka"),
        (2, generate_prose(1000, 120)),
    ]
    scored_rows = score_toxicity(build_documents_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 < row.score < 0.5 and row.passages == [] for row in scored_rows)


def test_held_out_labels_do_not_leak_into_training(spark, folder_of):
    def collect_scores(labels):
        return sorted(queries.toxicity(spark, folder_of(EXAMPLES, labels)).collect())

    baseline = collect_scores(LABELS)
    assert [(row.doc_id, row.predicted) for row in baseline] == LABELS
    flipped = collect_scores(
        [(n, label ^ row.held_out) for (n, label), row in zip(LABELS, baseline)]
    )
    assert [row.score for row in flipped] == pytest.approx(
        [row.score for row in baseline]
    )


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = (
        queries.toxicity(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion[1, 0] < 0.1 * confusion[1, 1]
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (EDGE_CASE_ROWS, [(9004, 1), (9001, 1)])]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(
    spark, folder_of, rows, labels
):
    result = queries.toxicity(spark, folder_of(rows, labels)).collect()
    assert [row.predicted for row in result] == [0] * len(rows)
