"""Tests that each pipeline stage removes only the bad data injected for that stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, length, lit

import corpus_pipeline
from docledger.llm import latent_space
from docledger.sources.scratch import scratch_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents_df,
    generate_prose,
    get_reference_token_ids,
)

EDGE_CASE_ID_COUNTS = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)


def test_pipeline_applies_every_stage(spark, folder_of):
    item = generate_prose(-1, 30, 99)
    passage = generate_prose(7000, 60, 99)
    clean_texts = {n: generate_prose(n + 10, 60 + 3 * n) for n in range(200)}
    clean_texts[5] += f"\n{passage}"
    dirty_texts = {
        300: generate_prose(300, 200).replace(" ", "### "),
        301: "too short",
        302: clean_texts[9],
        303: f"{generate_prose(303, 90)}\n{passage}",
        304: clean_texts[150].replace("\n", " "),
        305: f"{generate_prose(305, 45)} {item} {generate_prose(306, 45)}",
    }
    rows = list((clean_texts | dirty_texts).items())
    data_dir, docs_df = folder_of(rows, benchmark=[item]), build_documents_df(
        spark, rows
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = set(dict(rows))
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch_table(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        dropped_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert dropped_by_stage == [{300, 301}, {302}, {304}, {305}]

    expected = clean_texts | {303: generate_prose(303, 90)}
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"extra"}
        for row in rows_by_id.values()
    )
    lengths_df = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    assert dict(lengths_df.collect()) == dict(
        zip(expected, map(len, get_reference_token_ids(expected.values(), 1)))
    )


def test_decontamination_fits_on_every_passage_of_a_large_corpus(
    spark, folder_of, monkeypatch
):
    original_gram_product = latent_space._gram_product
    passage_counts = []

    def gram_product_spy(matrix_df, *args):
        passage_counts.append(matrix_df.agg(F.sum(length("sizes"))).first()[0])
        return original_gram_product(matrix_df, *args)

    monkeypatch.setattr(latent_space, "_gram_product", gram_product_spy)
    item = generate_prose(-1, 30, 99)
    docs_df = build_documents_df(
        spark, [(-1, item), *((n, f"note {n}") for n in range(50_000))]
    )
    clean_df = corpus_pipeline.decontamination(
        spark, docs_df, folder_of([], benchmark=[item])
    )
    assert clean_df.agg(count("*"), F.min("doc_id")).first() == (50_000, 0)
    assert passage_counts == [50_002] * 4


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("quality_rules", [9001, 9002, 9003, 9004, 9005, 9007, None]),
        ("line_dedup", []),
        ("simhash_near_dedup", [9002, 9003, 9008, None]),
        ("decontamination", [-5]),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, folder_of, name, lost):
    input_df = build_documents_df(spark, EDGE_CASE_ROWS)
    data_dir = folder_of([], benchmark=[dict(EDGE_CASE_ROWS)[-5]])
    result = dict(corpus_pipeline.STAGES)[name](spark, input_df, data_dir).collect()
    assert Counter(row.doc_id for row in result) == EDGE_CASE_ID_COUNTS - Counter(lost)
    assert Counter(result) <= Counter(input_df.collect())


def test_packing_handles_edge_case_rows(spark):
    chunks = corpus_pipeline.packing(
        spark, build_documents_df(spark, EDGE_CASE_ROWS), "unused"
    ).collect()
    assert (
        Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
        == EDGE_CASE_ID_COUNTS
    )
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in chunks)


def test_empty_input(spark, folder_of):
    assert (
        corpus_pipeline.run(
            spark, folder_of([], benchmark=[generate_prose(0, 20)])
        ).collect()
        == []
    )


def test_deletes_intermediate_output_after_next_stage_is_written(
    spark, folder_of, monkeypatch
):
    input_paths = []

    def record_input_path(spark, docs_df, sf_dir):
        input_paths.append(Path(urlsplit(docs_df.inputFiles()[0]).path))
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, record_input_path) for name in "abc"]
    )
    assert corpus_pipeline.run(spark, folder_of([(1, "one"), (2, "two")])).count() == 2
    assert [path.exists() for path in input_paths] == [True, False, False]


def test_checkpointed_run_resumes_from_failed_stage(
    spark, folder_of, monkeypatch, tmp_path
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            should_succeed = lit(calls != [1, 2]) | (col("doc_id") < 0)
            checked_df = docs_df.filter(assert_true(should_succeed, "stopped").isNull())
            return checked_df.filter(col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in (1, 2, 3)]
    )
    data_dir = folder_of([(doc_id, "text") for doc_id in range(5)])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(tmp_path))
    for _ in range(2):
        results = corpus_pipeline.run_with_checkpoints(spark, data_dir, str(tmp_path))
        assert [df.count() for df in results.values()] == [4, 3, 2]
    assert calls == [1, 2, 2, 3]

    corpus_pipeline.STAGES.insert(2, make_drop_stage(4))
    results = corpus_pipeline.run_with_checkpoints(spark, data_dir, str(tmp_path))
    assert [row.doc_id for row in results["without_3"].collect()] == [0]
    assert calls[4:] == [4, 3]
