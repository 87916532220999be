"""Detect verbatim or paraphrased benchmark items in documents.

Every document passage is projected into a latent semantic space and compared with the benchmark
passages (probes) by cosine similarity. Surrounding text can dilute the similarity of a short item,
so an inverted index adds all remaining pairs with enough term overlap. Candidates are then verified
at the word level: a leak either shares a long common subsequence with the item, or shares a shorter
one and contains the item's answer. Candidate generation misses no pair that would pass verification.

The vocabulary is limited to benchmark words, since no other word can be part of a common
subsequence. The benchmark is the query set and is sent to the tasks in blocks of bounded size; the
corpus is never shuffled.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    isnotnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docledger.llm.batches import split_batches_by_bytes, split_terms
from docledger.llm.latent_space import (
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    get_term_ids,
    normalize_rows,
)
from docledger.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    exclude_documents,
)
from docledger.llm.term_index import TermIndex
from docledger.scaling.joins import lookup
from docledger.scaling.ranking import first_per_key
from docledger.scaling.running import accumulate, sum_before
from docledger.sources.scratch import scratch_table

_CLOSING_WORDS = 4
_COSINE_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 8_192
_SIGNATURE_SIZE = 512
_LEAK_SCHEMA = (
    "doc_id long, text_hash long, item_id long, start long, end long,"
    " cosine double, overlap double, answer_found boolean"
)

# Passage index, probe index and cosine similarity of each candidate pair.
_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Settings:
    """Configuration for leak detection.

    ``overlap`` is the fraction of a probe covered by a common subsequence, taken as the lower of
    the word-count and IDF-weighted fractions. It must reach ``min_overlap``, or
    ``min_overlap_with_answer`` if the answer appears nearby. Items with fewer than
    ``min_item_words`` words are too short to indicate a leak and never match.

    A benchmark block holds up to ``block_chars`` characters plus one item. Each block costs two
    passes over the corpus, three over its term counts and four over its rare terms. The latent
    space is fitted on all passages; ``fit_passages`` only sets the target passage count per task.

    A subsequence that spans at most twice the probe's word count is accepted regardless of cosine
    similarity. More scattered words often match by chance, so they count only if the passage's
    similarity to the probe also reaches ``min_cosine``.
    """

    rank: int = 128
    fit_passages: int = 40_000
    min_cosine: float = 0.5
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    min_item_words: int = 5
    block_chars: int = 1_000_000

    @property
    def least_share(self) -> float:
        """Lower bound on the IDF-weighted overlap of any leak, with a margin for rounding."""
        return min(self.min_overlap, self.min_overlap_with_answer) - 1e-3


@dataclass(frozen=True)
class _Probes:
    """Passages of up to 32 ``terms`` covering the benchmark items, each with its item index."""

    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray
    item_ids: pa.Array
    item_lengths: np.ndarray
    answers: list[np.ndarray]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: Settings = Settings(),
    answer_column: str | None = None,
) -> DataFrame:
    """Return the best passage for each document and matching item (``item_id``, ``text``).

    Output columns are ``doc_id``, ``text_hash``, ``item_id``, the passage's ``start`` and ``end``
    offsets in code points, ``cosine``, ``overlap`` and ``answer_found``. Ties go to the earliest
    passage. If ``answer_column`` is not set or its value has no words, the item's last four words
    are used as the answer. Matching ignores case and punctuation. Null and empty texts in either
    input never match, and duplicate rows count once. Texts and items are never truncated. Other
    columns are ignored.
    """
    corpus = select_keyed_texts(documents)
    items_df = scratch_table(
        _assign_benchmark_blocks(benchmark, answer_column, settings.block_chars)
    )
    block_ids = [row.block for row in items_df.select("block").distinct().collect()]
    match_dfs = [
        _search_block(corpus, items_df.where(col("block") == block_id), settings)
        for block_id in block_ids
    ]
    empty_df = documents.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)
    matches_df = functools.reduce(DataFrame.union, match_dfs, empty_df)
    sort_order = [desc("overlap"), "start", desc("cosine")]
    return scratch_table(
        first_per_key(matches_df, [*DOCUMENT_KEY_COLUMNS, "item_id"], sort_order)
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the ``leaks`` from :func:`find_leaks` per row."""
    leaks_df = find_leaks(documents, benchmark, **options)
    leak_struct = struct(*leaks_df.drop(*DOCUMENT_KEY_COLUMNS).columns)
    doc_leaks_df = leaks_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(leak_struct)).alias("leaks")
    )
    return lookup(
        select_keyed_texts(documents).drop("text"), doc_leaks_df, DOCUMENT_KEY_COLUMNS
    ).select(
        "doc_id",
        isnotnull("leaks").alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, preserving all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, **options))


def compute_weighted_lcs(
    probes: np.ndarray, weights: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Compute the weighted longest common subsequence (LCS) score of each probe-passage pair."""
    scores = np.zeros((len(probes), passages.shape[1] + 1), np.float32)
    for terms, term_weights in zip(probes.T, weights.T):
        match_scores = (
            scores[:, :-1] + (passages == terms[:, None]) * term_weights[:, None]
        )
        scores[:, 1:] = np.maximum.accumulate(
            np.maximum(scores[:, 1:], match_scores), axis=1
        )
    return scores[:, -1]


def _assign_benchmark_blocks(
    benchmark: DataFrame, answer_column: str | None, block_chars: int
) -> DataFrame:
    answer = benchmark[answer_column] if answer_column else lit(None)
    items_df = benchmark.select(
        benchmark["item_id"].cast("long"),
        benchmark["text"].cast("string"),
        coalesce(answer.cast("string"), lit("")).alias("answer"),
    )
    item_chars = F.length("text") + F.length("answer")
    distinct_df = items_df.where(F.length("text") > 0).distinct()
    offsets_df = accumulate(
        distinct_df, [], items_df.columns, before=sum_before(item_chars)
    )
    return offsets_df.select(
        *items_df.columns, floor(col("before") / block_chars).alias("block")
    )


def _search_block(
    corpus: DataFrame, block_df: DataFrame, settings: Settings
) -> DataFrame:
    probes = _build_probes(block_df.toArrow().sort_by("text"), settings.min_item_words)
    space = fit_latent_space(
        corpus, block_df, probes.vocabulary, settings.rank, settings.fit_passages
    )
    probe_vectors = normalize_rows(space.project(probes.terms))
    index = TermIndex.of(probes.terms, space.idf, settings.least_share)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_LEAK_SCHEMA))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            passages = Passages.of(batch["text"], probes.vocabulary)
            candidate_batches = _generate_candidates(
                passages, space, probe_vectors, index, settings.min_cosine
            )
            for candidates in _prefilter_candidates(
                candidate_batches, passages, probes, space.idf, settings
            ):
                rows, *leak_columns = _verify_candidates(
                    passages, probes, space.idf, settings, *candidates
                )
                key_columns = batch.select(DOCUMENT_KEY_COLUMNS).take(rows).columns
                yield pa.record_batch(
                    [*key_columns, *leak_columns], schema=arrow_schema
                )

    return corpus.mapInArrow(search_partition, _LEAK_SCHEMA)


def _build_probes(items: pa.Table, min_item_words: int) -> _Probes:
    """Split items into probes with 50% overlap, aligning the last probe with the item's end."""
    words, answer_words = (
        split_terms(items[name].combine_chunks()) for name in ("text", "answer")
    )
    vocabulary = pa.concat_arrays([words.values, answer_words.values]).unique()
    item_terms = np.split(get_term_ids(words.values, vocabulary), words.bounds[1:-1])
    answer_terms = np.split(
        get_term_ids(answer_words.values, vocabulary), answer_words.bounds[1:-1]
    )
    answers = [
        answer if len(answer) else terms[-_CLOSING_WORDS:]
        for terms, answer in zip(item_terms, answer_terms)
    ]
    probe_terms, item_indices = [], []
    for item_index, terms in enumerate(item_terms):
        if len(terms) >= min_item_words:
            last_start = max(len(terms) - STRIDE, 0)
            for start in [*range(0, last_start, STRIDE // 2), last_start]:
                probe_terms.append(
                    np.pad(terms[start : start + STRIDE], (0, STRIDE))[:STRIDE]
                )
                item_indices.append(item_index)
    probe_terms = np.array(probe_terms, np.int32).reshape(-1, STRIDE)
    item_indices = np.array(item_indices, np.int64)
    item_ids = items["item_id"].combine_chunks()
    return _Probes(
        vocabulary, probe_terms, item_indices, item_ids, words.counts, answers
    )


def _generate_candidates(
    passages: Passages,
    space: LatentSpace,
    probe_vectors: np.ndarray,
    index: TermIndex,
    min_cosine: float,
) -> Iterator[_Candidates]:
    """Yield bounded batches of passage-probe pairs that reach ``min_cosine`` or match the index."""
    half_vectors = space.project(passages.halves)
    batch_size = max(1, _COSINE_BATCH_SIZE // max(len(probe_vectors), 1))
    for offset in range(0, len(passages.firsts), batch_size):
        half_indices = passages.firsts[offset : offset + batch_size]
        cosines = (
            normalize_rows(half_vectors[half_indices] + half_vectors[half_indices + 1])
            @ probe_vectors.T
        ).ravel()
        is_index_hit = index.may_hold(
            passages.whole(slice(offset, offset + batch_size))
        ).ravel()
        pair_indices = np.flatnonzero((cosines >= min_cosine) | is_index_hit)
        for start in range(0, len(pair_indices), _CANDIDATE_BATCH_SIZE):
            batch = pair_indices[start : start + _CANDIDATE_BATCH_SIZE]
            yield offset + batch // len(probe_vectors), batch % len(
                probe_vectors
            ), cosines[batch]


def _prefilter_candidates(
    candidates: Iterator[_Candidates],
    passages: Passages,
    probes: _Probes,
    idf: np.ndarray,
    settings: Settings,
) -> Iterator[_Candidates]:
    """Drop pairs with too little bag-of-words overlap, a cheap check with no false negatives."""
    signatures = np.zeros((len(passages.firsts), _SIGNATURE_SIZE), bool)
    np.put_along_axis(signatures, passages.whole() % _SIGNATURE_SIZE, True, axis=1)
    for passage_indices, probe_indices, cosines in candidates:
        terms = probes.terms[probe_indices]
        shared_idf = (
            idf[terms] * signatures[passage_indices[:, None], terms % _SIGNATURE_SIZE]
        ).sum(axis=1)
        if (
            keep_mask := shared_idf >= settings.least_share * idf[terms].sum(axis=1)
        ).any():
            yield passage_indices[keep_mask], probe_indices[keep_mask], cosines[
                keep_mask
            ]


def _verify_candidates(
    passages: Passages,
    probes: _Probes,
    idf: np.ndarray,
    settings: Settings,
    passage_indices: np.ndarray,
    probe_indices: np.ndarray,
    cosines: np.ndarray,
) -> list:
    """Return the row, item ID, start, end, cosine, overlap and answer flag per verified leak."""
    probe_terms = probes.terms[probe_indices]
    passage_terms = passages.whole(passage_indices)
    overlaps = _compute_overlaps(probe_terms, passage_terms, idf)
    needs_recheck = (overlaps >= settings.least_share) & (cosines < settings.min_cosine)
    overlaps[needs_recheck] = _compute_windowed_overlaps(
        probe_terms[needs_recheck], passage_terms[needs_recheck], idf
    )
    words = passages.words
    item_indices = probes.items[probe_indices]
    rows = passages.rows[passage_indices]
    starts = passages.first_words[passage_indices]
    ends = np.minimum(starts + 2 * STRIDE, words.bounds[rows + 1])

    has_answer = np.zeros(len(passage_indices), bool)
    for i in np.flatnonzero(overlaps >= settings.min_overlap_with_answer):
        answer, (doc_start, doc_end) = (
            probes.answers[item_indices[i]],
            words.bounds[rows[i] :][:2],
        )
        margin = probes.item_lengths[item_indices[i]] + len(answer)
        search_window = slice(
            max(starts[i] - margin, doc_start), min(ends[i] + margin, doc_end)
        )
        has_answer[i] = _contains_phrase(passages.terms[search_window], answer)

    leak_indices = np.flatnonzero((overlaps >= settings.min_overlap) | has_answer)
    return [
        rows[leak_indices],
        probes.item_ids.take(item_indices[leak_indices]),
        words.texts.code_points(rows[leak_indices], words.starts[starts[leak_indices]]),
        words.texts.code_points(rows[leak_indices], words.ends[ends[leak_indices] - 1]),
        cosines[leak_indices].astype(float).round(4),
        overlaps[leak_indices],
        has_answer[leak_indices],
    ]


def _compute_overlaps(
    probe_terms: np.ndarray, passage_terms: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    overlap_ratios = [
        compute_weighted_lcs(probe_terms, weights, passage_terms) / weights.sum(axis=1)
        for weights in (idf[probe_terms], np.sign(probe_terms).astype(np.float32))
    ]
    return np.minimum(*overlap_ratios).astype(float).round(4)


def _compute_windowed_overlaps(
    probe_terms: np.ndarray, passage_terms: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return each probe's maximum overlap with any passage window of twice the probe's length."""
    lengths = np.count_nonzero(probe_terms, axis=1)
    max_overlaps = np.zeros(len(probe_terms))
    for length in np.unique(lengths):
        length_mask = lengths == length
        windows = sliding_window_view(passage_terms[length_mask], 2 * length, axis=1)
        repeated_probes = probe_terms[length_mask, :length].repeat(
            windows.shape[1], axis=0
        )
        overlaps = _compute_overlaps(
            repeated_probes, windows.reshape(len(repeated_probes), -1), idf
        )
        max_overlaps[length_mask] = overlaps.reshape(windows.shape[:2]).max(axis=1)
    return max_overlaps


def _contains_phrase(terms: np.ndarray, phrase: np.ndarray) -> bool:
    if len(terms) < len(phrase):
        return False
    return bool((sliding_window_view(terms, len(phrase)) == phrase).all(axis=1).any())
